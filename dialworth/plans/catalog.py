"""Build the brand catalog: brand cards and listings grouped by category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialworth import presets
from dialworth.functions.columns import col
from dialworth.functions.links import slug, uri_component
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.operators.quantiles import group_median
from dialworth.operators.ranking import with_row_number
from dialworth.plans.preparation import filter_plausible_listings
from dialworth.schemas import PRICE
from dialworth.sources.published import publish_tables

_CATEGORY_COLUMNS = ["category_id", "category_pos", "category_name"]


def build_brand_cards(cards: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the cards in known categories with their position, anchor slug and form link.

    The category name comes from ``categories`` because a card's denormalized copy may be stale.
    """
    category_lookup = LookupTable.measured(categories.select(_CATEGORY_COLUMNS))
    matched_cards = lookup_join(
        cards.drop("category_name"), category_lookup, ["category_id"], "inner"
    )
    ranked_cards = with_row_number(
        matched_cards,
        [col("card_id")],
        "card_pos",
        ["category_id"],
        n_rows=cards.count(),
    )
    return ranked_cards.select(
        "card_id",
        "category_id",
        "category_name",
        "category_pos",
        "card_pos",
        "brand_name",
        slug(col("brand_name")).alias("slug"),
        F.concat(F.lit("?brand="), uri_component(col("brand_name"))).alias(
            "link_query"
        ),
        "image_path",
        "story",
    )


def build_category_menu(cards: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each category's brand names and anchors in page order, including empty categories."""
    ordered_names = F.sort_array(F.collect_list(F.struct("card_id", "brand_name")))[
        "brand_name"
    ]
    category_brands = cards.groupBy("category_id").agg(
        ordered_names.alias("brand_names")
    )
    brand_names = F.coalesce("brand_names", F.array())
    return categories.join(category_brands, "category_id", "left").select(
        *_CATEGORY_COLUMNS,
        F.size(brand_names).cast("bigint").alias("n_cards"),
        brand_names.alias("brand_names"),
        F.transform(brand_names, lambda name: F.concat(F.lit("#"), slug(name))).alias(
            "anchors"
        ),
    )


def publish_catalog(cards: DataFrame, categories: DataFrame, location: str) -> None:
    """Publish the brand page's ``menu`` and ``cards`` together, replacing the previous version."""
    tables = {
        "menu": build_category_menu(cards, categories),
        "cards": build_brand_cards(cards, categories),
    }
    publish_tables(cards.sparkSession, tables, location)


def _get_brand_categories(cards: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the distinct (category, brand) pairs for cards in known categories."""
    pairs = cards.selectExpr("category_id", "brand_name AS brand").distinct()
    return pairs.join(categories.select("category_id", "category_name"), "category_id")


def _join_categories(
    listings: DataFrame, cards: DataFrame, categories: DataFrame
) -> DataFrame:
    """Join listings to categories on brand, returning one row per listing and category."""
    category_lookup = LookupTable.stored(_get_brand_categories(cards, categories))
    return lookup_join(listings, category_lookup, ["brand"], "inner")


def build_category_rollup(
    listings: DataFrame, cards: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the category menu with ``n_listings``, pre-aggregating by brand before the join."""
    listing_counts = (
        _get_brand_categories(cards, categories)
        .join(listings.groupBy("brand").count(), "brand")
        .groupBy("category_id")
        .agg(F.sum("count").alias("n_listings"))
    )
    menu = build_category_menu(cards, categories).drop("anchors")
    return menu.join(listing_counts, "category_id", "left").fillna(0, "n_listings")


def assign_listing_positions(
    listings: DataFrame, cards: DataFrame, categories: DataFrame
) -> DataFrame:
    """Assign zero-based positions to the listings in each category, ordered by listing ID."""
    category_listings = _join_categories(listings, cards, categories).select(
        "category_id", "listing_id", "category_name", "brand"
    )
    return with_row_number(
        category_listings, [col("listing_id")], "listing_pos", ["category_id"]
    )


def summarize_category_prices(
    listings: DataFrame, cards: DataFrame, categories: DataFrame
) -> DataFrame:
    """Summarize plausible, priced listings by category and price segment."""
    category_listings = _join_categories(
        filter_plausible_listings(listings), cards, categories
    ).withColumn("price_segment", presets.RESEARCH_SEGMENTS.label(col(PRICE)))
    category_total = F.sum("n_values").over(Window.partitionBy("category_id"))
    return group_median(
        category_listings, ["category_id", "price_segment"], PRICE
    ).select(
        "category_id",
        "price_segment",
        col("n_values").alias("n_listings"),
        (col("n_values") / category_total).alias("segment_share"),
        col("median").alias("median_price"),
    )
