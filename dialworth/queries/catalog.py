"""Queries on the brand catalog."""

from pyspark.sql import DataFrame, SparkSession

from dialworth.functions.columns import col
from dialworth.functions.links import slug, uri_component
from dialworth.plans import catalog
from dialworth.queries.shared_sql import (
    PLAUSIBLE_LISTINGS,
    render_per_column,
    research_segment,
)
from dialworth.schemas import KEY
from dialworth.sources.published import read_published
from dialworth.sources.scratch import create_scratch_dir
from dialworth.sources.tables import read_listings, read_table

_SLUG_SQL = r"regexp_replace(lower({c}), '[\pZ\t-\r\x85]+', '-', 'g')"
_URI_SQL = """replace(replace(replace(replace(replace(url_encode({c}),
    '%21', '!'), '%27', ''''), '%28', '('), '%29', ')'), '%2A', '*')"""
_BRAND_CATEGORIES_SQL = """(
    SELECT DISTINCT category_id, category.category_name, brand_name AS brand
    FROM brand_catalog JOIN brand_categories AS category USING (category_id)
)"""


def _read_catalog(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "brand_catalog"), read_table(
        spark, folder, "brand_categories"
    )


def publish_brand_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the brand page's menu and cards, and return the cards."""
    location = create_scratch_dir(spark, "catalog")
    catalog.publish_catalog(*_read_catalog(spark, folder), location)
    return read_published(spark, location, "cards")


BRAND_CARDS_SQL = f"""
SELECT card_id, category_id, category.category_name, category_pos,
       row_number() OVER (PARTITION BY category_id ORDER BY card_id) - 1 AS card_pos, brand_name,
       {_SLUG_SQL.format(c="brand_name")} AS slug,
       '?brand=' || {_URI_SQL.format(c="brand_name")} AS link_query, image_path, story
FROM brand_catalog JOIN brand_categories AS category USING (category_id)
"""


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category with its ordered brands, card count and listing count."""
    return catalog.build_category_rollup(
        read_listings(spark, folder), *_read_catalog(spark, folder)
    )


CATEGORY_ROLLUP_SQL = """
WITH menu AS (
    SELECT category_id, category_pos, category.category_name, count(card_id) AS n_cards,
           coalesce(list(brand_name ORDER BY card_id) FILTER (card_id IS NOT NULL), [])
               AS brand_names
    FROM brand_categories AS category LEFT JOIN brand_catalog USING (category_id) GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM listings WHERE list_contains(brand_names, brand)) AS n_listings
FROM menu
"""


def category_listing_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's position within each of its brand's categories."""
    return catalog.assign_listing_positions(
        read_listings(spark, folder), *_read_catalog(spark, folder)
    )


LISTING_POSITIONS_SQL = f"""
SELECT category_id, listing_id, category_name, brand,
       row_number() OVER (PARTITION BY category_id ORDER BY listing_id) - 1 AS listing_pos
FROM listings JOIN {_BRAND_CATEGORIES_SQL} USING (brand)
"""


def category_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize plausible listings by category and price segment."""
    return catalog.summarize_category_prices(
        read_listings(spark, folder), *_read_catalog(spark, folder)
    )


CATEGORY_PRICES_SQL = f"""
SELECT category_id, {research_segment("price_usd")} AS price_segment, count(*) AS n_listings,
       count(*) / sum(count(*)) OVER (PARTITION BY category_id) AS segment_share,
       median(price_usd) AS median_price
FROM {PLAUSIBLE_LISTINGS} JOIN {_BRAND_CATEGORIES_SQL} USING (brand)
WHERE price_usd >= 0 GROUP BY 1, 2
"""


def link_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return anchor slugs and URL-encoded keys for each listing's brand and model."""
    link_columns = [
        encode(col(name)).alias(f"{name}_{suffix}")
        for name in ("brand", "model")
        for suffix, encode in (("slug", slug), ("key", uri_component))
    ]
    return read_listings(spark, folder).select(KEY, *link_columns)


LINK_KEYS_SQL = f"""
SELECT listing_id,
       {render_per_column(_SLUG_SQL + " AS {c}_slug, " + _URI_SQL + " AS {c}_key", ["brand", "model"])}
FROM listings
"""
