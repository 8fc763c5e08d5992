"""Queries that label, split, scale and encode the listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialworth import presets
from dialworth.features.encoding import LevelEncoder, hot_slots
from dialworth.features.scaling import Standardizer
from dialworth.functions.columns import col
from dialworth.functions.numbers import dollar_text
from dialworth.functions.splits import TRAIN
from dialworth.operators.rules import filter_range
from dialworth.plans import preparation
from dialworth.plans.preparation import SCALED_MEASURES
from dialworth.queries.shared_sql import (
    DEFAULT_TEXT_FILLS,
    LISTINGS,
    PRICED_LISTINGS,
    RESEARCH_TABLE,
    SPLIT,
    TRAINING_SET,
    render_per_column,
    group_median_fill_sql,
    research_segment,
    unpivot_sql,
)
from dialworth.schemas import KEY, LABEL, MEASURES, PRICE, TEXT_FEATURES
from dialworth.sources.published import read_published
from dialworth.sources.scratch import ScratchTable, create_scratch_dir
from dialworth.sources.tables import read_listings, read_table

_TRAIN_WINDOW_SQL = "({c}) FILTER (split = 'train') OVER ()"
_Z_SCORE_SQL = f"""({{c}} - avg{_TRAIN_WINDOW_SQL})
    / if(min{_TRAIN_WINDOW_SQL} < max{_TRAIN_WINDOW_SQL}, stddev_pop{_TRAIN_WINDOW_SQL}, 1)"""


def _scaled_sql(table: str) -> str:
    """Build a subquery that imputes measures with training medians and adds their z-scores."""
    fill_exprs = render_per_column(
        "coalesce({c}, median" + _TRAIN_WINDOW_SQL + ") AS {c}", MEASURES
    )
    z_score_exprs = render_per_column(
        "coalesce(" + _Z_SCORE_SQL + ", 0) AS z_{c}", MEASURES
    )
    return f"(SELECT *, {z_score_exprs} FROM (SELECT * REPLACE ({fill_exprs}) FROM {table}))"


def _dummies_sql(table: str) -> str:
    return f"""(
    WITH cells AS (
        SELECT *, if(value > min(value) OVER (PARTITION BY column_name),
                     column_name || '_' || value, NULL) AS name
        FROM {unpivot_sql(table, TEXT_FEATURES, "listing_id")}
    )
    SELECT listing_id, (SELECT count(DISTINCT name) FROM cells)::INT AS n_indicators,
           coalesce(list(name ORDER BY column_pos) FILTER (name IS NOT NULL), []) AS hot_names
    FROM cells GROUP BY 1
    )"""


def _slots_sql(train_table: str, table: str, key: str, slot_offset: int) -> str:
    return f"""(
    WITH levels AS (
        SELECT *, row_number() OVER (ORDER BY column_pos, value NULLS LAST) - 1 AS place
        FROM (SELECT DISTINCT * FROM {unpivot_sql(train_table, TEXT_FEATURES)})
    )
    SELECT {key}, (SELECT {slot_offset} + count(*) FROM levels)::INT AS n_slots,
           list_sort(list_distinct(list(({slot_offset} + place)::INT))) AS hot_slots
    FROM {unpivot_sql(table, TEXT_FEATURES, key)} AS cell
    LEFT JOIN levels ON cell.column_pos = levels.column_pos
                    AND cell.value IS NOT DISTINCT FROM levels.value
    GROUP BY 1
    )"""


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each listing to train or test using a deterministic 80/20 split."""
    return preparation.with_split(read_listings(spark, folder).select(KEY))


SPLIT_ASSIGNMENTS_SQL = f"SELECT listing_id, {SPLIT} AS split FROM listings"


def price_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each listed price its research, API and app segments, and format it for display."""
    price = col(PRICE)
    return filter_range(read_listings(spark, folder), PRICE).select(
        KEY,
        PRICE,
        presets.RESEARCH_SEGMENTS.label(price).alias("research_segment"),
        presets.API_SEGMENTS.label(price).alias("api_segment"),
        presets.APP_SEGMENTS.label(price).alias("app_segment"),
        dollar_text(price).alias("price_text"),
    )


PRICE_SEGMENTS_SQL = f"""
SELECT listing_id, price_usd, {research_segment("price_usd")} AS research_segment,
       CASE WHEN price_usd < 0 OR price_usd >= 10000 THEN 'Premium Luxury'
            WHEN price_usd >= 2500 THEN 'Luxury' WHEN price_usd >= 500 THEN 'Mid-Range'
            ELSE 'Budget' END AS api_segment,
       if(price_usd < 0, 'Undefined', replace(api_segment, '-Range', '')) AS app_segment,
       format('${{:,.2f}}', price_usd) AS price_text
FROM listings WHERE isfinite(price_usd)
"""


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and median price per segment for plausible listings after imputation."""
    return preparation.summarize_price_segments(read_listings(spark, folder))


SEGMENT_SUMMARY_SQL = f"""
SELECT {research_segment("price")} AS price_segment, count(*) AS n_listings,
       count(*) FILTER (price_filled) AS n_filled, median(price) AS median_price
FROM {PRICED_LISTINGS} WHERE price >= 0 GROUP BY 1
"""


def prepare_research_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the research table with its imputation report, and return the table."""
    output_dir = create_scratch_dir(spark, "research-table")
    preparation.publish_research_table(read_listings(spark, folder), output_dir)
    return read_published(spark, output_dir, "research_table")


RESEARCH_TABLE_SQL = f"SELECT * FROM {RESEARCH_TABLE}"


def prepare_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the production training set with its count of unlabelled rows, and return it."""
    output_dir = create_scratch_dir(spark, "training-set")
    preparation.publish_training_set(read_listings(spark, folder), output_dir)
    return read_published(spark, output_dir, "training_set")


TRAINING_SET_SQL = f"SELECT * FROM {TRAINING_SET}"


def dummy_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Dummy-encode the text columns as named indicators, dropping the first level of each."""
    output_dir = create_scratch_dir(spark, "dummies")
    preparation.publish_dummies(read_listings(spark, folder), output_dir)
    return read_published(spark, output_dir, "dummies")


DUMMY_INDICATORS_SQL = f"SELECT * FROM {_dummies_sql('listings')}"


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode app entries using the listings' levels; unseen values encode as all zeros."""
    encoder = LevelEncoder(TEXT_FEATURES).fit(read_listings(spark, folder))
    return encoder.transform(read_table(spark, folder, "app_entries")).select(
        "entry_id",
        F.lit(encoder.n_slots).alias("n_slots"),
        hot_slots().alias("hot_slots"),
        (len(TEXT_FEATURES) - F.size(hot_slots())).alias("n_unseen"),
    )


ENTRY_SLOTS_SQL = f"""
SELECT *, (13 - len(hot_slots))::INT AS n_unseen
FROM {_slots_sql("listings", "app_entries", "entry_id", 0)}
"""


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the measures in both splits using the training mean and standard deviation."""
    listings = preparation.with_split(read_listings(spark, folder))
    scaler = Standardizer(MEASURES).fit(listings.filter(col("split") == TRAIN))
    return scaler.transform(listings).select(KEY, "split", *SCALED_MEASURES)


STANDARD_SCORES_SQL = f"""
SELECT listing_id, split, {render_per_column(_Z_SCORE_SQL + " AS z_{c}", MEASURES)}
FROM (SELECT *, {SPLIT} AS split FROM {LISTINGS})
"""


def research_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the shared feature matrix for model comparison, including the label and split."""
    features = preparation.build_research_features(read_listings(spark, folder))
    return features.rows.select(
        KEY,
        "split",
        LABEL,
        *SCALED_MEASURES,
        F.lit(features.encoder.n_slots).alias("n_indicators"),
        features.encoder.hot_names().alias("hot_names"),
    )


RESEARCH_FEATURES_SQL = f"""
WITH labelled AS (SELECT *, {SPLIT} AS split FROM {RESEARCH_TABLE} WHERE log_price IS NOT NULL)
SELECT listing_id, split, log_price, {render_per_column("z_{c}", MEASURES)}, n_indicators, hot_names
FROM {_scaled_sql("labelled")} JOIN {_dummies_sql("labelled")} USING (listing_id)
"""


def assemble_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each labelled listing's production feature vector: measures, then indicators."""
    labelled_df = ScratchTable(
        preparation.training_set(read_listings(spark, folder)).rows
    ).rows
    preprocessor = preparation.build_production_preprocessor().fit(
        labelled_df.filter(col("split") == TRAIN)
    )
    return preprocessor.transform(labelled_df).select(
        KEY,
        "split",
        *SCALED_MEASURES,
        F.lit(len(MEASURES) + preprocessor.stages[-1].n_slots).alias("n_slots"),
        F.transform(hot_slots(), lambda slot: slot + len(MEASURES)).alias("hot_slots"),
    )


MODEL_FEATURES_SQL = f"""
WITH filled AS (
    SELECT * REPLACE (
        {group_median_fill_sql("case_diameter", "gender", "split = 'train'")} AS case_diameter,
        {group_median_fill_sql("weight_g", "gender, case_material", "split = 'train'")} AS weight_g,
        {DEFAULT_TEXT_FILLS})
    FROM {TRAINING_SET}
), training AS (FROM filled WHERE split = 'train')
SELECT listing_id, split, {render_per_column("z_{c}", MEASURES)}, n_slots, hot_slots
FROM {_scaled_sql("filled")}
JOIN {_slots_sql("training", "filled", "listing_id", 4)} USING (listing_id)
"""
