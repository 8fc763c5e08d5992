"""Queries that profile the listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialworth.operators import frequencies, gaps, profile
from dialworth.operators.quantiles import quantile_table
from dialworth.operators.ranking import head_and_tail_rows, top_k
from dialworth.operators.rules import filter_range
from dialworth.plans.comparables import summarize_comparable_groups
from dialworth.queries.shared_sql import (
    LISTINGS,
    NUMERIC_VALUES,
    VALUE_COLUMNS,
    render_per_column,
    unpivot_sql,
)
from dialworth.schemas import KEY, MEASURES, NUMERIC_COLUMNS, PRICE, TEXT_FEATURES
from dialworth.sources.published import publish_tables, read_published
from dialworth.sources.scratch import create_scratch_dir
from dialworth.sources.tables import read_listings, stream_table
from dialworth.streaming.profile import start_profiling

_TEXT_VALUES_SQL = unpivot_sql("listings", TEXT_FEATURES, "listing_id")
_MISSING_FLAGS_SQL = f"""(
    SELECT column_name, listing_id, value IS NULL AS is_gap FROM {NUMERIC_VALUES} UNION ALL
    SELECT column_name, listing_id, value IS NULL FROM {_TEXT_VALUES_SQL}
)"""


def profile_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full listings profile and return its per-column summary."""
    output_dir = create_scratch_dir(spark, "profile")
    publish_tables(
        spark, profile.profile(read_listings(spark, folder), KEY, PRICE), output_dir
    )
    return read_published(spark, output_dir, "summary")


_COUNTS_SQL = """count(*) AS n_rows, count(value) AS n_present,
    avg((value IS NULL)::INT) AS missing_ratio, count(DISTINCT value) AS n_unique"""

COLUMN_SUMMARY_SQL = f"""
WITH tops AS (
    SELECT column_name, value AS top_value, count(*) AS top_count
    FROM {_TEXT_VALUES_SQL} WHERE value IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, top_value) = 1
)
FROM (SELECT column_name, 'text' AS column_kind, {_COUNTS_SQL} FROM {_TEXT_VALUES_SQL} GROUP BY 1)
LEFT JOIN tops USING (column_name)
UNION ALL BY NAME
SELECT column_name, 'numeric' AS column_kind, {_COUNTS_SQL}, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       median(value) AS median_value, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM {NUMERIC_VALUES} GROUP BY 1
"""


def stream_listing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the listings into a running numeric profile and return the final result."""
    scratch_dir = create_scratch_dir(spark, "profile-stream")
    listing_stream = stream_table(spark, folder, "listings")
    start_profiling(
        listing_stream,
        NUMERIC_COLUMNS,
        f"{scratch_dir}/figures",
        f"{scratch_dir}/progress",
    ).awaitTermination()
    return read_published(spark, f"{scratch_dir}/figures", "profile")


NUMERIC_PROFILE_SQL = f"""
SELECT column_name, count(value) AS n_present, count(*) - count(value) AS n_miss,
       avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM {NUMERIC_VALUES} GROUP BY 1
"""


def column_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's data type and data size, plus a total row."""
    return profile.column_sizes(read_listings(spark, folder))


_COLUMN_SIZE_SQL = """
    SELECT '{c}' AS column_name, {i} AS column_pos,
           replace(lower(typeof(min({c}))), 'varchar', 'string') AS data_type,
           if(data_type = 'string', coalesce(sum(strlen({c}::TEXT)), 0), 8 * count({c})) AS n_bytes
    FROM listings"""

COLUMN_SIZES_SQL = f"""
WITH sizes AS ({render_per_column(_COLUMN_SIZE_SQL, [KEY, *VALUE_COLUMNS], " UNION ALL ")})
SELECT * REPLACE (n_bytes::BIGINT AS n_bytes), n_bytes / 1048576 AS size_mib
FROM (FROM sizes UNION ALL SELECT '(total)', NULL, NULL, sum(n_bytes) FROM sizes)
"""


def column_type_census(spark: SparkSession, folder: str) -> DataFrame:
    """Return the column count and total data size for each data type in the listings."""
    return profile.data_type_summary(read_listings(spark, folder))


TYPE_SUMMARY_SQL = f"""
SELECT data_type, count(*) AS n_columns, sum(n_bytes)::BIGINT AS n_bytes
FROM ({COLUMN_SIZES_SQL}) WHERE data_type IS NOT NULL GROUP BY 1
"""


def head_tail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last five listings by listing ID."""
    return head_and_tail_rows(read_listings(spark, folder), KEY)


HEAD_AND_TAIL_SQL = """
SELECT 'head' AS table_end, row_number() OVER (ORDER BY listing_id)::INT AS row_pos, *
FROM (FROM listings ORDER BY listing_id LIMIT 5)
UNION ALL
SELECT 'tail', row_number() OVER (ORDER BY listing_id)::INT, *
FROM (FROM listings ORDER BY listing_id DESC LIMIT 5)
"""


def top_priced_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most expensive listings."""
    priced_df = filter_range(read_listings(spark, folder), PRICE).select(
        KEY, "brand", "model", PRICE
    )
    return top_k(priced_df, [F.desc(PRICE), F.asc(KEY)], 20, "price_rank")


MOST_EXPENSIVE_LISTINGS_SQL = """
SELECT row_number() OVER (ORDER BY price_usd DESC, listing_id)::INT AS price_rank,
       listing_id, brand, model, price_usd
FROM listings WHERE isfinite(price_usd) QUALIFY price_rank <= 20
"""


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns with missing values, ranked by missing count."""
    return gaps.missing_summary(read_listings(spark, folder))


MISSING_SUMMARY_SQL = f"""
SELECT column_name, count(*) FILTER (is_gap) AS n_miss, n_miss / count(*) AS missing_ratio,
       round_even(10000 * n_miss / count(*), 0) / 100 AS missing_percent,
       row_number() OVER (ORDER BY n_miss DESC, column_name)::INT AS gap_rank
FROM {_MISSING_FLAGS_SQL} GROUP BY 1 HAVING n_miss > 0
"""


def missing_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missing-value ratio per column in each of 100 listing ID ranges."""
    return gaps.missing_map(read_listings(spark, folder), KEY)


MISSING_MAP_SQL = f"""
SELECT ((listing_id - low) * 100 // (high - low + 1))::INT AS block_no, column_name,
       count(*) AS n_rows, count(*) FILTER (is_gap) AS n_miss, n_miss / n_rows AS missing_ratio
FROM (SELECT *, min(listing_id::HUGEINT) OVER () AS low, max(listing_id) OVER () AS high
      FROM {_MISSING_FLAGS_SQL})
GROUP BY 1, 2
"""


def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's exact distinct count, listing the values if there are at most 20."""
    return frequencies.cardinality(read_listings(spark, folder).drop(KEY))


_DISTINCT_SQL = """column_name, count(DISTINCT value) AS n_unique, n_unique <= 20 AS is_low,
    if(is_low, list_sort(list_distinct(list(value))), NULL)"""

CARDINALITY_SQL = f"""
SELECT {_DISTINCT_SQL} AS text_values FROM {_TEXT_VALUES_SQL} GROUP BY 1
UNION ALL BY NAME
SELECT {_DISTINCT_SQL} AS number_values FROM {NUMERIC_VALUES} GROUP BY 1
"""


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's approximate distinct count, which is cheaper than an exact count."""
    return frequencies.approx_cardinality(read_listings(spark, folder))


def numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute eight exact quantiles for each numeric column."""
    listings = read_listings(spark, folder)
    return quantile_table(listings, NUMERIC_COLUMNS, profile.PROFILE_PERCENTS).drop(
        "n_values"
    )


QUANTILES_SQL = f"""
SELECT column_name, unnest([0, 5, 25, 50, 75, 95, 99, 100]) AS pct,
       unnest(quantile_cont(value, [0, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1])) AS quantile_value
FROM {NUMERIC_VALUES} GROUP BY 1
"""


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the profile quantiles with a relative rank error of at most 0.0001."""
    listings = read_listings(spark, folder)
    return quantile_table(
        listings, NUMERIC_COLUMNS, profile.PROFILE_PERCENTS, exact=False
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns."""
    return profile.correlation_matrix(read_listings(spark, folder), NUMERIC_COLUMNS)


CORRELATIONS_SQL = f"""
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_pairs,
       nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM {NUMERIC_VALUES} AS a JOIN {NUMERIC_VALUES} AS b USING (listing_id) GROUP BY 1, 2
"""


def numeric_skewness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the skewness of each numeric column."""
    return profile.skewness(read_listings(spark, folder), NUMERIC_COLUMNS)


SKEWNESS_SQL = f"""
SELECT column_name, count(value) AS n_values,
       if(n_values < 3, NULL, if(min(value) = max(value), 0, skewness(value))) AS skew_value
FROM {NUMERIC_VALUES} GROUP BY 1
"""


def target_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative frequency and frequency rank of each distinct price."""
    distribution = frequencies.value_distribution(read_listings(spark, folder), PRICE)
    return distribution.withColumnsRenamed(
        {"n_rows": "n_listings", "share": "price_share"}
    )


PRICE_SHARES_SQL = """
SELECT price_usd, count(*) AS n_listings, count(*) / sum(count(*)) OVER () AS price_share,
       row_number() OVER (ORDER BY count(*) DESC, price_usd) AS frequency_rank
FROM listings WHERE isfinite(price_usd) GROUP BY 1
"""


def means_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean of each measure, grouped by price."""
    means = profile.means_by_target(read_listings(spark, folder), PRICE, MEASURES)
    return means.withColumnRenamed("n_rows", "n_listings")


MEANS_BY_PRICE_SQL = f"""
SELECT price_usd, count(*) AS n_listings, {render_per_column("avg({c}) AS mean_{c}", MEASURES)}
FROM {LISTINGS} WHERE price_usd IS NOT NULL GROUP BY 1
"""


def text_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full frequency table for each text column."""
    counts = frequencies.text_distributions(read_listings(spark, folder), TEXT_FEATURES)
    return counts.toDF(
        "column_name", "text_value", "n_listings", "value_share", "frequency_rank"
    )


TEXT_FREQUENCIES_SQL = f"""
SELECT column_name, value AS text_value, count(*) AS n_listings,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS value_share,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS frequency_rank
FROM {_TEXT_VALUES_SQL} WHERE value IS NOT NULL GROUP BY 1, 2
"""


def oversize_diameter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listings for each case diameter above 50 mm."""
    oversize_df = filter_range(
        read_listings(spark, folder), "case_diameter", 50, closed="neither"
    )
    return frequencies.value_counts(oversize_df, "case_diameter").toDF(
        "case_diameter", "n_listings"
    )


OVERSIZE_DIAMETERS_SQL = f"""
SELECT case_diameter, count(*) AS n_listings FROM {LISTINGS} WHERE case_diameter > 50 GROUP BY 1
"""


def group_median_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median price for each group of comparable watches."""
    return summarize_comparable_groups(read_listings(spark, folder))


GROUP_MEDIAN_PRICES_SQL = f"""
SELECT gender, case_material, brand, count(*) AS n_listings, count(price_usd) AS n_priced,
       median(price_usd) AS median_price
FROM {LISTINGS} WHERE gender || case_material || brand IS NOT NULL GROUP BY ALL
"""
