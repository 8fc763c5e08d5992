"""Queries that find outliers and apply the plausibility rules."""

from pyspark.sql import DataFrame, SparkSession

from dialworth import presets
from dialworth.operators import outliers, rules
from dialworth.operators.fill import drop_missing
from dialworth.operators.gaps import missing_summary
from dialworth.plans.preparation import filter_plausible_listings
from dialworth.queries.profiling import MISSING_SUMMARY_SQL
from dialworth.queries.shared_sql import (
    VIOLATIONS,
    LISTINGS,
    NUMERIC_VALUES,
    PLAUSIBLE_LISTINGS,
    RULES,
)
from dialworth.schemas import KEY, NUMERIC_COLUMNS
from dialworth.sources.tables import read_listings

_FENCES_SQL = """
    quantile_cont(value, 0.25) OVER (PARTITION BY column_name) AS q1,
    quantile_cont(value, 0.75) OVER (PARTITION BY column_name) AS q3,
    q1 - 1.5 * (q3 - q1) AS iqr_low, q3 + 1.5 * (q3 - q1) AS iqr_high,
    iqr_low - value > 1e-9 AS below, value - iqr_high > 1e-9 AS above"""


def outlier_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return IQR fences and three-sigma bounds, with the outlier count for each method."""
    return outliers.outlier_bounds(read_listings(spark, folder), NUMERIC_COLUMNS)


OUTLIER_BOUNDS_SQL = f"""
SELECT column_name, q1, q3, iqr_low, iqr_high, count(*) FILTER (below OR above) AS n_iqr,
       mean_value, std_value, mean_value - 3 * std_value AS z_low,
       mean_value + 3 * std_value AS z_high,
       count(*) FILTER (abs(value - mean_value) - 3 * std_value > 1e-9) AS n_z
FROM (SELECT *, {_FENCES_SQL} FROM {NUMERIC_VALUES})
JOIN (SELECT column_name, avg(value) AS mean_value, stddev_samp(value) AS std_value
      FROM {NUMERIC_VALUES} GROUP BY 1) USING (column_name)
GROUP BY ALL
"""


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return diameter, water resistance, weight and price values outside their IQR fences."""
    return outliers.iqr_outliers(
        read_listings(spark, folder), list(presets.OUTLIER_STAGES), [KEY]
    )


FENCE_OUTLIERS_SQL = f"""
SELECT listing_id, column_name, value AS outlier_value, if(below, 'low', 'high') AS side,
       if(below, iqr_low, iqr_high) AS fence
FROM (SELECT *, {_FENCES_SQL} FROM {NUMERIC_VALUES})
WHERE (below OR above) AND column_name != 'warranty_years'
"""


def zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return listings whose case diameter is more than three standard deviations from the mean."""
    diameters = read_listings(spark, folder).select(KEY, "case_diameter")
    return outliers.zscore_outliers(diameters, "case_diameter")


DIAMETER_OUTLIERS_SQL = f"""
SELECT listing_id, case_diameter,
       (case_diameter - avg(case_diameter) OVER ())
           / nullif(stddev_samp(case_diameter) OVER (), 0) AS z_score
FROM {LISTINGS} QUALIFY abs(z_score) > 3
"""


def staged_outlier_review(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each column's IQR fences after applying the rules for its cleaning stage."""
    return outliers.summarize_outliers_by_stage(
        read_listings(spark, folder), presets.OUTLIER_STAGES
    )


STAGED_OUTLIERS_SQL = f"""
WITH stages(column_name, stage, n_rules) AS (
    VALUES ('case_diameter', 'raw', 0), ('water_resistance', 'diameter_rules', 3),
           ('weight_g', 'diameter_rules', 3), ('price_usd', 'all_rules', 6)
), staged AS (
    SELECT *, {_FENCES_SQL} FROM {NUMERIC_VALUES} AS cell JOIN stages USING (column_name)
    ANTI JOIN {VIOLATIONS} AS breach ON breach.listing_id = cell.listing_id AND step_no <= n_rules
)
SELECT column_name, stage, count(*) AS n_rows, q1, q3, iqr_low, iqr_high,
       count(*) FILTER (below) AS n_below, count(*) FILTER (above) AS n_above
FROM staged GROUP BY ALL
"""


def rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all plausibility rule violations."""
    return rules.find_rule_violations(
        read_listings(spark, folder), presets.PLAUSIBILITY_RULES, [KEY]
    )


RULE_VIOLATIONS_SQL = f"SELECT listing_id, rule_name, measured_value FROM {VIOLATIONS}"


def drop_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return listings that pass all plausibility rules."""
    return filter_plausible_listings(read_listings(spark, folder))


PLAUSIBLE_LISTINGS_SQL = f"SELECT * FROM {PLAUSIBLE_LISTINGS}"


def missing_after_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the missing values that remain after dropping implausible listings."""
    return missing_summary(filter_plausible_listings(read_listings(spark, folder)))


MISSING_AFTER_RULES_SQL = f"""
WITH kept AS {PLAUSIBLE_LISTINGS} SELECT * FROM (WITH listings AS (FROM kept) {MISSING_SUMMARY_SQL})
"""


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listings removed by each plausibility rule when the rules are applied in order."""
    return rules.rule_funnel(read_listings(spark, folder), presets.PLAUSIBILITY_RULES)


CLEANING_FUNNEL_SQL = f"""
WITH removed AS (SELECT min(step_no) AS at_step FROM {VIOLATIONS} GROUP BY listing_id)
SELECT step_no, rule_name,
       (SELECT count(*) FROM listings)
           - (SELECT count(*) FROM removed WHERE at_step < step_no) AS n_before,
       (SELECT count(*) FROM removed WHERE at_step = step_no) AS n_removed,
       (SELECT count(*) FROM listings)
           - (SELECT count(*) FROM removed WHERE at_step <= step_no) AS n_after
FROM {RULES}
"""


def drop_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop listings with a missing case diameter or weight."""
    return drop_missing(read_listings(spark, folder), ["case_diameter", "weight_g"])


COMPLETE_LISTINGS_SQL = f"""
SELECT * FROM {LISTINGS} WHERE case_diameter IS NOT NULL AND weight_g IS NOT NULL
"""
