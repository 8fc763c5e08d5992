"""Queries that compute listing distributions for plotting."""

from pyspark.sql import DataFrame, SparkSession

from dialworth.operators import distributions
from dialworth.queries.shared_sql import NUMERIC_VALUES
from dialworth.schemas import NUMERIC_COLUMNS, PRICE
from dialworth.sources.tables import read_listings

_PLOTTED_COLUMNS = (PRICE, "case_diameter")
_NON_NULL_VALUES_SQL = f"(FROM {NUMERIC_VALUES} WHERE value IS NOT NULL)"
_AXIS_SQL = """column_name, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
    max(value) + if(min(value) = max(value), 0.5, 0) - low AS span"""
_BIN_SQL = "least(floor((value - low) * k / span), k - 1)::INT"
_BIN_COUNTS_SQL = f"""
SELECT column_name, bin_no, low + bin_no * span / k AS bin_low,
       low + (bin_no + 1) * span / k AS bin_high, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM axes)
LEFT JOIN (
    SELECT column_name, {_BIN_SQL} AS bin_no, count(*) AS n
    FROM {_NON_NULL_VALUES_SQL} JOIN axes USING (column_name) GROUP BY ALL
) USING (column_name, bin_no)
"""


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each numeric column."""
    return distributions.histogram(read_listings(spark, folder), NUMERIC_COLUMNS)


HISTOGRAMS_SQL = f"""
WITH axes AS (SELECT {_AXIS_SQL}, 30 AS k FROM {_NON_NULL_VALUES_SQL} GROUP BY 1) {_BIN_COUNTS_SQL}
"""


def auto_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute equal-width histograms of price and case diameter with automatic bin counts."""
    return distributions.auto_histogram(read_listings(spark, folder), _PLOTTED_COLUMNS)


AUTOMATIC_HISTOGRAMS_SQL = f"""
WITH axes AS (
    SELECT {_AXIS_SQL}, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
           least(span / (log2(count(*)) + 1),
                 greatest(2 * iqr / count(*) ** (1 / 3), span / (2 * sqrt(count(*))))) AS width,
           if(min(value) = max(value), 1, ceil(span / width))::INT AS k
    FROM {_NON_NULL_VALUES_SQL} WHERE column_name IN {_PLOTTED_COLUMNS} GROUP BY 1
) {_BIN_COUNTS_SQL}
"""


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute kernel density estimates of price and case diameter at 200 grid points."""
    return distributions.kernel_density(read_listings(spark, folder), _PLOTTED_COLUMNS)


DENSITY_CURVES_SQL = f"""
WITH axes AS (
    SELECT {_AXIS_SQL}, stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM {_NON_NULL_VALUES_SQL} WHERE column_name IN {_PLOTTED_COLUMNS} GROUP BY 1 HAVING min(value) < max(value)
), curves AS (
    SELECT column_name, point_no, low + point_no * span / 199 AS grid_value,
           avg(exp(-pow((low + point_no * span / 199 - value) / h, 2) / 2) / h)
               / sqrt(2 * pi()) AS d
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM axes)
    JOIN {_NON_NULL_VALUES_SQL} USING (column_name) GROUP BY ALL
)
SELECT column_name, point_no, grid_value, if(d < 1e-30, 0, d) AS density FROM curves
"""


def price_weight_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 2D histogram of price and weight on a 30 by 30 grid."""
    bin_counts = distributions.joint_histogram(
        read_listings(spark, folder), PRICE, "weight_g"
    )
    return bin_counts.toDF(
        "price_bin", "weight_bin", "price_low", "weight_low", "n_listings"
    )


PRICE_WEIGHT_GRID_SQL = f"""
WITH paired AS (
    FROM {_NON_NULL_VALUES_SQL} WHERE column_name IN ('price_usd', 'weight_g')
    QUALIFY count(*) OVER (PARTITION BY listing_id) = 2
), binned AS (
    SELECT listing_id, column_name, {_BIN_SQL} AS bin, low + bin * span / k AS edge
    FROM paired JOIN (SELECT {_AXIS_SQL}, 30 AS k FROM paired GROUP BY 1) USING (column_name)
)
SELECT p.bin AS price_bin, w.bin AS weight_bin, p.edge AS price_low, w.edge AS weight_low,
       count(*) AS n_listings
FROM binned AS p JOIN binned AS w USING (listing_id)
WHERE p.column_name = 'price_usd' AND w.column_name = 'weight_g' GROUP BY ALL
"""
