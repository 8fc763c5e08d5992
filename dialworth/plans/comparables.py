"""Price statistics for comparable watches, matched on gender, case material and brand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.functions.columns import col
from dialworth.operators.fill import column_statistics
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.operators.quantiles import group_median
from dialworth.presets import COMPARABLE_KEYS
from dialworth.schemas import PRICE


def summarize_comparable_groups(listings: DataFrame) -> DataFrame:
    """Return ``n_listings``, ``n_priced`` and ``median_price`` per group, even with no prices."""
    keys = list(COMPARABLE_KEYS)
    group_counts = (
        listings.dropna(subset=keys).groupBy(keys).agg(F.count("*").alias("n_listings"))
    )
    return group_counts.join(
        group_median(listings, keys, PRICE), keys, "left"
    ).selectExpr(
        *group_counts.columns,
        "coalesce(n_values, 0) AS n_priced",
        "median AS median_price"
    )


def with_comparable_price(entries: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``n_comparables`` and median ``comparable_price``, falling back to the overall median."""
    medians = group_median(listings, COMPARABLE_KEYS, PRICE).withColumnsRenamed(
        {"n_values": "n_comparables", "median": "comparable_price"}
    )
    overall_median = column_statistics(listings, [PRICE], "median")[PRICE]
    defaults = {"n_comparables": 0, "comparable_price": overall_median}
    enriched = lookup_join(
        entries, LookupTable.stored(medians), COMPARABLE_KEYS, defaults=defaults
    )
    return enriched.withColumn("used_default", col("n_comparables") == 0)
