"""Two-stage sketch merging, so that no task receives a sketch from every input partition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTITIONS_PER_MERGE = 1024


def merge_group_key() -> Column:
    """Return the extra first-stage grouping key, shared by ``PARTITIONS_PER_MERGE`` partitions."""
    return F.expr(f"spark_partition_id() DIV {PARTITIONS_PER_MERGE}").alias(
        "_merge_group"
    )
