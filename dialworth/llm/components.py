"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.sources.scratch import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node; ``root`` is the smallest in its component.

    ``edges`` has two integer columns. The number of iterations is logarithmic in the component
    size. Neighbors are only aggregated and joined, never collected into lists, so there is no
    limit on node degree.
    """
    endpoints = [edges[0], edges[1]]
    directed = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    current = ScratchTable(directed.filter("node <> root").distinct())
    while not _is_star_forest(current.rows):
        previous = current
        current = ScratchTable(_small_star(_large_star(current.rows)))
        previous.discard()
    return current.rows


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.max("points").alias("points")
    )
    return degrees.filter("points = 1 AND n > 1").count() == 0


def _find_min_neighbors(edges: DataFrame, join_key: str) -> LookupTable:
    min_neighbors = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )
    return LookupTable.stored(min_neighbors)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its minimum neighbor."""
    joined = lookup_join(edges, _find_min_neighbors(edges, "root"), ["root"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined = lookup_join(edges, _find_min_neighbors(edges, "node"), ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
