"""Connected components of a graph held as a DataFrame of edges.

Alternates the large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond"): each step hangs a node's neighbours on the
smallest node it can see, until every component is a star around its smallest
node. A step is one grouped minimum and one join, so no task holds a node's
whole neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm.workspace import stored

_STATE = ("count(*) AS n", "sum(CAST(xxhash64(a, b) AS DECIMAL(38, 0))) AS total")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these neighbours."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    hung = edges.join(least, "b").where("a > least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return hung.unionByName(least.select(F.col("least").alias("a"), "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; a component is named by its smallest node.

    ``edges`` has two long columns, ``a`` and ``b``, in either order. Edges with a
    null end are left out and loops and repeats change nothing. An edgeless graph
    gives an empty result.
    """
    ends = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    now = stored(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    before, state = None, now.selectExpr(*_STATE).first()
    while state != before and state["n"]:
        now = stored(_small_star(_large_star(now)), "edges")
        before, state = state, now.selectExpr(*_STATE).first()
    leaves = now.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return leaves.unionByName(now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
