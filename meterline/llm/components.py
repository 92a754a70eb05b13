"""Connected components of a graph that is kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import stored


def larger_to_least(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to its least neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def all_to_least(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).unionByName(others)


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: every node that has an edge, with the least node of its component.

    ``edges`` has two long columns, ``a`` and ``b``. The two steps alternate until the graph
    is a star around every root; a node with very many edges is grouped by partial minima and
    joined, never collected.
    """
    state = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        state = stored(state, "components")
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        state = all_to_least(larger_to_least(state).where("a <> b")).where("a <> b").distinct()
