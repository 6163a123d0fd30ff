"""Connected components of a graph given by its edges, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsnap.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``edges`` (a, b).

    Each round points every node's neighbours to the smallest node around it, first the larger
    neighbours and then the smaller ones, which at least halves the depth; it stops when all edges lead
    to the component's smallest node. Groupings combine before the shuffle, and edges never multiply,
    so a node with very many neighbours does no harm.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = saved(edges, "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = edges.select(F.col("b").alias("at"), F.col("a").alias("node"))
        larger = larger.join(lowest, F.col("at") == F.col("a")).select("node", "low")
        up = larger.where("node > low").distinct()
        lowest = up.groupBy("node").agg(F.min("low").alias("root"))
        edges = up.join(lowest, "node").select(
            F.when(F.col("low") == F.col("root"), F.col("node")).otherwise(F.col("low")).alias("a"), F.col("root").alias("b")
        )
        edges = saved(edges.distinct(), "edges")
        before = state
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct()
    )
