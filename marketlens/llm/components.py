"""Connected components of a graph too large for one machine.

Alternates two steps on the edges until they stop changing: every node links
its larger neighbours to its smallest one, then its smaller neighbours to the
smallest.  What remains is a star around the smallest node of each component.
The number of rounds grows with the logarithm of the graph, not with the length
of its paths, and a node with very many edges costs one combined row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    linked = both.join(least, "a").where("b > a")
    return linked.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with an edge to another one.

    ``edges`` has bigint columns ``a`` and ``b``; the root is the smallest
    node of a component.  NULLs and loops are ignored.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        now = saved(_small_star(_large_star(now)), "components")
        state = now.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
