"""Assigning documents to shards on a consistent-hash ring with bounded loads.

The ring has ``CELLS`` equal cells.  Every shard owns virtual nodes at cells
that depend on the shard alone.  A document hashes to a cell and belongs to the
next node clockwise, unless that node's shard is full; then it goes on
clockwise to the next shard with room.  Capacities add up to the number of
documents, so row counts differ by one at most, while most documents stay where
they are when a shard is added.

The walk is planned from counts: Spark counts the documents of each cell, and
those counts (``CELLS`` numbers, whatever the corpus) say which ranks of a cell
go to which shard.  Documents then find their place by joining their rank
within the cell with that plan.
"""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 8192
NODES_PER_SHARD = 64


def cell_owners(shards: int, nodes_per_shard: int = NODES_PER_SHARD) -> list[int]:
    """The shard of the next virtual node clockwise from each cell."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for cell in np.random.default_rng([17, shard]).integers(0, CELLS, nodes_per_shard):
            nodes.setdefault(int(cell), shard)
    owners = [0] * CELLS
    owner = nodes[min(nodes)]
    for cell in reversed(range(CELLS)):
        owner = owners[cell] = nodes.get(cell, owner)
    return owners


def plan_ring(counts: dict[int, int], owners: list[int], capacities: list[int]) -> list[tuple[int, ...]]:
    """Pieces ``(cell, low, high, shard, slot)``: ranks ``[low, high)`` of a
    cell take the slots of ``shard`` from ``slot`` on.

    Every shard first takes documents of its own cells.  The rest is carried
    clockwise, first come first served; two turns around the ring reach every
    shard.
    """
    used = [0] * len(capacities)
    pieces = []

    def place(cell: int, low: int, high: int, shard: int) -> int:
        taken = min(high - low, capacities[shard] - used[shard])
        if taken:
            pieces.append((cell, low, low + taken, shard, used[shard]))
            used[shard] += taken
        return low + taken

    own = {cell: place(cell, 0, n, owners[cell]) for cell, n in sorted(counts.items())}
    carried: deque[tuple[int, int]] = deque()
    for step in range(2 * len(owners)):
        cell = step % len(owners)
        if step == cell and own.get(cell, 0) < counts.get(cell, 0):
            carried.append((cell, own[cell]))
        while carried and used[owners[cell]] < capacities[owners[cell]]:
            source, low = carried.popleft()
            low = place(source, low, counts[source], owners[cell])
            if low < counts[source]:
                carried.appendleft((source, low))
    return pieces


def assign_shards(documents: DataFrame, shards: int, nodes_per_shard: int = NODES_PER_SHARD) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every document.

    ``size`` is the text's UTF-8 bytes plus 16; a NULL text counts as empty.
    ``slot`` numbers the documents of a shard from 0.  Rows that repeat in
    ``doc_id`` and text are counted before they are ranked and then take one
    slot each.  A NULL ``doc_id`` is a key like any other.
    """
    text = F.coalesce("text", F.lit(""))
    keys = documents.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("doc_id").alias("position"),
    ).withColumn("cell", F.pmod("position", F.lit(CELLS)).cast("int"))
    counts = {r["cell"]: r["count"] for r in keys.groupBy("cell").count().collect()}
    total = sum(counts.values())
    capacities = [total // shards + (k < total % shards) for k in range(shards)]
    pieces = plan_ring(counts, cell_owners(shards, nodes_per_shard), capacities)
    plan = documents.sparkSession.createDataFrame(
        pieces, "cell int, low bigint, high bigint, shard int, first_slot bigint"
    )
    identity = ["cell", "position", "doc_id", "size", "text_crc32"]
    clockwise = Window.partitionBy("cell").orderBy(*identity[1:])
    ranked = (
        keys.groupBy(*identity).agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("until", F.sum("copies").over(clockwise.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("since", F.col("until") - F.col("copies"))
    )
    placed = ranked.join(plan, "cell").where("since < high AND until > low")
    ranks = F.sequence(F.greatest("since", "low"), F.least("until", "high") - 1)
    return placed.withColumn("rank", F.explode(ranks)).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("low")).alias("slot")
    )
