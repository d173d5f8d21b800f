"""Collapsing logged conversation snapshots and rendering what remains.

Chat systems often log a conversation again after every turn, so one exchange
appears many times, each a prefix of the next.  Every turn gets a hash of its
place, role and text; the running XOR of these identifies each prefix.  A
conversation whose last prefix hash is also a prefix of a longer conversation
is dropped by an anti-join; of equal conversations the smallest id stays.

Turns are numbered and hashed in parts of ``PART_TURNS`` turn numbers, with the
parts' counts and hashes carried forward, so a very long conversation is shared
out over tasks.  Its rendering is likewise one row for each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TURNS = 1024
_TURN = ["turn", "role", "text"]


def turn_prefixes(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """``(conv_id, place, prefix)``: the hash of each conversation's first
    ``place`` turns."""
    own = Window.partitionBy("conv_id", "part").orderBy(*[F.col(c).asc_nulls_last() for c in _TURN])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    listed = turns.select(
        "conv_id", F.row_number().over(own).alias("place"), "part", F.xxhash64("role", "text").alias("said"), *_TURN[:1]
    )
    sizes = turns.groupBy("conv_id", "part").count()
    before = sizes.select("conv_id", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed = listed.join(before, ["conv_id", "part"]).select(
        "conv_id", "part", (F.col("before") + F.col("place")).alias("place")
        , "said"
    ).withColumn("said", F.xxhash64("place", "said"))
    totals = placed.groupBy("conv_id", "part").agg(F.bit_xor("said").alias("all"))
    carried = totals.select("conv_id", "part", F.coalesce(F.bit_xor("all").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("own", F.bit_xor("said").over(so_far)).join(carried, ["conv_id", "part"]).select(
        "conv_id", "place", F.col("own").bitwiseXOR(F.col("carried")).alias("prefix")
    )


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` of the conversations that no other one continues or equals."""
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct("place", "prefix")).alias("end")).select(
        "conv_id", F.col("end.place").alias("turns"), F.col("end.prefix").alias("prefix")
    )
    longest = (
        prefixes.join(whole.select("conv_id", "turns"), "conv_id")
        .groupBy("place", "prefix")
        .agg(F.min(F.struct((-F.col("turns")).alias("less"), "conv_id")).alias("best"))
        .select(F.col("place").alias("turns"), "prefix", -F.col("best.less").alias("longest"), F.col("best.conv_id").alias("keeper"))
    )
    a, b = whole.alias("a"), longest.alias("b")
    same = (F.col("a.turns") == F.col("b.turns")) & (F.col("a.prefix") == F.col("b.prefix"))
    return a.join(b, same & (F.col("b.keeper") != F.col("a.conv_id")), "left_anti").select("conv_id", "turns")


def render_turn(role: str | Column, text: str | Column) -> Column:
    """``<|role|>``, the text and ``<|end|>`` on lines of their own.

    Markers inside a text are broken up, so a text cannot open a turn.
    """
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))
    name = F.replace(F.coalesce(role, F.lit("unknown")), F.lit("|>"), F.lit("| >"))
    return F.concat(F.lit("<|"), name, F.lit("|>\n"), plain, F.lit("\n<|end|>\n"))


def format_conversations(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """``(conv_id, part, turns, text)``: the maximal conversations, rendered.

    Turns follow ``turn``, then role and text where numbers repeat; a NULL
    number comes last.  A row logged twice counts once.  ``turns`` is the
    length of the whole conversation.  Conversations with turn numbers up to
    ``part_turns`` have the single part 0.  Rows without a ``conv_id`` belong
    to no conversation and are left out.  A NULL role is ``unknown``, a NULL
    text empty.
    """
    last_part = F.lit(2**31 - 1)
    turns = (
        conversations.select("conv_id", *_TURN).where("conv_id IS NOT NULL").distinct()
        .withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns).cast("int"), last_part))
    )
    kept = maximal_conversations(turn_prefixes(turns, part_turns))
    said = F.struct(F.col("turn").isNull().alias("late"), "turn", "role", F.col("text").alias("t"))
    parts = turns.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(said)).alias("said"))
    earlier = Window.partitionBy("conv_id").orderBy("part")
    text = F.array_join(F.transform("said", lambda s: render_turn(s["role"], s["t"])), "")
    return parts.join(kept, "conv_id").select(
        "conv_id", (F.row_number().over(earlier) - 1).alias("part"), "turns", text.alias("text")
    )
