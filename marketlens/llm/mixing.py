"""Mixing sources to target weights by budgeting down a tree.

Documents are the leaves' content of a tree such as domain, language, source.
A token budget enters at the root and is split at every node in proportion to
its children's weights.  No child gets more than its subtree can supply, which
is its tokens times the epochs allowed; what one child lacks goes to its
siblings, and only what the whole family lacks reaches the parent's siblings.

Each leaf then spends its budget on epochs: whole passes over its documents,
and the first documents of one more pass whose order is drawn from a seed.
That order is never sorted as a whole.  Documents fall into bins by their
random draw, the bins' token sums show in which bin the budget ends, and only
the documents of that bin are ranked, to find the draw at which it ends.  The
texts themselves are then filtered in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.shared import saved

BIN_BITS = 12
MAX_EPOCHS = 2
LEVELS = ("domain", "lang", "source")
WEIGHTS = {
    "domain": {"note": 0.2, "article": 0.5, "book": 0.3},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def length_domain(words: str | Column) -> Column:
    """The kind of text, told by its length in words."""
    words = F.col(words) if isinstance(words, str) else words
    return F.when(words < 200, "note").when(words < 1000, "article").otherwise("book")


def _node(levels: Sequence[str]) -> Column:
    """The name of a tree node; NULL is a value of its own."""
    if not levels:
        return F.lit("[]")
    return F.to_json(F.array(*[F.col(c).cast("string") for c in levels]))


def leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    budget: float,
) -> DataFrame:
    """``(node, budget)`` for every leaf of ``leaves`` (levels and ``supply``).

    ``weights`` holds, by level, the weight of each value; others weigh 1.
    The root gets ``budget`` or all there is, whichever is less.
    """
    total = leaves.agg(F.sum("supply")).first()[0] or 0
    above = leaves.sparkSession.createDataFrame([("[]", float(min(budget, total)))], "parent string, granted double")
    for depth, level in enumerate(levels, 1):
        known = weights.get(level, {})
        weight = F.lit(1.0)
        for value, share in known.items():
            weight = F.when(F.col(level) == value, float(share)).otherwise(weight)
        nodes = leaves.groupBy(
            _node(levels[:depth]).alias("node"), _node(levels[: depth - 1]).alias("parent"), weight.alias("weight")
        ).agg(F.sum("supply").cast("double").alias("supply"))
        family = Window.partitionBy("parent")
        ratio = F.when(F.col("weight") > 0, F.col("supply") / F.col("weight")).otherwise(float("inf"))
        poorest = family.orderBy("ratio", "node")
        spent = F.sum("supply").over(poorest.rowsBetween(Window.unboundedPreceding, 0)) - F.col("supply")
        left = F.sum("weight").over(poorest.rowsBetween(0, Window.unboundedFollowing))
        # A child is exhausted if its fair share of what poorer siblings leave exceeds its supply.
        shares = nodes.join(above, "parent").withColumn("ratio", ratio).withColumn(
            "exhausted", F.col("supply") * left <= (F.col("granted") - spent) * F.col("weight")
        )
        rest = F.col("granted") - F.sum(F.when(F.col("exhausted"), F.col("supply")).otherwise(0.0)).over(family)
        open_weight = F.sum(F.when(F.col("exhausted"), 0.0).otherwise(F.col("weight"))).over(family)
        share = F.when(F.col("exhausted"), F.col("supply")).otherwise(
            F.coalesce(F.try_divide(rest * F.col("weight"), open_weight), F.lit(0.0))
        )
        above = shares.select(F.col("node").alias("parent"), F.least(share, "supply").alias("granted"))
    return above.select(F.col("parent").alias("node"), F.col("granted").alias("budget"))


def mix_to_weights(
    documents: DataFrame,
    levels: Sequence[str] = LEVELS,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 1,
) -> DataFrame:
    """Select documents so that each leaf of ``levels`` gets its token budget.

    Tokens are words.  ``budget`` defaults to the tokens of ``documents``.
    All columns are returned with ``n_tokens`` and ``epoch`` (from 0) added or
    replaced; a document chosen in several epochs is returned once for each.
    A leaf's last epoch holds the documents whose running token sum stays
    within the budget, so a leaf falls short by less than one document.
    Documents without words cost nothing and are kept where the prefix reaches
    them.  NULL is a level value like any other.  ``levels`` may name
    ``domain`` without such a column; it is then told by the text's length.
    """
    rows = documents.withColumn("n_tokens", word_count("text"))
    made = "domain" in levels and "domain" not in documents.columns
    if made:
        rows = rows.withColumn("domain", length_domain("n_tokens"))
    rows = rows.withColumns({"__leaf": _node(levels), "__key": F.xxhash64("doc_id", "text")})
    sizes = saved(rows.select("__leaf", "__key", "n_tokens", *levels), "document-sizes")
    leaves = saved(
        sizes.groupBy("__leaf", *levels).agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("supply", F.col("tokens") * max_epochs),
        "leaf-sizes",
    )
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    # Whole passes, and the tokens left for one more.  Rounding guards full supply.
    granted = F.floor(F.col("budget") + 1e-6)
    passes = F.coalesce(F.floor(F.try_divide(granted, F.col("tokens"))), F.lit(1))
    plan = saved(
        leaf_budgets(leaves, levels, weights, budget).withColumnRenamed("node", "__leaf")
        .join(leaves.select("__leaf", "tokens"), "__leaf")
        .select("__leaf", passes.cast("int").alias("__passes"), (granted - passes * F.col("tokens")).alias("__rest")),
        "leaf-plan",
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "__passes", "__key"), 1)
    drawn = sizes.join(plan.where("__rest > 0"), "__leaf").select(
        "__leaf", "__rest", "n_tokens", draw.alias("draw"), F.shiftright(draw, 63 - BIN_BITS).alias("bin")
    )
    in_order = Window.partitionBy("__leaf").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    last_bins = (
        drawn.groupBy("__leaf", "bin", "__rest").agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("until", F.sum("tokens").over(in_order))
        .where("until > __rest")
        .groupBy("__leaf").agg(F.min(F.struct("bin", (F.col("until") - F.col("tokens")).alias("before"))).alias("last"))
        .select("__leaf", "last.*")
    )
    # Equal draws are copies of one row; the range frame takes or leaves them together.
    running = F.sum("n_tokens").over(Window.partitionBy("__leaf").orderBy("draw"))
    ends = (
        drawn.join(last_bins, ["__leaf", "bin"]).withColumn("until", F.col("before") + running)
        .where("until > __rest").groupBy("__leaf").agg(F.min("draw").alias("__end"))
    )
    plan = saved(plan.join(ends, "__leaf", "left"), "leaf-ends")
    extra = F.coalesce(draw < F.col("__end"), F.lit(False)).cast("int")
    out = rows.join(plan, "__leaf").withColumn("__copies", F.col("__passes") + extra).where("__copies > 0")
    out = out.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
    return out.drop(*[c for c in out.columns if c.startswith("__")])
