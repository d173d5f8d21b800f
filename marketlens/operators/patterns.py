"""Word-pattern mining over developer names and pricing hints.

A basket is the distinct words of one text cell, split at single spaces.
Frequent itemsets come from MLlib's parallel FP-growth: an itemset is
frequent when at least ``ceil(min_support * n)`` baskets hold it (double
arithmetic), ``n`` being the number of non-NULL baskets.

The top pattern needs no itemset enumeration.  An itemset's frequency never
exceeds that of any of its items, so the highest frequency belongs to a
single word, and among the itemsets that reach it the one whose sorted,
space-joined items sort first is a single word too (its smallest item is a
prefix of its joined text).  The top pattern is therefore the most frequent
word, ties to the smallest word, as long as that word is frequent.  That is
a word count: one explode and one aggregate, which also runs per group
(per landed file) in the same pass.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import distinct_items, tokenize
from marketlens.operators.clean import non_empty_text, require_columns
from marketlens.pinning import pin

DEVELOPER_SUPPORT = 0.01
PRICING_SUPPORT = 0.2
# FP-growth's confidence only affects association rules, which are not used.
MIN_CONFIDENCE = 0.5

# Status lines of the pattern jobs.
INSUFFICIENT_DATA = "Insufficient data for pattern mining"
NO_SIGNIFICANT_PATTERN = "No significant patterns found"
NO_PRICING_PATTERN = "No patterns found"


def baskets(df: DataFrame, col: str, out: str = "items") -> DataFrame:
    """Append the word basket of ``col``: split at single spaces, repeats removed."""
    require_columns(df, col)
    return df.withColumn(out, distinct_items(tokenize(col)))


def developer_baskets(listings: DataFrame) -> DataFrame:
    """Baskets of the rows whose developer name is present and non-empty."""
    return baskets(non_empty_text(listings, "developer"), "developer")


def pricing_baskets(listings: DataFrame) -> DataFrame:
    """Baskets of the rows with a pricing hint; ``''`` gives the basket ``['']``."""
    require_columns(listings, "pricing_hint")
    return baskets(listings.where(F.col("pricing_hint").isNotNull()), "pricing_hint")


def support_threshold(min_support: float, n: Column) -> Column:
    """Smallest frequency that counts as frequent, in double arithmetic."""
    return F.ceil(F.lit(float(min_support)) * n.cast("double"))


def frequent_itemsets(
    basket_df: DataFrame, min_support: float, items: str = "items", num_partitions: int | None = None
) -> DataFrame:
    """``(items, freq)`` of every frequent itemset, items sorted by code point."""
    require_columns(basket_df, items)
    data = basket_df.select(F.col(items).alias("items")).where(F.col("items").isNotNull())
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=MIN_CONFIDENCE)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(data)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq")
    )


def itemsets_of_counts(counted: DataFrame, min_support: float) -> DataFrame:
    """``frequent_itemsets`` of baskets that are given once with their count.

    ``counted`` has ``items`` and ``n``, the number of baskets with exactly
    these items.  The sets are counted level by level.  Each basket holding a
    frequent set keeps the frequent words that sort after it, and a level grows
    every set by each of these words.  Baskets with the same set and the same
    words left are counted together, and only sets that prove frequent go on to
    the next level.
    """
    require_columns(counted, "items", "n")
    least = math.ceil(float(min_support) * (counted.agg(F.sum("n")).first()[0] or 0))
    words = counted.select(F.explode("items").alias("word"), "n").groupBy("word").agg(F.sum("n").alias("freq"))
    # At most the mean basket size divided by the support.
    frequent = [r["word"] for r in words.where(F.col("freq") >= least).select("word").collect()]
    known = F.array(*[F.lit(word) for word in frequent]).cast("array<string>")
    held = counted.select(
        F.array().cast("array<string>").alias("items"), F.array_sort(F.array_intersect("items", known)).alias("rest"), "n"
    )
    levels = [held.select("items", F.col("n").alias("freq")).limit(0)]
    for _ in frequent:
        grown = held.select("items", "rest", "n", F.posexplode("rest").alias("at", "word")).groupBy(
            F.concat("items", F.array("word")).alias("items"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest")
        ).agg(F.sum("n").alias("n"))
        grown = pin(grown, "grown-itemsets")
        found = pin(grown.groupBy("items").agg(F.sum("n").alias("freq")).where(F.col("freq") >= least), "frequent-itemsets")
        if found.isEmpty():
            break
        levels.append(found)
        held = grown.where(F.size("rest") > 0).join(found, "items", "left_semi")
    return reduce(DataFrame.unionByName, levels)


def _order_key() -> list[Column]:
    return [F.col("freq").desc(), F.array_join("items", " ").asc()]


def top_itemsets(itemsets: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent itemsets with rank 1..k; ties by joined items.

    A top-k sort (``TakeOrderedAndProject``): each task keeps its own best
    ``k`` and only those reach one task for the final ranking.
    """
    top = itemsets.orderBy(*_order_key()).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_order_key())).cast("int"))
    return ranked.select("rank", "items", "freq")


def first_itemset(itemsets: DataFrame) -> DataFrame:
    """The top itemset (highest freq, ties by joined items) or no row."""
    return itemsets.orderBy(*_order_key()).limit(1).select("items", "freq")


def pricing_label(first: DataFrame) -> DataFrame:
    """One row ``label``: ``'Pattern: [a, b] (Freq: n)'`` or the no-pattern line."""
    agg = first.agg(
        F.max(F.array_join(F.array_sort("items"), ", ")).alias("_items"),
        F.max("freq").alias("_freq"),
    )
    label = F.when(
        F.col("_freq").isNull(), F.lit(NO_PRICING_PATTERN)
    ).otherwise(
        F.concat(
            F.lit("Pattern: ["), F.col("_items"), F.lit("] (Freq: "),
            F.col("_freq").cast("string"), F.lit(")"),
        )
    )
    return agg.select(label.alias("label"))


def top_words(basket_df: DataFrame, min_support: float, by: list[str] | None = None) -> DataFrame:
    """Per group: basket count ``n`` and the top pattern word with its frequency.

    ``word`` and ``freq`` are NULL when nothing is frequent.  Without ``by``
    the result is exactly one row, also for an empty input (``n = 0``).
    """
    by = list(by or [])
    require_columns(basket_df, "items", *by)
    rows = basket_df.select(*by, "items").where(F.col("items").isNotNull())
    if by:
        counts = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    else:
        counts = rows.agg(F.count(F.lit(1)).alias("n"))

    words = rows.select(*by, F.explode("items").alias("word")).groupBy(*by, "word").agg(
        F.count(F.lit(1)).alias("freq")
    )
    # Highest freq first, then the smallest word: min over (-freq, word).
    best = F.min(F.struct((-F.col("freq")).alias("neg"), F.col("word").alias("word")))
    if by:
        top = words.groupBy(*by).agg(best.alias("_best"))
        joined = counts.join(top, by, "left")
    else:
        # Both sides are single aggregate rows, joined on a constant key.
        top = words.agg(best.alias("_best")).withColumn("_k", F.lit(0))
        joined = counts.withColumn("_k", F.lit(0)).join(F.broadcast(top), "_k", "left")
    frequent = (-F.col("_best.neg")) >= support_threshold(min_support, F.col("n"))
    return joined.select(
        *by,
        "n",
        F.when(frequent, F.col("_best.word")).alias("word"),
        F.when(frequent, -F.col("_best.neg")).cast("bigint").alias("freq"),
    )


def developer_pattern_line(tops: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(by..., label, pattern, freq)`` status line from ``top_words`` rows."""
    by = list(by or [])
    label = (
        F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit(INSUFFICIENT_DATA))
        .when(F.col("word").isNull(), F.lit(NO_SIGNIFICANT_PATTERN))
        .otherwise(
            F.concat(
                F.lit("Top Pattern: "), F.col("word"), F.lit(" (Freq: "),
                F.col("freq").cast("string"), F.lit(")"),
            )
        )
    )
    return tops.select(*by, label.alias("label"), F.col("word").alias("pattern"), "freq")
