"""A stored search index over the apps' texts, ranked by BM25.

The index is one table with a row for each app and word:
``(word, app_id, score, apps)``, where ``score`` tells how well the app's text
answers the word and ``apps`` how many apps use it.  Its files hold ranges of
words in order, so a phrase reads only the files and row groups of its words.
Very common words spread over several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.clean import latest_per_key, require_columns
from marketlens.pinning import pin

TEXTS = ["title", "tagline", "description"]
WORD = r"[\p{L}\p{M}\p{N}]+"
# How fast further uses of a word stop to count, and how much long texts are held back.
SATURATION = 1.2
LENGTH_SHARE = 0.75
# A word with more than this part of all rows is common; there are fewer than 1,000 of them.
COMMON = 1_000

INDEX = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("app_id", T.LongType()),
    T.StructField("score", T.DoubleType()), T.StructField("apps", T.LongType()),
])


def words(text: Column) -> Column:
    """The runs of letters, marks and digits of ``text`` in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def word_uses(listings: DataFrame) -> DataFrame:
    """``(app_id, length, word, uses)`` for each word of each app's latest text.

    ``length`` is the text's number of words.  Apps without words have no row.
    """
    require_columns(listings, "app_id", "scraped_at", *TEXTS)
    latest = latest_per_key(listings.select("app_id", "scraped_at", *TEXTS))
    found = latest.select("app_id", words(F.concat_ws(" ", *TEXTS)).alias("words"))
    counted = found.select("app_id", F.array_sort("words").alias("words")).select("app_id", "words", _first_uses("words").alias("firsts"))
    # A word is used from its first place in the sorted text up to the next word's.
    ends = F.transform("firsts", lambda first, i: F.struct(
        first["word"].alias("word"),
        (F.coalesce(F.get("firsts", i + 1)["at"], F.size("words")) - first["at"]).cast("bigint").alias("uses"),
    ))
    return counted.select("app_id", F.size("words").alias("length"), F.inline(ends))


def _first_uses(ordered: str) -> Column:
    """Each different word of the sorted words in ``ordered``, with its first place."""
    places = F.transform(ordered, lambda word, i: F.struct(word.alias("word"), i.alias("at")))
    return F.filter(places, lambda use: (use["at"] == 0) | (use["word"] != F.get(ordered, use["at"] - 1)))


def scored(uses: DataFrame) -> DataFrame:
    """The index rows of ``uses``, which is read several times.

    The counts of common words are sent to all tasks, so that no task gets all
    rows of such a word; all other rows meet their word's count in a join.
    """
    texts = uses.groupBy("app_id", "length").agg(F.count(F.lit(1)).alias("rows"))
    total = texts.agg(F.struct(
        F.count(F.lit(1)).alias("apps"), F.avg("length").alias("length"), F.sum("rows").alias("rows"),
    )).first()[0]
    counts = uses.groupBy("word").agg(F.count(F.lit(1)).alias("apps"))
    is_common = F.col("apps") * COMMON > F.lit(total["rows"])
    common = F.broadcast(counts.where(is_common))
    rows = uses.join(common, "word").unionByName(
        uses.join(common, "word", "left_anti").join(counts.where(~is_common), "word")
    )
    rarity = F.ln(1 + (F.lit(total["apps"]) - F.col("apps") + 0.5) / (F.col("apps") + 0.5))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(total["length"]))
    score = rarity * F.col("uses") * (SATURATION + 1) / (F.col("uses") + held_back)
    return rows.select("word", "app_id", F.round(score, 6).alias("score"), "apps")


def write_index(listings: DataFrame, target: str) -> DataFrame:
    """Index ``listings`` at ``target`` in place of the index there; returns the index."""
    # Always "current"; the writer would drop the order of words for a plain constant.
    run = F.when(F.col("word").isNotNull(), "current")
    rows = scored(pin(word_uses(listings), "word-uses")).withColumn("run", run)
    placed = rows.repartitionByRange("word", "app_id").sortWithinPartitions("run", "word", "app_id")
    writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run").parquet(target)
    return read_index(listings.sparkSession, target)


def read_index(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(target).select(*INDEX.fieldNames())


def best_apps(index: DataFrame, most: int = 10) -> DataFrame:
    """For every word its ``most`` best apps by score, then by ``app_id``."""
    order = Window.partitionBy("word").orderBy(F.desc("score"), "app_id")
    # The stored index is so compact that one task would read, and have to sort, tens of millions of rows.
    dealt = index.repartition("word", "app_id")
    ranked = dealt.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("word", "rank", "app_id", "score", "apps")


def search(spark: SparkSession, target: str, phrase: str, most: int = 10) -> DataFrame:
    """The ``most`` apps whose texts answer ``phrase`` best: ``(app_id, score)``.

    An app's score is the sum over the phrase's different words.  Letter case and
    punctuation do not matter; a phrase without known words finds nothing.
    """
    asked = spark.range(1).select(F.array_distinct(words(F.lit(phrase)))).first()[0]
    rows = read_index(spark, target).where(F.col("word").isin(asked))
    answers = rows.groupBy("app_id").agg(F.round(F.sum("score"), 6).alias("score"))
    return answers.orderBy(F.desc("score"), "app_id").limit(most)
