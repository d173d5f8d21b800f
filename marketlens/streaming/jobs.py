"""Streaming jobs: ingestion, validation, running profile, current-state
listings, frequent itemsets and scaling metrics.

Sources are folders (or globs) of arriving Parquet files read with the
declared schema.  Sinks:

* row-wise jobs (ingestion, invalid values) use the file sink, which commits
  each micro-batch's files exactly once through its own metadata log;
* the running profile, the itemsets and the scaling metrics are streaming
  aggregates: what they must remember lies in Spark's state store, for which a
  cluster with much state sets the RocksDB provider;
* current-state tables are merged per batch with ``foreachBatch`` (see
  ``marketlens.sources.bucketed``); merging a batch again changes nothing.

``run`` drives a query until the files present have been processed
(``availableNow``) and returns; every job also takes ``processing_time`` to
run as a long-lived stream instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.numeric import is_finite
from marketlens.operators import clean, history, patterns, scaling
from marketlens.operators.profile import DEFAULT_MAX_RATING, DEFAULT_MIN_RATING
from marketlens.schemas import APP_LISTINGS, FIT_TIMINGS, LISTINGS_WITH_MEASURES
from marketlens.pinning import pin
from marketlens.sources import bucketed, versioned

# Buckets of the table of run summaries, which are small.
RUN_BUCKETS = 16


def read_stream(
    spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run(writer, checkpoint: str, processing_time: str | None = None) -> None:
    """Start the query with ``checkpoint`` and wait for it to finish.

    Without ``processing_time`` the query processes the input present now and
    stops; with it (e.g. ``"1 minute"``) it runs a batch per interval until it
    is stopped, as a long-running job would.
    """
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- row-wise jobs: file sink -------------------------------------------------


def stream_ingest_listings(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Append arriving listing rows, with parsed measures, to ``table``."""
    rows = clean.coerce_numeric(read_stream(spark, source, APP_LISTINGS, files_per_batch))
    writer = rows.writeStream.format("parquet").option("path", table).outputMode("append")
    run(writer, checkpoint, processing_time)
    return spark.read.schema(LISTINGS_WITH_MEASURES).parquet(table)


def stream_invalid_measures(
    spark: SparkSession,
    source: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Report unusable rating and review-count text of arriving rows to a
    quarantine table; the rows themselves are not held back or dropped."""
    reports = clean.invalid_measures(read_stream(spark, source, APP_LISTINGS, files_per_batch))
    writer = reports.writeStream.format("parquet").option("path", quarantine).outputMode("append")
    run(writer, checkpoint, processing_time)
    return spark.read.parquet(quarantine)


# -- running profile: streaming aggregate --------------------------------------

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("min_rating", T.DoubleType()),
        T.StructField("max_rating", T.DoubleType()),
    ]
)


def _batch_writer(table: str, kind: str, build):
    """A foreachBatch function that commits ``build(batch)`` as the newest result.

    The batch comes from a streaming aggregate and holds all that the result
    needs, so a batch repeated after a restart commits the same result again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(build(batch), table, kind=kind)

    return write


def stream_profile(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Running row count and positive rating range over all rows so far."""
    rows = clean.coerce_numeric(read_stream(spark, source, APP_LISTINGS, files_per_batch))
    v = F.when(is_finite(F.col("rating_num")) & (F.col("rating_num") > 0), F.col("rating_num"))
    running = rows.agg(
        F.count(F.lit(1)).alias("rows"), F.min(v).alias("min_rating"), F.max(v).alias("max_rating")
    )

    def build(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.col("rows").cast("bigint"),
            F.coalesce("min_rating", F.lit(DEFAULT_MIN_RATING)).alias("min_rating"),
            F.coalesce("max_rating", F.lit(DEFAULT_MAX_RATING)).alias("max_rating"),
        ).coalesce(1)

    writer = running.writeStream.outputMode("complete").foreachBatch(_batch_writer(table, "profile", build))
    run(writer, checkpoint, processing_time)
    return current(spark, table, PROFILE_SCHEMA, "profile")


def current(spark: SparkSession, table: str, schema: T.StructType, kind: str) -> DataFrame:
    """The newest committed result of a streaming job (empty before the first batch)."""
    df = versioned.read_latest(spark, table, schema, kind=kind)
    return df if df is not None else spark.createDataFrame([], schema)


# -- current-state listings: a table rewritten bucket by bucket -------------------


def stream_latest_listings(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Keep one row per app, its most recent scrape, as scrapes arrive.

    Each batch is merged into the current-state table, of which only the
    buckets with the batch's apps are rewritten.  The most recent scrape wins
    whatever the order, so late rows and repeated batches change nothing.
    """
    rows = read_stream(spark, source, APP_LISTINGS, files_per_batch)
    writer = rows.writeStream.foreachBatch(lambda batch, _: history.update_latest(batch, table))
    run(writer, checkpoint, processing_time)
    return history.read_latest(spark, table)


# -- frequent itemsets: counts of distinct baskets -------------------------------

ITEMSETS_SCHEMA = T.StructType(
    [T.StructField("items", T.ArrayType(T.StringType())), T.StructField("freq", T.LongType())]
)


def stream_frequent_itemsets(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    min_support: float = patterns.DEVELOPER_SUPPORT,
    files_per_batch: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Frequent developer word sets over all rows so far, updated every batch.

    Support depends on every basket seen, so the stream's state counts how
    often each distinct basket occurred, and the itemsets are mined from these
    counts.  Their number follows the distinct names and not the rows.  An
    itemset below support drops out and comes back when it qualifies again.
    """
    baskets = patterns.developer_baskets(read_stream(spark, source, APP_LISTINGS, files_per_batch))
    counted = baskets.groupBy(F.array_sort("items").alias("items")).agg(F.count(F.lit(1)).alias("n"))

    def build(batch: DataFrame) -> DataFrame:
        return patterns.itemsets_of_counts(pin(batch, "counted-baskets"), min_support)

    writer = counted.writeStream.outputMode("complete").foreachBatch(_batch_writer(table, "itemsets", build))
    run(writer, checkpoint, processing_time)
    return current(spark, table, ITEMSETS_SCHEMA, "itemsets")


# -- scaling metrics: the measurements of each run as state ------------------------

SCALING_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("cores", T.IntegerType()),
        T.StructField("median_seconds", T.DoubleType()),
        T.StructField("speedup", T.DoubleType()),
        T.StructField("efficiency", T.DoubleType()),
    ]
)
_COUNTED_SCALING = T.StructType([*SCALING_SCHEMA.fields, T.StructField("measurements", T.IntegerType())])


def _most_measured(rows: DataFrame) -> DataFrame:
    """For each run and job the rows that rest on the most measurements, once."""
    most = rows.groupBy("run_id", "job").agg(F.max("measurements").alias("measurements"))
    return rows.join(most, ["run_id", "job", "measurements"], "left_semi").distinct().select(*_COUNTED_SCALING.fieldNames())


def stream_scaling_metrics(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    processing_time: str | None = None,
) -> DataFrame:
    """Per-run speedup and efficiency, kept current while fit timings arrive.

    The stream's state holds the measurements of each run and job, copies of one
    ``timing_id`` once.  A batch yields the runs it touched with all of their
    measurements, whose summary replaces the earlier one in ``table``.
    """
    rows = read_stream(spark, source, FIT_TIMINGS, files_per_batch)
    runs = rows.groupBy("run_id", "job").agg(F.collect_set(F.struct("cores", "timing_id", "seconds")).alias("measured"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = pin(batch.withColumn("measurements", F.size("measured")), "measured-runs")
        single = batch.select("run_id", "job", F.explode("measured").alias("m")).select("run_id", "job", "m.*")
        metrics = scaling.scaling_metrics(scaling.trimmed_median(single)).join(batch.select("run_id", "job", "measurements"), ["run_id", "job"])
        bucketed.merge(metrics.select(*_COUNTED_SCALING.fieldNames()), table, "run_id", _most_measured, RUN_BUCKETS)

    run(runs.writeStream.outputMode("update").foreachBatch(write), checkpoint, processing_time)
    return current_scaling(spark, table)


def current_scaling(spark: SparkSession, table: str) -> DataFrame:
    """The newest summary of every run and job."""
    return bucketed.read(spark, table, _COUNTED_SCALING).select(*SCALING_SCHEMA.fieldNames())
