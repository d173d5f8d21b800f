"""The history of each app's listing: periods in which its text stayed the same.

Two tables hold it.  ``scrapes`` has one row for each scrape of an app, and
``versions`` the periods that follow from them.  Scrapes can arrive late or
twice: they are merged into ``scrapes``, and the versions of every bucket they
touch are worked out again, so a late scrape can split, extend or begin a past
period.  Long runs of scrapes are ordered in chunks (see ``ordered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import ordered
from marketlens.operators.clean import latest_per_key
from marketlens.schemas import APP_LISTINGS
from marketlens.sources import bucketed

VALUES = ["title", "developer", "pricing_hint"]
SCRAPES = T.StructType([APP_LISTINGS[c] for c in ["app_id", "scraped_at", *VALUES]])
VERSIONS = T.StructType([
    T.StructField("app_id", T.LongType()), T.StructField("version", T.IntegerType()), *[APP_LISTINGS[c] for c in VALUES],
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()), T.StructField("scrapes", T.LongType()),
])
CHUNK_VERSIONS = 10_000.0


def one_per_scrape(rows: DataFrame) -> DataFrame:
    """One row for each (app_id, scraped_at); of unlike copies, the greatest."""
    return rows.groupBy("app_id", "scraped_at").agg(F.max(F.struct(*VALUES)).alias("_v")).select("app_id", "scraped_at", "_v.*")


def versions(scrapes: DataFrame) -> DataFrame:
    """The periods of equal values in ``scrapes``, which holds each scrape once.

    A value that returns after a change begins a new version.  NULL equals NULL.
    """
    placed = ordered.row_numbers(scrapes, "app_id", "scraped_at", "at")
    before = ordered.previous_values(placed, "app_id", "scraped_at", [*VALUES, "at"])
    same = F.col("prev_at").isNotNull()
    for c in VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    starts = ordered.row_numbers(before.where(~same).select(*scrapes.columns, "at"), "app_id", "scraped_at", "version")
    backwards = starts.withColumn("back", -F.col("version"))
    ends = ordered.previous_values(backwards, "app_id", "back", ["scraped_at", "at"], "next_", CHUNK_VERSIONS)
    totals = scrapes.groupBy("app_id").agg((F.count(F.lit(1)) + 1).alias("end"))
    return ends.join(totals, "app_id").select(
        "app_id", F.col("version").cast("int").alias("version"), *VALUES, F.col("scraped_at").alias("valid_from"),
        F.col("next_scraped_at").alias("valid_to"), (F.coalesce("next_at", "end") - F.col("at")).alias("scrapes"),
    )


def update_history(listings: DataFrame, table: str) -> DataFrame:
    """Work ``listings`` into the history kept at ``table``; returns its versions.

    Any order and any split of the rows over several updates give the same
    history, and an update with known rows changes nothing.  Rows without an
    ``app_id`` or ``scraped_at`` tell of no scrape and are passed over.
    """
    spark = listings.sparkSession
    rows = listings.where("app_id IS NOT NULL AND scraped_at IS NOT NULL").select(*SCRAPES.fieldNames())
    touched = bucketed.merge(rows, f"{table}/scrapes", "app_id", one_per_scrape)
    scrapes = bucketed.read(spark, f"{table}/scrapes", SCRAPES, touched)
    bucketed.replace(versions(scrapes), f"{table}/versions", "app_id")
    return read_history(spark, table)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    return bucketed.read(spark, f"{table}/versions", VERSIONS)


def update_latest(listings: DataFrame, table: str) -> DataFrame:
    """Merge ``listings`` into the table of each app's most recent scrape; returns it.

    An older scrape that arrives late never replaces a newer one, and known
    rows change nothing.
    """
    bucketed.merge(listings.select(*APP_LISTINGS.fieldNames()), table, "app_id", latest_per_key)
    return read_latest(listings.sparkSession, table)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    return bucketed.read(spark, table, APP_LISTINGS)
