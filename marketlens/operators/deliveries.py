"""Taking back delivered files.

Two tables lie below one folder: ``listings`` holds every landed row, in buckets
of files, and ``current`` each app's most recent scrape among them, in buckets of
apps.  Withdrawing files rewrites only the buckets of ``listings`` that hold them.
An app whose current row came from one of them then falls back to its newest
remaining scrape, or disappears with its last one.

``current`` follows from ``listings`` alone.  A run that stops halfway is put
right by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.clean import distinct_rows, latest_per_key, require_columns
from marketlens.schemas import APP_LISTINGS
from marketlens.sources import bucketed

KEY = "app_id"
FILE = "file_id"


def newest_files(files: DataFrame) -> DataFrame:
    """The ``file_id`` of each origin's last landed file; of equal times, the greatest."""
    require_columns(files, "origin", "landed_at", "file_id")
    newest = files.groupBy("origin").agg(F.max(F.struct("landed_at", "file_id")).alias("newest"))
    return newest.select("newest.file_id")


def land(listings: DataFrame, table: str) -> DataFrame:
    """Add ``listings`` to the tables at ``table``; returns the current rows.

    Known rows change nothing.  Rows of a withdrawn file count again once they
    land again.
    """
    rows = listings.select(*APP_LISTINGS.fieldNames())
    bucketed.merge(rows, f"{table}/listings", FILE, distinct_rows, whole_rows=True)
    bucketed.merge(rows, f"{table}/current", KEY, latest_per_key)
    return read_current(listings.sparkSession, table)


def withdraw(files: DataFrame, table: str) -> DataFrame:
    """Take all rows of ``files`` (by ``file_id``) back; returns the current rows.

    Withdrawing a file again, or one that never landed, changes nothing.  A
    NULL ``file_id`` names no file.
    """
    spark = files.sparkSession
    gone = files.select(FILE)
    bucketed.remove(gone, f"{table}/listings", APP_LISTINGS, FILE, distinct_rows)
    bucketed.settle(spark, f"{table}/current", APP_LISTINGS, KEY, latest_per_key)
    rows = read_listings(spark, table)
    shown = read_current(spark, table).join(gone, FILE, "left_anti").select(F.col(KEY).alias("_shown"))
    # Apps left without a current row.  They are counted first, so that Spark knows
    # how few they are and does not move all listings to find theirs.
    unseen = rows.select(F.col(KEY).alias("_unseen")).distinct().join(shown, F.col("_unseen").eqNullSafe(F.col("_shown")), "left_anti").persist()
    unseen.count()
    earlier = latest_per_key(rows.join(unseen, F.col(KEY).eqNullSafe(F.col("_unseen")), "left_semi"))
    bucketed.remove(gone, f"{table}/current", APP_LISTINGS, KEY, latest_per_key, instead=earlier)
    unseen.unpersist()
    return read_current(spark, table)


def read_listings(spark: SparkSession, table: str) -> DataFrame:
    return bucketed.read(spark, f"{table}/listings", APP_LISTINGS)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    return bucketed.read(spark, f"{table}/current", APP_LISTINGS)
