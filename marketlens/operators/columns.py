"""What each column of a table holds: gaps, different values, numbers and the
most frequent value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import is_finite, lenient_double
from marketlens.operators.scaling import exact_median


def _utc_text(name: str) -> Column:
    """A timestamp as text in UTC with six decimals, whatever the session's time zone."""
    micros = F.unix_micros(F.col(name))
    whole = F.timestamp_seconds(F.floor(micros / 1_000_000))
    seconds = F.date_format(F.to_utc_timestamp(whole, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    return F.concat(seconds, F.lit("."), F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"))


def column_statistics(rows: DataFrame) -> DataFrame:
    """One row for each column of ``rows``.

    ``(column, nulls, blanks, distinct_values, numbers, min_number,
    median_number, max_number, top_value, top_count)``.  Blank texts are empty
    or hold only characters up to U+0020.  Numbers are finite and may be
    written as text; timestamps are none.  Ties for the most frequent value go
    to the smallest text.

    All columns are counted in one pass: equal values are combined before they
    are shuffled, and everything else follows from the counts.
    """
    kinds = dict(rows.dtypes)
    texts = [
        F.struct(
            F.lit(name).alias("column"), F.lit(kind).alias("kind"),
            (_utc_text(name) if kind == "timestamp" else F.col(name).cast("string")).alias("value"),
        )
        for name, kind in kinds.items()
    ]
    counted = rows.select(F.inline(F.array(*texts))).groupBy("column", "kind", "value").agg(F.count(F.lit(1)).alias("rows"))
    number = F.when(F.col("kind") != "timestamp", lenient_double("value"))
    counted = counted.withColumn("number", F.when(is_finite(number), number))

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    blank = (F.col("kind") == "string") & F.col("value").rlike(r"^[\x00-\x20]*\z")
    found = counted.groupBy("column").agg(
        rows_where(F.col("value").isNull()).alias("nulls"),
        rows_where(blank).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("rows")).alias("less"), "value"))).alias("top"),
    )
    # Ranges of a thousand keep the ranking of dense ids spread over many tasks.
    medians = exact_median(counted, ["column"], "number", digits=-3, weight="rows")
    names = rows.sparkSession.createDataFrame([(name,) for name in kinds], "column string")
    joined = names.join(found, "column", "left").join(medians, "column", "left")

    def count_of(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    return joined.select(
        "column", *[count_of(name).alias(name) for name in ("nulls", "blanks", "distinct_values")],
        count_of("n").alias("numbers"), "min_number", F.col("median").alias("median_number"), "max_number",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).cast("bigint").alias("top_count"),
    )
