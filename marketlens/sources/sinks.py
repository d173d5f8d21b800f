"""Result sinks: one analysis stored as a long results table or as one nested
JSON document at a target location, each write replacing the previous one.

Both sinks build their output from the (small) result frames with Spark and
write it to the partition ``run=current`` of the target.  Each write replaces
that partition and nothing else, so any reader that opens the target finds
exactly the newest run's results.  A failed write raises.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.formatting import fixed_decimals, percent, times_suffix
from marketlens.functions.text import file_type
from marketlens.sources.readers import JSON_WRITE_OPTIONS

RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("text", T.StringType()),
    ]
)

_S = T.StringType()
_D = T.DoubleType()
_I = T.IntegerType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


DOCUMENT_SCHEMA = _struct(
    ("timestamp", T.TimestampType()),
    ("processed_file_type", _S),
    ("summary", T.ArrayType(_struct(("metric", _S), ("value", _S)))),
    (
        "machine_learning",
        _struct(
            ("linear_regression", _S),
            ("kmeans_centers", T.ArrayType(_struct(("cluster", _I), ("avg_rating", _D), ("avg_reviews", _D)))),
            ("fpgrowth", _S),
            ("isotonic_rmse", _D),
        ),
    ),
    ("performance", T.ArrayType(_struct(("cores", _I), ("time", _S), ("speedup", _S), ("efficiency", _S)))),
)


def _num(section: str, item, metric: str, value) -> list:
    return [F.lit(section).alias("section"), item.alias("item"), F.lit(metric).alias("metric"),
            value.cast("double").alias("value"), F.lit(None).cast("string").alias("text")]


def results_rows(
    profile: DataFrame,
    regression: DataFrame,
    centers: DataFrame,
    pattern: DataFrame,
    rmse: DataFrame,
    scaling: DataFrame,
) -> DataFrame:
    """The long ``(section, item, metric, value, text)`` rows of one analysis."""
    parts = [
        profile.select(
            F.lit("statistics").alias("section"), F.col("metric").alias("item"),
            F.lit("value").alias("metric"), F.lit(None).cast("double").alias("value"),
            F.col("value").alias("text"),
        ),
        regression.select(*_num("machine_learning", F.lit("linear_regression"), "slope", F.col("slope"))),
        regression.select(*_num("machine_learning", F.lit("linear_regression"), "intercept", F.col("intercept"))),
        centers.select(*_num("machine_learning", F.concat(F.lit("kmeans_"), F.col("cluster").cast("string")),
                             "avg_rating", F.col("avg_rating"))),
        centers.select(*_num("machine_learning", F.concat(F.lit("kmeans_"), F.col("cluster").cast("string")),
                             "avg_reviews", F.col("avg_reviews"))),
        pattern.select(
            F.lit("machine_learning").alias("section"), F.lit("fpgrowth").alias("item"),
            F.lit("label").alias("metric"), F.lit(None).cast("double").alias("value"),
            F.col("label").alias("text"),
        ),
        rmse.select(*_num("machine_learning", F.lit("isotonic_regression"), "rmse", F.col("rmse"))),
    ]
    item = F.concat(F.col("job"), F.lit(":"), F.col("cores").cast("string"))
    for metric, col in (("seconds", "median_seconds"), ("speedup", "speedup"), ("efficiency", "efficiency")):
        parts.append(scaling.select(*_num("performance", item, metric, F.col(col))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _replace_run(rows: DataFrame, target: str, fmt: str, options: dict[str, str] | None = None) -> DataFrame:
    """Put ``rows`` (a few) in place of the previous run's at ``target`` and read them back."""
    writer = rows.coalesce(1).withColumn("run", F.lit("current")).write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "dynamic").options(**(options or {}))
    writer.partitionBy("run").format(fmt).save(target)
    return rows.sparkSession.read.schema(rows.schema).format(fmt).load(target).select(*rows.columns)


def write_results_table(rows: DataFrame, target: str) -> DataFrame:
    """Store the results rows at ``target``, replacing the previous run; returns them read back."""
    return _replace_run(rows.select(*RESULTS_SCHEMA.fieldNames()), target, "parquet")


def _one_row(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(0))


def results_document(
    timestamp: dt.datetime,
    input_path: str,
    profile: DataFrame,
    regression: DataFrame,
    centers: DataFrame,
    pattern: DataFrame,
    rmse: DataFrame,
    scaling: DataFrame,
) -> DataFrame:
    """The one-row nested results document of one analysis."""
    spark = profile.sparkSession
    summary = profile.agg(
        F.sort_array(F.collect_list(F.struct("ord", "metric", "value"))).alias("_s")
    ).select(
        F.transform("_s", lambda s: F.struct(s["metric"].alias("metric"), s["value"].alias("value"))).alias("summary")
    )
    lr = regression.select(
        F.concat(F.lit("Coeff: "), fixed_decimals("slope", 4), F.lit(" | Intercept: "),
                 fixed_decimals("intercept", 4)).alias("linear_regression")
    )
    km = centers.agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("cluster").cast("int").alias("cluster"),
            F.round("avg_rating", 2).alias("avg_rating"),
            F.round("avg_reviews", 1).alias("avg_reviews"),
        ))).alias("kmeans_centers")
    )
    fp = pattern.select(F.col("label").alias("fpgrowth"))
    iso = rmse.select(F.col("rmse").alias("isotonic_rmse"))
    perf = scaling.agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("cores").cast("int").alias("cores"), F.col("job").alias("_job"),
            fixed_decimals("median_seconds", 3).alias("time"),
            times_suffix("speedup", 2).alias("speedup"),
            percent("efficiency", 1).alias("efficiency"),
        ))).alias("_p")
    ).select(F.transform("_p", lambda s: F.struct(
        s["cores"].alias("cores"), s["time"].alias("time"), s["speedup"].alias("speedup"),
        s["efficiency"].alias("efficiency"))).alias("performance"))
    head = spark.createDataFrame([(timestamp, input_path)], "timestamp timestamp, path string").select(
        "timestamp", file_type("path").alias("processed_file_type")
    )
    # Every part is one row; they are joined on a constant key.
    doc = _one_row(head)
    for part in (summary, lr, km, fp, iso, perf):
        doc = doc.join(F.broadcast(_one_row(part)), "_k", "left")
    return doc.select(
        "timestamp", "processed_file_type", "summary",
        F.struct("linear_regression", "kmeans_centers", "fpgrowth", "isotonic_rmse").alias("machine_learning"),
        "performance",
    )


def write_results_json(document: DataFrame, target: str) -> DataFrame:
    """Store the document as one JSON file at ``target``, replacing the previous one."""
    return _replace_run(document.select(*DOCUMENT_SCHEMA.fieldNames()), target, "json", JSON_WRITE_OPTIONS)
