"""Fit times compared with those of the runs shortly before."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS = 30


def fit_time_watch(medians: DataFrame, runs: DataFrame, days: int = DAYS) -> DataFrame:
    """Each run's median fit time against the usual one of the ``days`` before.

    ``(run_id, job, cores, started_at, median_seconds, earlier_runs,
    usual_seconds, ratio)``.  The usual time is the median over earlier runs of
    the same job and cores; runs that started at one instant don't count for
    each other.  A run without a known start has no earlier runs.

    Time is cut into periods of ``days``.  A run goes to its own period and the
    next one, so a task holds two periods of one job and level, however long
    the log is.
    """
    starts = runs.groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    measured = medians.where("median_seconds IS NOT NULL").join(starts, "run_id").select(
        "run_id", "job", "cores", F.unix_micros("started_at").alias("at"), "median_seconds"
    )
    own = F.floor(F.col("at") / (days * 86_400_000_000))
    placed = measured.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("period", own + F.col("later"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at", ignore_index=True)
        times = rows["median_seconds"].set_axis(pd.to_datetime(rows["at"], unit="us"))
        before = times.rolling(f"{days}D", closed="left")
        first = rows["at"].searchsorted(rows["at"])  # the first run of each instant sees earlier ones only
        rows["earlier_runs"] = before.count().fillna(0).to_numpy()[first].astype("int64")
        rows["usual_seconds"] = before.median().to_numpy()[first]
        return rows.loc[rows["later"] == 0, ["run_id", "job", "cores", "at", "median_seconds", "earlier_runs", "usual_seconds"]]

    schema = (
        "run_id bigint, job string, cores int, at bigint, median_seconds double, earlier_runs bigint, usual_seconds double"
    )
    compared = placed.where("at IS NOT NULL").groupBy("job", "cores", "period").applyInPandas(compare, schema)
    undated = measured.where("at IS NULL").withColumns(
        {"earlier_runs": F.lit(0).cast("bigint"), "usual_seconds": F.lit(None).cast("double")}
    )
    usual = F.when(F.col("earlier_runs") > 0, F.col("usual_seconds"))
    return compared.unionByName(undated).select(
        "run_id", "job", "cores", F.timestamp_micros("at").alias("started_at"), "median_seconds", "earlier_runs",
        usual.alias("usual_seconds"), F.when(usual != 0, F.col("median_seconds") / usual).alias("ratio"),
    )
