"""Jobs over the fit-timing log and the analysis-run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from marketlens.operators import clean, fit_watch, regression, runs, scaling
from marketlens.plans.listings import measured_listings
from marketlens.tables import read_table


def _timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fit_timings")


def trimmed_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust central fit time per run, job and parallelism level."""
    return scaling.trimmed_median(_timings(spark, tables_dir))


def approx_trimmed_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median fit time per level, in bounded memory per group."""
    return scaling.approx_trimmed_median(_timings(spark, tables_dir))


def scaling_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speedup and efficiency of each level against the run's lowest level."""
    return scaling.scaling_metrics(scaling.trimmed_median(_timings(spark, tables_dir)))


def scaling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display strings of fit time, speedup and efficiency per level."""
    return scaling.scaling_report(scaling_metrics(spark, tables_dir))


def resolve_run_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which input each analysis run works on: cloud dataset, upload or none."""
    return runs.resolve_run_input(
        read_table(spark, tables_dir, "analysis_runs"), read_table(spark, tables_dir, "source_files")
    )


def fit_time_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each run's fits took longer than those of the 30 days before."""
    return fit_watch.fit_time_watch(trimmed_median(spark, tables_dir), read_table(spark, tables_dir, "analysis_runs"))


def fit_timing_test(
    spark: SparkSession,
    tables_dir: str,
    levels=(1, 2, 4, 8),
    repeats: int = 3,
) -> DataFrame:
    """Time repeated MLlib ridge fits (at most 5 iterations) under each level's label.

    The training set is held in memory in its own partitions and released
    after the last fit.  The returned frame is materialised before that.
    """
    train = (
        clean.finite_cases(measured_listings(spark, tables_dir))
        .select(F.col("reviews_num").alias("feature"), F.col("rating_num").alias("label"))
        .persist()
    )
    try:
        train.count()
        result = scaling.fit_timing_test(
            train,
            lambda d: regression.fit_ridge_model(d, max_iter=5),
            levels=levels,
            repeats=repeats,
        )
        rows = result.collect()
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, result.schema)


# ---------------------------------------------------------------------------
# DuckDB SQL stating the expected result of the jobs above, over the stored
# tables registered as views.  Used by the tests; never on a job's path.
# ---------------------------------------------------------------------------

TRIMMED_MEDIAN_SQL = """
SELECT run_id, job, cores, count(seconds)::BIGINT AS n, median(seconds) AS median_seconds
FROM (SELECT DISTINCT run_id, job, cores, timing_id, seconds FROM fit_timings)
GROUP BY run_id, job, cores
"""

SCALING_METRICS_SQL = f"""
WITH m AS ({TRIMMED_MEDIAN_SQL}),
b AS (SELECT *, first_value(median_seconds) OVER (PARTITION BY run_id, job ORDER BY cores) AS base FROM m)
SELECT run_id, job, cores, median_seconds,
       CASE WHEN median_seconds <> 0 THEN base / median_seconds END AS speedup,
       CASE WHEN median_seconds <> 0 THEN base / median_seconds / cores END AS efficiency
FROM b
"""

SCALING_REPORT_SQL = f"""
SELECT run_id, job, cores, printf('%.3f', median_seconds) AS time,
       printf('%.2f', speedup) || 'x' AS speedup, printf('%.1f', efficiency * 100) || '%' AS efficiency
FROM ({SCALING_METRICS_SQL})
"""

RESOLVE_RUN_INPUT_SQL = """
SELECT r.run_id,
       CASE WHEN r.use_cloud_data THEN 'cloud' WHEN r.file_id IS NOT NULL THEN 'upload' ELSE 'none' END
         AS input_kind,
       CASE WHEN NOT r.use_cloud_data AND r.file_id IS NOT NULL THEN r.file_id END AS file_id,
       CASE WHEN r.use_cloud_data THEN 'csv'
            WHEN r.file_id IS NOT NULL THEN
              CASE WHEN strpos(f.path, '.') > 0 THEN regexp_extract(f.path, '[^.]*$') ELSE f.path END
       END AS processed_file_type
FROM analysis_runs r LEFT JOIN source_files f ON r.file_id = f.file_id
"""

FIT_TIME_WATCH_SQL = f"""
WITH m AS (
  SELECT run_id, job, cores, started_at, median_seconds
  FROM ({TRIMMED_MEDIAN_SQL}) t
  JOIN (SELECT run_id, min(started_at) AS started_at FROM analysis_runs GROUP BY run_id) r USING (run_id)
  WHERE median_seconds IS NOT NULL
),
w AS (
  SELECT a.run_id, a.job, a.cores, a.started_at, a.median_seconds, count(b.run_id) AS earlier_runs,
         median(b.median_seconds) AS usual_seconds
  FROM m a LEFT JOIN m b
    ON a.job IS NOT DISTINCT FROM b.job AND a.cores IS NOT DISTINCT FROM b.cores
   AND b.started_at < a.started_at AND b.started_at >= a.started_at - INTERVAL 720 HOUR
  GROUP BY a.run_id, a.job, a.cores, a.started_at, a.median_seconds
)
SELECT *, CASE WHEN usual_seconds <> 0 THEN median_seconds / usual_seconds END AS ratio FROM w
"""
