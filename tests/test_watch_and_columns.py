"""Fit times against earlier runs, and column descriptions, on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from marketlens.operators.columns import column_statistics
from marketlens.operators.fit_watch import fit_time_watch

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def test_only_earlier_runs_within_the_days_count(spark):
    days = [0, 0, 10, 30, 30.00001, 45, None]
    runs = [(i, None if d is None else START + timedelta(days=d)) for i, d in enumerate(days)]
    medians = [(i, "kmeans", 1, float(i + 1)) for i in range(len(days))] + [(0, "kmeans", 2, 9.0), (1, "kmeans", 2, None)]
    found = fit_time_watch(
        spark.createDataFrame(medians, "run_id bigint, job string, cores int, median_seconds double"),
        spark.createDataFrame(runs, "run_id bigint, started_at timestamp"),
    ).collect()
    got = {(r["run_id"], r["cores"]): (r["earlier_runs"], r["usual_seconds"], r["ratio"]) for r in found}
    assert got == {
        (0, 1): (0, None, None), (1, 1): (0, None, None), (2, 1): (2, 1.5, 2.0), (3, 1): (3, 2.0, 2.0),
        (4, 1): (2, 3.5, 5 / 3.5), (5, 1): (2, 4.5, 6 / 4.5), (6, 1): (0, None, None), (0, 2): (0, None, None),
    }


def test_columns_of_odd_rows(spark):
    rows = [("b", 3, START), ("a", 3, None), (" ", None, START), ("1e1", 5, START), (None, 4, None), ("NaN", 4, None)]
    table = spark.createDataFrame(rows, "word string, size bigint, at timestamp")
    found = {r["column"]: tuple(r)[1:] for r in column_statistics(table).collect()}
    assert found == {
        "word": (1, 1, 5, 1, 10.0, 10.0, 10.0, " ", 1),
        "size": (1, 0, 3, 5, 3.0, 4.0, 5.0, "3", 2),
        "at": (3, 0, 1, 0, None, None, None, "2025-03-01 00:00:00.000000", 3),
    }
    assert {tuple(r)[1:] for r in column_statistics(table.limit(0)).collect()} == {(0, 0, 0, 0, None, None, None, None, 0)}
