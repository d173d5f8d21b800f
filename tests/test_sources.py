"""Readers, loader, ingestion and result sinks on small files the tests write."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from marketlens.schemas import APP_LISTINGS
from marketlens.sources import  sinks

TS = dt.datetime(2025, 3, 1, 12, 30, 45, 123456)


def _rows(spark):
    """Made-up listing rows with quotes, line breaks, tabs, padding and empty text."""
    data = [
        (1, "u1", 'say "hi"\nnext line', "Acme  Labs ", "l1", None, " 4.5 ", "1,234", "", "a\tb", 'q,"r"\r\ns', TS, TS, 10),
        (2, "u2", "Plain", "", "l2", "i2", "NaN", "12.3k", "Free plan", None, "x" * 5000, TS, TS, 10),
        (3, "u3", None, None, "l3", "i3", "5", "Infinity", None, "t", "", TS, TS, 11),
    ]
    return spark.createDataFrame(data, APP_LISTINGS)


def _empty_as_null(df):
    return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                       for c, t in df.dtypes])


def _parts(spark):
    profile = spark.createDataFrame([(2, "Data Types", "Text"), (5, "Total Rows", "3")], "ord int, metric string, value string")
    regression = spark.createDataFrame([(3, 0.5, -1.25)], "n long, slope double, intercept double")
    centers = spark.createDataFrame([(0, 1.234, 10.06), (1, 4.5, 2.0)], "cluster int, avg_rating double, avg_reviews double")
    pattern = spark.createDataFrame([("Top Pattern: Labs (Freq: 2)", "Labs", 2)], "label string, pattern string, freq long")
    rmse = spark.createDataFrame([(3, 0.25)], "n long, rmse double")
    scaling = spark.createDataFrame(
        [(7, "linear_regression", 1, 2.0, 1.0, 1.0), (7, "linear_regression", 2, 1.0, 2.0, 1.0)],
        "run_id long, job string, cores int, median_seconds double, speedup double, efficiency double",
    )
    return dict(profile=profile, regression=regression, centers=centers, pattern=pattern, rmse=rmse, scaling=scaling)


def test_results_table_replaces_previous_run(spark, scratch):
    target = f"{scratch}/results"
    parts = _parts(spark)
    sinks.write_results_table(sinks.results_rows(**parts), target)
    parts["rmse"] = spark.createDataFrame([(3, 0.75)], "n long, rmse double")
    sinks.write_results_table(sinks.results_rows(**parts), target)
    back = spark.read.parquet(target).drop("run")
    rows = {(r["section"], r["item"], r["metric"]): (r["value"], r["text"]) for r in back.collect()}
    assert rows[("machine_learning", "isotonic_regression", "rmse")] == (0.75, None)
    assert rows[("statistics", "Data Types", "value")] == (None, "Text")
    assert rows[("performance", "linear_regression:2", "speedup")] == (2.0, None)
    assert rows[("machine_learning", "kmeans_1", "avg_rating")] == (4.5, None)
    assert back.count() == 2 + 2 + 4 + 1 + 1 + 6


def test_results_document(spark, scratch):
    target = f"{scratch}/doc"
    doc = sinks.results_document(TS, "in/data.json", **_parts(spark))
    sinks.write_results_json(doc, target)
    back = spark.read.schema(sinks.DOCUMENT_SCHEMA).json(target).drop("run").collect()
    assert len(back) == 1
    d = back[0]
    assert d["timestamp"] == TS and d["processed_file_type"] == "json"
    assert [s["metric"] for s in d["summary"]] == ["Data Types", "Total Rows"]
    ml = d["machine_learning"]
    assert ml["linear_regression"] == "Coeff: 0.5000 | Intercept: -1.2500"
    assert [(c["cluster"], c["avg_rating"], c["avg_reviews"]) for c in ml["kmeans_centers"]] == [(0, 1.23, 10.1), (1, 4.5, 2.0)]
    assert [(p["cores"], p["time"], p["speedup"], p["efficiency"]) for p in d["performance"]] == [
        (1, "2.000", "1.00x", "100.0%"), (2, "1.000", "2.00x", "100.0%")]
