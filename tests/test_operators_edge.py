"""Hand-built rows covering the operators' edge cases: dirty numbers, empty
inputs, ties, constant features and tiny clusters."""

from __future__ import annotations

import math

import pytest

from marketlens.functions.text import distinct_items, tokenize
from marketlens.operators import clean, patterns
from marketlens.schemas import APP_LISTINGS


def _rating_rows(spark, pairs):
    """Listing-shaped rows with only rating and reviews_count set."""
    return spark.createDataFrame(pairs, "rating string, reviews_count string")


def test_lenient_cast(spark):
    # Dirty number text made up for the test.
    vals = [" 4.5 ", "1e3", "1,234", "", "n/a", "NaN", "4,5", "-1", "Infinity", "12.3k", "4.5d", "0x1p3", None]
    df = clean.coerce_numeric(_rating_rows(spark, [(v, "0") for v in vals]))
    got = [r["rating_num"] for r in df.collect()]
    exp = [4.5, 1000.0, None, None, None, float("nan"), None, -1.0, float("inf"), None, 4.5, 8.0, None]
    for g, e in zip(got, exp):
        assert (g is None and e is None) or (isinstance(e, float) and math.isnan(e) and math.isnan(g)) or g == e


def test_complete_and_finite_cases(spark):
    df = clean.coerce_numeric(_rating_rows(spark, [("NaN", "1"), ("1", "1"), (None, "1"), ("Infinity", "1")]))
    assert sorted(r["rating"] for r in clean.complete_cases(df).collect()) == ["1", "Infinity"]
    assert [r["rating"] for r in clean.finite_cases(df).collect()] == ["1"]


def test_positive_values_keep_nan_and_infinity(spark):
    df = clean.coerce_numeric(_rating_rows(spark, [("NaN", "1"), ("0", "1"), ("-1", "1"), ("Infinity", "1"), ("2", "1")]))
    assert sorted(r["rating"] for r in clean.positive_values(df).collect()) == ["2", "Infinity", "NaN"]


def test_tokenize_and_distinct_items(spark):
    df = spark.createDataFrame([("a  b a",), ("",), (" ",), ("A a",), (None,), ("x y",)], "d string")
    rows = df.select(tokenize("d").alias("t"), distinct_items(tokenize("d")).alias("i")).collect()
    assert [r["t"] for r in rows] == [["a", "", "b", "a"], [""], ["", ""], ["A", "a"], None, ["x y"]]
    assert [r["i"] for r in rows] == [["a", "", "b"], [""], [""], ["A", "a"], None, ["x y"]]


def test_pattern_statuses(spark):
    empty = spark.createDataFrame([], "developer string")
    line = patterns.developer_pattern_line(
        patterns.top_words(patterns.developer_baskets(empty), 0.01)
    ).collect()[0]
    assert line["label"] == patterns.INSUFFICIENT_DATA and line["pattern"] is None
    # Made-up one-word names, each used once: nothing reaches 1% of 200.
    names = spark.createDataFrame([(f"name{i}",) for i in range(200)], "developer string")
    line = patterns.developer_pattern_line(
        patterns.top_words(patterns.developer_baskets(names), 0.01)
    ).collect()[0]
    assert line["label"] == patterns.NO_SIGNIFICANT_PATTERN


def test_support_uses_double_arithmetic(spark):
    baskets = spark.createDataFrame([(["a"],)] * 7 + [(["b"],)] * 93, "items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in patterns.frequent_itemsets(baskets, 0.07).collect()}
    assert got == {("b",): 93}


def test_null_baskets_do_not_count(spark):
    baskets = spark.createDataFrame([(["a"],), (["b"],), (None,), (None,), (None,)], "items array<string>")
    got = {tuple(r["items"]) for r in patterns.frequent_itemsets(baskets, 0.5).collect()}
    assert got == {("a",), ("b",)}
    pricing = spark.createDataFrame([("a",), ("b",), (None,), (None,), (None,)], "pricing_hint string")
    got = {tuple(r["items"]) for r in patterns.frequent_itemsets(patterns.pricing_baskets(pricing), 0.5).collect()}
    assert got == {("a",), ("b",)}


def test_top_word_equals_top_itemset(spark, sf001):
    from marketlens.plans import listings as jobs

    baskets = patterns.developer_baskets(jobs.listings(spark, sf001))
    ranked = patterns.top_itemsets(patterns.frequent_itemsets(baskets, 0.01), 1).collect()[0]
    top = patterns.top_words(baskets, 0.01).collect()[0]
    assert [top["word"]] == ranked["items"][:1] and len(ranked["items"]) == 1
    assert top["freq"] == ranked["freq"]


def test_pricing_label_without_pattern(spark):
    none = spark.createDataFrame([], "items array<string>, freq bigint")
    assert patterns.pricing_label(none).collect()[0]["label"] == patterns.NO_PRICING_PATTERN
    one = spark.createDataFrame([(["b", "Free"], 15)], "items array<string>, freq bigint")
    assert patterns.pricing_label(one).collect()[0]["label"] == "Pattern: [Free, b] (Freq: 15)"


def _xy(spark, pairs):
    return spark.createDataFrame([(float(x), float(y)) for x, y in pairs], "reviews_num double, rating_num double")


def test_training_set_is_held_until_released(spark, sf0001):
    from marketlens.plans import models

    train = models.training_set(spark, sf0001)
    assert train.storageLevel.useMemory
    assert train.columns == ["feature", "label"]
    train.unpersist()
    assert not train.storageLevel.useMemory


def test_invalid_measures_reasons(spark):
    # Rows with unusable rating and review text, made up for the test.
    df = spark.createDataFrame(
        [(1, None, None, "4,5", " "), (2, None, None, "NaN", "-Infinity"), (3, None, None, "\t", "12 reviews"),
         (4, None, None, "-1", "47")],
        "app_id long, scraped_at timestamp, file_id long, rating string, reviews_count string",
    )
    got = sorted((r["app_id"], r["field"], r["reason"]) for r in clean.invalid_measures(df).collect())
    assert got == [(1, "rating", "unparseable"), (2, "rating", "not_finite"),
                   (2, "reviews_count", "not_finite"), (3, "reviews_count", "unparseable")]


def test_latest_per_key_is_order_free_and_idempotent(spark, sf0001):
    from marketlens.tables import read_table

    df = read_table(spark, sf0001, "app_listings")
    once = clean.latest_per_key(df)
    twice = clean.latest_per_key(once.unionByName(df))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == df.select("app_id").distinct().count()


def test_distinct_rows_is_idempotent(spark, sf0001):
    from marketlens.tables import read_table

    df = read_table(spark, sf0001, "app_listings")
    once = clean.distinct_rows(df)
    assert clean.distinct_rows(once).count() == once.count() == df.select("app_id", "scraped_at").distinct().count()


def test_missing_column_raises(spark):
    with pytest.raises(ValueError, match="missing column"):
        clean.coerce_numeric(spark.createDataFrame([], "rating string"))


def test_listing_schema_has_fourteen_columns():
    assert len(APP_LISTINGS.fields) == 14


def test_fit_timing_test_laws(spark, sf0001):
    from marketlens.plans import timings

    rows = {r["cores"]: r for r in timings.fit_timing_test(spark, sf0001, levels=(2, 1, 4), repeats=3).collect()}
    assert list(rows) == [2, 1, 4]
    base = rows[2]["seconds"]
    for cores, r in rows.items():
        assert len(r["times"]) == 3 and all(t > 0 for t in r["times"])
        assert math.isclose(r["seconds"], sorted(r["times"])[1])
        assert math.isclose(r["speedup"], base / r["seconds"])
        assert math.isclose(r["efficiency"], r["speedup"] / cores)


def test_pricing_model_classes(spark):
    from marketlens.operators.quality import pricing_model

    hints = ["Free plan available", "free  PLAN", "14-day free trial", "FREE TRIAL", "Free", " free to install ",
             "Price varies", "", "  ", None, "Free plan available. Additional charges may apply.", "freebie"]
    df = spark.createDataFrame([(h,) for h in hints], "h string")
    got = [r["m"] for r in df.select(pricing_model("h").alias("m")).collect()]
    assert got == ["free_plan", "free_plan", "free_trial", "free_trial", "free", "free", "other", "none", "none",
                   "none", "free_plan", "other"]
