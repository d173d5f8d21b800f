"""Physical plans: built-in expressions only, one scan where one suffices,
and only the needed columns read."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from marketlens.plans import listings, models, timings


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = {
    "coerce_numeric": listings.coerce_numeric,
    "profile": listings.profile,
    "file_profiles": listings.file_profiles,
    "latest_listings": listings.latest_listings,
    "distinct_listings": listings.distinct_listings,
    "invalid_measures": listings.invalid_measures,
    "developer_baskets": listings.developer_baskets,
    "linear_regression": models.linear_regression,
    "file_regressions": models.file_regressions,
    "developer_top_pattern": models.developer_top_pattern,
    "file_top_patterns": models.file_top_patterns,
    "isotonic_predict": models.isotonic_predict,
    "kmeans": models.kmeans,
    "trimmed_median": timings.trimmed_median,
    "scaling_metrics": timings.scaling_metrics,
    "resolve_run_input": timings.resolve_run_input,
    "late_scrapes": listings.late_scrapes,
    "rating_steps": listings.rating_steps,
    "developer_portfolio": listings.developer_portfolio,
    "pricing_model_mix": listings.pricing_model_mix,
    "review_velocity": listings.review_velocity,
    "file_quality": listings.file_quality,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(JOBS[name](spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_profile_scans_listings_once(spark, sf0001):
    text = plan_text(listings.profile(spark, sf0001))
    assert len(re.findall(r"app_listings\.parquet", text)) == 1


def test_ridge_reads_two_columns(spark, sf0001):
    text = plan_text(models.linear_regression(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<rating:string,reviews_count:string>"]


def test_developer_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(listings.non_empty_text(spark, sf0001))
    assert "IsNotNull(developer)" in text


def test_training_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(models.linear_regression(spark, sf0001))
    assert "IsNotNull(rating)" in text and "IsNotNull(reviews_count)" in text


def test_file_quality_reads_no_long_text(spark, sf0001):
    text = plan_text(listings.file_quality(spark, sf0001))
    assert "description" not in text


def test_isotonic_scores_in_one_scan(spark, sf0001):
    text = plan_text(models.isotonic_predict(spark, sf0001))
    assert len(re.findall(r"app_listings\.parquet", text)) == 1 and "SortMergeJoin" not in text
