"""The current-state table and the listing history: any order, any split, late
and repeated scrapes, and an update that was interrupted."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from marketlens.operators import clean, history
from marketlens.schemas import APP_LISTINGS

START = dt.datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def scrapes():
    rng = random.Random(21)
    rows = []
    for app in range(12):
        hours = rng.sample(range(2000), 40 if app else 400)
        for at in hours:
            rows.append((app, rng.choice(["A", "a", None]), rng.choice(["dev", " dev"]), None, START + dt.timedelta(hours=at)))
    return rows + rng.sample(rows, 60)


def frame(spark, rows):
    made = spark.createDataFrame(rows, "app_id bigint, title string, developer string, pricing_hint string, scraped_at timestamp")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in APP_LISTINGS if f.name not in made.columns]
    return made.select("*", *missing).select(*APP_LISTINGS.fieldNames())


def expected_versions(rows):
    own = {}
    for app, *values, at in rows:
        own.setdefault(app, {})[at] = tuple(values)
    for app, seen in own.items():
        found = []
        for at in sorted(seen):
            if not found or found[-1][0] != seen[at]:
                found.append([seen[at], at, 0])
            found[-1][2] += 1
        for k, (values, since, n) in enumerate(found):
            yield (app, k + 1, *values, since, found[k + 1][1] if k + 1 < len(found) else None, n)


def plain(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_any_order_and_split_give_one_history(spark, scratch, scrapes):
    expected = sorted(expected_versions(scrapes), key=str)
    for seed, parts in ((1, 1), (2, 3)):
        rows = random.Random(seed).sample(scrapes, len(scrapes))
        for k in range(parts):
            found = history.update_history(frame(spark, rows[k::parts]), f"{scratch}/{seed}")
        assert plain(found) == expected
    # Known rows change nothing, and rows that tell of no scrape are passed over.
    again = history.update_history(frame(spark, scrapes[:50] + [(None, "x", "x", "x", START), (3, "x", "x", "x", None)]), f"{scratch}/2")
    assert plain(again) == expected


def test_only_touched_buckets_are_rewritten(spark, scratch, scrapes):
    table = f"{scratch}/latest"
    history.update_latest(frame(spark, scrapes), table)
    files = lambda: {os.path.join(d, f) for d, _, found in os.walk(table) for f in found if f.endswith(".parquet")}
    before = files()
    newer = [(5, "new", None, None, START + dt.timedelta(days=400)), (5, "old", None, None, START - dt.timedelta(days=1))]
    found = history.update_latest(frame(spark, newer), table)
    assert len(before - files()) == len(files() - before) == 1
    assert plain(found) == plain(clean.latest_per_key(frame(spark, scrapes + newer)))
    # Any reader finds the same rows at the table's location.
    assert spark.read.parquet(table).drop("bucket").count() == found.count()
