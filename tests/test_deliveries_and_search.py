"""Taking delivered files back, and the search index over the apps' texts."""

from __future__ import annotations

import datetime as dt
import glob
import math
import random
import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.operators import clean, deliveries, search
from marketlens.plans import apps
from marketlens.schemas import APP_LISTINGS
from tests.compare import assert_same_rows

START = dt.datetime(2025, 3, 1)


def frame(spark, rows, columns):
    made = spark.createDataFrame(rows, columns)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in APP_LISTINGS if f.name not in made.columns]
    return made.select("*", *missing).select(*APP_LISTINGS.fieldNames())


def scrapes(spark, rows):
    return frame(spark, rows, "app_id bigint, title string, scraped_at timestamp, file_id bigint")


def plain(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def landed():
    rng = random.Random(4)
    rows = [(rng.randrange(30), f"t{k}", START + dt.timedelta(hours=k), rng.randrange(6)) for k in range(200)]
    # An app that only file 5 knows, and repeated rows.
    return rows + [(99, "only", START, 5)] + rows[:20]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (apps.undo_delivery, apps.UNDO_DELIVERY_SQL), (apps.search_index, apps.SEARCH_INDEX_SQL),
], ids=["undo_delivery", "search_index"])
def test_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_withdrawn_files_leave_no_trace_until_they_land_again(spark, scratch, landed):
    everything = scrapes(spark, landed)
    whole = plain(deliveries.land(everything, scratch))
    assert whole == plain(clean.latest_per_key(everything))
    files = spark.createDataFrame([(5,), (2,), (77,), (None,)], "file_id bigint")
    rest = everything.where("file_id NOT IN (2, 5)")
    for _ in range(2):  # the second time changes nothing
        assert plain(deliveries.withdraw(files, scratch)) == plain(clean.latest_per_key(rest))
        assert plain(deliveries.read_listings(spark, scratch)) == plain(rest.distinct())
    assert plain(deliveries.land(everything.where("file_id IN (2, 5)"), scratch)) == whole


def test_order_of_withdrawals_does_not_matter(spark, scratch, landed):
    everything = scrapes(spark, landed)
    one = lambda k: spark.createDataFrame([(k,)], "file_id bigint")
    deliveries.land(everything.where("file_id = 5"), scratch)
    deliveries.withdraw(one(5), scratch)
    deliveries.land(everything.where("file_id <> 5"), scratch)
    found = deliveries.withdraw(one(0), scratch)
    assert plain(found) == plain(clean.latest_per_key(everything.where("file_id NOT IN (0, 5)")))


def test_a_stopped_run_is_put_right_by_the_next(spark, scratch, landed):
    everything = scrapes(spark, landed)
    deliveries.land(everything, scratch)
    # What stopped runs leave: rows staged but not merged, and a bucket without its current rows.
    everything.where("file_id = 5").write.parquet(f"{scratch}/listings/_staged/stopped")
    number = deliveries.read_current(spark, scratch).where("file_id <> 5").select(deliveries.bucketed.bucket_of("app_id")).first()[0]
    shutil.rmtree(f"{scratch}/current/bucket={number}")
    found = deliveries.withdraw(spark.createDataFrame([(5,)], "file_id bigint"), scratch)
    expected = everything.where("file_id <> 5")
    assert plain(found) == plain(clean.latest_per_key(expected))
    # The staged rows do not come back with a later update.
    assert plain(deliveries.land(expected.limit(3), scratch)) == plain(clean.latest_per_key(expected))


def test_a_withdrawal_rewrites_only_the_buckets_of_its_files(spark, scratch):
    # Made-up scrapes: every file holds rows of all apps.
    rows = [(app, f"t{file}", START + dt.timedelta(days=file), file) for file in range(40) for app in range(60)]
    whole = scrapes(spark, rows)
    deliveries.land(whole, scratch)
    stored = lambda: set(glob.glob(f"{scratch}/listings/bucket=*/*.parquet"))
    before = stored()
    found = deliveries.withdraw(spark.createDataFrame([(39,)], "file_id bigint"), scratch)
    assert len({re.search("bucket=[0-9]+", file)[0] for file in before ^ stored()}) == 1
    assert plain(found) == plain(clean.latest_per_key(whole.where("file_id <> 39")))


def test_one_file_with_all_rows_is_stored_by_several_tasks(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        deliveries.land(scrapes(spark, [(app, "t", START, 1) for app in range(200)] * 2), scratch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{scratch}/listings/bucket=*/*.parquet")) > 1
    assert deliveries.read_listings(spark, scratch).count() == 200


def plain_scores(texts):
    own = {app: [w.lower() for w in re.findall(r"[^\W_]+", text)] for app, text in texts.items()}
    own = {app: found for app, found in own.items() if found}
    mean = sum(map(len, own.values())) / len(own)
    scores = {}
    for word in {w for found in own.values() for w in found}:
        using = [app for app, found in own.items() if word in found]
        rarity = math.log(1 + (len(own) - len(using) + 0.5) / (len(using) + 0.5))
        for app in using:
            tf = own[app].count(word)
            scores[word, app] = rarity * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(own[app]) / mean))
    return scores


def test_phrases_are_answered_from_the_stored_index(spark, scratch):
    rng = random.Random(8)
    pool = ["Store", "shipping", "été", "COD", "x1", "the", "the", "the", "—", "!"]
    texts = {app: " ".join(rng.choices(pool, k=rng.randrange(1, 30))) for app in range(40)} | {50: "?!", 51: ""}
    at = [START] * len(texts)
    rows = frame(spark, list(zip(texts, texts.values(), at)), "app_id bigint, description string, scraped_at timestamp")
    older = frame(spark, [(1, "forgotten", START - dt.timedelta(1))], "app_id bigint, title string, scraped_at timestamp")
    search.write_index(older, scratch)
    index = search.write_index(rows.unionByName(older), scratch)
    for file in glob.glob(f"{scratch}/run=current/*.parquet"):  # in order, so that a phrase skips most row groups
        held = [w.encode() for w in pq.ParquetFile(file).read(["word"])["word"].to_pylist()]
        assert held == sorted(held)
    expected = plain_scores(texts)
    found = {(r["word"], r["app_id"]): r["score"] for r in index.collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - expected[k]) < 1e-6 for k in expected)

    totals = {app: sum(found.get((w, app), 0) for w in ("store", "été")) for app in texts}
    best = sorted(((-round(score, 6), app) for app, score in totals.items() if score > 0))[:5]
    for phrase in ("store été", "ÉTÉ, store... Store!"):
        answers = search.search(spark, scratch, phrase, 5).collect()
        assert [r["app_id"] for r in answers] == [app for _, app in best]
    assert search.search(spark, scratch, "forgotten").count() == search.search(spark, scratch, "?").count() == 0


def test_an_index_of_nothing_is_empty(spark, scratch):
    nothing = spark.createDataFrame([], APP_LISTINGS)
    assert search.best_apps(search.write_index(nothing, f"{scratch}/index")).count() == 0


def test_index_rows_are_dealt_out_before_ranking(spark):
    index = spark.createDataFrame([("app", n, 1.0, 20) for n in range(20)], search.INDEX)
    best = search.best_apps(index)
    assert [r["app_id"] for r in best.orderBy("rank").collect()] == list(range(10))
    plan = best._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("WindowGroupLimit") < plan.index("Exchange hashpartitioning(word")


def test_words_are_counted_within_their_text(spark):
    texts = [(1, "b a b", None, "A c!"), (2, None, "", "?"), (None, "x", None, "x")]
    listings = spark.createDataFrame(texts, "app_id bigint, title string, tagline string, description string").withColumn("scraped_at", F.lit(0))
    uses = search.word_uses(listings)
    assert sorted(map(tuple, uses.where("app_id IS NOT NULL").collect())) == [(1, 5, "a", 2), (1, 5, "b", 2), (1, 5, "c", 1)]
    assert list(map(tuple, uses.where("app_id IS NULL").collect())) == [(None, 2, "x", 2)]
    # No table of all words of a task is kept in memory.
    assert "HashAggregate" not in uses._jdf.queryExecution().sparkPlan().toString()
