"""Streams stopped part-way and restarted from their checkpoint end with the
batch result: nothing lost, nothing written twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import clean
from marketlens.streaming import jobs
from marketlens.tables import read_table


def _land(df, folder: str, name: str) -> None:
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _halves(df, order: str):
    cut = df.approxQuantile(order + "_d", [0.5], 0.0)[0]
    return df.where(F.col(order + "_d") <= cut).drop(order + "_d"), df.where(F.col(order + "_d") > cut).drop(
        order + "_d"
    )


def _split(spark, sf_dir, table, order):
    df = read_table(spark, sf_dir, table).withColumn(order + "_d", F.col(order).cast("double"))
    return _halves(df, order)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_listings_restart(spark, sf0001, scratch):
    first, second = _split(spark, sf0001, "app_listings", "landed_at")
    src, table, ckpt = f"{scratch}/src", f"{scratch}/t", f"{scratch}/c"
    _land(first, src, "a")
    jobs.stream_latest_listings(spark, f"{src}/*", table, ckpt)
    _land(second, src, "b")
    # Late rows: the first half again arrives after the second.
    _land(first, src, "c")
    out = jobs.stream_latest_listings(spark, f"{src}/*", table, ckpt)
    _same(out, clean.latest_per_key(read_table(spark, sf0001, "app_listings")))
    # A rerun with nothing new leaves the table as it is.
    _same(jobs.stream_latest_listings(spark, f"{src}/*", table, ckpt), out)


def test_ingest_restart_writes_each_row_once(spark, sf0001, scratch):
    first, second = _split(spark, sf0001, "app_listings", "landed_at")
    src, table, ckpt = f"{scratch}/src", f"{scratch}/t", f"{scratch}/c"
    _land(first, src, "a")
    jobs.stream_ingest_listings(spark, f"{src}/*", table, ckpt)
    _land(second, src, "b")
    out = jobs.stream_ingest_listings(spark, f"{src}/*", table, ckpt)
    _same(out, clean.coerce_numeric(read_table(spark, sf0001, "app_listings")))


STREAMS = {
    "latest": (jobs.stream_latest_listings, "app_listings", ""),
    "profile": (jobs.stream_profile, "app_listings", ""),
    "itemsets": (jobs.stream_frequent_itemsets, "app_listings", ""),
    "scaling": (jobs.stream_scaling_metrics, "fit_timings", ""),
}


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_batch_with_a_half_written_marker_is_done_again(spark, sf0001, scratch, name):
    job, stored, log = STREAMS[name]
    src, ckpt = f"{scratch}/src", f"{scratch}/c"
    _land(read_table(spark, sf0001, stored), src, "a")
    whole = job(spark, f"{src}/*", f"{scratch}/whole", f"{scratch}/whole-c")
    # What a stop while the first marker is written leaves behind.
    os.makedirs(f"{scratch}/t{log}/_commits/000000-000000000000-stopped/_temporary")
    _same(job(spark, f"{src}/*", f"{scratch}/t", ckpt), whole)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_new_checkpoint_on_an_existing_table(spark, sf0001, scratch, name):
    job, stored, _ = STREAMS[name]
    order = "landed_at" if stored == "app_listings" else "started_at"
    first, second = _split(spark, sf0001, stored, order)
    _land(first, f"{scratch}/src", "a")
    job(spark, f"{scratch}/src/*", f"{scratch}/t", f"{scratch}/c1")
    if name != "latest":  # the others' state lives in the checkpoint, so a new stream reads all rows
        _land(second, f"{scratch}/src", "b")
        source = f"{scratch}/src/*"
    else:
        _land(second, f"{scratch}/later", "b")
        source = f"{scratch}/later/*"
    got = job(spark, source, f"{scratch}/t", f"{scratch}/c2")
    _land(read_table(spark, sf0001, stored), f"{scratch}/all", "a")
    _same(got, job(spark, f"{scratch}/all/*", f"{scratch}/whole", f"{scratch}/c3"))
