"""Filling in middles, whitening and toxicity against plain restatements, on
small made-up rows with NULLs, repeated rows and clashing column names."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import fill_in_middle, toxicity, whitening


def arranged(doc_id, text, seed=1):
    """The expected result, spelled out over a list of tokens."""
    text, own = text or "", "" if doc_id is None else doc_id
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{own}".encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted(d % (len(tokens) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(tokens), "plain", None, None, text
    if draws[3] % 100 < 20:
        return doc_id, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab cé\n😀<PSM>1", k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "é", "a", "<M> in the text", "word " * 40_000, "x" * 100_000, "é" * 50_000]
    rows = [(i, t, "mine", "mine") for i, t in enumerate(texts)] + [(3, texts[3], None, None), (None, "no id here", None, None)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, form string, output string")
    found = fill_in_middle.with_restored(fill_in_middle.fill_in_middle(made)).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(
        ((r["doc_id"], r["n_tokens"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in found), key=key
    ) == sorted((arranged(i, t) for i, t, *_ in rows), key=key)
    assert all(r["restored"] == (r["text"] or "") for r in found)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(made.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["random", "close values", "same values", "few directions", "zero", "graded"])
def test_directions(kind):
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    matrix = {
        "random": rng.normal(size=(40, 40)),
        "close values": turn * (1 + 1e-12 * np.arange(40)) @ turn.T,
        "same values": turn * np.repeat([3.0, 2.0], 20) @ turn,
        "few directions": rng.normal(size=(40, 5)) @ rng.normal(size=(5, 40)),
        "zero": np.zeros((40, 40)),
        "graded": turn * 10.0 ** -np.arange(40) @ turn,
    }[kind]
    values, vectors = whitening.principal_directions(matrix, 16)
    expected = np.linalg.svd(matrix, compute_uv=False)[:16] ** 2
    expected = expected[expected > 1e-20 * max(expected[0], 1e-300)]
    assert values == pytest.approx(expected, rel=1e-5)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) < 1e-10
    assert np.linalg.norm(matrix @ vectors, axis=0) ** 2 == pytest.approx(expected, rel=1e-5)


def test_whitening(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), "mine") for i, v in enumerate(vectors)]
    rows += [(7, vectors[7].tolist(), None)] * 40 + [(None, vectors[1].tolist(), None)]
    unusable = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e30] * 6]
    made = spark.createDataFrame(rows + [(900 + i, v, None) for i, v in enumerate(unusable)], "vec_id bigint, embedding array<float>, x string")
    stepped = whitening.with_steps(made)
    model = whitening.fit(stepped, 4)
    found = whitening.with_components(stepped, model).collect()
    assert len(found) == len(rows) and model.n == 300 and model.identity_error < 1e-9
    steps = np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000
    total, centred = steps.sum(axis=0), steps - steps.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    for r in found:
        own = 1 if r["vec_id"] is None else r["vec_id"]
        assert r["white"]["deviation"] == int(((300 * steps[own] - total) ** 2).sum())
        assert np.abs(r["white"]["components"]) == pytest.approx(np.abs(expected[own]), abs=1e-8)
    assert model.explained == pytest.approx(values[:-5:-1] / values.sum())
    one = whitening.with_steps(made.where("vec_id = 7"))
    for few, left in ((made.limit(0), 0), (one, 41)):
        few = few if "x" in few.columns and left else whitening.with_steps(few)
        assert [len(r["white"]["components"]) for r in whitening.with_components(few, whitening.fit(few)).collect()] == [0] * left


def test_deviations_beyond_64_bits():
    model = whitening.Model(2**32, np.array([0, 0]), np.ones(0), np.ones(0), np.zeros((2, 0)), 0.0)
    assert whitening._deviations(np.array([[1, 0], [0, 0]]), model).to_pylist() == [None, 0]


def test_a_pair_of_terms_can_turn_toxic(spark):
    # Made-up words: "harsh" and "group" are common alone and toxic only together.
    rng = random.Random(8)
    filler = lambda: " ".join(rng.choices(["calm", "river", "stone", "cloud", "green", "paper"], k=6))
    kinds = [("harsh", 0), ("group", 0), ("", 0), ("harsh group", 1)] * 400
    texts = [(i, f"{filler()} {words} {filler()}", toxic) for i, (words, toxic) in enumerate(kinds)]
    made = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    scored = toxicity.with_toxicity(made, toxicity.fit(made, made.select("doc_id", "toxic"))).where(toxicity.held_out())
    found = [(r["toxicity"] >= toxicity.THRESHOLD, r["toxic"] == 1) for r in scored.collect()]
    assert np.mean([a == b for a, b in found]) > 0.97


def test_toxicity(spark, sf001):
    read = lambda name: spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", f"{name}.parquet"))
    documents, labels = read("documents"), read("labels")
    model = toxicity.fit(documents, labels)
    scored = toxicity.with_toxicity(documents, model).where(toxicity.held_out()).join(labels, "doc_id").collect()
    caught = [r["toxicity"] >= toxicity.THRESHOLD for r in scored if r["toxic"] == 1]
    wrong = [r["toxicity"] >= toxicity.THRESHOLD for r in scored if r["toxic"] == 0]
    assert np.mean(caught) > 0.8 and np.mean(wrong) < 0.01
    odd = [(1, None, 1.0), (2, "", None), (3, " 12 \n", None), (None, "long " * 200_000, None), (1, None, None)]
    made = spark.createDataFrame(odd, "doc_id bigint, text string, toxicity double")
    found = toxicity.with_toxicity(made, model).collect()
    assert len(found) == 5 and all(0 <= r["toxicity"] < toxicity.THRESHOLD for r in found)
    untaught = toxicity.fit(documents.limit(0), labels)
    assert toxicity.with_toxicity(made.limit(0), untaught).count() == 0
    assert toxicity.with_toxicity(made, untaught).select(F.max("toxicity")).first()[0] < toxicity.THRESHOLD
