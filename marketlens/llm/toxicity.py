"""Scoring texts for toxicity with a factorization machine.

A text is the set of its terms: each word, its first four and its first six
bytes (so that an inflected word shares a term with its stem), hashed into
``BUCKETS``.  The score of a set is a bias, a weight for each term, and for
each pair of terms the product of their factor vectors.  The pairs catch what
single terms can't, such as a harsh word that hurts only beside the mention of
a group.

Term weights are learned with a penalty that keeps all but the telling terms at
zero; only terms with a weight have factors.  The model is therefore small, and
most words of a text are passed over after one table lookup.

The model learns from a sample of ``SAMPLE`` labelled documents, turned into
term sets by Spark before they are collected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import send_package
from marketlens.llm.words import prefix_sums, span_hashes, text_slices

BUCKETS = 1 << 20
FACTORS = 4
SAMPLE = 8_000
EPOCHS = 5
THRESHOLD = 0.3
BEGINNINGS = (4, 6)  # bytes
RATE = 0.6
PENALTY = 3.0  # the gradient that a term must gather before it gets a weight
SHRINK = 0.01

_FOLD = np.zeros(256, dtype=np.uint64)  # letters in lower case, all else zero
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_SPREAD = np.random.default_rng(13).integers(0, 2**64, 256, dtype=np.uint64)


class Model(NamedTuple):
    """Terms with a weight, in ascending order, and what was learned of them."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray  # one row for each term


def slice_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms of the texts at ``offsets`` in ``data``, and each one's text.
    A term can occur more than once in a text."""
    folded = _FOLD[data]
    solid = folded > 0
    before = np.concatenate([[False], solid[:-1]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False  # a word never runs over into the next text
    starts = np.flatnonzero(solid & ~before)
    after = np.concatenate([solid[1:] & before[1:], [False]])
    ends = np.flatnonzero(solid & ~after) + 1
    sums = prefix_sums(_SPREAD[folded.astype(np.int64)])
    text = np.searchsorted(offsets, starts, side="right") - 1
    hashed = [span_hashes(sums, starts, ends)]
    for size in BEGINNINGS:
        hashed.append(span_hashes(sums, starts, np.minimum(starts + size, ends)) ^ np.uint64(size))
    shift = np.uint64(64 - (BUCKETS.bit_length() - 1))
    return np.concatenate(hashed) >> shift, np.tile(text, len(hashed))


def train(sets: list[np.ndarray], toxic: np.ndarray, seed: int = 13) -> Model:
    """Fit to term sets and their labels (0 or 1) by stochastic gradient descent."""
    rng = np.random.default_rng(seed)
    gathered, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)
    factors = rng.normal(0, 0.02, (BUCKETS, FACTORS)).astype(np.float32)
    steps = np.ones((BUCKETS, 1), dtype=np.float32)
    share = float(np.clip(np.mean(toxic), 0.001, 0.999)) if len(toxic) else 0.001
    bias = np.log(share / (1 - share))

    def weights_of(terms):
        z = gathered[terms]
        return np.where(np.abs(z) > PENALTY, -(z - np.sign(z) * PENALTY) / ((1 + np.sqrt(squares[terms])) / RATE + SHRINK), 0.0)

    for _ in range(EPOCHS):
        for k in rng.permutation(len(sets)):
            terms = sets[k]
            weights = weights_of(terms)
            live = terms[weights != 0]
            own = factors[live]
            total = own.sum(axis=0)
            logit = bias + weights.sum() + 0.5 * float(total @ total - (own * own).sum())
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[k]
            grown = np.sqrt(squares[terms] + error * error)
            gathered[terms] += error - (grown - np.sqrt(squares[terms])) / RATE * weights
            squares[terms] += error * error
            slope = error * (total - own) + SHRINK * own
            steps[live] += (slope * slope).sum(axis=1, keepdims=True)
            factors[live] -= 0.05 * slope / np.sqrt(steps[live])
            bias -= 0.01 * error
    weights = weights_of(np.arange(BUCKETS))
    terms = np.flatnonzero(weights)
    return Model(float(bias), terms, weights[terms], factors[terms].astype(np.float64))


def score_sets(terms: np.ndarray, text: np.ndarray, texts: int, model: Model) -> np.ndarray:
    """The score of each of ``texts`` texts; ``text`` tells whose each term is."""
    if len(model.terms):
        at = np.minimum(np.searchsorted(model.terms, terms), len(model.terms) - 1)
        known = model.terms[at] == terms
        pairs = np.unique(text[known] * len(model.terms) + at[known])  # each term of a text once
        text, at = np.divmod(pairs, len(model.terms))
    else:
        text = at = np.zeros(0, dtype=np.int64)
    logit = model.bias + np.bincount(text, model.weights[at], texts)
    for factor in model.factors[at].T:
        logit += 0.5 * (np.bincount(text, factor, texts) ** 2 - np.bincount(text, factor * factor, texts))
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the ids, never learned from; a NULL id is not in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _term_set(text: pa.Array) -> pa.Array:
    sets: list[np.ndarray] = []
    for _, data, offsets in text_slices(text):
        terms, owner = slice_terms(data, offsets)
        pairs = np.unique(owner * BUCKETS + terms.astype(np.int64))
        bounds = np.searchsorted(pairs, np.arange(len(offsets)) * BUCKETS)
        sets += [pairs[a:b] % BUCKETS for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.array([s.astype(np.int32) for s in sets], pa.list_(pa.int32()))


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``labels`` (doc_id, toxic) of documents outside the held-out quarter.

    At most about ``sample`` documents are used, chosen by a hash of the id.  A
    document labelled more than once counts as toxic if any label says so.
    """
    send_package(documents.sparkSession)
    known = labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    known = known.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    grain = 1 << 30
    share = min(1.0, sample / max(known.count(), 1))
    # About ``sample`` ids, so they may be broadcast.
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(grain)) < int(grain * share)).limit(2 * sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "toxic", F.arrow_udf(_term_set, "array<int>")("text").alias("terms")).toArrow().sort_by("doc_id")
    sets = [np.asarray(terms.values) for terms in rows.column("terms")]
    return train(sets, rows.column("toxic").to_numpy().astype(np.float64))


def with_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity``, the chance (0 to 1) that a text is toxic.

    Only the text is read, whole.  A text that is NULL or has no word gets the
    score of a text without telling terms.  All rows and other columns stay; a
    column named ``toxicity`` is replaced.
    """
    send_package(documents.sparkSession)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for _, data, offsets in text_slices(text):
            parts.append(score_sets(*slice_terms(data, offsets), len(offsets) - 1, model))
        return pa.array(np.concatenate(parts))

    return documents.withColumn("toxicity", score("text"))
