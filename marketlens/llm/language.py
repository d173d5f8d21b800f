"""Telling the language of texts with averaged subword embeddings.

A text is the average of the embeddings of its byte n-grams (3 and 4 bytes,
white space folded into one boundary mark), hashed into ``BUCKETS`` rows; a
linear softmax layer turns the average into a probability for each language.
Both are trained together by stochastic gradient descent in numpy on a bounded
sample of labelled documents.  Since the layer is linear, the trained model
folds into one table with a score for each bucket and language, and reading a
text costs a few table lookups for each byte.

Held-out documents of the sample calibrate the result: a temperature makes the
scores behave as probabilities.  These only compare the learned languages, so a
text in another one can score high.  A second measure, the familiarity, tells
how common the n-grams of a text are in the language it was given.  A text is
rejected if its score or its familiarity is clearly below that of held-out
texts of its length; their beginnings stand for short texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import send_package
from marketlens.llm.words import WHITE_SPACE, text_buffers

BUCKETS = 1 << 16
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 400
EPOCHS = 6
USUAL_SHARE = 0.98  # of correct answers; they span the usual range
SLACK = 1.0  # how far below that range a text may lie, as a part of its width
LENGTHS = tuple(4 << k for k in range(9))  # characters
LEAST_TEXTS = 20  # to calibrate a length
UNDETERMINED = "und"
_SLICE = 1 << 20
_TOLD = "struct<lang_pred:string,score:double,accepted:boolean>"
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[list(WHITE_SPACE)] = 32
_FOLD[65:91] += 32


class Model(NamedTuple):
    languages: tuple[str, ...]
    table: np.ndarray  # BUCKETS rows of one score for each language
    bias: np.ndarray
    temperature: float
    familiar: np.ndarray  # log of how common each bucket is in each language, 0 if as in random bytes
    limits: np.ndarray  # rows of log2 of the n-grams in a text, least log-odds of the score, least familiarity


def _buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """The bucket of the n-gram beginning at each byte, for each length."""
    folded = _FOLD[data]
    three = folded[:-2] | folded[1:-1] << np.uint32(8) | folded[2:] << np.uint32(16)
    for grams in (three, three[:-1] | folded[3:] << np.uint32(24)):
        yield (grams * np.uint32(2654435761)) >> np.uint32(32 - 16)


def text_buckets(text: str) -> np.ndarray:
    data = np.frombuffer(f" {text} ".encode(), dtype=np.uint8)
    return np.concatenate(list(_buckets(data))) if len(data) > 3 else np.zeros(0, dtype=np.uint32)


def train(texts: list[str], labels: list[str], seed: int = 7) -> Model:
    """Fit on four fifths of the texts and calibrate on the rest."""
    languages = tuple(sorted(set(labels)))
    target = np.array([languages.index(label) for label in labels], dtype=np.int64)
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    counted = []
    for text in texts:
        found, times = np.unique(text_buckets(text).astype(np.int32), return_counts=True)
        counted.append((found, (times / max(times.sum(), 1)).astype(np.float32)[:, None]))
    order = rng.permutation(len(texts))
    tuning, fitting = order[: len(order) // 5], order[len(order) // 5 :]
    steps = EPOCHS * max(len(fitting), 1)
    for step in range(EPOCHS * len(fitting)):
        if step % len(fitting) == 0:
            rng.shuffle(fitting)
        k = fitting[step % len(fitting)]
        rows, share = counted[k]
        mean = (embeddings[rows] * share).sum(axis=0)
        scores = mean @ layer + bias
        error = np.exp(scores - scores.max())
        error /= error.sum()
        error[target[k]] -= 1
        rate = np.float32(0.5 * (1 - step / steps))
        back = layer @ error
        layer -= rate * np.outer(mean, error)
        bias -= rate * error * np.float32(0.1)
        # The average spreads a step thinly over many rows, so they take a larger one.
        embeddings[rows] -= rate * 20 * share * back
    table = embeddings @ layer
    logits = np.array([(table[counted[k][0]] * counted[k][1]).sum(axis=0) + bias for k in tuning])
    temperature = _temperature(logits.reshape(-1, len(languages)), target[tuning])
    common = np.zeros((BUCKETS, len(languages)))
    for k in fitting:
        common[counted[k][0], target[k]] += counted[k][1][:, 0]
    common /= np.maximum(common.sum(axis=0), 1e-9)
    familiar = np.log((common * BUCKETS + 0.1) / 1.1).astype(np.float16)
    model = Model(languages, table.astype(np.float32), bias, temperature, familiar, np.zeros((0, 3)))
    return model._replace(limits=_limits(model, [texts[k] for k in tuning], target[tuning]))


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _temperature(logits: np.ndarray, target: np.ndarray) -> float:
    if not len(logits):
        return 1.0
    options = np.geomspace(0.3, 10, 41)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(target)), target] + 1e-9).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def _log_odds(score: np.ndarray) -> np.ndarray:
    return np.log(score + 1e-9) - np.log(1 - score + 1e-9)


def _limits(model: Model, texts: list[str], target: np.ndarray) -> np.ndarray:
    """The least values of texts of each length that are told correctly."""
    limits = []
    for length in LENGTHS:
        long = [k for k, text in enumerate(texts) if len(text) >= length]
        best, score, familiarity, grams = measure_batch(pa.array([texts[k][:length] for k in long], pa.string()), model)
        right = best == target[long]
        if right.sum() >= LEAST_TEXTS:
            values = np.stack([_log_odds(score), familiarity], axis=1)[right]
            low, middle = np.quantile(values, [1 - USUAL_SHARE, 0.5], axis=0)
            limits.append([np.log2(np.median(grams[right])), *(low - SLACK * (middle - low))])
    return np.array(limits).reshape(-1, 3)


def measure_batch(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Index of the best language, its score, the familiarity and the number of
    n-grams for each text of a column."""
    data, offsets = text_buffers(texts)
    sums = np.zeros((len(texts), len(model.languages)))
    counts = np.zeros(len(texts))
    best = np.zeros(len(texts), dtype=np.int64)
    score, familiarity = np.zeros(len(texts)), np.zeros(len(texts))
    low = 0
    while low < len(texts):
        high = max(int(np.searchsorted(offsets, offsets[low] + _SLICE, side="right")) - 1, low + 1)
        # Each text is set off by a blank on either side, as in training.
        inner = data[offsets[low] : offsets[high]]
        bounds = offsets[low : high + 1] - offsets[low]
        spaced = np.insert(inner, np.repeat(bounds, 2)[1:-1], 32)
        first = bounds + 2 * np.arange(high - low + 1)
        parts = []
        for buckets in _buckets(spaced):
            size = len(spaced) - len(buckets) + 1
            since = np.minimum(first[:-1], len(buckets))
            until = np.maximum(first[1:] - size + 1, since)
            for k in range(len(model.languages)):
                sums[low:high, k] += _span_sums(model.table[:, k][buckets], since, until)
            counts[low:high] += until - since
            parts.append((buckets, since, until))
        grams = np.maximum(counts[low:high], 1)
        scores = _softmax((sums[low:high] / grams[:, None] + model.bias) / model.temperature)
        best[low:high], score[low:high] = scores.argmax(axis=1), scores.max(axis=1)
        told = np.repeat(best[low:high], np.diff(first))
        for buckets, since, until in parts:
            familiarity[low:high] += _span_sums(model.familiar[buckets, told[: len(buckets)]], since, until) / grams
        low = high
    return best, score, familiarity, counts


def _span_sums(values: np.ndarray, since: np.ndarray, until: np.ndarray) -> np.ndarray:
    running = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return running[until] - running[since]


def predict_batch(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the best language, its score and whether to accept it for each text of a column."""
    best, score, familiarity, grams = measure_batch(texts, model)
    if not len(model.limits):
        return best, score, np.ones(len(best), dtype=bool)
    length, least_odds, least_familiarity = model.limits.T
    own = np.log2(np.maximum(grams, 1))
    accepted = (_log_odds(score) >= np.interp(own, length, least_odds)) & (familiarity >= np.interp(own, length, least_familiarity))
    return best, score, accepted


def labelled_sample(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """About ``per_language`` texts of every language, chosen by a hash of the id."""
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    grain = 1 << 30
    # One row for each language.
    shares = labelled.groupBy("lang").count().select(
        "lang", F.least(F.lit(grain), F.lit(grain * per_language) / F.col("count")).alias("drawn")
    )
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(grain))
    rows = labelled.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang").where(draw < F.col("drawn")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the ids, never learned from; a NULL id is not in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def with_language(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    Only the text is read.  A text that is NULL or has no letter is ``und``
    with score 0 and not accepted.  Other columns and all rows stay.
    """
    send_package(documents.sparkSession)

    @F.arrow_udf(_TOLD)
    def predict(text: pa.Array) -> pa.Array:
        best, score, accepted = predict_batch(text, model)
        names = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(accepted)], ["lang_pred", "score", "accepted"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    known = lettered if model.languages else F.lit(False)
    told = documents.withColumn("__told", predict("text") if model.languages else F.lit(None).cast(_TOLD))
    return told.withColumns({
        "lang_pred": F.when(known, F.col("__told.lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(known, F.col("__told.score")).otherwise(0.0),
        "accepted": F.when(known, F.col("__told.accepted")).otherwise(False),
    }).drop("__told")


def fit(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Train on documents outside the held-out fifth."""
    texts, labels = labelled_sample(documents.where(~held_out()), per_language)
    nothing = np.zeros((BUCKETS, 0), np.float32)
    return train(texts, labels) if texts else Model((), nothing, np.zeros(0), 1.0, nothing, np.zeros((0, 3)))
