"""Quality rules on repetition, from a suffix array of each text.

The suffixes of a text, taken word by word, are sorted by prefix doubling.
Neighbours in that order share the longest prefixes, so the intervals of the
longest-common-prefix array are the maximal repeated passages.  The spans of
all repeats of ``MIN_REPEAT`` words or more are united; a text fails if they
cover more than ``MAX_COVERED`` of its words, or if one repeat is longer than
``MAX_REPEAT`` of them.  Shorter repeats are ordinary phrases.  Of clean prose
(the longer docstrings of Python's standard library and numpy) about one text
in a hundred exceeds either limit.

Suffixes of many texts are sorted together: the first sorting key holds the
text, so equal prefixes always belong to one text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import send_package
from marketlens.llm.words import Words, mix, prefix_sums, span_hashes, word_slices

MIN_REPEAT = 10
MAX_COVERED = 0.2
MAX_REPEAT = 0.1
MIN_WORDS = 50
PHRASE = 3
MAX_PHRASE_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat"]
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def suffix_array(words: Words) -> np.ndarray:
    """All suffixes of all texts in an order that keeps shared prefixes together."""
    n = len(words.hashes)
    text = words.text_of()
    end = words.first[1:][text]
    rank = np.zeros(n, dtype=np.int64)
    active = np.arange(n)
    key = mix(words.hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    step = 0
    while len(active):
        if step:
            after = active + step
            inside = after < end[active]
            follower = np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
            key = rank[active] * (n + 1) + follower
        order = np.argsort(key)
        active, key = active[order], key[order]
        at = np.arange(len(active))
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.maximum.accumulate(np.where(new, at, 0))
        if step:  # a group is split in place: its first suffix keeps the rank
            old = rank[active]
            first = np.maximum.accumulate(np.where(np.concatenate([[True], old[1:] != old[:-1]]), at, 0))
            rank[active] = old + group - first
        else:
            rank[active] = group
        alone = new & np.concatenate([new[1:], [True]])
        active = active[~alone]
        step = 2 * step or 1
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes


def shared_prefixes(words: Words, suffixes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours ``a``, ``b`` in suffix order with the length of their common
    prefix, where it is ``least`` words or more."""
    sums = prefix_sums(words.hashes)
    end = words.first[1:][words.text_of()]
    a, b = suffixes[:-1], suffixes[1:]
    fits = (a + least <= end[a]) & (b + least <= end[b]) & (end[a] == end[b])
    a, b = a[fits], b[fits]
    same = span_hashes(sums, a, a + least) == span_hashes(sums, b, b + least)
    a, b = a[same], b[same]
    length = np.full(len(a), least, dtype=np.int64)
    room = end[a] - np.maximum(a, b)
    step = 1 << int(max(room.max(initial=1), 1)).bit_length()
    while step:
        more = np.flatnonzero(length + step <= room)
        x, y = a[more] + length[more], b[more] + length[more]
        more = more[span_hashes(sums, x, x + step) == span_hashes(sums, y, y + step)]
        length[more] += step
        step //= 2
    return a, b, length


def _covered(n: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which of ``n`` words lie in a span."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _duplicate_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(words.data == 10)
    text_starts, text_ends = words.offsets[:-1], words.offsets[1:]
    starts = np.concatenate([text_starts, breaks + 1])
    ends = np.concatenate([breaks, text_ends])
    text_of_break = np.searchsorted(words.offsets, breaks, side="right") - 1
    text = np.concatenate([np.arange(len(text_starts)), text_of_break])
    order = np.lexsort((starts, text))
    starts, text = starts[order], text[order]
    ends = ends[np.lexsort((ends, np.concatenate([text_of_break, np.arange(len(text_starts))])))]
    spoken = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, text = starts[spoken], ends[spoken], text[spoken]
    key = mix(span_hashes(words.sums, starts, ends) + text.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(key[order][1:] == key[order][:-1]) + 1
    return np.bincount(text[order][again], minlength=len(text_starts))


def measure(words: Words) -> np.ndarray:
    """One row of ``_MEASURES`` for each text."""
    n = len(words.hashes)
    solid = np.zeros(len(words.data) + 1, dtype=np.int64)
    solid[words.starts] += 1
    solid[words.ends] -= 1
    letters = (np.cumsum(solid[:-1]) > 0) & ((words.data & 0xC0) != 0x80)
    a, b, length = shared_prefixes(words, suffix_array(words), PHRASE)
    pairs = np.concatenate([a, b])
    phrases = _covered(n, pairs, np.full(len(pairs), PHRASE))
    long = length >= MIN_REPEAT
    a, b, length = a[long], b[long], length[long]
    repeats = _covered(n, np.concatenate([a, b]), np.concatenate([length, length]))
    longest = np.zeros(words.high - words.low, dtype=np.int64)
    np.maximum.at(longest, words.text_of()[a], length)
    return np.stack([
        np.diff(words.first), _per_text(letters, words.offsets), _per_text(_IS_SYMBOL[words.data], words.offsets),
        _duplicate_lines(words), _per_text(phrases, words.first), _per_text(repeats, words.first), longest,
    ], axis=1)


def _measures(text: pa.Array) -> pa.Array:
    rows = [np.zeros((0, len(_MEASURES)), dtype=np.int64), *(measure(words) for words in word_slices(text))]
    return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(rows).T], _MEASURES)


def with_quality(documents: DataFrame) -> DataFrame:
    """Add the measures of each text, ``base_failed`` and ``kept``.

    ``word_chars`` counts characters in words, ``n_symbols`` the characters
    ``SYMBOLS``, ``n_dup_lines`` lines with a word that equal an earlier line,
    ``n_repeat_words`` words in phrases of three words found twice or more.
    ``base_failed`` is true below ``MIN_WORDS`` words or when such phrases
    cover more than half of them; ``kept`` needs the repetition limits too.
    A NULL or empty text has no words and fails.  Other columns stay.
    """
    send_package(documents.sparkSession)
    measures = F.arrow_udf(_measures, "struct<" + ",".join(f"{m}:bigint" for m in _MEASURES) + ">")
    measured = documents.withColumn("__m", measures("text"))
    measured = measured.withColumns({m: F.col(f"__m.{m}") for m in _MEASURES}).drop("__m")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_PHRASE_PERCENT * F.col("n_words"))
    calm = (F.col("n_covered") <= MAX_COVERED * F.col("n_words")) & (F.col("longest_repeat") <= MAX_REPEAT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & calm)
