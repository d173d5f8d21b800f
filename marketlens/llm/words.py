"""Words of Arrow text columns as numpy arrays of 64-bit hashes.

A word is a run of bytes other than the ASCII white space characters (tab to
carriage return, and the space).  Hashes come from prefix sums, so a span of
any length costs the same: with ``S[i]`` the sum of ``salt(x_j) * P**j`` over
``j < i`` (modulo 2**64), the span ``[a, b)`` has the value
``(S[b] - S[a]) * P**-a``, which does not depend on where the span stands.
The same sums serve words (spans of bytes) and n-grams (spans of words).

Texts are worked through in slices of about ``SLICE_BYTES``, which bounds the
memory of a task whatever the number and length of the rows in a batch.  A
text longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
KEPT_POWERS = 1 << 21
WHITE_SPACE = b"\t\n\x0b\x0c\r "

_BASE = 0x9E3779B97F4A7C15
_SALT = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=np.uint64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


class Words(NamedTuple):
    """The words of consecutive texts ``[low, high)`` of a column."""

    low: int
    high: int
    data: np.ndarray  # bytes of the texts
    sums: np.ndarray  # prefix sums of the bytes
    offsets: np.ndarray  # where each text begins in data, and the end
    starts: np.ndarray  # where each word begins in data
    ends: np.ndarray
    first: np.ndarray  # each text's first word, and the number of words
    hashes: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text (counted from ``low``) that holds each word."""
        return np.repeat(np.arange(self.high - self.low), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; only tables of a usual size are kept."""
    global _powers, _inverses
    if len(_powers) >= n:
        return _powers, _inverses
    size = 1 << int(n - 1).bit_length() if n <= KEPT_POWERS else n
    step = np.full(size, _BASE, dtype=np.uint64)
    back = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
    step[0] = back[0] = 1
    powers, inverses = np.cumprod(step), np.cumprod(back)
    if n <= KEPT_POWERS:
        _powers, _inverses = powers, inverses
    return powers, inverses


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """``S`` for a row of uint64 values, one longer than the row."""
    powers, _ = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``[start, end)`` of the row behind ``sums``."""
    _, inverses = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of
    each one's first word."""
    counts = np.diff(words.first)
    inside = np.ones(len(words.hashes), dtype=bool)
    last = words.first[1:]
    for back in range(1, size):  # the last size - 1 words of a text start no run
        inside[(last - back)[counts >= back]] = False
    at = np.flatnonzero(inside)
    return span_hashes(prefix_sums(words.hashes), at, at + size), at


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column and each text's offset; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data, offsets


def words_of(data: np.ndarray, offsets: np.ndarray, low: int = 0) -> Words:
    """Split the texts lying at ``offsets`` in ``data`` into words."""
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    solid = _IS_WORD[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]  # a word never runs over into the next text
    stops[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = prefix_sums(_SALT[data])
    first = np.searchsorted(starts, offsets)
    return Words(
        low, low + len(offsets) - 1, data, sums, offsets, starts, ends, first, span_hashes(sums, starts, ends)
    )


def text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(low, data, offsets)`` of the texts from number ``low`` on, slice by
    slice, every text whole: text ``low + i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    data, offsets = text_buffers(texts)
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + slice_bytes, side="right")) - 1
        high = min(max(high, low + 1), rows)
        yield low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def word_slices(texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a column, slice by slice, every text whole."""
    for low, data, offsets in text_slices(texts, slice_bytes):
        yield words_of(data, offsets, low)
