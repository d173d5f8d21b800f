"""Finding test items that leaked into documents.

Items are short and documents long, so the similarity of a whole document and
an item says little.  What counts is containment: the share of an item's word
shingles that the document holds.  The search follows the idea of partitioning
by size.  Items fall into classes by their number of shingles, the largest of a
class being twice the smallest.  For each class a document is seen as windows
of twice the class's upper size, half overlapping, so that any passage as long
as an item lies whole within one window, and the window's MinHash signature is
comparable with the item's.  One equal minimum makes a candidate; with
``HASHES`` functions fewer than one passage in 10,000 at the containment limit
is missed.  Candidates are then verified by exact containment.

A window's minimum can equal an item's only where the text holds the very
shingle that gives the item's minimum, so signatures are computed for texts
that hold one of those shingles and no others.

The items are worked through in blocks of ``BLOCK_ITEMS``, each sent to the
tasks as a few arrays; the documents are read in place, never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import send_package
from marketlens.llm.words import gram_hashes, mix, word_slices

SHINGLE = 5
CONTAINMENT = 0.8
HASHES = 48
BLOCK_ITEMS = 50_000
_MATCHES = "array<struct<item_id:bigint,shared:int,shingles:int>>"
_SEEDS = np.random.default_rng(5).integers(0, 2**64, HASHES, dtype=np.uint64)
_FILTER_BITS = 20
STRETCH = 1 << 16  # shingles


class ItemBlock(NamedTuple):
    """Signatures and shingles of one block of test items."""

    ids: np.ndarray
    shingles: np.ndarray  # distinct shingles, item after item
    bounds: np.ndarray
    classes: np.ndarray  # size class of each item
    minima: np.ndarray  # one row of HASHES minima for each item
    sources: np.ndarray  # the shingles behind all minima, sorted
    filter: np.ndarray  # whether a source has these low bits


def _size_class(shingles: np.ndarray) -> np.ndarray:
    """Class ``c`` holds the sizes above ``2**(c-1)`` up to ``2**c``."""
    return np.ceil(np.log2(np.maximum(shingles, 1))).astype(np.int64)


def build_block(ids: list[int], texts: list[str], shingle: int = SHINGLE) -> ItemBlock:
    sets: list[np.ndarray] = []
    for words in word_slices(pa.array(texts, pa.string())):
        grams, at = gram_hashes(words, shingle)
        bounds = np.searchsorted(at, words.first)
        sets += [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    kept = [k for k, s in enumerate(sets) if len(s)]
    sets = [sets[k] for k in kept]
    minima = np.zeros((len(sets), HASHES), dtype=np.uint64)
    sources = np.zeros((len(sets), HASHES), dtype=np.uint64)
    for k, own in enumerate(sets):
        hashed = mix(own[:, None] ^ _SEEDS)
        minima[k], sources[k] = hashed.min(axis=0), own[hashed.argmin(axis=0)]
    known = np.zeros(1 << _FILTER_BITS, dtype=bool)
    known[sources.ravel() & np.uint64(len(known) - 1)] = True
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    return ItemBlock(
        np.array(ids, dtype=np.int64)[kept], np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64),
        np.concatenate([[0], np.cumsum(sizes)]), _size_class(sizes), minima, np.unique(sources), known,
    )


def _candidates(grams: np.ndarray, block: ItemBlock) -> np.ndarray:
    """Items whose signature meets that of a window of one text's shingles.

    The text is worked through in stretches, each with the windows that begin in it.
    """
    found = [np.zeros(0, dtype=np.int64)]
    longest = 1 << int(block.classes.max(initial=0))
    stretch = max(STRETCH, longest)
    for low in range(0, len(grams), stretch):
        hashed = mix(grams[low : low + stretch + longest, None] ^ _SEEDS)
        for size_class in np.unique(block.classes):
            step = 1 << int(size_class)
            own_hashes = hashed[: stretch + step]
            halves = np.minimum.reduceat(own_hashes, np.arange(0, len(own_hashes), step), axis=0)
            windows = np.minimum(halves[:-1], halves[1:]) if len(halves) > 1 else halves
            items = np.flatnonzero(block.classes == size_class)
            for j in range(HASHES):
                found.append(items[np.isin(block.minima[items, j], windows[:, j])])
    return np.unique(np.concatenate(found))


def match_text(grams: np.ndarray, block: ItemBlock, containment: float) -> list[dict]:
    """Items of which the text holds at least the share ``containment``."""
    own = np.unique(grams)
    matches = []
    for k in _candidates(grams, block):
        item = block.shingles[block.bounds[k] : block.bounds[k + 1]]
        shared = int(np.isin(item, own).sum())
        if shared >= containment * len(item):
            matches.append({"item_id": int(block.ids[k]), "shared": shared, "shingles": len(item)})
    return sorted(matches, key=lambda m: m["item_id"])


def _find_items(block: ItemBlock, shingle: int, containment: float):
    @F.arrow_udf(_MATCHES)
    def find(text: pa.Array) -> pa.Array:
        matches: list[list[dict]] = [[] for _ in range(len(text))]
        for words in word_slices(text):
            grams, at = gram_hashes(words, shingle)
            likely = np.flatnonzero(block.filter[grams & np.uint64(len(block.filter) - 1)])
            likely = likely[np.isin(grams[likely], block.sources)]
            bounds = np.searchsorted(at, words.first)
            for i in np.unique(np.searchsorted(bounds, likely, side="right") - 1):
                matches[words.low + i] = match_text(grams[bounds[i] : bounds[i + 1]], block, containment)
        fields = [pa.field("item_id", pa.int64()), pa.field("shared", pa.int32()), pa.field("shingles", pa.int32())]
        return pa.array(matches, pa.list_(pa.struct(fields)))

    return find


def with_test_items(
    documents: DataFrame,
    items: DataFrame,
    containment: float = CONTAINMENT,
    shingle: int = SHINGLE,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Add ``test_items``: the items each document holds, as (item_id, shared, shingles).

    ``shared`` of the item's distinct ``shingles`` occur in the document; at
    least the share ``containment`` does.  An item of fewer words than a shingle
    is one shingle of its own length.  Every column and row of ``documents``
    stays.  Texts and items that are NULL or have no words match nothing, as do
    items without an id.  An item listed twice is reported twice.
    """
    send_package(documents.sparkSession)
    known = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("bigint"), "text")
    blocks = -(-known.count() // block_items)
    out = documents.withColumn("test_items", F.array().cast(_MATCHES))
    for k in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        by_size: dict[int, list] = {}
        for row in rows:
            by_size.setdefault(min(len(row["text"].encode().split()), shingle), []).append(row)
        by_size.pop(0, None)
        for size, same in by_size.items():
            block = build_block([r["item_id"] for r in same], [r["text"] for r in same], size)
            out = out.withColumn("test_items", F.concat("test_items", _find_items(block, size, containment)(F.col("text"))))
    return out


def leaked_items(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row for each document and test item found in it."""
    found = with_test_items(documents, items, containment).where(F.size("test_items") > 0)
    return found.select("doc_id", F.explode("test_items").alias("item")).select(
        "doc_id", "item.*", (F.col("item.shared") / F.col("item.shingles")).alias("containment")
    )


def without_test_items(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that hold no test item."""
    return with_test_items(documents, items, containment).where(F.size("test_items") == 0).drop("test_items")
