"""Removing passages that repeat an earlier document, word for word.

Every run of ``window`` words is an edge of a de Bruijn graph over the corpus.
Edges are never listed one by one.  Each carries a landmark, the smallest hash
among its ``landmark``-word runs, and neighbouring edges with the same landmark
form a path that is kept as one row (document, position, length and a hash of
all its words).  Equal edges have equal landmarks, so:

1. Landmarks seen in one document only are dropped; that is nearly all of them.
2. A landmark whose rows all hold the same path does not branch.  The path is
   then repeated as a whole, and its first document decides for all its edges.
3. Where paths branch, each distinct path is read back once at its source
   coordinates (first document and position) and opened into its edges; the
   first document of each edge follows from the paths that hold it.

The repeated stretches are joined to the documents at the end.  All joins are
on hashes and all groups are combined before they are shuffled, so a passage
held by a third of all documents costs one row for each task and document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import saved, send_package
from marketlens.llm.words import Words, prefix_sums, span_hashes, word_slices

WINDOW = 50
LANDMARK = 16

_PATHS = "array<struct<landmark:bigint,path:bigint,start:int,edges:int>>"
_EDGES = "array<struct<path:bigint,place:int,edge:bigint>>"
_LAST = 2**63 - 1


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    low, span = values, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    count = len(values) - width + 1
    return np.minimum(low[:count], low[width - span : width - span + count])


def _paths_of(words: Words, window: int, landmark: int) -> tuple[np.ndarray, ...]:
    """Text, landmark, path hash, first word and edges of each path."""
    n = len(words.hashes)
    if n < window:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none
    sums = prefix_sums(words.hashes)
    at = np.arange(n - landmark + 1)
    lowest = _sliding_min(span_hashes(sums, at, at + landmark), window - landmark + 1)
    text = words.text_of()
    whole = text[: n - window + 1] == text[window - 1 :]
    new = whole.copy()
    new[1:] &= (lowest[1:] != lowest[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(new)
    edges = np.bincount(np.cumsum(new)[whole] - 1, minlength=len(starts))
    paths = span_hashes(sums, starts, starts + edges + window - 1)
    return text[starts], lowest[starts].view(np.int64), paths.view(np.int64), starts - words.first[text[starts]], edges


def _list_array(rows: np.ndarray, n_rows: int, fields: dict[str, pa.Array]) -> pa.Array:
    """A list of structs for each row; ``rows`` ascends."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(fields.values()), list(fields)))


def _find_paths(window: int, landmark: int):
    @F.arrow_udf(_PATHS)
    def paths(text: pa.Array) -> pa.Array:
        found = [[np.zeros(0, dtype=np.int64)] * 5]
        for words in word_slices(text):
            row, *rest = _paths_of(words, window, landmark)
            found.append([row + words.low, *rest])
        row, marks, path, start, edges = (np.concatenate(x) for x in zip(*found))
        return _list_array(row, len(text), {
            "landmark": pa.array(marks), "path": pa.array(path),
            "start": pa.array(start.astype(np.int32)), "edges": pa.array(edges.astype(np.int32)),
        })

    return paths


def _open_paths(window: int):
    @F.arrow_udf(_EDGES)
    def edges(text: pa.Array, sources: pa.Array) -> pa.Array:
        bounds = np.asarray(sources.offsets)
        path, start, count = (np.asarray(sources.values.field(k)) for k in ("path", "start", "edges"))
        found = [[np.zeros(0, dtype=np.int64)] * 4]
        for words in word_slices(text):
            own = slice(bounds[words.low], bounds[words.high])
            row = np.repeat(np.arange(words.low, words.high), np.diff(bounds[words.low : words.high + 1]))
            n = count[own].astype(np.int64)
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = np.repeat(words.first[row - words.low] + start[own], n) + place
            hashes = span_hashes(prefix_sums(words.hashes), at, at + window)
            found.append([np.repeat(row, n), np.repeat(path[own], n), place, hashes.view(np.int64)])
        row, path, place, hashes = (np.concatenate(x) for x in zip(*found))
        return _list_array(row, len(text), {
            "path": pa.array(path), "place": pa.array(place.astype(np.int32)), "edge": pa.array(hashes),
        })

    return edges


def _cut_spans(window: int):
    @F.arrow_udf("struct<text:string,n_words:bigint,n_removed:bigint>")
    def cut(text: pa.Array, repeats: pa.Array) -> pa.Array:
        bounds = np.asarray(repeats.offsets)
        start, edges = (np.asarray(repeats.values.field(k)) for k in ("start", "edges"))
        kept, n_words, n_removed = [], [], []
        for words in word_slices(text):
            own = slice(bounds[words.low], bounds[words.high])
            row = np.repeat(np.arange(words.high - words.low), np.diff(bounds[words.low : words.high + 1]))
            begin = words.first[row] + start[own]
            depth = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(depth, begin, 1)
            np.add.at(depth, begin + edges[own] + window - 1, -1)
            stays = np.cumsum(depth[:-1]) == 0
            data = words.data.tobytes()
            for i in range(words.high - words.low):
                first, last = words.first[i], words.first[i + 1]
                own_words = data[words.offsets[i] : words.offsets[i + 1]].split()
                left = [own_words[k] for k in np.flatnonzero(stays[first:last])]
                kept.append(b" ".join(left).decode())
                n_words.append(last - first)
                n_removed.append(last - first - len(left))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            ["text", "n_words", "n_removed"],
        )

    return cut


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, landmark: int = LANDMARK) -> DataFrame:
    """Remove each word covered by ``window`` words that an earlier document also holds.

    Earlier means a smaller ``doc_id``; a NULL ``doc_id`` counts as the last.
    Windows are judged on the texts as given.  All columns of ``documents``
    are returned; ``text`` becomes the words left, joined by single spaces,
    and ``n_words`` and ``n_removed`` are added (or replaced).  A NULL or
    empty text has no words and becomes empty.  Rows that repeat one
    ``doc_id`` never remove each other's words.
    """
    send_package(documents.sparkSession)
    rows = documents.withColumns({
        "__order": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)),
        "__key": F.xxhash64("doc_id", "text"),
    })
    texts = rows.select("__order", "__key", F.coalesce("text", F.lit("")).alias("__text"))
    paths = texts.select("__order", "__key", F.inline(_find_paths(window, landmark)("__text")))

    first_seen = paths.groupBy("landmark").agg(F.min("__order").alias("first"), F.max("__order").alias("last"))
    shared = first_seen.where("first < last").select("landmark", "first")
    repeats = saved(paths.join(shared, "landmark"), "repeated-paths")

    forks = repeats.groupBy("landmark").agg((F.min("path") != F.max("path")).alias("branches"))
    marked = repeats.join(forks, "landmark")
    straight = marked.where("NOT branches AND first < __order").select("__order", "__key", "start", "edges")

    branching = marked.where("branches").select("__order", "__key", "path", "start", "edges")
    sources = (
        branching.groupBy("path").agg(F.min(F.struct("__order", "__key", "start", "edges")).alias("at"))
        .select("path", "at.*")
        .groupBy("__order", "__key").agg(F.collect_list(F.struct("path", "start", "edges")).alias("sources"))
    )
    opened = saved(
        texts.dropDuplicates(["__order", "__key"]).join(sources, ["__order", "__key"])
        .select("__order", F.inline(_open_paths(window)("__text", "sources"))),
        "opened-paths",
    )
    edge_first = opened.groupBy("edge").agg(F.min("__order").alias("first"))
    path_edges = opened.join(edge_first, "edge").groupBy("path").agg(
        F.collect_list(F.struct("place", "first")).alias("found")
    )
    forked = (
        branching.select("__order", "__key", "path", "start").join(path_edges, "path")
        .select("__order", "__key", "start", F.inline("found"))
        .where("first < __order")
        .select("__order", "__key", (F.col("start") + F.col("place")).alias("start"), F.lit(1).alias("edges"))
    )
    spans = (
        straight.unionByName(forked).groupBy("__order", "__key")
        .agg(F.collect_list(F.struct("start", "edges")).alias("__spans"))
    )
    none = F.array().cast("array<struct<start:int,edges:int>>")
    joined = rows.join(spans, ["__order", "__key"], "left")
    cut = _cut_spans(window)(F.coalesce("text", F.lit("")), F.coalesce("__spans", none))
    return (
        joined.withColumn("__cut", cut)
        .withColumns({c: F.col(f"__cut.{c}") for c in ("text", "n_words", "n_removed")})
        .drop("__order", "__key", "__spans", "__cut")
    )
