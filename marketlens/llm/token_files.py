"""Writing documents as compact token files and reading them back.

A token file holds blocks.  Within a block the token ids are renumbered by
frequency, most frequent first, and the new numbers are written with as many
bytes as they need (one to four).  The lengths stand apart, two bits each, in
control bytes, so a block is decoded by looking its control bytes up in a table
and moving all data bytes at once.  Each block carries its own table of ids by
rank, so it can be read alone.  The container is Parquet, which Spark can write
to any store.

Documents lie in ascending order of ``doc_id`` over all files.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlens.llm.shared import send_package
from marketlens.llm.words import WHITE_SPACE, prefix_sums, span_hashes, text_slices

BLOCK_IDS = 1 << 20
REMEMBERED = 1_000_000
PIECES_AT_ONCE = 500
LONG_BYTES = 1 << 22

BLOCKS = (
    "file int, block int, ids_before bigint, doc_ids array<bigint>, n_tokens array<int>, "
    "ids_by_rank binary, control binary, data binary"
)
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
_PLACES = np.arange(4, dtype=np.uint8)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``(ids_by_rank, control, data)`` of an array of unsigned 32-bit ids.

    Takes memory in proportion to the largest id, a tokenizer's vocabulary.
    """
    counts = np.bincount(ids, minlength=1)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), dtype=np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    ranks = rank_of[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    padded[: len(ids)] = extra
    control = padded.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[_PLACES <= extra[:, None]]
    return by_rank.astype("<u4").tobytes(), control.sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def decode_ids(n: int, ids_by_rank: bytes, control: bytes, data: bytes) -> np.ndarray:
    """The ``n`` ids that ``encode_ids`` was given."""
    lengths = _LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:n]
    ranks = np.zeros((n, 4), dtype=np.uint8)
    ranks[_PLACES < lengths[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return np.frombuffer(ids_by_rank, dtype="<u4")[ranks.view("<u4").reshape(-1)]


class PieceEncoder:
    """Encodes texts piece by piece, remembering pieces.

    This suits tokenizers that fold case, drop white space and set letters,
    digits and punctuation apart before anything else, as word-level BPE does.
    A text's ids are then those of its pieces in order.  Pieces are known by
    64-bit hashes, so the tokenizer itself sees each piece once and all else is
    array work.  The memory is bounded: some 40 MB of arrays for ``REMEMBERED`` pieces.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.ends_word = _tokenizer(definition)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)  # ascending
        self.first, self.count = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)  # where each piece's ids lie
        self.ids = np.zeros(0, dtype=np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts at ``offsets`` in ``data``, and how many each text has."""
        if len(data) > LONG_BYTES and len(offsets) == 2:
            # White space yields no ids, so a long text is encoded in parts that end there.
            blank = np.flatnonzero(_IS_BLANK[data])
            wanted = np.searchsorted(blank, np.arange(LONG_BYTES, len(data), LONG_BYTES))
            cuts = np.unique([0, *blank[wanted[wanted < len(blank)]].tolist(), len(data)])
            parts = [self._encode(data[low:high], np.array([0, high - low]))[0] for low, high in zip(cuts, cuts[1:])]
            ids = np.concatenate(parts)
            return ids, np.array([len(ids)])
        return self._encode(data, offsets)

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data, starts, ends = _pieces(data, offsets)
        hashes, example, piece = np.unique(
            span_hashes(prefix_sums(_SALT[data]), starts, ends), return_index=True, return_inverse=True
        )
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            raw = data.tobytes()
            found = self._learn([raw[a:b] for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())])
            count = np.array([len(own) for own in found], dtype=np.int64)
            self.first = np.insert(self.first, at[new], len(self.ids) + np.cumsum(count) - count)
            self.count = np.insert(self.count, at[new], count)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.ids = np.concatenate([self.ids, *found]).astype(np.uint32)
            at = np.searchsorted(self.hashes, hashes)
        count = self.count[at][piece]
        until = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.arange(until[-1]) + np.repeat(self.first[at][piece] - until[:-1], count)]
        return ids, np.diff(until[np.searchsorted(starts, offsets)])

    def _learn(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each piece."""
        found: list[np.ndarray | None] = [None] * len(pieces)
        single = [k for k, piece in enumerate(pieces) if _SINGLE(piece)]
        for low in range(0, len(single), PIECES_AT_ONCE):
            group = single[low : low + PIECES_AT_ONCE]
            ids = self._encoded([b" ".join([pieces[k] for k in group])])[0]
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(group):  # the tokenizer marks where each piece, being one word, ends
                for k, a, b in zip(group, [0, *ends.tolist()], ends.tolist()):
                    found[k] = ids[a:b]
        rest = [k for k, own in enumerate(found) if own is None]
        for k, ids in zip(rest, self._encoded([pieces[k] for k in rest])):
            found[k] = ids
        return found

    def _encoded(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, dtype=np.uint32) for e in found]


# Kinds of bytes: letters (of ASCII, and U+00C0 to U+00FF in UTF-8), marks, single digits and white space.  The
# apostrophe can begin a contraction, and other characters can combine with their neighbours, so they are no mark.
_BLANK, _WORD, _SIGN, _DIGIT, _OTHER = range(5)
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[33:127] = _SIGN
_KIND[65:91] = _KIND[97:123] = _WORD
_KIND[48:58] = _DIGIT
_KIND[39] = _OTHER
_KIND[list(WHITE_SPACE)] = _BLANK
_IS_BLANK = _KIND == _BLANK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SALT = np.random.default_rng(4).integers(0, 2**64, 256, dtype=np.uint64)
_SINGLE = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+|[!-&(-/:-@\[-`{-~]+|[0-9]").fullmatch


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts with case folded, and the start and end of each piece.

    What lies between white space is cut between letters, digits and marks if
    it holds nothing else, and is one piece otherwise.
    """
    kind = _KIND[data]
    accents = np.flatnonzero(data[:-1] == 0xC3)
    letters = accents[(data[accents + 1] != 0x97) & (data[accents + 1] != 0xB7)]
    kind[letters] = kind[letters + 1] = _WORD
    raw = data.tobytes()
    # Special tokens keep their case, and an accent of its own combines with the letter before it.
    whole = b"<|" in raw or b"\xcc" in raw or b"\xcd" in raw
    solid = kind != _BLANK
    edge = np.ones(len(data) + 1, dtype=bool)  # whether a chunk can end before each byte
    edge[1:-1] = solid[1:] != solid[:-1]
    edge[offsets] = True
    if not whole:
        chunks = np.flatnonzero(edge)
        odd = np.add.reduceat(kind == _OTHER, chunks[:-1], dtype=np.int64) > 0 if len(data) else np.zeros(0, dtype=bool)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        edge |= cut & ~np.append(np.repeat(odd, np.diff(chunks)), False)
        data = _LOWER[data]
    bounds = np.flatnonzero(edge)
    kept = solid[bounds[:-1]] if len(data) else np.zeros(0, dtype=bool)
    return data, bounds[:-1][kept], bounds[1:][kept]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PieceEncoder:
    """One encoder for each worker process, which its tasks share."""
    return PieceEncoder(definition)


def _tokenizer(definition: str):
    """The tokenizer, and for each id whether it ends a word."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    ends = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
    suffix = json.loads(definition)["model"].get("end_of_word_suffix")
    if suffix:
        ends[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
    return tokenizer, ends


def _blocks(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(definition)
    schema = pa.schema([
        ("file", pa.int32()), ("block", pa.int32()), ("ids_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int32())), ("ids_by_rank", pa.binary()), ("control", pa.binary()), ("data", pa.binary()),
    ])
    file, block, before = TaskContext.get().partitionId(), 0, 0
    doc_ids: list[int | None] = []
    n_tokens: list[int] = []
    pending: list[np.ndarray] = []

    def close() -> pa.RecordBatch:
        row = [file, block, before, doc_ids, n_tokens, *encode_ids(np.concatenate(pending))]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

    for batch in batches:
        numbers = batch.column("doc_id").to_pylist()
        for low, data, offsets in text_slices(batch.column("text")):
            ids, counts = encoder.encode(data, offsets)
            pending.append(np.insert(ids, np.cumsum(counts), end_id))
            doc_ids += numbers[low : low + len(counts)]
            n_tokens += (counts + 1).tolist()
            size = sum(map(len, pending))
            if size >= BLOCK_IDS:
                yield close()
                block, before, doc_ids, n_tokens, pending = block + 1, before + size, [], [], []
    if doc_ids:
        yield close()


def write_token_files(documents: DataFrame, folder: str, definition: str, end_id: int) -> None:
    """Encode whole texts and write them to ``folder``, which must be new.

    ``definition`` is the tokenizer's JSON text.  ``end_id`` follows every
    document.  A NULL text counts as empty.  Rows that share a ``doc_id`` are
    ordered by text; a NULL ``doc_id`` comes first.
    """
    send_package(documents.sparkSession)
    ordered = (
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(lambda batches: _blocks(batches, definition, end_id), BLOCKS).write.parquet(folder)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "file", "start", "n_tokens", "ids"]
    for batch in batches:
        for row in range(len(batch)):
            block = {name: batch.column(name)[row] for name in batch.schema.names}
            counts = np.asarray(block["n_tokens"].values, dtype=np.int64)
            ends = np.cumsum(counts)
            ids = decode_ids(int(counts.sum()), *(block[k].as_py() for k in ("ids_by_rank", "control", "data")))
            raw = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([
                block["doc_ids"].values, pa.array(np.full(len(counts), block["file"].as_py(), dtype=np.int32)),
                pa.array(block["ids_before"].as_py() + ends - counts), pa.array(counts),
                pa.array([raw[4 * (e - n) : 4 * e] for e, n in zip(ends, counts)], pa.binary()),
            ], names)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned
    32-bit integers, little-endian, with the end id.
    """
    send_package(spark)
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    sizes = blocks.groupBy("file").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda total, n: total + n)).alias("size")
    )
    # One row for each file.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    documents = blocks.mapInArrow(_decoded, "doc_id bigint, file int, start bigint, n_tokens bigint, ids binary")
    return documents.join(F.broadcast(before), "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"
    )
