"""Joining documents with similar word n-grams through a MinHash LSH forest.

Documents with the same set of shingles are one node from the start, so exact
copies never meet each other.  Each node has a MinHash signature, cut into
``TREES`` labels of ``DEPTH`` minima.  A tree is the prefix trie of its labels,
and similar nodes share a long prefix in some tree.

1. Nodes meet where their whole labels agree, and their signatures are
   compared.  This discards chance meetings and joins the others into families.
2. Prefixes are shortened and nodes meet again, but only below a prefix that
   brings different families together.  This goes on until a pair at the
   similarity limit is expected to have met with probability ``RECALL``.
3. The shingles of each family are brought together once and every pair that
   can reach the limit is counted exactly.

Sets of very different sizes cannot be similar, so a family is sorted into size
classes, and only neighbouring classes meet.  A group of more than ``BLOCK``
nodes is dealt into blocks, and every two blocks meet in a task of their own.
Tasks return one row for each node, with its links counted and the smallest
node it is connected to, never a row for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.shared import saved, send_package
from marketlens.llm.words import Words, gram_hashes, mix, prefix_sums, span_hashes, word_slices

SHINGLE = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 8
RECALL = 0.995
BLOCK = 256
# Signatures estimate similarity; no pair this far below the limit is a link.
MARGIN = 0.2
_COLUMNS = 8192


def prefix_lengths(
    similarity: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL
) -> list[int]:
    """The prefix lengths to try, from whole labels down to the recall wanted.

    Each step shortens until at most a tenth of the pairs missed before are
    still missed, for pairs at the similarity limit.
    """
    def missed(length: int) -> float:
        return (1 - similarity**length) ** trees

    lengths = [depth]
    while lengths[-1] > 1 and missed(lengths[-1]) > 1 - recall:
        goal = max(missed(lengths[-1]) / 10, 1 - recall)
        lengths.append(next((n for n in range(lengths[-1] - 1, 1, -1) if missed(n) <= goal), 1))
    return lengths


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, text after text, and their bounds.

    A text shorter than a shingle has one shingle, all its words.
    """
    grams, at = gram_hashes(words, size)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    begin = words.first[short]
    grams = np.concatenate([grams, span_hashes(prefix_sums(words.hashes), begin, begin + counts[short])])
    text = np.concatenate([words.text_of()[at], short])
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _signatures(shingle: int, minima: int):
    factors = np.random.default_rng(10).integers(0, 2**31, minima, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    @F.arrow_udf("struct<node:bigint,shingles:int,signature:binary>")
    def signatures(text: pa.Array) -> pa.Array:
        nodes, sizes, rows = [], [np.zeros(0, dtype=np.int64)], []
        for words in word_slices(text):
            grams, bounds = shingle_sets(words, shingle)
            sizes.append(np.diff(bounds))
            filled = np.flatnonzero(np.diff(bounds))
            least = np.zeros((words.high - words.low, minima), dtype="<u4")
            total = np.zeros(words.high - words.low, dtype=np.uint64)
            if len(filled):
                total[filled] = np.add.reduceat(mix(grams), bounds[filled])
                short = (grams >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(factors):
                    least[filled, k] = np.minimum.reduceat(short * factor, bounds[filled])
            empty = np.diff(bounds) == 0
            nodes.append(pa.array(mix(total).view(np.int64), mask=empty))
            rows += [row.tobytes() for row in least]
        return pa.StructArray.from_arrays(
            [
                pa.concat_arrays(nodes) if nodes else pa.array([], pa.int64()),
                pa.array(np.concatenate(sizes).astype(np.int32)), pa.array(rows, pa.binary()),
            ],
            ["node", "shingles", "signature"],
        )

    return signatures


def _shingles(size: int):
    @F.arrow_udf("array<bigint>")
    def shingles(text: pa.Array) -> pa.Array:
        sets, ends = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
        for words in word_slices(text):
            grams, bounds = shingle_sets(words, size)
            sets.append(grams)
            ends.append(ends[-1][-1] + bounds[1:])
        offsets = pa.array(np.concatenate(ends).astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64)))

    return shingles


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of equal ``meeting``, across batch borders."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        meeting = table.column("meeting").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(meeting[1:] != meeting[:-1]) + 1])
        for low, high in zip(cuts[:-1], cuts[1:]):
            yield table.slice(low, high - low)
        rest = table.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest index connected to each one, from a matrix of links."""
    root = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(reach, root, len(root)).min(axis=1)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _meet(links: Callable[[pa.Array, np.ndarray], np.ndarray]):
    """Compare the rows of each meeting; ``links`` gives the matrix of links."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, roots, counts, held = [], [], [], 0
        for group in _groups(batches):
            if len(group) > 1:
                group = group.sort_by("node")
                own, copies = group.column("own").to_numpy(), group.column("copies").to_numpy()
                linked = links(group.column("content").combine_chunks(), group.column("node").to_numpy())
                np.fill_diagonal(linked, False)
                if group.column("crossed")[0].as_py():  # two blocks: pairs within one are counted elsewhere
                    linked &= own[:, None] != own
                some = linked.any(axis=1)
                node = group.column("node").to_numpy()
                nodes.append(node[some])
                roots.append(node[_roots(linked)][some])
                counts.append((linked @ copies)[some])
                held += int(some.sum())
            if held > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (nodes, roots, counts)], ["a", "b", "links"])
                nodes, roots, counts, held = [], [], [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (nodes, roots, counts)], ["a", "b", "links"])

    return meet


def _similar_signatures(least: float) -> Callable:
    def links(content: pa.Array, _: np.ndarray) -> np.ndarray:
        rows = np.frombuffer(b"".join(content.to_pylist()), dtype="<u4").reshape(len(content), -1)
        equal = np.zeros((len(rows), len(rows)), dtype=np.int16)
        for column in rows.T:
            equal += column[:, None] == column
        return equal >= least * rows.shape[1]

    return links


def _similar_sets(similarity: float) -> Callable:
    def links(content: pa.Array, _: np.ndarray) -> np.ndarray:
        bounds = np.asarray(content.offsets)
        values = np.asarray(content.values)[bounds[0] : bounds[-1]]
        sizes = np.diff(bounds)
        row = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(values)
        values, row = values[order], row[order]
        column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
        shared = np.zeros((len(sizes), len(sizes)), dtype=np.float64)
        for low in range(0, int(column[-1]) + 1, _COLUMNS):
            part = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
            holds = np.zeros((len(sizes), min(_COLUMNS, int(column[-1]) + 1 - low)), dtype=np.float32)
            holds[row[part], column[part] - low] = 1
            shared += holds @ holds.T
        return shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-9

    return links


def _compare(rows: DataFrame, group: str, links: Callable) -> DataFrame:
    """``(a, b, links)`` from the rows (group, classes, class, node, copies, content).

    ``classes`` maps each size class of the group to its number of members.
    Members of a class meet each other and those of the classes next to it.
    """
    def blocks(size_class):
        return F.ceil(F.coalesce(F.element_at("classes", size_class), F.lit(0)) / BLOCK).cast("int")

    def block_ids(size_class):
        first = size_class.cast("bigint") * 2**32
        return F.when(
            blocks(size_class) > 0, F.transform(F.sequence(F.lit(0), blocks(size_class) - 1), lambda block: first + block)
        ).otherwise(F.array().cast("array<bigint>"))

    own_class = F.col("class")
    own = own_class.cast("bigint") * 2**32 + F.pmod(F.xxhash64("node"), blocks(own_class))
    others = F.concat(*[block_ids(own_class + step) for step in (-1, 0, 1)])
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(others))
    meeting = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    return (
        dealt.select(meeting.alias("meeting"), (F.col("own") != F.col("other")).alias("crossed"), "node", "own", "copies", "content")
        .repartition("meeting").sortWithinPartitions("meeting")
        .mapInArrow(_meet(links), "a bigint, b bigint, links bigint")
    )


def _families(nodes: DataFrame, similarity: float) -> DataFrame:
    """``(node, root)`` for nodes whose signatures are near those of others."""
    width = 4 * DEPTH
    least, met = similarity - MARGIN, None
    for length in prefix_lengths(similarity):
        prefixes = [F.xxhash64(F.lit(t), F.substring("signature", t * width + 1, 4 * length)) for t in range(TREES)]
        if met is None:
            known = nodes.withColumn("family", F.col("node"))
        else:
            root = met.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("family"))
            known = nodes.join(root, "node", "left").withColumn("family", F.coalesce("family", "node"))
        tries = known.select("node", "family", F.explode(F.array(*prefixes)).alias("prefix"))
        open_prefixes = (
            tries.groupBy("prefix")
            .agg(F.count("node").cast("int").alias("members"), F.min("family").alias("low"), F.max("family").alias("high"))
            .where("low < high").select("prefix", F.create_map(F.lit(0), F.col("members")).alias("classes"))
        )
        below = tries.join(open_prefixes, "prefix").join(nodes, "node").select(
            "prefix", "classes", F.lit(0).alias("class"), "node", "copies", F.col("signature").alias("content")
        )
        found = saved(_compare(below, "prefix", _similar_signatures(least)).select("a", "b"), "met")
        met = found if met is None else met.unionByName(found)
    return connected_components(met)


def _classes(documents: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """``(key, doc_id, class_id, n_links)``; equal keys have equal ids and texts."""
    send_package(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", text.alias("text"))
    signed = saved(
        texts.withColumn("s", _signatures(shingle, TREES * DEPTH)("text")).select("key", "doc_id", "s.*"), "signatures"
    )
    nodes = saved(
        signed.where("node IS NOT NULL").groupBy("node", "shingles", "signature")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"), F.min("key").alias("key")),
        "nodes",
    )
    # Sizes of similar sets differ by a factor of the similarity at most: by one class.
    size_class = F.floor(F.log("shingles") / -math.log(similarity - 1e-6)).cast("int") if similarity < 1 else F.col("shingles")
    near = _families(nodes, similarity).join(
        nodes.select("node", "copies", "key", size_class.alias("class")), "node"
    )
    sizes = near.groupBy("root", "class").agg(F.count("node").cast("int").alias("members")).groupBy("root").agg(
        F.map_from_entries(F.collect_list(F.struct("class", "members"))).alias("classes")
    )
    sets = (
        texts.select("key", "text").join(near.join(sizes, "root"), "key").dropDuplicates(["key"])
        .select("root", "classes", "class", "node", "copies", _shingles(shingle)("text").alias("content"))
    )
    links = saved(_compare(sets, "root", _similar_sets(similarity)), "links")
    joined = connected_components(links.select("a", "b"))
    linked = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = (
        nodes.select("node", "copies", "first_id").join(joined, "node", "left").join(linked, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
    )
    names = placed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = placed.select("node", "root", "n_links").join(names, "root").select("node", "class_id", "n_links")
    found = signed.select("key", "doc_id", "node").join(classes, "node", "left")
    return found.select(
        "key", "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for every document.

    Two documents are linked if the Jaccard similarity of their sets of
    ``shingle``-word runs is at least ``similarity``.  ``n_links`` counts the
    documents linked to one, copies included.  Documents connected by links
    form a class, named by its smallest ``doc_id``.  A NULL or empty text is
    linked to nothing and a class of its own.  Rows that repeat a ``doc_id``
    count as documents of their own; a NULL ``doc_id`` names a class only if
    no other id can.
    """
    return _classes(documents, similarity, shingle).drop("key")


def one_of_each_class(documents: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE) -> DataFrame:
    """The documents that name their class, with all their columns.

    Rows that repeat both ``doc_id`` and text are one document and stay
    together.
    """
    others = _classes(documents, similarity, shingle).where("NOT (class_id <=> doc_id)").select(F.col("key").alias("__key"))
    rows = documents.withColumn("__key", F.xxhash64("doc_id", "text"))
    return rows.join(others.distinct(), "__key", "left_anti").drop("__key")
