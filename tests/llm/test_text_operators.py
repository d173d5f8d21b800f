"""The training-text operators against plain restatements on small made-up rows.

Every table holds NULLs, an empty and a long text, repeated rows and extra
columns whose names clash with what the operators add."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (
    conversations, decontamination, language, mixing, personal_data, queries, repetition, sharding, similar_documents,
    substring_dedup, token_files,
)
from marketlens.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, epoch string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(n))
    passage, base = text(70), text(120)
    texts = [
        base, f"{text(30)}\n{passage} {text(20)}", f"{passage} {text(9)}", base, base.replace(base.split()[60], "new", 1),
        None, "", " \n\t ", "one two", "one  two", text(5000), "again " * 300, text(49), passage, f"x\n{text(60)}\nx\nx ",
    ]
    made = [(i, t, ["en", "de", None][i % 3], f"s{i % 2}", "mine", "mine") for i, t in enumerate(texts)]
    return made + [made[1], (None, base, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(documents, nothing, rows):
    last = 2**63 - 1
    first = {}
    for doc_id, text, *_ in rows:
        own, order = words(text), last if doc_id is None else doc_id
        for i in range(len(own) - 49):
            key = tuple(own[i : i + 50])
            first[key] = min(first.get(key, last), order)
    expected = Counter()
    for doc_id, text, *_ in rows:
        own, gone = words(text), set()
        for i in range(len(own) - 49):
            if first[tuple(own[i : i + 50])] < (last if doc_id is None else doc_id):
                gone |= set(range(i, i + 50))
        expected[doc_id, " ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone)] += 1
    found = substring_dedup.remove_repeated_passages(documents)
    assert Counter(tuple(r) for r in found.select("doc_id", "text", "n_words", "n_removed").collect()) == expected
    assert sum(k[3] for k in expected) > 200
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_similar_documents(documents, nothing, rows):
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))} for w in (words(r[1]) for r in rows)]
    linked = [[j != i and bool(a & b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    found = sorted((tuple(r) for r in similar_documents.similar_documents(documents).collect()), key=str)
    classes = [r[0] for r in rows]
    for _ in rows:
        classes = [
            min((classes[j] for j in range(len(rows)) if (j == i or linked[i][j]) and classes[j] is not None), default=None)
            for i in range(len(rows))
        ]
    assert found == sorted(((r[0], c, sum(own)) for r, c, own in zip(rows, classes, linked)), key=str)
    assert similar_documents.similar_documents(nothing).count() == 0
    kept = similar_documents.one_of_each_class(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r, c in zip(rows, classes) if r[0] == c}


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "BLOCK", 4)
    base = [f"w{i}" for i in range(400)]
    copies = [(i, " ".join(base[:i] + ["other"] + base[i + 1 :])) for i in range(15)]
    found = similar_documents.similar_documents(spark.createDataFrame(copies, "doc_id bigint, text string")).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 14)}


def test_links_at_the_similarity_limit(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "BLOCK", 8)
    rng = random.Random(10)
    texts = []
    for _ in range(60):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(60, 300))]
        for _ in range(6):  # shorter by up to a quarter, or with a few other words
            own = base[: len(base) - rng.randint(0, len(base) // 4)]
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = "other"
            texts.append(" ".join(own))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [sum(j != i and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = similar_documents.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    counted = {r["doc_id"]: r["n_links"] for r in found.collect()}
    assert all(counted[i] <= n for i, n in enumerate(links))
    assert sum(counted.values()) >= 0.99 * sum(links) > 500


def test_prefixes_shorten_until_the_recall_is_reached():
    assert similar_documents.prefix_lengths(0.8, trees=16, depth=8, recall=0.9) == [8]
    assert similar_documents.prefix_lengths(0.8, trees=16, depth=8, recall=0.995) == [8, 5]
    lengths = similar_documents.prefix_lengths(0.5, trees=16, depth=8, recall=0.99)
    assert lengths == sorted(set(lengths), reverse=True) and 1 - (1 - 0.5 ** lengths[-1]) ** 16 >= 0.99


def test_components_of_a_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_leaked_items(spark, documents, nothing, rows):
    held = " ".join(words(rows[1][1])[40:70])
    items = spark.createDataFrame([(1, held), (2, "never seen in any of the texts"), (3, None), (4, "one two")], "item_id bigint, text string")
    for block in (1, 50_000):
        found = decontamination.with_test_items(documents, items, block_items=block)
        assert {r["doc_id"] for r in found.collect() if r["test_items"]} == {1, 2, 8, 9, 13}
    clean = decontamination.without_test_items(documents, items)
    assert clean.columns == documents.columns and clean.count() == len(rows) - 6
    assert decontamination.leaked_items(nothing, items).count() == 0
    assert decontamination.leaked_items(documents, items.limit(0)).count() == 0


def test_shards_are_full_and_stay(spark, documents, nothing, rows):
    for shards in (1, 3, 40):
        placed = sharding.assign_shards(documents, shards).collect()
        assert len(placed) == len(rows)
        slots = {s: sorted(r["slot"] for r in placed if r["shard"] == s) for s in {r["shard"] for r in placed}}
        assert all(own == list(range(len(own))) for own in slots.values())
        sizes = [len(slots.get(s, [])) for s in range(shards)]
        assert max(sizes) - min(sizes) <= 1
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in placed} == {
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows
    }
    assert sharding.assign_shards(nothing, 4).count() == 0
    many = spark.range(5000).selectExpr("id AS doc_id", "'t' AS text")
    before, after = ({r["doc_id"]: r["shard"] for r in sharding.assign_shards(many, n).collect()} for n in (20, 21))
    assert sum(before[k] != after[k] for k in before) < 0.15 * len(before)


def test_token_files_round_trip(spark, documents, nothing, rows):
    from tokenizers import Tokenizer

    definition = queries.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    place, expected = 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        expected.append((doc_id, place, len(ids) // 4, zlib.crc32(ids)))
        place += len(ids) // 4
    found = [tuple(r) for r in queries.written_tokens(spark, documents).collect()]
    assert sorted(found, key=lambda r: r[1]) == expected
    assert queries.written_tokens(spark, nothing).count() == 0


def test_token_coding():
    rng = np.random.default_rng(1)
    for ids in ([], [7], [5] * 9, rng.integers(0, 90_000, 200_000), np.arange(70_001)):
        ids = np.array(ids, dtype=np.uint32)
        assert (token_files.decode_ids(len(ids), *token_files.encode_ids(ids)) == ids).all()


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "z", 100), ("b", None, 5)], "d string, s string, supply bigint")
    found = {r["node"]: r["budget"] for r in mixing.leaf_budgets(leaves, ["d", "s"], {}, 100.0).collect()}
    assert found == pytest.approx({'["a","x"]': 10, '["a","y"]': 40, '["b","z"]': 45, '["b",null]': 5})


def test_mixing(documents, nothing, rows):
    full = mixing.mix_to_weights(documents, budget=1e9, max_epochs=2).collect()
    assert Counter(r["doc_id"] for r in full if r["n_tokens"]) == {k: 2 * n for k, n in Counter(r[0] for r in rows if words(r[1])).items()}
    half = mixing.mix_to_weights(documents, budget=3000, weights={}).collect()
    assert sum(r["n_tokens"] for r in half) <= 3000
    assert mixing.mix_to_weights(nothing).count() == 0


def test_repetition(documents, nothing, rows):
    for r in repetition.with_quality(documents).collect():
        own = words(r["text"])
        phrases = Counter(zip(own, own[1:], own[2:]))
        repeated = {j for i in range(len(own) - 2) if phrases[tuple(own[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in (r["text"] or "").split("\n") if words(line)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(repeated)
        )
        assert r["base_failed"] == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
    assert repetition.with_quality(nothing).count() == 0


def test_long_repeats_fail(spark):
    own = [f"w{i}" for i in range(60)]
    texts = [(1, " ".join(own)), (2, " ".join(own + own[:25] + ["end"])), (3, " ".join(own + own[:9]))]
    found = {r["doc_id"]: r for r in repetition.with_quality(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert [found[k]["longest_repeat"] for k in (1, 2, 3)] == [0, 25, 0]
    assert [found[k]["n_covered"] for k in (1, 2, 3)] == [0, 50, 0]


def test_each_repetition_limit(spark):
    own = [f"w{i}" for i in range(240)]
    texts = {
        "one short repeat": own[:228] + own[:12],
        "many short repeats": own[:204] + own[:12] + own[50:62] + own[100:112],
        "one long repeat": own[:200] + ["round", "and", "again", "we"] * 10,
        "a paragraph pasted twice": own + own[:60],
    }
    made = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id string, text string")
    found = {r["doc_id"]: r for r in repetition.with_quality(made).collect()}
    assert not any(r["base_failed"] for r in found.values())
    assert [k for k in texts if found[k]["kept"]] == ["one short repeat"]
    covered, longest = found["many short repeats"], found["one long repeat"]
    assert covered["longest_repeat"] <= repetition.MAX_REPEAT * covered["n_words"]
    assert longest["n_covered"] <= repetition.MAX_COVERED * longest["n_words"]


def test_personal_data(spark, documents, nothing):
    # Made-up addresses and numbers.
    text = "é Mail a.b@c.de, x@y; server 10.0.0.255 and 1.2.3.400; card 4111 1111 1111 1111 or 4111111111111112; call +49 (30) 1234567; IBAN GB82 WEST 1234 5698 7654 32; SSN 123-45-6789"
    made = spark.createDataFrame([(1, text), (2, "123-45-6789 " + "9" * 50_000 + "a" * 50_000 + "@")], "doc_id bigint, text string")
    first, second = sorted(personal_data.personal_data_report(made).collect())
    spans = [s.split(":") for s in first["spans"].split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789"),
    ]
    assert first["base_sha256"] == hashlib.sha256(",".join(":".join(s) for s in spans[:4]).encode()).hexdigest()
    assert second["spans"] == ""
    assert personal_data.personal_data_report(documents).where("spans <> ''").count() == 0
    assert personal_data.personal_data_report(nothing).count() == 0


def test_accounts_end_where_their_country_says(spark):
    # Published sample account numbers, in made-up sentences.
    accounts = [
        "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "PL61 1090 1014 0000 0712 1981 2874",
        "NO93 8601 1117 947", "FR1420041010050500013M02606",
    ]
    texts = [f"Pay {a}{after}" for a in accounts for after in ("", " BIC", " 12 May", " 2027 EUR", "; thanks")]
    texts += [" ".join(accounts), "BE68 5390 0754 7035 BIC", "BE68 5390 0754 703"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {
        r["doc_id"]: [r["text"][s["start"] : s["end"]] for s in r["personal_data"] if s["kind"] == "iban"]
        for r in personal_data.with_personal_data(rows).collect()
    }
    assert [found[i] for i in range(len(texts))] == [[a] for a in accounts for _ in range(5)] + [accounts, [], []]


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_snapshots_collapse(spark, part_turns):
    # Made-up chat turns.
    said = [("user", "hi"), ("assistant", "hello <|end|>"), ("user", None), ("assistant", "bye"), ("user", "ok")]
    log = {1: said[:2], 2: said, 3: said[:3], 4: said, 5: said[1:3], 6: [("user", "hi"), ("user", "hi")]}
    rows = [(c, i, *turn) for c, turns in log.items() for i, turn in enumerate(turns)] + [(2, 0, *said[0]), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = conversations.format_conversations(turns, part_turns).orderBy("conv_id", "part").collect()
    assert {r["conv_id"]: r["turns"] for r in found} == {2: 5, 5: 2, 6: 2}
    whole = "".join(r["text"] for r in found if r["conv_id"] == 2)
    assert whole.startswith("<|user|>\nhi\n<|end|>\n<|assistant|>\nhello < |end|>\n<|end|>\n<|user|>\n\n<|end|>\n")
    assert conversations.format_conversations(turns.limit(0)).count() == 0


def test_language_accuracy(spark, sf001, documents, nothing):
    stored = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = language.fit(stored)
    told = language.with_language(stored, model).where(language.held_out()).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in told]) > 0.97
    assert np.mean([r["accepted"] for r in told]) > 0.98
    odd = language.with_language(documents, model).collect()
    assert {r["doc_id"] for r in odd if r["lang_pred"] == "und"} == {5, 6, 7}
    assert all(r["lang_pred"] == "und" for r in language.with_language(documents, language.fit(nothing)).collect())


@pytest.mark.parametrize("unlearned", ["de", "en", "es", "fr"])
def test_an_unlearned_language_is_rejected(spark, sf001, unlearned):
    stored = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = language.fit(stored.where(F.col("lang") != unlearned))
    told = language.with_language(stored, model).where(language.held_out()).collect()
    assert np.mean([r["accepted"] for r in told if r["lang"] == unlearned]) < 0.1
    assert np.mean([r["accepted"] for r in told if r["lang"] != unlearned]) > 0.97
    short = language.with_language(stored.withColumn("text", F.left("text", F.lit(40))), model).where(language.held_out()).collect()
    assert np.mean([r["accepted"] for r in short if r["lang"] != unlearned]) > 0.95
