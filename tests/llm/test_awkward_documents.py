"""Personal data, test items, languages and the whole pipeline on made-up texts
that are long, short, crowded or carry clashing columns."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import decontamination, language, personal_data
from marketlens.llm.words import gram_hashes, word_slices

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": lambda: True, "ip": lambda: all(int(part) <= 255 for part in m[0].split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]():
                yield m.start(), list(BASE).index(kind), m.end()


def test_basic_kinds_match_their_patterns(spark):
    # Made-up text around published sample card numbers.
    rng = random.Random(9)
    parts = ["a.b@c.de", "x@y", "@", "10.0.0.255", "1.2.3.4.5.6", "4111 1111 1111 1111", "378282246310005", "+49 (30) 123", "é", "12", "-", " ", ".", "+1"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(500)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in personal_data.with_personal_data(made).collect():
        found = [(s["start"], s["rank"], s["end"]) for s in row["personal_data"] if s["kind"] in BASE]
        assert found == sorted(plain_spans(row["text"]))


def test_crowded_texts(spark):
    # Made-up numbers: none is a card, and every address counts.
    texts = [(1, " ".join(str(10 + i % 90) + "," for i in range(100_000))), (2, "a@b.de, " * 30_000), (3, "000-12-3456 ssn 123-45-6789")]
    made = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in personal_data.with_personal_data(made).select("doc_id", F.size("personal_data").alias("n"), F.element_at("personal_data", -1).alias("last")).where("n > 0").collect()}
    assert {k: r["n"] for k, r in found.items()} == {2: 30_000, 3: 1}
    assert found[2]["last"]["start"] == 8 * 29_999 and found[3]["last"]["start"] == 16


def test_items_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "STRETCH", 64)
    rng = random.Random(10)
    word = lambda: "w" + str(rng.randint(0, 10**6))
    items = [[word() for _ in range(n)] for n in (1, 3, 5, 8, 20, 60, 200)]
    texts = []
    for i in range(60):
        own, item = [word() for _ in range(rng.randint(0, 900))], list(rng.choice(items))
        if i % 3:
            item[rng.randrange(len(item))] = word() if i % 3 == 2 else item[0]
            at = rng.randint(0, len(own))
            own[at:at] = item
        texts.append((i, " ".join(own)))
    shingles = lambda words, n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    expected = set()
    for i, text in texts:
        for k, item in enumerate(items):
            size = min(5, len(item))
            wanted = shingles(item, size)
            if len(wanted & shingles(text.split(), size)) >= 0.8 * len(wanted):
                expected.add((i, k))
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    known = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)] + [(99, " ")], "item_id bigint, text string")
    found = decontamination.leaked_items(documents, known).collect()
    assert expected and {(r["doc_id"], r["item_id"]) for r in found} == expected


def test_long_text_in_stretches():
    words = [f"w{i}" for i in range(400_000)]
    item = " ".join(words[333_000:333_040])
    block = decontamination.build_block([7], [item])
    for own in word_slices(pa.array([" ".join(words)])):
        grams, _ = gram_hashes(own, 5)
        assert [m["item_id"] for m in decontamination.match_text(grams, block, 0.8)] == [7]


def test_every_language_is_learned(spark):
    rng = random.Random(11)
    rows = []
    for k in range(230):
        own = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(8)]
        rows += [(20 * k + i, " ".join(rng.choices(own, k=30)), f"l{k}") for i in range(20)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit(made)
    assert len(model.languages) == 230
    told = language.with_language(made, model).where(language.held_out())
    assert told.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_pipeline_with_clashing_columns(spark, sf0001, scratch):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    names = ["test_items", "__leaf", "score", "accepted", "lang_pred", "n_tokens", "epoch", "class_id", "domain"]
    documents.withColumns({n: F.concat(F.lit(n), "doc_id") for n in names}).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{sf0001}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, scratch)
        assert left.columns == docs.columns
        docs = corpus_pipeline.saved(left, "stage")
        counts.append(docs.count())
        assert docs.where(" OR ".join(f"`{n}` <> concat('{n}', doc_id)" for n in names)).count() == 0
    assert counts[0] >= counts[1] > counts[2] >= counts[3] > 0
    tokens = corpus_pipeline.run(spark, scratch)
    assert tokens.count() == counts[-1]
    assert corpus_pipeline.known_language(spark, docs.limit(0), scratch).count() == 0
