"""Laws of the operators, checked over the stored tables and generated text."""

from __future__ import annotations

import itertools
import math
import random
import re

from marketlens.functions.numeric import lenient_double
from marketlens.functions.text import tokenize
from marketlens.operators import patterns
from marketlens.plans import listings as jobs


def test_itemset_subsets_are_frequent(spark, sf001):
    baskets = patterns.developer_baskets(jobs.listings(spark, sf001))
    found = {tuple(r["items"]): r["freq"] for r in patterns.frequent_itemsets(baskets, 0.01).collect()}
    for items, freq in found.items():
        for size in range(1, len(items)):
            for sub in itertools.combinations(items, size):
                assert sub in found and found[sub] >= freq


def _random_text(rng: random.Random) -> str:
    alphabet = ["a", "B", " ", "  ", " ", "\t", "x y", "", "ストア", "-", "."]
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))


def test_tokens_join_back(spark):
    rng = random.Random(11)
    texts = [_random_text(rng) for _ in range(500)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    for r in df.select("d", tokenize("d").alias("t")).collect():
        assert (r["d"] is None and r["t"] is None) or " ".join(r["t"]) == r["d"]


_NUMBER = re.compile(
    r"^[\x00-\x20]*([+-]?((([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|0x[0-9a-f]+p[0-9]+)[df]?|inf|infinity|nan))[\x00-\x20]*$", re.I
)


def _expected(text):
    if text is None or not _NUMBER.match(text):
        return None
    t = text.strip("".join(chr(c) for c in range(0x21))).lower()
    if t.lstrip("+-") in ("inf", "infinity"):
        return float("-inf") if t.startswith("-") else float("inf")
    if t.lstrip("+-") == "nan":
        return float("nan")
    if "0x" in t:
        return float.fromhex(re.sub("[df]$", "", t))
    return float(t.rstrip("df"))


def test_lenient_cast_matches_its_rule(spark):
    rng = random.Random(5)
    pieces = ["1", "2.5", ".5", "5.", "1e3", "1E-2", "+", "-", " ", "\t", ",", "k", "NaN", "nan", "Infinity",
              "inf", "-inf", "x", "e", "0", "00", "1_0", "d", "0x1p3"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 4))) for _ in range(800)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", lenient_double("s").alias("v")).collect():
        exp = _expected(r["s"])
        got = r["v"]
        if exp is None or got is None:
            assert exp is None and got is None, (r["s"], got, exp)
        elif math.isnan(exp):
            assert math.isnan(got), r["s"]
        else:
            assert got == exp, (r["s"], got, exp)


def test_itemsets_of_counted_baskets(spark):
    rows = [(["a", "b", "c"], 3), (["b", "c"], 2), (["a"], 1), (["c", "d"], 1), ([], 2), (["b", "a"], 2)]
    counted = spark.createDataFrame(rows, "items array<string>, n long")
    held: dict[tuple, int] = {}
    for items, n in rows:
        for size in range(1, len(items) + 1):
            for chosen in itertools.combinations(sorted(items), size):
                held[chosen] = held.get(chosen, 0) + n
    found = {tuple(r["items"]): r["freq"] for r in patterns.itemsets_of_counts(counted, 0.25).collect()}
    assert found == {items: n for items, n in held.items() if n >= 3}
    assert patterns.itemsets_of_counts(counted.limit(0), 0.25).count() == 0
