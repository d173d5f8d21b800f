"""Finding personal data with column expressions only.

Regular expressions propose spans, validators confirm them (Luhn for card
numbers, modulo 97 for bank accounts, ranges and digit counts for others), and
words shortly before a span raise its score.  E-mail addresses, IP addresses,
card and phone numbers that pass their validator are always reported; the other
kinds are reported from ``MIN_SCORE`` on.

Positions come from splitting a text at the matches: a match starts after the
pieces and matches before it.  Patterns use possessive repeats and look-behinds
so that no text, however long, makes the matcher backtrack or recurse deeply.
Each pattern runs only on texts that hold the characters it cannot do without.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
FOLDED_TOGETHER = 256

# Characters of a bank account by country, without spaces.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI BF CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


class Kind(NamedTuple):
    name: str
    pattern: str
    needs: str  # a cheap pattern that every text with a match satisfies
    prior: float  # score of a confirmed span without helpful words before it
    words: str  # words that raise the score
    always: bool = False


def _account_pattern() -> str:
    """An account in groups of four, as long as its country has it; what follows is left out."""
    forms = []
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        tail = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{tail}")
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})"


# Kinds in reporting order.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact", True),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.6, "ip|address|host|server", True),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){11}", 0.8, "card|credit|debit|visa|payment", True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|tel|call|mobile|fax", True),
    Kind("iban", _account_pattern(), r"[A-Z]{2}[0-9]{2}", 0.9, "iban|account|bank"),
    Kind("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", r"[0-9]-[0-9]{2}-[0-9]", 0.3, "ssn|social security"),
)
_NO_PIECES = "array<struct<text:string,start:int,before:string>>"
_NO_SPANS = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


def mod97(account: Column) -> Column:
    """The remainder that an IBAN leaves by ISO 7064; 1 for a valid one."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.regexp_extract_all(turned, F.lit("[0-9A-Z]"), F.lit(0)), F.lit(0), step)


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return mod97(match) == 1
    if kind == "ssn":  # parts that were never given out
        return match.isNotNull() & ~match.rlike("^(000|666|9)|-00-|0000$")
    return match.isNotNull()


def _matches(text: Column, kind: Kind) -> Column:
    """Each confirmed match with its start (in characters) and the words before it.

    The fold over matches works in slices of ``FOLDED_TOGETHER``, since every
    match that it keeps copies those kept before it in the slice.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("match"))

    def step(state: Column, piece: Column) -> Column:
        begins = state["at"] + F.length(piece["gap"])
        match = F.struct(
            piece["match"].alias("text"), begins.alias("start"), F.right(piece["gap"], F.lit(CONTEXT_CHARS)).alias("before")
        )
        return F.struct(
            (begins + F.coalesce(F.length(piece["match"]), F.lit(0))).alias("at"),
            F.when(_confirmed(kind.name, piece["match"]), F.concat(state["found"], F.array(match))).otherwise(state["found"]).alias("found"),
        )

    def fold(state: Column, part: Column) -> Column:
        folded = F.aggregate(part, F.struct(state["at"].alias("at"), F.array().cast(_NO_PIECES).alias("found")), step)
        # A list of one names the slice's result, so that it is computed once.
        return F.transform(F.array(folded), lambda own: F.struct(
            own["at"].alias("at"), F.concat(state["parts"], F.array(own["found"])).alias("parts")
        ))[0]

    def parts_of(pieces: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(pieces), F.lit(FOLDED_TOGETHER))
        return F.transform(starts, lambda first: F.slice(pieces, first, F.lit(FOLDED_TOGETHER)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_NO_PIECES}>").alias("parts"))
    parts = F.flatten(F.transform(F.array(pieces), parts_of))
    located = F.aggregate(parts, start, fold, lambda state: F.flatten(state["parts"]))
    return F.when(text.rlike(kind.needs), located).otherwise(F.array().cast(_NO_PIECES))


def _spans(matches: Column, rank: int, kind: Kind) -> Column:
    helpful = rf"(?i)\b(?:{kind.words})"
    spans = F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
        (m["start"] + F.length(m["text"])).alias("end"),
        F.least(F.lit(1.0), F.lit(kind.prior) + F.when(m["before"].rlike(helpful), 0.3).otherwise(0.0)).alias("score"),
    ))
    return spans if kind.always else F.filter(spans, lambda s: s["score"] >= MIN_SCORE)


def with_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``personal_data``: spans (start, rank, kind, end, score) in text order.

    Starts and ends count characters (code points), ends exclusive.  Within a
    kind, matches are leftmost and do not overlap; a match that its validator
    refuses is dropped and not searched again.  Spans of different kinds may
    overlap.  A NULL or empty text has none.  Other columns stay.
    """
    out = documents.withColumn("__text", F.coalesce("text", F.lit("")))
    out = out.withColumns({f"__{k.name}": _matches(F.col("__text"), k) for k in KINDS})
    spans = F.concat(*[_spans(F.col(f"__{k.name}"), i, k).cast(_NO_SPANS) for i, k in enumerate(KINDS)])
    return out.withColumn("personal_data", F.array_sort(spans)).drop("__text", *[f"__{k.name}" for k in KINDS])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("bigint")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts of the four basic kinds, a digest of their spans, and all spans."""
    found = with_personal_data(documents.select("doc_id", "text"))
    basic = [k.name for k in KINDS if k.always]
    counts = [_count_of(name).alias(f"n_{name}") for name in basic]
    digest = F.sha2(_listed(F.filter("personal_data", lambda s: s["kind"].isin(basic))), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), _listed(F.col("personal_data")).alias("spans"))
