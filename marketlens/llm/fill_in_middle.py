"""Rearranging documents so that a model learns to fill in their middle.

A text is cut twice between tokens, a token being a run of ASCII letters or any
other single character.  The parts are laid out in the order of reading, each
behind its mark::

    <P>prefix<M>middle<S>suffix

and then reordered in place by exchanging neighbouring segments.  Exchanging
``<M>middle`` and ``<S>suffix`` gives the form ``psm``; exchanging everything up
to the middle with ``<S>suffix`` gives ``spm``.  A segment exchange is three
reversals: of each segment by itself, then of both together.  The inverse
exchange finds the marks and restores the text exactly.

Where the cuts fall, and which form a text takes, follows from a hash of its id,
so that a rerun gives the same result on any cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import send_package
from marketlens.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
ROWS_AT_ONCE = 256

_CUT = "struct<n_tokens:bigint,prefix_chars:bigint,middle_chars:bigint,output:string>"
_CUT_FIELDS = ["n_tokens", "prefix_chars", "middle_chars", "output"]
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True


def _reverse(cells: np.ndarray) -> None:
    half = len(cells) // 2
    if half:
        front = cells[:half].copy()
        cells[:half] = cells[: -half - 1 : -1]
        cells[-half:] = front[::-1]


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the segments ``[start, middle)`` and ``[middle, end)`` in place."""
    cells = np.frombuffer(buffer, dtype=np.uint8)
    _reverse(cells[start:middle])
    _reverse(cells[middle:end])
    _reverse(cells[start:end])


def arrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text cut at the bytes ``first`` and ``second``, in ``form`` psm or spm."""
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[0:0] = PREFIX
    middle = len(PREFIX) + first
    suffix = middle + len(MIDDLE) + second - first
    exchange(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def rearrange(output: bytes, form: str) -> bytes:
    """The text that ``arrange`` was given."""
    buffer = bytearray(output)
    if form == "psm":
        suffix, middle = buffer.index(SUFFIX), buffer.index(MIDDLE)
        exchange(buffer, suffix, middle, len(buffer))
    else:
        exchange(buffer, 0, buffer.index(PREFIX), len(buffer))
    suffix, middle = buffer.index(SUFFIX), buffer.index(MIDDLE)
    del buffer[suffix : suffix + len(SUFFIX)]
    del buffer[middle : middle + len(MIDDLE)]
    del buffer[: len(PREFIX)]
    return bytes(buffer)


def _cut(text: pa.Array, form: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    forms = form.to_pylist()
    draws = np.stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)]).astype(np.int64)
    tokens, prefixes, middles = (np.zeros(len(text), dtype=np.int64) for _ in range(3))
    outputs = [pa.array([], pa.string())]
    for low, data, offsets in text_slices(text):
        leads = (data & 0xC0) != 0x80  # the first byte of each character
        letters = _LETTER[data]
        inside = np.zeros(len(data), dtype=bool)
        inside[1:] = letters[1:] & letters[:-1]
        inside[offsets[:-1][offsets[:-1] < len(data)]] = False
        starts = np.append(np.flatnonzero(leads & ~inside), len(data))
        chars = np.concatenate([[0], np.cumsum(leads)])
        first = np.searchsorted(starts[:-1], offsets)
        high = low + len(offsets) - 1
        tokens[low:high] = np.diff(first)
        cuts = np.sort(draws[:, low:high] % (tokens[low:high] + 1), axis=0) + first[:-1]
        # A cut behind a text's last token is where the next text begins.
        cuts = np.minimum(starts[cuts], offsets[1:])
        prefixes[low:high] = chars[cuts[0]] - chars[offsets[:-1]]
        middles[low:high] = chars[cuts[1]] - chars[cuts[0]]
        made = []
        for i, own in enumerate(forms[low:high]):
            whole = data[offsets[i] : offsets[i + 1]].tobytes()
            made.append(whole if own == "plain" else arrange(whole, *(cuts[:, i] - offsets[i]).tolist(), own))
        outputs.append(pa.array(made, pa.binary()).cast(pa.string()))
    plain = pa.array(np.array([f == "plain" for f in forms], dtype=bool))
    hidden = [pa.array(tokens)] + [pa.array(c, mask=plain.to_numpy(zero_copy_only=False)) for c in (prefixes, middles)]
    return pa.StructArray.from_arrays([*hidden, pa.concat_arrays(outputs)], _CUT_FIELDS)


def _restored(output: pa.Array, form: pa.Array) -> pa.Array:
    parts = [pa.array([], pa.string())]
    for low in range(0, len(output), ROWS_AT_ONCE):
        rows = zip(output.slice(low, ROWS_AT_ONCE).cast(pa.binary()).to_pylist(), form.slice(low, ROWS_AT_ONCE).to_pylist())
        parts.append(pa.array([t if f == "plain" else rearrange(t, f) for t, f in rows], pa.binary()).cast(pa.string()))
    return pa.concat_arrays(parts)


def _draw(digest: Column, place: int) -> Column:
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``output``, ``form``, ``n_tokens``, ``prefix_chars`` and ``middle_chars``.

    ``form`` is ``psm``, ``spm`` or ``plain``; a plain text stays as it is and
    has no ``prefix_chars`` or ``middle_chars``.  Plain are empty and NULL texts
    (whose output is empty), texts that hold a mark themselves, and
    ``PLAIN_PERCENT`` of the rest.  Rows with one ``doc_id`` are cut by the same
    draws; a NULL id draws like an empty one.  All rows and other columns stay;
    columns of these names are replaced.
    """
    send_package(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | text.contains(mark.decode())
    form = (
        F.when((text == "") | marked | (_draw(digest, 2) % 100 >= 100 - PLAIN_PERCENT), "plain")
        .when(_draw(digest, 3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    )
    cut = F.arrow_udf(_cut, _CUT)(text, form, _draw(digest, 0), _draw(digest, 1))
    rest = documents.withColumn("__cut", F.struct(form.alias("form"), cut.alias("parts")))
    return rest.withColumns(
        {"form": F.col("__cut.form")} | {name: F.col(f"__cut.parts.{name}") for name in _CUT_FIELDS}
    ).drop("__cut")


def with_restored(arranged: DataFrame) -> DataFrame:
    """Add ``restored``, the text rebuilt from ``output`` and ``form``."""
    send_package(arranged.sparkSession)
    return arranged.withColumn("restored", F.arrow_udf(_restored, "string")("output", "form"))
