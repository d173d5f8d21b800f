"""Text expressions: word baskets and file extensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(c: str | Column) -> Column:
    """Split at every single space U+0020, keeping empty tokens, case and order.

    ``'a  b'`` gives ``['a', '', 'b']``, ``' '`` gives ``['', '']`` and NULL stays
    NULL; other white space (tabs, no-break spaces) does not split.
    """
    return F.split(_col(c), " ", -1)


def distinct_items(tokens: str | Column) -> Column:
    """Drop later repeats of a token, keeping first occurrences in order."""
    return F.array_distinct(_col(tokens))


def file_type(path: str | Column) -> Column:
    """Text after the last dot of a path as written, or the whole path without a dot."""
    return F.substring_index(_col(path), ".", -1)
