"""Lenient parsing of scraped numeric text.

Scraped ratings and review counts arrive as text such as ``' 4.5 '``,
``'1e3'``, ``'4,5'`` or ``'12.3k'``.  The lenient cast keeps what reads as a
number, without the characters up to U+0020 around it: decimals, also with an
exponent, hexadecimal floats such as ``'0x1p3'``, either of them with a closing
``d`` or ``f``, and the words NaN, Inf and Infinity in any case.  Anything else
(thousands separators, comma decimals, unit suffixes, words) is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: str | Column) -> Column:
    """Text to double; NULL for NULL and for text that is not a number."""
    return _col(c).try_cast("double")


def is_finite(c: str | Column) -> Column:
    """Not NULL, not NaN and not an infinity."""
    return F.coalesce(below_infinity(c), F.lit(False))


def below_infinity(c: str | Column) -> Column:
    """``is_finite`` for filters: NULL, not false, where the value is NULL."""
    return F.abs(_col(c)) < F.lit(float("inf"))
