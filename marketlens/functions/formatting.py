"""Display formats of the analysis results.

Precisions: ratings 1 decimal, coefficients and RMSE 4, cluster centre rating
2 and reviews 1, times 3, speedup 2 with ``x``, efficiency as a percentage with
1 decimal.  Row counts use comma thousands separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_decimals(c: str | Column, decimals: int) -> Column:
    """Number with a fixed count of decimals and no grouping, e.g. ``'0.0009'``.

    NULL stays NULL rather than becoming the text ``'null'``.
    """
    col = _col(c)
    return F.when(col.isNotNull(), F.format_string(f"%.{decimals}f", col))


def thousands(c: str | Column) -> Column:
    """Whole number with comma thousands separators, e.g. ``'30,614'``."""
    col = _col(c)
    return F.when(col.isNotNull(), F.format_number(col, 0))


def times_suffix(c: str | Column, decimals: int = 2) -> Column:
    """Speedup display, e.g. ``'3.95x'``; NULL stays NULL."""
    return F.concat(fixed_decimals(c, decimals), F.lit("x"))


def percent(c: str | Column, decimals: int = 1) -> Column:
    """Fraction as a percentage, e.g. 0.494 gives ``'49.4%'``; NULL stays NULL."""
    return F.concat(fixed_decimals(_col(c) * 100, decimals), F.lit("%"))
