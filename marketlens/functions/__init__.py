"""Column expressions shared by the operators (all JVM-side built-ins)."""

from marketlens.functions.numeric import is_finite, lenient_double
from marketlens.functions.text import distinct_items, file_type, tokenize
from marketlens.functions.formatting import (
    fixed_decimals,
    percent,
    thousands,
    times_suffix,
)

__all__ = [
    "distinct_items",
    "file_type",
    "fixed_decimals",
    "is_finite",
    "lenient_double",
    "percent",
    "thousands",
    "times_suffix",
    "tokenize",
]
