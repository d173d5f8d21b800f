"""Cleaning listing rows: parsed measures, row filters, de-duplication and
validation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import below_infinity, is_finite, lenient_double


def require_columns(df: DataFrame, *cols: str) -> None:
    """Raise a clear ValueError when a needed column is missing."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing column(s) {missing}; have {df.columns}")


def coerce_numeric(
    df: DataFrame,
    rating: str = "rating",
    reviews: str = "reviews_count",
    rating_out: str = "rating_num",
    reviews_out: str = "reviews_num",
) -> DataFrame:
    """Append lenient double copies of the rating and review-count text.

    No row is dropped; text that is not a plain number becomes NULL.
    """
    require_columns(df, rating, reviews)
    return df.withColumns(
        {rating_out: lenient_double(rating), reviews_out: lenient_double(reviews)}
    )


def complete_cases(df: DataFrame, cols=("rating_num", "reviews_num")) -> DataFrame:
    """Rows whose measures are all present: not NULL and not NaN (infinity kept).

    Written as explicit predicates rather than ``na.drop`` so the NULL checks
    can reach the scan.
    """
    require_columns(df, *cols)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def finite_cases(df: DataFrame, cols=("rating_num", "reviews_num")) -> DataFrame:
    """Rows whose measures are all finite; the training rows of every model."""
    require_columns(df, *cols)
    cond = F.lit(True)
    for c in cols:
        cond = cond & below_infinity(c)
    return df.where(cond)


def positive_values(df: DataFrame, col: str = "rating_num") -> DataFrame:
    """Rows whose value is present and above 0.  NaN orders above every number
    in Spark, so it is kept, as is infinity."""
    require_columns(df, col)
    return df.where(F.col(col).isNotNull() & (F.col(col) > 0))


def non_empty_text(df: DataFrame, col: str = "developer") -> DataFrame:
    """Rows whose text is present and at least one character long (no trimming)."""
    require_columns(df, col)
    return df.where(F.col(col).isNotNull() & (F.length(col) > 0))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each row that landed more than once, comparing every column.

    Planned as a hash aggregate on all columns, so copies collapse map-side
    before the shuffle and a heavily repeated row cannot overload one task.
    """
    return df.distinct()


def latest_per_key(df: DataFrame, key: str = "app_id", order: str = "scraped_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Expressed as ``max(struct(order, ...))`` per key, an aggregate that merges
    partially on the map side, so a key holding a large share of the rows is
    reduced to one row per task before the shuffle.  Equal ``order`` values
    fall back to comparing the remaining columns, which makes the pick
    deterministic; the result is the same for any split of the input into
    batches and any order of applying them, and applying it twice changes
    nothing.
    """
    require_columns(df, key, order)
    rest = [c for c in df.columns if c not in (key, order)]
    latest = df.groupBy(key).agg(F.max(F.struct(order, *rest)).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in [order] + rest]).select(
        *df.columns
    )


def invalid_measures(
    df: DataFrame,
    fields=("rating", "reviews_count"),
    keep=("app_id", "scraped_at", "file_id"),
) -> DataFrame:
    """One row per row and field whose text is present but not a usable number.

    ``reason`` is ``'unparseable'`` when the lenient cast gives NULL and
    ``'not_finite'`` for NaN or an infinity.  Blank text (empty after trimming
    white space) and NULL are not reported; out-of-range values are valid here.
    The listings themselves are not filtered.
    """
    require_columns(df, *fields, *keep)
    pairs = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw")) for f in fields]
    )
    exploded = df.select(*keep, F.inline(pairs))
    parsed = lenient_double("raw")
    blank = F.regexp_like(F.col("raw"), F.lit(r"^[\x00-\x20]*$"))
    reason = (
        F.when(parsed.isNull(), F.lit("unparseable"))
        .when(~is_finite(parsed), F.lit("not_finite"))
    )
    return (
        exploded.where(F.col("raw").isNotNull() & ~blank)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*keep, "field", "raw", "reason")
    )
