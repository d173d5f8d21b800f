"""Testing the rating models month by month on listings that landed later.

Every month's models learn from all earlier months.  The rows are reduced once
to statistics for each month and review count; a month's training statistics
are the sum of the earlier ones, so rows are never read again for another
month, and rows that land later leave a month's result as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import isotonic
from marketlens.operators.clean import finite_cases, require_columns
from marketlens.operators.regression import REG_PARAM
from marketlens.pinning import pin


def _merged(stats: DataFrame, by: list[str]) -> DataFrame:
    """The statistics (n, mean_y, m2) of equal ``by`` put together."""
    sums = stats.groupBy(*by).agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean_y")) / F.sum("n")).alias("mean_y"), F.sum("m2").alias("inner"),
        F.collect_list(F.struct("n", "mean_y")).alias("parts"),  # one for each month at most
    )
    between = F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["n"] * F.pow(p["mean_y"] - F.col("mean_y"), 2))
    return sums.select(*by, "n", "mean_y", (F.col("inner") + between).alias("m2"))


def _ridge(train: DataFrame, reg: float) -> DataFrame:
    """``(month, train_rows, mean, slope, intercept)`` from each month's training statistics."""
    means = train.groupBy("month").agg(
        F.sum("n").alias("rows"), (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mx"),
        (F.sum(F.col("n") * F.col("mean_y")) / F.sum("n")).alias("my"),
    )
    dx, dy = F.col("x") - F.col("mx"), F.col("mean_y") - F.col("my")
    spread = train.join(F.broadcast(means), "month").groupBy("month", "rows", "mx", "my").agg(
        F.sum(F.col("n") * dx * dx).alias("xx"), F.sum(F.col("n") * dx * dy).alias("xy"),
        F.sqrt(F.sum(F.col("m2") + F.col("n") * dy * dy) / F.sum("n")).alias("sy"),
    )
    slope = F.when((F.col("xx") > 0) & (F.col("sy") > 0), F.col("xy") / (F.col("xx") * (1 + reg / F.col("sy")))).otherwise(0.0)
    return spread.withColumn("slope", slope).select(
        "month", F.col("rows").alias("train_rows"), F.col("my").alias("mean"), "slope",
        (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"),
    )


def rating_backtest(listings: DataFrame, reg: float = REG_PARAM) -> DataFrame:
    """``(month, train_rows, test_rows, linear_rmse, isotonic_rmse, mean_rmse)``.

    A month is the UTC month of ``landed_at``, given by its first day.  Each one
    with finite complete listings that follows another such month has a row.
    The errors are those of the ridge fit, the isotonic fit and the plain
    average of the earlier months' ratings.
    """
    require_columns(listings, "landed_at", "rating_num", "reviews_num")
    utc = F.to_utc_timestamp("landed_at", F.current_timezone())
    rows = finite_cases(listings.where("landed_at IS NOT NULL")).select(
        F.trunc(utc, "month").alias("month"), F.col("reviews_num").alias("x"), F.col("rating_num").alias("y")
    )
    monthly = pin(isotonic.per_x_stats(rows, ["month"]), "monthly-ratings")
    months = sorted(r["month"] for r in monthly.select("month").distinct().collect())
    later = F.filter(F.array(*[F.lit(m) for m in months]).cast("array<date>"), lambda m: m > F.col("month"))
    train = pin(_merged(monthly.withColumn("month", F.explode(later)), ["month", "x"]), "earlier-ratings")
    fitted = isotonic.fitted_stats(train, ["month"]).select("month", "x", "fitted")
    tested = isotonic.predictions_at(fitted, monthly, "month").join(F.broadcast(_ridge(train, reg)), "month")

    def error(predicted):
        return F.sqrt(F.sum(F.col("m2") + F.col("n") * F.pow(F.col("mean_y") - predicted, 2)) / F.sum("n"))

    return tested.groupBy("month", "train_rows").agg(
        F.sum("n").alias("test_rows"), error(F.col("slope") * F.col("x") + F.col("intercept")).alias("linear_rmse"),
        error(F.col("prediction")).alias("isotonic_rmse"), error(F.col("mean")).alias("mean_rmse"),
    )
