"""Model jobs over the stored listings: ridge, isotonic, k-means and patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import backtest, clean, clustering, isotonic, patterns, regression
from marketlens.plans.listings import listings, measured_listings
from marketlens.plans.duck import TRAINING_ROWS_SQL, basket_words_sql
from marketlens.plans.listings import POSITIVE_RANGE_SQL, ROW_COUNT_SQL
from marketlens.tables import read_table


def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge fit of rating on review count: rows, slope and intercept."""
    return regression.linear_regression(measured_listings(spark, tables_dir))


def file_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ridge fit of every landed file on its own rows."""
    return regression.file_regressions(measured_listings(spark, tables_dir))


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature and label of the rating-on-reviews fits, held in memory."""
    return regression.training_set(measured_listings(spark, tables_dir))


def isotonic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-decreasing fit of rating on review count, per distinct review count."""
    return isotonic.isotonic_fit(isotonic.training_points(measured_listings(spark, tables_dir)))


def isotonic_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training row scored with the isotonic fit."""
    return isotonic.isotonic_predict(measured_listings(spark, tables_dir))


def isotonic_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample error of the isotonic fit."""
    return isotonic.isotonic_rmse(measured_listings(spark, tables_dir))


def rating_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly error of the rating models on listings that landed after their training rows."""
    return backtest.rating_backtest(measured_listings(spark, tables_dir))


def file_isotonic_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample error of a separate isotonic fit per landed file."""
    return isotonic.file_isotonic_rmse(measured_listings(spark, tables_dir))


def cluster_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three k-means centres over unscaled rating and review count."""
    return clustering.cluster_centers(measured_listings(spark, tables_dir))


def kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training row with the number of its nearest k-means centre."""
    return clustering.kmeans_assignments(measured_listings(spark, tables_dir))


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word sets in at least 1% of non-empty developer names."""
    return patterns.frequent_itemsets(
        patterns.developer_baskets(listings(spark, tables_dir)), patterns.DEVELOPER_SUPPORT
    )


def top_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent developer word sets."""
    return patterns.top_itemsets(frequent_itemsets(spark, tables_dir), 3)


def frequent_itemsets_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word sets in at least 20% of pricing hints."""
    return patterns.frequent_itemsets(
        patterns.pricing_baskets(listings(spark, tables_dir)), patterns.PRICING_SUPPORT
    )


def first_itemset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top pricing word set, or no row."""
    return patterns.first_itemset(frequent_itemsets_pricing(spark, tables_dir))


def pattern_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pricing job's status line."""
    return patterns.pricing_label(first_itemset(spark, tables_dir))


def developer_top_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's developer pattern line with its status."""
    tops = patterns.top_words(
        patterns.developer_baskets(listings(spark, tables_dir)), patterns.DEVELOPER_SUPPORT
    )
    return patterns.developer_pattern_line(tops)


def file_top_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The developer pattern line of every landed file, mined within the file."""
    tops = patterns.top_words(
        patterns.developer_baskets(listings(spark, tables_dir)),
        patterns.DEVELOPER_SUPPORT,
        by=["file_id"],
    )
    files = read_table(spark, tables_dir, "source_files").select("file_id")
    lines = patterns.developer_pattern_line(files.join(tops, "file_id", "left"), by=["file_id"])
    return lines.select("file_id", "label", "pattern", F.col("freq").cast("bigint"))


def format_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display strings of the rating range, row count, ridge fit and isotonic error."""
    from marketlens.operators import profile as prof

    measured = measured_listings(spark, tables_dir)
    return prof.format_metrics(
        prof.positive_range(measured),
        prof.row_count(measured),
        regression.linear_regression(measured),
        isotonic.isotonic_rmse(measured),
    )


def complete_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows whose parsed measures are both present."""
    return clean.complete_cases(measured_listings(spark, tables_dir))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the expected result of the jobs above, over the stored
# tables registered as views.  Used by the tests; never on a job's path.
# ---------------------------------------------------------------------------


def _ridge_sql(group: str) -> str:
    by = f"{group}, " if group else ""
    grp = f"GROUP BY {group}" if group else ""
    return f"""
SELECT {by}n::BIGINT AS n, slope, my - slope * mx AS intercept FROM (
  SELECT {by}count(*) AS n, avg(reviews_num) AS mx, avg(rating_num) AS my,
         CASE WHEN var_pop(reviews_num) > 0 AND stddev_pop(rating_num) > 0
              THEN covar_pop(reviews_num, rating_num)
                   / (var_pop(reviews_num) * (1 + 0.01 / stddev_pop(rating_num)))
              ELSE 0.0 END AS slope
  FROM ({TRAINING_ROWS_SQL}) tr {grp})
"""


LINEAR_REGRESSION_SQL = _ridge_sql("")
FILE_REGRESSIONS_SQL = _ridge_sql("file_id")


def _isotonic_fit_sql(group: str) -> str:
    """Fitted value per x as max over lo <= x of min over hi >= x of mean y in [lo, hi]."""
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    same = f"a.{group} = b.{group} AND " if group else ""
    return f"""
WITH g AS (SELECT {g}reviews_num AS x, sum(rating_num) AS sy, count(*) AS w
           FROM ({TRAINING_ROWS_SQL}) tr GROUP BY ALL),
p AS (SELECT {g}x, sy, w, sum(sy) OVER ({part}ORDER BY x) AS cs, sum(w) OVER ({part}ORDER BY x) AS cw
      FROM g),
seg AS (SELECT {'a.' + group + ', ' if group else ''}a.x AS lo, b.x AS hi,
               (b.cs - a.cs + a.sy) / (b.cw - a.cw + a.w) AS m
        FROM p a JOIN p b ON {same}a.x <= b.x),
suf AS (SELECT {g}lo, hi AS x, min(m) OVER (PARTITION BY {g}lo ORDER BY hi DESC) AS m FROM seg),
fit AS (SELECT {g}x, max(m) AS fitted FROM suf GROUP BY ALL)
SELECT {g}fit.x, g.w::BIGINT AS n, fitted FROM fit JOIN g USING ({g}x)
"""


ISOTONIC_FIT_SQL = _isotonic_fit_sql("")

ISOTONIC_PREDICT_SQL = f"""
SELECT app_id, scraped_at, reviews_num AS x, rating_num AS y, f.fitted AS prediction
FROM ({TRAINING_ROWS_SQL}) tr JOIN ({ISOTONIC_FIT_SQL}) f ON tr.reviews_num = f.x
"""

ISOTONIC_RMSE_SQL = f"""
SELECT count(*)::BIGINT AS n, sqrt(avg((rating_num - f.fitted) ^ 2)) AS rmse
FROM ({TRAINING_ROWS_SQL}) tr JOIN ({ISOTONIC_FIT_SQL}) f ON tr.reviews_num = f.x
"""

FILE_ISOTONIC_RMSE_SQL = f"""
SELECT tr.file_id, count(*)::BIGINT AS n, sqrt(avg((rating_num - f.fitted) ^ 2)) AS rmse
FROM ({TRAINING_ROWS_SQL}) tr JOIN ({_isotonic_fit_sql("file_id")}) f
  ON tr.file_id = f.file_id AND tr.reviews_num = f.x
GROUP BY tr.file_id
"""


def _itemsets_sql(col: str, support: float) -> str:
    """All frequent itemsets by subset enumeration over frequent words only
    (every item of a frequent itemset is itself frequent)."""
    present = f"{col} IS NOT NULL" + (f" AND length({col}) > 0" if col == "developer" else "")
    return f"""
WITH RECURSIVE t0 AS ({basket_words_sql(col, present)}),
n AS (SELECT count(DISTINCT rid) AS n FROM t0),
fw AS (SELECT w FROM t0 GROUP BY w HAVING count(*) >= ceil({support}::DOUBLE * (SELECT n FROM n))),
t AS (SELECT rid, w FROM t0 WHERE w IN (SELECT w FROM fw)),
s(rid, items, tail) AS (
  SELECT rid, [w], w FROM t
  UNION ALL
  SELECT s.rid, list_append(s.items, t.w), t.w FROM s JOIN t ON s.rid = t.rid AND t.w > s.tail)
SELECT items, count(*)::BIGINT AS freq FROM s GROUP BY items
HAVING count(*) >= ceil({support}::DOUBLE * (SELECT n FROM n))
"""


FREQUENT_ITEMSETS_SQL = _itemsets_sql("developer", 0.01)
FREQUENT_ITEMSETS_PRICING_SQL = _itemsets_sql("pricing_hint", 0.2)

TOP_ITEMSETS_SQL = f"""
SELECT (row_number() OVER (ORDER BY freq DESC, array_to_string(items, ' ')))::INTEGER AS rank, items, freq
FROM ({FREQUENT_ITEMSETS_SQL}) f
ORDER BY rank LIMIT 3
"""

FIRST_ITEMSET_SQL = f"""
SELECT items, freq FROM ({FREQUENT_ITEMSETS_PRICING_SQL}) f
ORDER BY freq DESC, array_to_string(items, ' ') LIMIT 1
"""

PATTERN_LABEL_SQL = f"""
SELECT coalesce(max('Pattern: [' || array_to_string(items, ', ') || '] (Freq: ' || freq || ')'),
                'No patterns found') AS label
FROM ({FIRST_ITEMSET_SQL}) f
"""


def _top_pattern_sql(group: str) -> str:
    g = f"{group}, " if group else ""
    src = (
        "SELECT row_number() OVER () AS rid, " + g + "developer AS t FROM app_listings "
        "WHERE developer IS NOT NULL AND length(developer) > 0"
    )
    join_n = f"USING ({group})" if group else "ON TRUE"
    part = f"PARTITION BY {group} " if group else ""
    return f"""
WITH b AS ({src}),
t AS (SELECT DISTINCT {g}rid, w FROM b, unnest(string_split(t, ' ')) AS u(w)),
n AS (SELECT {g}count(*) AS n FROM b {'GROUP BY ' + group if group else ''}),
c AS (SELECT {g}w, count(*) AS freq FROM t GROUP BY ALL),
top AS (SELECT * FROM (SELECT {g}w, freq, row_number() OVER ({part}ORDER BY freq DESC, w) AS r FROM c)
         WHERE r = 1),
j AS (SELECT n.*, CASE WHEN top.freq >= ceil(0.01::DOUBLE * n.n) THEN top.w END AS pattern,
             CASE WHEN top.freq >= ceil(0.01::DOUBLE * n.n) THEN top.freq END AS freq
      FROM n LEFT JOIN top {join_n})
"""


DEVELOPER_TOP_PATTERN_SQL = _top_pattern_sql("") + """
SELECT CASE WHEN n = 0 THEN 'Insufficient data for pattern mining'
            WHEN pattern IS NULL THEN 'No significant patterns found'
            ELSE 'Top Pattern: ' || pattern || ' (Freq: ' || freq || ')' END AS label,
       pattern, freq::BIGINT AS freq
FROM j
"""

FILE_TOP_PATTERNS_SQL = _top_pattern_sql("file_id") + """
SELECT f.file_id,
       CASE WHEN j.n IS NULL OR j.n = 0 THEN 'Insufficient data for pattern mining'
            WHEN j.pattern IS NULL THEN 'No significant patterns found'
            ELSE 'Top Pattern: ' || j.pattern || ' (Freq: ' || j.freq || ')' END AS label,
       j.pattern, j.freq::BIGINT AS freq
FROM source_files f LEFT JOIN j USING (file_id)
"""

FORMAT_METRICS_SQL = f"""
SELECT printf('%.1f', r.min_rating) AS min_rating, printf('%.1f', r.max_rating) AS max_rating,
       printf('%,d', c.n) AS total_rows, printf('%.4f', l.slope) AS slope,
       printf('%.4f', l.intercept) AS intercept, printf('%.4f', i.rmse) AS rmse
FROM ({POSITIVE_RANGE_SQL}) r, ({ROW_COUNT_SQL}) c, ({LINEAR_REGRESSION_SQL}) l, ({ISOTONIC_RMSE_SQL}) i
"""

TRAINING_SET_SQL = f"SELECT reviews_num AS feature, rating_num AS label FROM ({TRAINING_ROWS_SQL}) tr"
