"""Listing-level jobs: parsed measures, filters, counts, profiles and reports.

Each job reads the stored tables it needs from ``tables_dir`` (Parquet, so
filters and column pruning reach the scan) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import distinct_items, tokenize
from marketlens.operators import clean, columns, history, patterns, profile as prof
from marketlens.pinning import fresh_path
from marketlens.plans.duck import MEASURED_LISTINGS_SQL, canonical_name_sql, finite_sql, lenient_double_sql
from marketlens.tables import read_table


def column_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, different values, numbers and the most frequent value of each listing column."""
    return columns.column_statistics(listings(spark, tables_dir))


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored app_listings rows as landed."""
    return read_table(spark, tables_dir, "app_listings")


def measured_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """app_listings with rating_num and reviews_num appended."""
    return clean.coerce_numeric(listings(spark, tables_dir))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing row with lenient double copies of rating and review count."""
    return measured_listings(spark, tables_dir)


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows whose two parsed measures are present (not NULL, not NaN)."""
    return clean.complete_cases(measured_listings(spark, tables_dir))


def positive_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows with a parsed rating above zero."""
    return clean.positive_values(measured_listings(spark, tables_dir))


def non_empty_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows whose developer name is present and not empty."""
    return clean.non_empty_text(listings(spark, tables_dir), "developer")


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of listing rows, dirty and repeated ones included."""
    return prof.row_count(listings(spark, tables_dir))


def column_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of columns of the loaded listings, parsed measures included."""
    return prof.column_count(measured_listings(spark, tables_dir))


def type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric / Text type mix of each marketplace table's stored columns."""
    names = ["app_listings", "source_files", "analysis_runs", "fit_timings"]
    return prof.type_mix(spark, {n: read_table(spark, tables_dir, n) for n in names})


def positive_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest finite positive rating, with defaults when none."""
    return prof.positive_range(measured_listings(spark, tables_dir))


def file_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, positive rating range, size and type."""
    return prof.file_profiles(
        measured_listings(spark, tables_dir), read_table(spark, tables_dir, "source_files")
    )


def profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings' summary table: size, type mix, rating range, rows, columns."""
    return prof.profile(
        measured_listings(spark, tables_dir), read_table(spark, tables_dir, "source_files")
    )


def dataset_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of landed files, missing files and their total size in MiB."""
    return prof.dataset_size(read_table(spark, tables_dir, "source_files"))


def tokenize_developers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each developer name split into words at single spaces."""
    return listings(spark, tables_dir).select(
        "app_id", "scraped_at", "developer", tokenize("developer").alias("tokens")
    )


def distinct_developer_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each developer name's words with later repeats removed."""
    return listings(spark, tables_dir).select(
        "app_id", "scraped_at", "developer", distinct_items(tokenize("developer")).alias("items")
    )


def developer_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One word basket per row with a non-empty developer name."""
    return patterns.developer_baskets(listings(spark, tables_dir)).select(
        "app_id", "scraped_at", "items"
    )


def pricing_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One word basket per row with a pricing hint."""
    return patterns.pricing_baskets(listings(spark, tables_dir)).select(
        "app_id", "scraped_at", "items"
    )


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustering features ``[rating_num, reviews_num]`` of the complete listings."""
    rows = clean.complete_cases(measured_listings(spark, tables_dir))
    return rows.select(
        "app_id", "scraped_at", F.array("rating_num", "reviews_num").alias("features")
    )


def distinct_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each listing record that landed more than once."""
    return clean.distinct_rows(listings(spark, tables_dir))


def latest_listings(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the listings into the table of each app's most recent scrape.

    Without ``target`` the table is new and lies in the shared checkpoint folder.
    """
    return history.update_latest(listings(spark, tables_dir), target or fresh_path(spark, "latest-listings"))


def listing_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Work the listings into the history of each app's title, developer and
    pricing hint.  ``target`` is as in ``latest_listings``."""
    return history.update_history(listings(spark, tables_dir), target or fresh_path(spark, "listing-history"))


def invalid_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of rating and review-count text that is present but unusable."""
    return clean.invalid_measures(listings(spark, tables_dir))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the expected result of the jobs above, over the stored
# tables registered as views.  Used by the tests; never on a job's path.
# ---------------------------------------------------------------------------

COERCE_NUMERIC_SQL = MEASURED_LISTINGS_SQL

COMPLETE_CASES_SQL = (
    f"SELECT * FROM ({MEASURED_LISTINGS_SQL}) m WHERE rating_num IS NOT NULL "
    "AND NOT isnan(rating_num) AND reviews_num IS NOT NULL AND NOT isnan(reviews_num)"
)

POSITIVE_VALUES_SQL = (
    f"SELECT * FROM ({MEASURED_LISTINGS_SQL}) m WHERE rating_num IS NOT NULL AND rating_num > 0"
)

NON_EMPTY_DEVELOPER_SQL = (
    "SELECT * FROM app_listings WHERE developer IS NOT NULL AND length(developer) > 0"
)

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM app_listings"

COLUMN_COUNT_SQL = (
    f"SELECT count(*)::INTEGER AS n FROM (DESCRIBE ({MEASURED_LISTINGS_SQL}))"
)

POSITIVE_RANGE_SQL = f"""
SELECT coalesce(min(r), 0.0) AS min_rating, coalesce(max(r), 5.0) AS max_rating
FROM (SELECT CASE WHEN {finite_sql('rating_num')} AND rating_num > 0 THEN rating_num END AS r
      FROM ({MEASURED_LISTINGS_SQL}) m)
"""

FILE_PROFILES_SQL = f"""
WITH s AS (
  SELECT file_id, count(*) AS rows,
         min(CASE WHEN {finite_sql('rating_num')} AND rating_num > 0 THEN rating_num END) AS mn,
         max(CASE WHEN {finite_sql('rating_num')} AND rating_num > 0 THEN rating_num END) AS mx
  FROM ({MEASURED_LISTINGS_SQL}) m GROUP BY file_id)
SELECT f.file_id,
       CASE WHEN strpos(f.path, '.') > 0 THEN regexp_extract(f.path, '[^.]*$') ELSE f.path END AS file_type,
       coalesce(s.rows, 0)::BIGINT AS rows, coalesce(s.mn, 0.0) AS min_rating,
       coalesce(s.mx, 5.0) AS max_rating, f.size_bytes / 1048576.0 AS size_mb
FROM source_files f LEFT JOIN s USING (file_id)
"""

DATASET_SIZE_SQL = """
SELECT count(*)::BIGINT AS files, count(*) FILTER (WHERE size_bytes IS NULL)::BIGINT AS missing,
       CASE WHEN count(*) FILTER (WHERE size_bytes IS NULL) = 0 THEN sum(size_bytes) / 1048576.0 END AS size_mb
FROM source_files
"""

TOKENIZE_SQL = (
    "SELECT app_id, scraped_at, developer, string_split(developer, ' ') AS tokens FROM app_listings"
)

# First occurrences kept in order.
_DISTINCT_WORDS = (
    "list_filter(string_split({c}, ' '), "
    "lambda w, i: list_position(string_split({c}, ' '), w) = i)"
)

DISTINCT_ITEMS_SQL = (
    "SELECT app_id, scraped_at, developer, "
    + _DISTINCT_WORDS.format(c="developer") + " AS items FROM app_listings"
)

DEVELOPER_BASKETS_SQL = (
    "SELECT app_id, scraped_at, " + _DISTINCT_WORDS.format(c="developer")
    + " AS items FROM app_listings WHERE developer IS NOT NULL AND length(developer) > 0"
)

PRICING_BASKETS_SQL = (
    "SELECT app_id, scraped_at, " + _DISTINCT_WORDS.format(c="pricing_hint")
    + " AS items FROM app_listings WHERE pricing_hint IS NOT NULL"
)

ASSEMBLE_FEATURES_SQL = (
    f"SELECT app_id, scraped_at, [rating_num, reviews_num] AS features FROM ({COMPLETE_CASES_SQL}) c"
)

DISTINCT_LISTINGS_SQL = "SELECT DISTINCT * FROM app_listings"

LISTING_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT app_id, scraped_at, title, developer, pricing_hint FROM app_listings),
c AS (
  SELECT *, (row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w OR developer IS DISTINCT FROM lag(developer) OVER w
    OR pricing_hint IS DISTINCT FROM lag(pricing_hint) OVER w)::INT AS starts
  FROM s WINDOW w AS (PARTITION BY app_id ORDER BY scraped_at)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY app_id ORDER BY scraped_at)::INT AS version FROM c)
SELECT app_id, version, title, developer, pricing_hint, min(scraped_at) AS valid_from,
  lead(min(scraped_at)) OVER (PARTITION BY app_id ORDER BY version) AS valid_to, count(*)::BIGINT AS scrapes
FROM v GROUP BY app_id, version, title, developer, pricing_hint
"""

LATEST_LISTINGS_SQL = """
SELECT app_id, url, title, developer, developer_link, icon, rating, reviews_count, pricing_hint,
       tagline, description, scraped_at, landed_at, file_id
FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY scraped_at DESC) AS rn FROM app_listings)
WHERE rn = 1
"""

INVALID_MEASURES_SQL = f"""
SELECT app_id, scraped_at, file_id, field, raw,
       CASE WHEN v IS NULL THEN 'unparseable' ELSE 'not_finite' END AS reason
FROM (
  SELECT app_id, scraped_at, file_id, 'rating' AS field, rating AS raw, {lenient_double_sql('rating')} AS v
  FROM app_listings
  UNION ALL
  SELECT app_id, scraped_at, file_id, 'reviews_count', reviews_count, {lenient_double_sql('reviews_count')}
  FROM app_listings)
WHERE raw IS NOT NULL AND NOT regexp_matches(raw, '^[\\x00-\\x20]*$') AND (v IS NULL OR NOT isfinite(v))
"""

PROFILE_SQL = f"""
WITH m AS ({MEASURED_LISTINGS_SQL}),
t AS (SELECT count(*) AS n,
             min(CASE WHEN {finite_sql('rating_num')} AND rating_num > 0 THEN rating_num END) AS mn,
             max(CASE WHEN {finite_sql('rating_num')} AND rating_num > 0 THEN rating_num END) AS mx
      FROM m),
f AS (SELECT count(*) FILTER (WHERE size_bytes IS NULL) AS gone, coalesce(sum(size_bytes), 0) AS b
      FROM source_files WHERE file_id IN (SELECT file_id FROM app_listings))
SELECT * FROM (
  SELECT 1 AS ord, 'Dataset Size (MB)' AS metric,
         CASE WHEN gone = 0 THEN printf('%.2f', b / 1048576.0) END AS value FROM f
  UNION ALL SELECT 2, 'Data Types', 'Numeric & Text'
  UNION ALL SELECT 3, 'Min Rating', printf('%.1f', coalesce(mn, 0.0)) FROM t
  UNION ALL SELECT 4, 'Max Rating', printf('%.1f', coalesce(mx, 5.0)) FROM t
  UNION ALL SELECT 5, 'Total Rows', printf('%,d', n) FROM t
  UNION ALL SELECT 6, 'Total Columns', '16')
WHERE value IS NOT NULL
"""

RUNNING_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS rows, coalesce(min(r), 0.0) AS min_rating, coalesce(max(r), 5.0) AS max_rating
FROM (SELECT CASE WHEN {finite_sql('rating_num')} AND rating_num > 0 THEN rating_num END AS r
      FROM ({MEASURED_LISTINGS_SQL}) m)
"""

# Type mix of each table from its stored column types.
TYPE_MIX_SQL = """
SELECT table_name,
       CASE WHEN bool_or(is_num) AND bool_or(NOT is_num) THEN 'Numeric & Text'
            WHEN bool_or(is_num) THEN 'Numeric' ELSE 'Text' END AS data_types
FROM (SELECT table_name,
             data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'UTINYINT', 'USMALLINT',
                           'UINTEGER', 'UBIGINT', 'FLOAT', 'REAL', 'DOUBLE')
             OR data_type LIKE 'DECIMAL%' AS is_num
      FROM information_schema.columns
      WHERE table_name IN ('app_listings', 'source_files', 'analysis_runs', 'fit_timings'))
GROUP BY table_name
"""


def developer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of each developer name and their row counts."""
    from marketlens.operators import quality

    return quality.developer_name_variants(listings(spark, tables_dir))


def rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app: first and last finite rating by scrape time and the change."""
    from marketlens.operators import quality

    return quality.rating_drift(measured_listings(spark, tables_dir))


def file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, repeated rows and unusable measure text."""
    from marketlens.operators import quality

    return quality.file_quality(listings(spark, tables_dir), read_table(spark, tables_dir, "source_files"))


DEVELOPER_NAME_VARIANTS_SQL = f"""
WITH c AS (SELECT developer AS spelling, {canonical_name_sql('developer')} AS canonical
           FROM app_listings WHERE developer IS NOT NULL),
s AS (SELECT canonical, spelling, count(*) AS rows FROM c WHERE canonical IS NOT NULL GROUP BY ALL)
SELECT canonical, spelling, rows::BIGINT AS rows, (count(*) OVER (PARTITION BY canonical))::BIGINT AS spellings
FROM s
"""

RATING_DRIFT_SQL = f"""
SELECT app_id, count(*)::BIGINT AS scrapes,
       min(CASE WHEN {finite_sql('rating_num')} THEN scraped_at END) AS first_scraped_at,
       max(CASE WHEN {finite_sql('rating_num')} THEN scraped_at END) AS last_scraped_at,
       arg_min(CASE WHEN {finite_sql('rating_num')} THEN rating_num END,
               CASE WHEN {finite_sql('rating_num')} THEN scraped_at END) AS first_rating,
       arg_max(CASE WHEN {finite_sql('rating_num')} THEN rating_num END,
               CASE WHEN {finite_sql('rating_num')} THEN scraped_at END) AS last_rating,
       last_rating - first_rating AS rating_change
FROM ({MEASURED_LISTINGS_SQL}) m GROUP BY app_id
"""

FILE_QUALITY_SQL = f"""
WITH r AS (
  SELECT file_id, app_id, scraped_at,
         CASE WHEN rating IS NOT NULL AND NOT regexp_matches(rating, '^[\\x00-\\x20]*$')
                   AND NOT coalesce(isfinite({lenient_double_sql('rating')}), false) THEN 1 ELSE 0 END AS br,
         CASE WHEN reviews_count IS NOT NULL AND NOT regexp_matches(reviews_count, '^[\\x00-\\x20]*$')
                   AND NOT coalesce(isfinite({lenient_double_sql('reviews_count')}), false) THEN 1 ELSE 0 END AS bv
  FROM app_listings),
g AS (SELECT file_id, count(*) AS rows, sum(br) AS bad_rating, sum(bv) AS bad_reviews,
             count(*) - count(DISTINCT (app_id, scraped_at)) AS repeated_rows
      FROM r GROUP BY file_id)
SELECT f.file_id, coalesce(g.rows, 0)::BIGINT AS rows, coalesce(g.repeated_rows, 0)::BIGINT AS repeated_rows,
       coalesce(g.bad_rating, 0)::BIGINT AS bad_rating, coalesce(g.bad_reviews, 0)::BIGINT AS bad_reviews
FROM source_files f LEFT JOIN g USING (file_id)
"""


def late_scrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrapes that landed after a newer scrape of the same app, and how late."""
    from marketlens.operators import quality

    return quality.late_scrapes(listings(spark, tables_dir))


LATE_SCRAPES_SQL = """
WITH s AS (SELECT DISTINCT app_id, scraped_at, landed_at FROM app_listings),
w AS (SELECT *, min(landed_at) OVER (PARTITION BY app_id ORDER BY scraped_at DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_landed_at
      FROM s)
SELECT app_id, scraped_at, landed_at, newer_landed_at,
       (epoch_us(landed_at) - epoch_us(newer_landed_at)) / 3.6e9 AS hours_late
FROM w WHERE landed_at > newer_landed_at
"""


def rating_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape: change in rating and review count since the app's previous scrape."""
    from marketlens.operators import quality

    return quality.rating_steps(measured_listings(spark, tables_dir))


RATING_STEPS_SQL = f"""
WITH s AS (SELECT DISTINCT app_id, scraped_at, rating_num, reviews_num FROM ({MEASURED_LISTINGS_SQL}) m),
w AS (SELECT *, lag(scraped_at) OVER (PARTITION BY app_id ORDER BY scraped_at) AS prev_scraped_at,
             lag(rating_num) OVER (PARTITION BY app_id ORDER BY scraped_at) AS prev_rating,
             lag(reviews_num) OVER (PARTITION BY app_id ORDER BY scraped_at) AS prev_reviews
      FROM s)
SELECT app_id, scraped_at, prev_scraped_at,
       CASE WHEN {finite_sql('rating_num')} AND {finite_sql('prev_rating')} THEN rating_num - prev_rating END
         AS rating_step,
       CASE WHEN {finite_sql('reviews_num')} AND {finite_sql('prev_reviews')} THEN reviews_num - prev_reviews END
         AS reviews_step
FROM w WHERE prev_scraped_at IS NOT NULL
"""


def biggest_rating_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 apps whose rating moved most between two consecutive scrapes."""
    from marketlens.operators import quality

    return quality.biggest_rating_moves(rating_steps(spark, tables_dir), 20)


BIGGEST_RATING_MOVES_SQL = f"""
WITH s AS ({RATING_STEPS_SQL}),
b AS (SELECT app_id, scraped_at, rating_step,
             row_number() OVER (PARTITION BY app_id ORDER BY abs(rating_step) DESC, scraped_at) AS r
      FROM s WHERE rating_step IS NOT NULL)
SELECT (row_number() OVER (ORDER BY abs(rating_step) DESC, app_id))::INTEGER AS rank,
       app_id, scraped_at, rating_step
FROM b WHERE r = 1
ORDER BY rank LIMIT 20
"""


def developer_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per developer: apps, their latest average rating and total latest reviews."""
    from marketlens.operators import quality

    return quality.developer_portfolio(measured_listings(spark, tables_dir))


DEVELOPER_PORTFOLIO_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY scraped_at DESC) AS rn
                 FROM ({MEASURED_LISTINGS_SQL}) m) WHERE rn = 1),
c AS (SELECT {canonical_name_sql('developer')} AS developer, app_id, rating_num, reviews_num FROM latest)
SELECT developer, count(*)::BIGINT AS apps,
       avg(CASE WHEN {finite_sql('rating_num')} THEN rating_num END) AS avg_rating,
       sum(CASE WHEN {finite_sql('reviews_num')} THEN reviews_num END) AS total_reviews
FROM c WHERE developer IS NOT NULL GROUP BY developer
"""


def pricing_model_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing month: apps by the pricing model of their latest scrape."""
    from marketlens.operators import quality

    return quality.pricing_model_mix(listings(spark, tables_dir))


PRICING_MODEL_MIX_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY scraped_at DESC) AS rn
                 FROM app_listings) WHERE rn = 1),
c AS (
  SELECT strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
         CASE WHEN pricing_hint IS NULL OR regexp_matches(pricing_hint, '^\\s*$') THEN 'none'
              WHEN regexp_matches(pricing_hint, '(?i)\\bfree\\s+trial\\b') THEN 'free_trial'
              WHEN regexp_matches(pricing_hint, '(?i)\\bfree\\s+plan\\b') THEN 'free_plan'
              WHEN regexp_matches(pricing_hint, '(?i)^\\s*free(\\s+to\\s+install)?\\s*$') THEN 'free'
              ELSE 'other' END AS pricing_model
  FROM latest),
g AS (SELECT month, pricing_model, count(*)::BIGINT AS apps FROM c GROUP BY ALL)
SELECT month, pricing_model, apps, apps / sum(apps) OVER (PARTITION BY month) AS share FROM g
"""


def review_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app: reviews gained per day between its first and last scrape."""
    from marketlens.operators import quality

    return quality.review_velocity(measured_listings(spark, tables_dir))


REVIEW_VELOCITY_SQL = f"""
WITH f AS (SELECT app_id, scraped_at, reviews_num FROM ({MEASURED_LISTINGS_SQL}) m
           WHERE {finite_sql('reviews_num')}),
a AS (SELECT app_id, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at,
             arg_min(reviews_num, scraped_at) AS r0, arg_max(reviews_num, scraped_at) AS r1
      FROM f GROUP BY app_id)
SELECT app_id, first_scraped_at, last_scraped_at, r1 - r0 AS reviews_gained,
       (epoch_us(last_scraped_at) - epoch_us(first_scraped_at)) / 8.64e10 AS days,
       (r1 - r0) / ((epoch_us(last_scraped_at) - epoch_us(first_scraped_at)) / 8.64e10) AS reviews_per_day
FROM a WHERE last_scraped_at > first_scraped_at
"""


def fastest_growing_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 apps gaining reviews fastest over at least a week of scrapes."""
    from marketlens.operators import quality

    return quality.fastest_growing_apps(review_velocity(spark, tables_dir), 20, 7.0)


FASTEST_GROWING_APPS_SQL = f"""
SELECT (row_number() OVER (ORDER BY reviews_per_day DESC, app_id))::INTEGER AS rank,
       app_id, reviews_gained, days, reviews_per_day
FROM ({REVIEW_VELOCITY_SQL}) v
WHERE days >= 7 AND reviews_per_day IS NOT NULL
ORDER BY rank LIMIT 20
"""


def file_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: how many of its apps the previously landed file held."""
    from marketlens.operators import quality

    return quality.file_overlap(listings(spark, tables_dir), read_table(spark, tables_dir, "source_files"))


FILE_OVERLAP_SQL = """
WITH f AS (SELECT file_id, lag(file_id) OVER (ORDER BY landed_at, file_id) AS prev_file_id FROM source_files),
a AS (SELECT DISTINCT file_id, app_id FROM app_listings),
c AS (SELECT file_id, count(*) AS apps FROM a GROUP BY file_id),
s AS (SELECT f.file_id, count(*) AS shared
      FROM f JOIN a ON a.file_id = f.file_id JOIN a p ON p.file_id = f.prev_file_id AND p.app_id = a.app_id
      GROUP BY f.file_id)
SELECT f.file_id, f.prev_file_id, coalesce(c.apps, 0)::BIGINT AS apps,
       CASE WHEN f.prev_file_id IS NOT NULL THEN coalesce(s.shared, 0) END::BIGINT AS shared_apps
FROM f LEFT JOIN c USING (file_id) LEFT JOIN s USING (file_id)
"""

_COLUMN_TEXTS = {
    **{c: ("number", f"{c}::VARCHAR") for c in ("app_id", "file_id")},
    **{c: ("time", f"strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')") for c in ("scraped_at", "landed_at")},
    **{c: ("text", c) for c in (
        "url", "title", "developer", "developer_link", "icon", "rating", "reviews_count", "pricing_hint", "tagline", "description",
    )},
}
COLUMN_STATISTICS_SQL = f"""
WITH v AS ({" UNION ALL ".join(
    f"SELECT '{name}' AS name, '{kind}' AS kind, {text} AS value FROM app_listings" for name, (kind, text) in _COLUMN_TEXTS.items()
)}),
x AS (SELECT *, CASE WHEN kind <> 'time' THEN {lenient_double_sql('value')} END AS d FROM v),
f AS (SELECT *, CASE WHEN isfinite(d) THEN d END AS number FROM x),
top AS (
  SELECT name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY name, value
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, value) = 1
)
SELECT f.name AS "column", count(*) - count(f.value) AS nulls,
       count(*) FILTER (kind = 'text' AND regexp_matches(f.value, '^[\\x00-\\x20]*\\z')) AS blanks,
       count(DISTINCT f.value) AS distinct_values, count(number) AS numbers, min(number) AS min_number,
       median(number) AS median_number, max(number) AS max_number,
       any_value(top.value) AS top_value, coalesce(any_value(top.n), 0) AS top_count
FROM f LEFT JOIN top USING (name) GROUP BY f.name
"""
