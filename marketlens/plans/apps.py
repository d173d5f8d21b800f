"""Jobs over the stored listings that describe whole apps, with the SQL of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import apps, deliveries, search
from marketlens.pinning import fresh_path
from marketlens.plans.duck import MEASURED_LISTINGS_SQL, finite_sql, lenient_double_sql
from marketlens.plans.listings import LATEST_LISTINGS_SQL, listings, measured_listings
from marketlens.tables import read_table


def app_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each app was first and last seen, and whether it is gone from the latest files."""
    return apps.app_lifecycle(listings(spark, tables_dir))


def app_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last usable value of each app's fields."""
    return apps.app_catalogue(listings(spark, tables_dir))


def word_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ratings of apps with and without each word in their description."""
    return apps.word_ratings(measured_listings(spark, tables_dir))


APP_LIFECYCLE_SQL = """
SELECT app_id, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT file_id)::BIGINT AS files,
       epoch_us(max(landed_at)) // 86400000000
         < (SELECT epoch_us(max(landed_at)) // 86400000000 FROM app_listings) AS missing_from_latest
FROM app_listings GROUP BY app_id
"""

_BLANK = r"^[\t-\r\x{0085}\p{Z}]*$"
_WORDS = "[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+"

APP_CATALOGUE_SQL = f"""
WITH t AS (
  SELECT app_id, scraped_at, title, developer, pricing_hint,
         {lenient_double_sql('rating')} AS r, {lenient_double_sql('reviews_count')} AS v,
         lower(regexp_replace(rating, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS rt,
         lower(regexp_replace(reviews_count, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS vt
  FROM app_listings),
n AS (
  SELECT *, CASE WHEN {finite_sql('r')} THEN r
                 WHEN regexp_full_match(rt, '[0-9]+([.,][0-9]+)?( out of 5 stars)?')
                 THEN replace(split_part(rt, ' ', 1), ',', '.')::DOUBLE END AS rating,
         CASE WHEN {finite_sql('v')} THEN v
              WHEN regexp_full_match(vt, '({_WORDS})([.][0-9]+)?k?( reviews)?')
              THEN replace(replace(split_part(vt, ' ', 1), ',', ''), 'k', 'e3')::DOUBLE END AS reviews
  FROM t)
SELECT app_id,
       arg_max(title, scraped_at) FILTER (WHERE NOT regexp_matches(title, '{_BLANK}')) AS title,
       arg_max(developer, scraped_at) FILTER (WHERE NOT regexp_matches(developer, '{_BLANK}')) AS developer,
       arg_max(pricing_hint, scraped_at) FILTER (WHERE NOT regexp_matches(pricing_hint, '{_BLANK}')) AS pricing_hint,
       arg_max(rating, scraped_at) FILTER (WHERE rating BETWEEN 0 AND 5) AS rating,
       arg_max(reviews, scraped_at) FILTER (WHERE reviews >= 0) AS reviews
FROM n GROUP BY app_id
"""

WORD_RATINGS_SQL = f"""
WITH latest AS (
  SELECT app_id, description, rating_num AS r
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY scraped_at DESC) AS k FROM ({MEASURED_LISTINGS_SQL}) m)
  WHERE k = 1 AND description IS NOT NULL AND rating_num > 0 AND rating_num <= 5),
w AS (SELECT DISTINCT app_id, r, unnest(string_split(description, ' ')) AS word FROM latest),
t AS (SELECT count(*) AS n, sum(r) AS s FROM latest)
SELECT word, count(*)::BIGINT AS apps, avg(r) AS avg_with,
       CASE WHEN any_value(n) > count(*) THEN (any_value(s) - sum(r)) / (any_value(n) - count(*)) END AS avg_without
FROM w, t WHERE word <> '' GROUP BY word
"""


def market_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The marketplace's apps, ratings, reviews and largest developer, month by month."""
    return apps.market_history(measured_listings(spark, tables_dir))


MARKET_HISTORY_SQL = f"""
WITH s AS (SELECT app_id, scraped_at, any_value(developer_link) AS dev, any_value(rating_num) AS rating, any_value(reviews_num) AS reviews
  FROM ({MEASURED_LISTINGS_SQL}) GROUP BY app_id, scraped_at),
m AS (SELECT DISTINCT date_trunc('month', scraped_at)::DATE AS month FROM s),
c AS (SELECT month, s.*, row_number() OVER (PARTITION BY month, app_id ORDER BY scraped_at DESC) AS place,
    min(scraped_at) OVER (PARTITION BY month, app_id) AS first_at
  FROM m JOIN s ON date_trunc('month', scraped_at)::DATE <= month),
d AS (SELECT month, dev, count(*) AS apps FROM c WHERE place = 1 GROUP BY month, dev)
SELECT month, count(*)::BIGINT AS apps, count(*) FILTER (WHERE date_trunc('month', first_at)::DATE = month)::BIGINT AS new_apps,
  count(*) FILTER (WHERE rating > 0 AND rating <= 5)::BIGINT AS rated_apps, avg(rating) FILTER (WHERE rating > 0 AND rating <= 5) AS avg_rating,
  coalesce(sum(reviews) FILTER (WHERE isfinite(reviews) AND reviews >= 0), 0)::DOUBLE AS reviews,
  (SELECT max(apps) FROM d WHERE d.month = c.month)::BIGINT AS top_developer_apps
FROM c WHERE place = 1 GROUP BY month
"""


def search_index(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Index the apps' latest texts at ``target`` and list each word's ten best apps.

    Without ``target`` the index is new and lies in the shared checkpoint folder.
    """
    index = search.write_index(listings(spark, tables_dir), target or fresh_path(spark, "search-index"))
    return search.best_apps(index)


def undo_delivery(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Land all listings at ``target``, take the newest file of each origin back,
    and return each app's most recent remaining scrape.  ``target`` is as in
    ``search_index``."""
    target = target or fresh_path(spark, "deliveries")
    deliveries.land(listings(spark, tables_dir), target)
    return deliveries.withdraw(deliveries.newest_files(read_table(spark, tables_dir, "source_files")), target)


SEARCH_INDEX_SQL = f"""
WITH t AS (
  SELECT app_id, list_transform(regexp_extract_all(concat_ws(' ', title, tagline, description), '[\\p{{L}}\\p{{M}}\\p{{N}}]+'),
    lambda w: lower(w)) AS words FROM ({LATEST_LISTINGS_SQL})),
a AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM t WHERE len(words) > 0),
u AS (SELECT app_id, len(words) AS length, unnest(words) AS word FROM t),
c AS (SELECT app_id, length, word, count(*) AS tf FROM u GROUP BY ALL),
f AS (SELECT *, count(*) OVER (PARTITION BY word) AS apps FROM c),
s AS (SELECT word, app_id, apps, round(ln(1 + (n - apps + 0.5) / (apps + 0.5)) * tf * 2.2
    / (tf + 1.2 * (0.25 + 0.75 * length / mean)), 6) AS score FROM f, a),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY score DESC, app_id) AS rank FROM s)
SELECT word, rank::INTEGER AS rank, app_id, score, apps::BIGINT AS apps FROM r WHERE rank <= 10
"""

UNDO_DELIVERY_SQL = LATEST_LISTINGS_SQL.replace("FROM app_listings)", """FROM app_listings WHERE file_id NOT IN (
  SELECT arg_max(file_id, (landed_at, file_id)) FROM source_files GROUP BY origin))""")
