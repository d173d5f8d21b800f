"""Views of whole apps, built from all of their scraped listing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import is_finite, lenient_double
from marketlens.functions.text import tokenize
from marketlens.operators.clean import latest_per_key, require_columns

# Text made only of white space, no-break spaces of any width included.
BLANK = r"^[\t-\r\x{0085}\p{Z}]*\z"
# Scraped forms of the measures, letter case and outer white space aside.
RATING_TEXT = r"(?i)^[\x00-\x20]*([0-9]+([.,][0-9]+)?)( out of 5 stars)?[\x00-\x20]*\z"
REVIEWS_TEXT = r"(?i)^[\x00-\x20]*(([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?)(k?)( reviews)?[\x00-\x20]*\z"


def app_lifecycle(listings: DataFrame) -> DataFrame:
    """Per app: its first and last landing, the files that held it, and whether
    no row of it landed on the latest landing day (UTC)."""
    require_columns(listings, "app_id", "landed_at", "file_id")
    apps = listings.groupBy("app_id").agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
        F.countDistinct("file_id").alias("files"),
    )
    latest = listings.agg(F.max(_utc_day("landed_at"))).scalar()
    return apps.withColumn("missing_from_latest", _utc_day("last_landed_at") < latest)


def _utc_day(column: str) -> Column:
    return F.floor(F.unix_seconds(column) / 86_400)


def rating_value(column: str) -> Column:
    """A rating from 0 to 5 read from scraped text, or NULL."""
    plain = lenient_double(column)
    read = F.replace(F.regexp_extract(column, RATING_TEXT, 1), F.lit(","), F.lit(".")).try_cast("double")
    value = F.when(is_finite(plain), plain).otherwise(read)
    return F.when(value.between(0, 5), value)


def reviews_value(column: str) -> Column:
    """A review count read from scraped text such as ``1,234`` or ``12.3k reviews``, or NULL."""
    plain = lenient_double(column)
    digits = F.replace(F.regexp_extract(column, REVIEWS_TEXT, 1), F.lit(","))
    power = F.when(F.regexp_extract(column, REVIEWS_TEXT, 5) == "", "e0").otherwise("e3")
    value = F.when(is_finite(plain), plain).otherwise(F.concat(digits, power).try_cast("double"))
    return F.when(value >= 0, value)


def app_catalogue(listings: DataFrame) -> DataFrame:
    """One row per app with the last usable value of each field, NULL where an
    app never had one.  Each field is an aggregate that merges map-side."""
    require_columns(listings, "app_id", "scraped_at", "title", "developer", "pricing_hint", "rating", "reviews_count")
    fields = {c: F.when(~F.col(c).rlike(BLANK), F.col(c)) for c in ("title", "developer", "pricing_hint")}
    fields |= {"rating": rating_value("rating"), "reviews": reviews_value("reviews_count")}
    read = listings.select("app_id", "scraped_at", *[value.alias(name) for name, value in fields.items()])
    return read.groupBy("app_id").agg(*[
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("scraped_at"))).alias(name) for name in fields
    ])


def word_ratings(listings: DataFrame) -> DataFrame:
    """Per word of the apps' latest descriptions: the apps using it, their mean
    rating and that of all other apps (NULL when there are none).

    Only apps with a description and a rating above 0 and up to 5 count, each
    once for a word.
    """
    require_columns(listings, "app_id", "scraped_at", "description", "rating_num")
    latest = latest_per_key(listings.select("app_id", "scraped_at", "description", "rating_num"))
    apps = latest.where("description IS NOT NULL AND rating_num > 0 AND rating_num <= 5")
    words = apps.select("rating_num", F.explode(F.array_distinct(tokenize("description"))).alias("word")).where("word <> ''")
    total = apps.agg(F.struct(F.count(F.lit(1)).alias("apps"), F.sum("rating_num").alias("ratings"))).scalar()
    found = words.groupBy("word").agg(F.count(F.lit(1)).alias("apps"), F.sum("rating_num").alias("ratings"))
    others = found.withColumn("total", total).withColumn("others", F.col("total.apps") - F.col("apps"))
    without = (F.col("total.ratings") - F.col("ratings")) / F.col("others")
    return others.select(
        "word", "apps", (F.col("ratings") / F.col("apps")).alias("avg_with"),
        F.when(F.col("others") > 0, without).alias("avg_without"),
    )


def market_history(listings: DataFrame) -> DataFrame:
    """The whole marketplace at the end of each UTC month that has scrapes.

    Every app scraped by then counts once, with its newest scrape up to then:
    ``(month, apps, new_apps, rated_apps, avg_rating, reviews, top_developer_apps)``.
    Apps reduce to one row for each month with scrapes, which then stands for
    all months until the app's next one.
    """
    require_columns(listings, "app_id", "scraped_at", "developer_link", "rating_num", "reviews_num")
    month = F.trunc(F.to_utc_timestamp("scraped_at", F.current_timezone()), "month")
    newest = F.max(F.struct("scraped_at", "developer_link", "rating_num", "reviews_num")).alias("newest")
    scraped = listings.where("scraped_at IS NOT NULL").groupBy("app_id", month.alias("since")).agg(newest)
    own = Window.partitionBy("app_id").orderBy("since")  # one row for each month
    states = scraped.withColumns({"until": F.lead("since").over(own), "first": F.lag("since").over(own).isNull()})
    # One value for each month.
    months = F.array(*[F.lit(r["since"]) for r in scraped.select("since").distinct().collect()]).cast("array<date>")
    stands = F.filter(months, lambda m: (m >= F.col("since")) & F.coalesce(m < F.col("until"), F.lit(True)))
    rating, reviews = F.col("newest.rating_num"), F.col("newest.reviews_num")
    rated = F.when((rating > 0) & (rating <= 5), rating)
    by_developer = states.withColumn("month", F.explode(stands)).groupBy("month", "newest.developer_link").agg(
        F.count(F.lit(1)).alias("apps"), F.count_if(F.col("first") & (F.col("month") == F.col("since"))).alias("new"),
        F.count(rated).alias("rated"), F.sum(rated).alias("ratings"),
        F.sum(F.when(is_finite(reviews) & (reviews >= 0), reviews)).alias("reviews"),
    )
    return by_developer.groupBy("month").agg(
        F.sum("apps").alias("apps"), F.sum("new").alias("new_apps"), F.sum("rated").alias("rated_apps"),
        F.try_divide(F.sum("ratings"), F.sum("rated")).alias("avg_rating"),
        F.coalesce(F.sum("reviews"), F.lit(0.0)).alias("reviews"), F.max("apps").alias("top_developer_apps"),
    )
