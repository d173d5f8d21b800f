"""Data-quality and listing-history views of the landed listings.

Developer name spellings and portfolios, rating drift, consecutive-scrape
steps and the biggest moves, review velocity, late scrapes, per-file quality
and the pricing-model mix.  Per-key results are aggregates that combine
map-side, so a developer, app or file holding a large share of the rows is
reduced per task before any shuffle; the ordered ones (late scrapes,
consecutive steps) run in bounded chunks per app (see ``ordered``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import is_finite, lenient_double
from marketlens.operators.clean import require_columns


# White space for name spellings: ASCII white space and the no-break space.
NAME_SPACE = r"[\t\n\x0B\f\r \x{00A0}]+"


def canonical_name(c: str | Column) -> Column:
    """One spelling per developer: runs of white space (no-break spaces
    included) become one space, outer space is trimmed, letters are lower
    case, and a first word repeated right after itself is written once.
    Blank names give NULL."""
    col = F.col(c) if isinstance(c, str) else c
    low = F.lower(F.trim(F.regexp_replace(col, NAME_SPACE, " ")))
    words = F.split(low, " ")
    repeated = (F.size(words) >= 2) & (F.get(words, 0) == F.get(words, 1))
    once = F.when(repeated, F.array_join(F.slice(words, 2, F.size(words) - 1), " ")).otherwise(low)
    return F.when(F.length(once) > 0, once)


def developer_name_variants(listings: DataFrame) -> DataFrame:
    """``(canonical, spelling, rows, spellings)``: every spelling of each
    developer with its row count, and how many spellings the developer has."""
    require_columns(listings, "developer")
    per_spelling = (
        listings.where(F.col("developer").isNotNull())
        .select(canonical_name("developer").alias("canonical"), F.col("developer").alias("spelling"))
        .where(F.col("canonical").isNotNull())
        .groupBy("canonical", "spelling")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    spellings = per_spelling.groupBy("canonical").agg(F.count(F.lit(1)).alias("spellings"))
    return per_spelling.join(spellings, "canonical").select(
        "canonical", "spelling", F.col("rows").cast("bigint"), F.col("spellings").cast("bigint")
    )


def rating_drift(listings: DataFrame) -> DataFrame:
    """Per app: scrapes, first and last finite rating by scrape time, and the change.

    Scrapes without a finite rating are skipped for the first and last
    values; an app with no finite rating has NULLs.  ``min_by`` / ``max_by``
    merge partially, so no app's scrapes are gathered in one place.
    """
    require_columns(listings, "app_id", "scraped_at", "rating_num")
    ok = is_finite(F.col("rating_num"))
    ts = F.when(ok, F.col("scraped_at"))
    r = F.when(ok, F.col("rating_num"))
    per_app = listings.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("scrapes"),
        F.min_by(r, ts).alias("first_rating"),
        F.max_by(r, ts).alias("last_rating"),
        F.min(ts).alias("first_scraped_at"),
        F.max(ts).alias("last_scraped_at"),
    )
    return per_app.select(
        "app_id", F.col("scrapes").cast("bigint"), "first_scraped_at", "last_scraped_at",
        "first_rating", "last_rating", (F.col("last_rating") - F.col("first_rating")).alias("rating_change"),
    )


def file_quality(listings: DataFrame, source_files: DataFrame) -> DataFrame:
    """Per landed file: rows, repeated rows, and rows with unusable rating or
    review-count text (present, not blank, yet not a finite number).

    An app is scraped once at a time, so rows of a file that agree in app,
    scrape time and measures are copies; long text columns are not compared.
    """
    compared = ["file_id", "app_id", "scraped_at", "rating", "reviews_count"]
    require_columns(listings, *compared)

    def unusable(c: str) -> Column:
        raw = F.col(c)
        parsed = lenient_double(raw)
        present = raw.isNotNull() & ~raw.rlike(r"^[\x00-\x20]*$")
        return F.when(present & ~is_finite(parsed), 1).otherwise(0)

    copies = listings.groupBy(*compared).agg(F.count(F.lit(1)).alias("_c"))
    per_file = copies.groupBy("file_id").agg(
        F.sum("_c").alias("rows"),
        F.sum(F.col("_c") - 1).alias("repeated_rows"),
        F.sum(F.col("_c") * unusable("rating")).alias("bad_rating"),
        F.sum(F.col("_c") * unusable("reviews_count")).alias("bad_reviews"),
    )
    files = source_files.select("file_id")
    return files.join(per_file, "file_id", "left").select(
        "file_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "repeated_rows", "bad_rating", "bad_reviews")],
    )


def late_scrapes(listings: DataFrame) -> DataFrame:
    """Scrapes that landed after a newer scrape of the same app had landed.

    One row per late scrape (copies counted once): ``app_id``,
    ``scraped_at``, ``landed_at``, ``newer_landed_at`` (the earliest landing
    of any newer scrape of the app) and ``hours_late`` (how long after that
    it landed).  The earliest later landing is an ordered computation per
    app, done in bounded chunks so that an app with a large share of the
    scrapes is not sorted in one task.
    """
    from marketlens.operators.ordered import later_min

    require_columns(listings, "app_id", "scraped_at", "landed_at")
    scrapes = listings.select("app_id", "scraped_at", "landed_at").distinct()
    with_newer = later_min(scrapes, "app_id", "scraped_at", "landed_at", out="newer_landed_at")
    late = with_newer.where(F.col("landed_at") > F.col("newer_landed_at"))
    hours = (F.unix_micros("landed_at") - F.unix_micros("newer_landed_at")) / F.lit(3.6e9)
    return late.select("app_id", "scraped_at", "landed_at", "newer_landed_at", hours.alias("hours_late"))


def rating_steps(listings: DataFrame) -> DataFrame:
    """Change in rating and review count from each app's previous scrape.

    One row per scrape that has an earlier scrape of the same app (copies
    counted once): the scrape, the previous scrape time, and the change in
    the parsed rating and review count (NULL when either side is not
    finite).  Consecutive scrapes are found in bounded chunks of scrape time
    per app, so an app with a large share of the scrapes is not sorted in
    one task.
    """
    from marketlens.operators.ordered import previous_values

    require_columns(listings, "app_id", "scraped_at", "rating_num", "reviews_num")
    scrapes = listings.select("app_id", "scraped_at", "rating_num", "reviews_num").distinct()
    paired = previous_values(scrapes, "app_id", "scraped_at", ["rating_num", "reviews_num"])

    def step(c: str) -> Column:
        cur, prev = F.col(c), F.col("prev_" + c)
        return F.when(is_finite(cur) & is_finite(prev), cur - prev)

    return paired.where(F.col("prev_scraped_at").isNotNull()).select(
        "app_id", "scraped_at", "prev_scraped_at",
        step("rating_num").alias("rating_step"), step("reviews_num").alias("reviews_step"),
    )


def biggest_rating_moves(steps: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` apps whose rating moved most between two consecutive scrapes.

    Per app the largest absolute step (ties to the earlier scrape), ranked
    by its size, then app id.  Each app reduces to one row map-side, and the
    ranking is a top-k sort: every task keeps its own best ``k``.
    """
    require_columns(steps, "app_id", "scraped_at", "rating_step")
    moved = steps.where(F.col("rating_step").isNotNull())
    best = moved.groupBy("app_id").agg(
        F.max(F.struct(F.abs("rating_step").alias("size"), (-F.unix_micros("scraped_at")).alias("_t"),
                       F.col("scraped_at"), F.col("rating_step"))).alias("_b")
    )
    top = best.orderBy(F.col("_b.size").desc(), F.col("app_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("_b.size").desc(), F.col("app_id"))).cast("int")
    )
    return ranked.select("rank", "app_id", F.col("_b.scraped_at").alias("scraped_at"),
                         F.col("_b.rating_step").alias("rating_step"))


def developer_portfolio(listings: DataFrame) -> DataFrame:
    """Per canonical developer name: apps, average rating and total reviews of
    each app's latest scrape (non-finite measures skipped).

    Apps whose latest scrape has no usable developer name are left out.  Both
    steps are aggregates that merge map-side, so a developer with a large
    share of the apps is reduced per task before the shuffle.
    """
    from marketlens.operators.clean import latest_per_key

    require_columns(listings, "app_id", "scraped_at", "developer", "rating_num", "reviews_num")
    latest = latest_per_key(
        listings.select("app_id", "scraped_at", "developer", "rating_num", "reviews_num"), "app_id", "scraped_at"
    )
    named = latest.select(canonical_name("developer").alias("developer"), "rating_num", "reviews_num")
    return (
        named.where(F.col("developer").isNotNull())
        .groupBy("developer")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("apps"),
            F.avg(F.when(is_finite(F.col("rating_num")), F.col("rating_num"))).alias("avg_rating"),
            F.sum(F.when(is_finite(F.col("reviews_num")), F.col("reviews_num"))).alias("total_reviews"),
        )
    )


# Pricing models by the pricing hint's words (case and spacing ignored),
# checked in this order; other text is 'other', NULL or blank is 'none'.
PRICING_MODELS = (
    ("free_trial", r"(?i)\bfree\s+trial\b"),
    ("free_plan", r"(?i)\bfree\s+plan\b"),
    ("free", r"(?i)^\s*free(\s+to\s+install)?\s*$"),
)


def pricing_model(c: str | Column) -> Column:
    """The pricing model a pricing hint offers (see ``PRICING_MODELS``)."""
    col = F.col(c) if isinstance(c, str) else c
    out = F.when(col.isNull() | col.rlike(r"^\s*$"), F.lit("none"))
    for name, pattern in PRICING_MODELS:
        out = out.when(col.rlike(pattern), F.lit(name))
    return out.otherwise(F.lit("other"))


def pricing_model_mix(listings: DataFrame) -> DataFrame:
    """Per landing month (UTC), apps by the pricing model of their latest scrape.

    ``(month, pricing_model, apps, share)``, ``share`` being the model's part
    of the month's apps.  The month is that of the latest scrape's landing.
    Apps reduce to their latest scrape and then to counts per month and
    model, both map-side; the share is a window over those few counts.
    """
    from marketlens.operators.clean import latest_per_key

    require_columns(listings, "app_id", "scraped_at", "landed_at", "pricing_hint")
    latest = latest_per_key(listings.select("app_id", "scraped_at", "landed_at", "pricing_hint"), "app_id", "scraped_at")
    tz = listings.sparkSession.conf.get("spark.sql.session.timeZone")
    month = F.date_format(F.to_utc_timestamp("landed_at", tz), "yyyy-MM")
    counts = latest.groupBy(month.alias("month"), pricing_model("pricing_hint").alias("pricing_model")).agg(
        F.count(F.lit(1)).cast("bigint").alias("apps")
    )
    total = F.sum("apps").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("apps") / total)


def review_velocity(listings: DataFrame) -> DataFrame:
    """Per app with finite review counts at two or more scrape times: the
    reviews gained between its first and last such scrape, the days between
    them, and reviews per day.  ``min_by`` / ``max_by`` merge map-side."""
    require_columns(listings, "app_id", "scraped_at", "reviews_num")
    ok = is_finite(F.col("reviews_num"))
    ts = F.when(ok, F.col("scraped_at"))
    r = F.when(ok, F.col("reviews_num"))
    per_app = listings.groupBy("app_id").agg(
        F.min(ts).alias("first_scraped_at"),
        F.max(ts).alias("last_scraped_at"),
        F.min_by(r, ts).alias("_first"),
        F.max_by(r, ts).alias("_last"),
    )
    days = (F.unix_micros("last_scraped_at") - F.unix_micros("first_scraped_at")) / F.lit(8.64e10)
    return (
        per_app.where(F.col("last_scraped_at") > F.col("first_scraped_at"))
        .select(
            "app_id", "first_scraped_at", "last_scraped_at",
            (F.col("_last") - F.col("_first")).alias("reviews_gained"), days.alias("days"),
        )
        .withColumn("reviews_per_day", F.col("reviews_gained") / F.col("days"))
    )


def fastest_growing_apps(velocity: DataFrame, k: int = 20, min_days: float = 7.0) -> DataFrame:
    """The ``k`` apps gaining reviews fastest, among apps observed over at
    least ``min_days`` days (so two scrapes an hour apart do not dominate).
    Ranked by reviews per day, then app id; a top-k sort."""
    require_columns(velocity, "app_id", "days", "reviews_per_day")
    eligible = velocity.where((F.col("days") >= min_days) & F.col("reviews_per_day").isNotNull())
    order = [F.col("reviews_per_day").desc(), F.col("app_id")]
    top = eligible.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "app_id", "reviews_gained", "days", "reviews_per_day")


def file_overlap(listings: DataFrame, source_files: DataFrame) -> DataFrame:
    """Per landed file: its previous file by landing time (ties by file id),
    the file's distinct apps, and how many of them the previous file held.

    The previous file comes from a chunked ordered pass over the manifest
    (no single window over all files), and shared apps from an equi-join on
    (file, app), so no pairs of apps are listed.  ``prev_file_id`` and
    ``shared_apps`` are NULL for the first file.
    """
    from marketlens.operators.ordered import previous_values

    require_columns(listings, "file_id", "app_id")
    require_columns(source_files, "file_id", "landed_at")
    files = source_files.select("file_id", "landed_at", F.lit(0).alias("_all"))
    prev = previous_values(files, "_all", "landed_at", ["file_id"], tiebreak="file_id").select(
        "file_id", "prev_file_id"
    )
    apps = listings.select("file_id", "app_id").distinct()
    app_counts = apps.groupBy("file_id").agg(F.count(F.lit(1)).alias("apps"))
    earlier = apps.select(F.col("file_id").alias("prev_file_id"), "app_id")
    shared = (
        apps.join(prev.where(F.col("prev_file_id").isNotNull()), "file_id")
        .join(earlier, ["prev_file_id", "app_id"], "left_semi")
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    return (
        prev.join(app_counts, "file_id", "left")
        .join(shared, "file_id", "left")
        .select(
            "file_id", "prev_file_id",
            F.coalesce("apps", F.lit(0)).cast("bigint").alias("apps"),
            F.when(F.col("prev_file_id").isNotNull(), F.coalesce("shared", F.lit(0))).cast("bigint").alias(
                "shared_apps"
            ),
        )
    )
