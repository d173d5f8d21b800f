"""Declared schemas of the marketplace tables, used instead of inference."""

from pyspark.sql import types as T

APP_LISTINGS = T.StructType(
    [
        T.StructField("app_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("developer", T.StringType()),
        T.StructField("developer_link", T.StringType()),
        T.StructField("icon", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("reviews_count", T.StringType()),
        T.StructField("pricing_hint", T.StringType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("file_id", T.LongType()),
    ]
)

LISTING_COLUMNS = [f.name for f in APP_LISTINGS.fields]

SOURCE_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("origin", T.StringType()),
    ]
)

FIT_TIMINGS = T.StructType(
    [
        T.StructField("timing_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("cores", T.IntegerType()),
        T.StructField("repeat_no", T.IntegerType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

# Columns the loader appends: lenient double copies of the two scraped measures.
MEASURE_COLUMNS = ["rating_num", "reviews_num"]

# The listings table with its parsed measures appended.
LISTINGS_WITH_MEASURES = T.StructType(
    APP_LISTINGS.fields
    + [T.StructField("rating_num", T.DoubleType()), T.StructField("reviews_num", T.DoubleType())]
)
