"""marketlens: Spark-native analysis of app-marketplace listings.

The library loads landed listing files, cleans and profiles them, fits the
rating-on-reviews models (ridge, isotonic, k-means) and mines word patterns
with MLlib, summarises fit-timing logs into speedup and efficiency, and stores
the results as tables or one nested JSON document.  Every operator is a
function over DataFrames; callers own the SparkSession.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
