"""Which input each analysis run works on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import file_type
from marketlens.operators.clean import require_columns

# The default cloud dataset is a CSV file.
CLOUD_FILE_TYPE = "csv"


def resolve_run_input(runs: DataFrame, source_files: DataFrame) -> DataFrame:
    """``(run_id, input_kind, file_id, processed_file_type)`` per run.

    The cloud flag wins over an upload; an upload names its file (type from
    the file's path, NULL when the file is not in the manifest); a run with
    neither analyses nothing (``'none'``).
    """
    require_columns(runs, "run_id", "use_cloud_data", "file_id")
    files = source_files.select(F.col("file_id").alias("_fid"), file_type("path").alias("_type"))
    joined = runs.select("run_id", "use_cloud_data", "file_id").join(
        files, F.col("file_id") == F.col("_fid"), "left"
    )
    cloud = F.col("use_cloud_data")
    upload = F.col("file_id").isNotNull()
    return joined.select(
        "run_id",
        F.when(cloud, F.lit("cloud")).when(upload, F.lit("upload")).otherwise(F.lit("none")).alias(
            "input_kind"
        ),
        F.when(~cloud & upload, F.col("file_id")).alias("file_id"),
        F.when(cloud, F.lit(CLOUD_FILE_TYPE)).when(upload, F.col("_type")).alias(
            "processed_file_type"
        ),
    )
