"""Writing small intermediate tables to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path not yet used, under ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("spark.checkpoint.dir is not set")
    return f"{folder.rstrip('/')}/marketlens/{name}-{uuid.uuid4().hex}"


def pin(df: DataFrame, name: str = "pinned") -> DataFrame:
    """Write ``df`` to a new table under ``spark.checkpoint.dir`` and read it back.

    Steps that repeat many times start from the written table, so the plan stays
    short and a lost executor costs one step at most.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
