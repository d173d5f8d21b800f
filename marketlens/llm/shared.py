"""Keeping intermediate tables in the cluster's shared folder, and handing this
package to the Python workers."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Where the session names none (a local run), a fresh temporary folder
    becomes the session's checkpoint folder.
    """
    folder = spark.conf.get(SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-shared-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This cuts the lineage, so a lost executor never repeats the work behind
    the table, and gives the planner the table's true size.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_PACKAGE = Path(__file__).resolve().parents[1]
_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let Python workers import this package, as ``--py-files`` would.

    Done once for each application.  A package that is itself running from an
    archive has been sent already.
    """
    context = spark.sparkContext
    if context.applicationId in _sent_to or not _PACKAGE.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="marketlens-")) / f"{_PACKAGE.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(_PACKAGE.rglob("*.py")):
            out.write(file, file.relative_to(_PACKAGE.parent))
    context.addPyFile(str(archive))
    _sent_to.add(context.applicationId)
