"""Manage job output and intermediate table folders on any Hadoop-compatible file system."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# RFC 4180 as spreadsheets and pandas read it: embedded quotes doubled, surrounding whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, location = hadoop_path(spark, path)
    return file_system.exists(location)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or ``[]`` if it is missing."""
    file_system, location = hadoop_path(spark, folder)
    if not file_system.exists(location):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(location))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="ridgebeam-")


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/ridgebeam/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is deleted when the application exits."""
    folder = generate_unique_path(spark, "scratch")
    file_system, location = hadoop_path(spark, folder)
    file_system.mkdirs(location)
    file_system.deleteOnExit(location)
    return folder


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, to reuse the result or truncate lineage in a loop.

    Unlike a cache, the table survives executor loss and gives the planner accurate size statistics.
    """
    folder = create_scratch_folder(rows.sparkSession)
    rows.write.mode("append").parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the block exits. Intended for long-running jobs."""
    folder = generate_unique_path(rows.sparkSession, "scratch")
    file_system, location = hadoop_path(rows.sparkSession, folder)
    try:
        rows.write.parquet(folder)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder)
    finally:
        file_system.delete(location, True)


class OutputFolder:
    """A job's output folder. Each save overwrites only the output with the same name."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else generate_unique_path(spark, "output")
        )
        log.info("Results go to %s", self.root)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def save_table(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``<name>.parquet`` and return a DataFrame that reads it back."""
        path = self.path(f"{name}.parquet")
        # Dynamic overwrite would leave stale partitions that are absent from the new data.
        writer = rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite", partitionBy=partition_by)
        stored = self.spark.read.schema(rows.schema).parquet(path)
        return stored.select(*rows.columns) if partition_by else stored

    def save_csv(self, name: str, rows: DataFrame) -> None:
        """Write ``<name>.csv`` as part files, each with a header. File name order matches row order."""
        rows.write.csv(self.path(f"{name}.csv"), mode="overwrite", **CSV_DIALECT)
