"""Readers of the raw retail tables stored as Parquet.

Each table is read with its declared schema, so planning never opens file
footers to infer one.  A column missing from the files reads as null, so
jobs that take in new files check the files' own schema first.  Catalyst pushes filters and
column selections of the callers down into these scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.schemas import LISTINGS_SCHEMA, ORDER_LINES_SCHEMA, REGION_STATES_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def table_stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """``(directory, file name filter)`` to read table ``name`` as a file stream.

    A table stored as a directory of part files is streamed from that
    directory; a table stored as one file is streamed from its folder,
    filtered to that file's name.
    """
    path = table_path(folder, name)
    if is_directory(spark, path):
        return path, None
    return folder, f"{name}.parquet"


def table_version(spark: SparkSession, folder: str, name: str) -> str:
    """Changes when a table stored as one file is replaced; constant for a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return "" if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines: one row per delivered line, copies included."""
    return spark.read.schema(ORDER_LINES_SCHEMA).parquet(table_path(folder, "order_lines"))


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Product listing lines as raw text, with their file position ``line_no``."""
    return spark.read.schema(LISTINGS_SCHEMA).parquet(table_path(folder, "listings"))


def read_region_states(spark: SparkSession, folder: str) -> DataFrame:
    """The state-to-region reference list."""
    return spark.read.schema(REGION_STATES_SCHEMA).parquet(table_path(folder, "region_states"))
