"""Streaming upkeep of listing lines: running missing-value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.missing import is_missing
from shopfloor.schemas import LISTING_COLUMNS, LISTINGS_SCHEMA
from shopfloor.streaming import sinks


def listing_stream(spark: SparkSession, folder: str, file_pattern: str | None = "listings*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing files arriving in ``folder``, read as a stream.

    ``file_pattern`` keeps only matching file names; ``None`` reads every file.
    """
    reader = spark.readStream.schema(LISTINGS_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def running_missing_counts(listings: DataFrame) -> DataFrame:
    """Missing values per column so far (nulls and missing-value tokens).

    Each line becomes one 0/1 flag per column, summed per column; the
    partial sums are per batch, so state is one row per column.
    """
    flags = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (is_missing(F.col(c)) if c != "line_no" else F.col(c).isNull())
                 .cast("long").alias("missing"))
        for c in LISTING_COLUMNS])
    return (listings.select(F.explode(flags).alias("f")).select("f.*")
            .groupBy("column_name").agg(F.sum("missing").alias("null_count")))


def read_missing_counts(spark: SparkSession, target: str) -> DataFrame:
    return sinks.latest_per_key(spark, target, ["column_name"], ["null_count"])
