"""Streaming upkeep of order lines.

Every job first drops repeated deliveries with ``dropDuplicates("row_id")``:
copies of a line share its ``row_id`` and may arrive in any later batch,
however late, so the seen-keys state is kept without a watermark (in
RocksDB, one small entry per line).  Aggregations then count each line
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.dates import parse_month_day_year
from shopfloor.schemas import ORDER_LINES_SCHEMA
from shopfloor.streaming import sinks

# Columns of a missing-customer alert.
ALERT_COLUMNS = ["row_id", "order_id", "customer_id", "loaded_at"]


def order_line_stream(spark: SparkSession, folder: str, file_pattern: str | None = "order_lines*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Order-line files arriving in ``folder``, read as a stream.

    ``file_pattern`` keeps only matching file names; ``None`` reads every file.
    """
    reader = spark.readStream.schema(ORDER_LINES_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each line once, whatever batch its copies arrive in."""
    return lines.dropDuplicates(["row_id"])


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with the parsed order date added as ``order_day``."""
    return distinct_lines(lines).withColumn("order_day", parse_month_day_year("order_date"))


def running_sales_by_region(lines: DataFrame) -> DataFrame:
    """Total sales per region over distinct lines."""
    return distinct_lines(lines).groupBy("region").agg(F.sum("sales").alias("total_sales"))


def running_monthly_sales(lines: DataFrame) -> DataFrame:
    """Total sales per order month over distinct lines; late lines update old months."""
    day = parse_month_day_year("order_date")
    return (distinct_lines(lines)
            .withColumn("year", F.year(day)).withColumn("month", F.month(day))
            .groupBy("year", "month").agg(F.sum("sales").alias("total_sales")))


def running_order_line_counts(lines: DataFrame) -> DataFrame:
    """Distinct lines per order ID."""
    return distinct_lines(lines).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("duplicate_count"))


def missing_customer_alerts(lines: DataFrame) -> DataFrame:
    """One alert per distinct line without a customer name.

    The filter runs before de-duplication, so only alerting lines are kept
    in the de-duplication state.
    """
    return (lines.where(F.col("customer_name").isNull())
            .dropDuplicates(["row_id"]).select(*ALERT_COLUMNS))


# --- readers of the sinks -----------------------------------------------------


def read_region_totals(spark: SparkSession, target: str) -> DataFrame:
    return sinks.latest_per_key(spark, target, ["region"], ["total_sales"])


def read_monthly_totals(spark: SparkSession, target: str) -> DataFrame:
    return sinks.latest_per_key(spark, target, ["year", "month"], ["total_sales"])


def read_repeated_order_ids(spark: SparkSession, target: str) -> DataFrame:
    counts = sinks.latest_per_key(spark, target, ["order_id"], ["duplicate_count"])
    return counts.where(F.col("duplicate_count") >= 2)
