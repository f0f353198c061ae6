"""Loading order lines into the ``superstore`` database, quarantining
unreportable lines and running the whole report set on the loaded table."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import filters, profiling, quality
from shopfloor.operators.report_pass import GroupedTotals
from shopfloor.schemas import ORDER_LINES_SCHEMA
from shopfloor.session import input_tag, work_path
from shopfloor.sources.catalog import LoadReport, check_schema, load_table
from shopfloor.sources.tables import read_order_lines, table_path

_log = logging.getLogger(__name__)

DATABASE = "superstore"
TABLE = "superstore_data"
ACCEPTED_TABLE = "order_lines_accepted"

ORDER_LINES_LOAD_SQL = "SELECT * FROM order_lines"


def load_order_lines(spark: SparkSession, folder: str) -> LoadReport:
    """Load raw order lines as ``superstore.superstore_data`` and report on it.

    The files' own columns and types are checked first, since reading them
    with the expected schema would turn a renamed column into nulls.
    """
    check_schema(spark.read.parquet(table_path(folder, "order_lines")), ORDER_LINES_SCHEMA)
    return load_table(read_order_lines(spark, folder), DATABASE, TABLE, ORDER_LINES_SCHEMA)


def order_lines_load(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded table read back: every input row, unchanged."""
    report = load_order_lines(spark, folder)
    return spark.table(report.table)


def split_quarantine(lines: DataFrame, quarantine_folder: str,
                     database: str = DATABASE, table: str = ACCEPTED_TABLE) -> DataFrame:
    """Write reportable lines to a table and the others, with a reason, to a folder.

    Returns the count per reason (null for accepted lines).  Each input row
    lands in exactly one of the two outputs.
    """
    labeled = quality.quarantine_reason(lines)
    load_table(labeled.where(F.col("reason").isNull()).drop("reason"), database, table)
    labeled.where(F.col("reason").isNotNull()).write.parquet(quarantine_folder)
    spark = lines.sparkSession
    accepted = spark.table(f"{database}.{table}").groupBy().agg(F.count(F.lit(1)).alias("rows"))
    held = spark.read.parquet(quarantine_folder).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    return accepted.select(F.lit(None).cast("string").alias("reason"), "rows").unionByName(held)


def order_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its quarantine reason, read back from both outputs."""
    quarantine_folder = work_path(spark, "quarantine", input_tag(folder), uuid.uuid4().hex)
    counts = split_quarantine(read_order_lines(spark, folder), quarantine_folder)
    for row in counts.collect():
        _log.info("%s order lines: %s", row["rows"], row["reason"] or "accepted")
    accepted = spark.table(f"{DATABASE}.{ACCEPTED_TABLE}").withColumn(
        "reason", F.lit(None).cast("string"))
    return accepted.unionByName(spark.read.parquet(quarantine_folder))


def sales_reports(lines: DataFrame) -> dict[str, DataFrame]:
    """The report set over an order-line table, by report name.

    The grouped reports come from one grouping-sets pass
    (:class:`shopfloor.operators.report_pass.GroupedTotals`); the row
    filters read the table with their predicates pushed into the scan.
    """
    grouped = GroupedTotals(lines)
    return {
        "preview": lines.limit(10),
        "row_count": grouped.row_count(),
        "describe": profiling.column_info(lines),
        "sales_by_region": grouped.sales_by_region(),
        "west_region_lines": filters.lines_in_region(lines, "West"),
        "sales_by_category": grouped.sales_by_category(),
        "furniture_lines": filters.lines_in_category(lines, "Furniture"),
        "avg_sales_by_category": grouped.avg_sales_by_category(),
        "lines_sales_above_500": filters.lines_with_sales_above(lines, 500),
        "top_products": grouped.top_products(10),
        "top_customers": grouped.top_customers(10),
        "orders_in_2016": filters.lines_in_date_range(lines, "2016-01-01", "2016-12-31"),
        "monthly_sales": grouped.monthly_sales(),
        "quantity_by_category": grouped.quantity_by_category(),
        "repeated_order_ids": grouped.repeated_order_ids(),
        "null_customer_lines": filters.lines_without_customer(lines),
        "quality_summary": quality.quality_summary(lines),
    }


def run_reports(reports: dict[str, DataFrame], output: str) -> DataFrame:
    """Save every report as Parquet under ``output``; returns ``report, rows, location``."""
    manifest = []
    for name, report in reports.items():
        location = f"{output}/{name}"
        report.write.parquet(location)
        saved = report.sparkSession.read.parquet(location)
        manifest.append((name, saved.count(), location))
    spark = next(iter(reports.values())).sparkSession
    return spark.createDataFrame(manifest, "report string, rows bigint, location string")


def sales_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order lines, run every report on the loaded table and say where each is saved."""
    report = load_order_lines(spark, folder)
    output = work_path(spark, "reports", input_tag(folder), uuid.uuid4().hex)
    return run_reports(sales_reports(spark.table(report.table)), output)
