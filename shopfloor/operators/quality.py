"""Data-quality checks on order lines: quarantine reasons, region/state
consistency and a one-row quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import parse_month_day_year

# Reasons a line is held back from reporting, in the order they are tested.
BAD_ORDER_DATE = "bad_order_date"
MISSING_SALES = "missing_sales"


def quarantine_reason(lines: DataFrame) -> DataFrame:
    """Adds ``reason``: why a line cannot be reported, or null when it can."""
    day = parse_month_day_year("order_date")
    return lines.withColumn(
        "reason",
        F.when(day.isNull(), F.lit(BAD_ORDER_DATE))
         .when(F.col("sales").isNull(), F.lit(MISSING_SALES)))


def region_state_mismatch(lines: DataFrame, region_states: DataFrame) -> DataFrame:
    """Lines whose region is null, differs from their state's region, or whose
    state is not in the state list.  Comparison is exact."""
    state_regions = region_states.select(F.col("state").alias("ref_state"), F.col("region").alias("expected_region"))
    joined = lines.select("row_id", "state", "region").join(
        state_regions, F.col("state") == F.col("ref_state"), "left")
    return (joined.where(F.col("region").isNull() | F.col("expected_region").isNull()
                         | (F.col("region") != F.col("expected_region")))
            .select("row_id", "state", "region", "expected_region"))


def quality_summary(lines: DataFrame) -> DataFrame:
    """One row: size, copies, missing customers and sales, bad dates and
    repeated order IDs.

    Copies of a line share its ``row_id`` and therefore its ``order_id``,
    so distinct lines are counted within each order: one aggregation per
    order (Spark pre-aggregates by order and line in every task, then
    shuffles once by order) and a final one-row merge.
    """
    day = parse_month_day_year("order_date")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("row_id").alias("distinct"),
        F.count_if(F.col("customer_name").isNull()).alias("null_customer"),
        F.count_if(day.isNull()).alias("bad_date"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"))
    totals = per_order.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum("null_customer"), F.lit(0)).cast("bigint").alias("null_customer_rows"),
        F.coalesce(F.sum("bad_date"), F.lit(0)).cast("bigint").alias("bad_date_rows"),
        F.coalesce(F.sum("null_sales"), F.lit(0)).cast("bigint").alias("null_sales_rows"),
        F.count_if(F.col("rows") > 1).cast("bigint").alias("repeated_order_ids"))
    return totals.select("total_rows", "distinct_rows",
                         (F.col("total_rows") - F.col("distinct_rows")).alias("copy_rows"),
                         "null_customer_rows", "bad_date_rows", "null_sales_rows",
                         "repeated_order_ids")
