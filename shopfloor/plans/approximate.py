"""Approximate statistics for tables too large for exact ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import profiling, sketches
from shopfloor.operators.near_duplicates import near_duplicate_groups
from shopfloor.schemas import ORDER_LINE_MEASURES
from shopfloor.sources.tables import read_listings, read_order_lines

# Percentiles reported for line sales.
SALES_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated sales percentiles in one pass."""
    return sketches.approx_quantile_rows(read_order_lines(spark, folder), "sales",
                                         SALES_PERCENTILES, "sales_quantile")


def approx_distinct_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per region label."""
    return sketches.approx_distinct_by_group(
        read_order_lines(spark, folder), "region", "customer_id", "distinct_customers")


def approx_top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` product names with the largest estimated sales, in one pass."""
    return sketches.heaviest(read_order_lines(spark, folder), "product_name", "sales", k)


def approx_order_lines_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric summary of the measures with estimated quartiles."""
    return profiling.numeric_summary(read_order_lines(spark, folder), ORDER_LINE_MEASURES,
                                     approximate=True)


def listing_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Listing lines grouped with the other lines describing the same product."""
    return near_duplicate_groups(read_listings(spark, folder)).orderBy("group_id", "line_no")
