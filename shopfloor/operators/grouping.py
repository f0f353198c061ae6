"""Grouped totals over order lines.

All of these are hash aggregations that Spark runs in two phases: a
partial aggregate inside each map task, then one shuffle on the grouping
keys and a final merge.  A hot key (one region or customer holding a large
share of the lines) therefore costs one partial row per map task, not one
row per line.  Sales are decimals, so sums are exact and do not depend on
the order in which partial results merge.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import parse_month_day_year
from shopfloor.functions.text import fold_text


def total_sales() -> Column:
    """Exact sum of sales; null when every sales value of the group is null."""
    return F.sum("sales").alias("total_sales")


def total_quantity() -> Column:
    """Sum of non-null quantities as bigint; null when there are none."""
    return F.sum("quantity").cast("bigint").alias("total_quantity")


def mean_sales() -> Column:
    """Mean of non-null sales per line, as a double.

    The exact decimal sum is converted once and divided by the count, so
    the result does not depend on partial-aggregation order.
    """
    return F.try_divide(F.sum("sales").cast("double"), F.count("sales")).alias("average_sales")


def with_order_month(lines: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Adds ``year`` and ``month`` of the parsed order date (null when unparseable)."""
    day = parse_month_day_year(date_column)
    return lines.withColumn("year", F.year(day)).withColumn("month", F.month(day))


def sales_by(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., total_sales`` for every key combination present."""
    return lines.groupBy(*keys).agg(total_sales())


def sales_by_region(lines: DataFrame) -> DataFrame:
    """Total sales per region label, largest first, ties by region."""
    return sales_by(lines, ["region"]).orderBy(F.desc("total_sales"), F.asc("region"))


def sales_by_category(lines: DataFrame) -> DataFrame:
    """Total sales per category, largest first, ties by category."""
    return sales_by(lines, ["category"]).orderBy(F.desc("total_sales"), F.asc("category"))


def avg_sales_by_category(lines: DataFrame) -> DataFrame:
    """Mean line sales per category (a mean per line, not per order)."""
    return lines.groupBy("category").agg(mean_sales())


def quantity_by_category(lines: DataFrame) -> DataFrame:
    """Units sold per category, negative quantities included."""
    return lines.groupBy("category").agg(total_quantity())


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Total sales per calendar month of the order date, in date order.

    Lines whose date does not parse form one row with null year and month.
    """
    return (sales_by(with_order_month(lines), ["year", "month"])
            .orderBy("year", "month"))


def monthly_sales_by_region(lines: DataFrame) -> DataFrame:
    """Total sales per region and calendar month of the order date."""
    return sales_by(with_order_month(lines), ["region", "year", "month"])


def region_category_sales(lines: DataFrame) -> DataFrame:
    """Total sales and units for each (region, category) pair present."""
    return lines.groupBy("region", "category").agg(total_sales(), total_quantity())


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order: number of lines, total sales and total units."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), total_sales(), total_quantity())


def repeated_order_ids(lines: DataFrame) -> DataFrame:
    """Order IDs found on more than one line, with their line counts."""
    return (lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def folded_sales(lines: DataFrame, label: str, key_name: str,
                 fold: Callable[[Column], Column] = fold_text) -> DataFrame:
    """Total sales per folded label (case, accents and spacing ignored).

    ``fold`` can be ``collate_text`` to keep spacing apart, as databases do.  Sales are first summed per raw spelling, so the Python fold runs once
    per distinct spelling; the partial totals are then summed per folded
    key.  A null label stays one null group.
    """
    per_spelling = lines.groupBy(label).agg(F.sum("sales").alias("partial_sales"))
    return (per_spelling
            .withColumn(key_name, fold(F.col(label)))
            .groupBy(key_name)
            .agg(F.sum("partial_sales").cast("decimal(28,4)").alias("total_sales")))
