"""All grouped sales reports from one scan of the order lines.

The report set groups the same lines six ways: by region, category,
product name, customer name, order month and order ID.  Run one by one,
that is six scans and six shuffles of the table.  Here one aggregation
with grouping sets reads the table once; every task expands its lines
into the six groupings and pre-aggregates them before the single shuffle,
so a hot key still costs one partial row per task.  The result -- one row
per group of every grouping, far smaller than the lines -- is staged once
in the shared checkpoint folder and each report is a filter of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import parse_month_day_year
from shopfloor.operators import ranking
from shopfloor.session import stage_table

# The groupings of the report set, by name.
GROUPINGS = {
    "region": ["region"],
    "category": ["category"],
    "product": ["product_name"],
    "customer": ["customer_name"],
    "month": ["year", "month"],
    "order": ["order_id"],
}
_KEYS = ["region", "category", "product_name", "customer_name", "year", "month", "order_id"]


def _grouping_id(keys: list[str]) -> int:
    """``grouping_id()`` of a grouping: bit set for every key left out, first key highest."""
    n = len(_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(_KEYS) if k not in keys)


class GroupedTotals:
    """The staged one-pass totals and the reports derived from them."""

    def __init__(self, lines: DataFrame, stage: bool = True):
        day = parse_month_day_year("order_date")
        base = lines.select("region", "category", "product_name", "customer_name", "order_id",
                            F.year(day).alias("year"), F.month(day).alias("month"),
                            "sales", "quantity")
        totals = (base.groupingSets([[F.col(k) for k in keys] for keys in GROUPINGS.values()],
                                    *[F.col(k) for k in _KEYS])
                  .agg(F.grouping_id().alias("grouping"),
                       F.sum("sales").alias("total_sales"),
                       F.count("sales").alias("sales_lines"),
                       F.sum("quantity").cast("bigint").alias("total_quantity"),
                       F.count(F.lit(1)).alias("lines")))
        self.totals = stage_table(totals, "grouped_sales_totals") if stage else totals

    def grouping(self, name: str) -> DataFrame:
        keys = GROUPINGS[name]
        return self.totals.where(F.col("grouping") == _grouping_id(keys))

    def sales_by_region(self) -> DataFrame:
        return (self.grouping("region").select("region", "total_sales")
                .orderBy(F.desc("total_sales"), F.asc("region")))

    def sales_by_category(self) -> DataFrame:
        return (self.grouping("category").select("category", "total_sales")
                .orderBy(F.desc("total_sales"), F.asc("category")))

    def avg_sales_by_category(self) -> DataFrame:
        return self.grouping("category").select(
            "category", F.try_divide(F.col("total_sales").cast("double"), F.col("sales_lines"))
            .alias("average_sales"))

    def quantity_by_category(self) -> DataFrame:
        return self.grouping("category").select("category", "total_quantity")

    def monthly_sales(self) -> DataFrame:
        return self.grouping("month").select("year", "month", "total_sales").orderBy("year", "month")

    def top_products(self, k: int = 10) -> DataFrame:
        return ranking.top_k(self.grouping("product").select("product_name", "total_sales"), k,
                             ranking.by_total_then_key("total_sales", "product_name"))

    def top_customers(self, k: int = 10) -> DataFrame:
        return ranking.top_k(self.grouping("customer").select("customer_name", "total_sales"), k,
                             ranking.by_total_then_key("total_sales", "customer_name"))

    def repeated_order_ids(self) -> DataFrame:
        return (self.grouping("order").where(F.col("lines") > 1)
                .select("order_id", F.col("lines").alias("duplicate_count")))

    def row_count(self) -> DataFrame:
        return self.grouping("region").agg(
            F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total_rows"))
