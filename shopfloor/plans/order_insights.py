"""Deeper reports on the order lines: the clean table, customer scores and cohorts, baskets,
product classes, losses by discount, late revisions, the sales forecast and totals grouped
as the database groups names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.text import collate_text
from shopfloor.operators import order_insights
from shopfloor.operators.grouping import folded_sales
from shopfloor.operators.ranking import by_total_then_key, top_k
from shopfloor.plans.order_reports import ORDER_DAY_SQL
from shopfloor.plans.superstore import DATABASE
from shopfloor.schemas import ORDER_LINE_COLUMNS
from shopfloor.sources.catalog import load_table
from shopfloor.sources.tables import read_order_lines, read_region_states

CLEAN_TABLE = "clean_order_lines"
# Report name -> (column that names the groups, number of groups kept or None for all).
COLLATED_REPORTS = {"region": ("region", None), "category": ("category", None),
                    "product": ("product_name", 10), "customer": ("customer_name", 10)}

# --- the same results as SQL statements (DuckDB) ----------------------------

_DATED_SQL = (f"dated AS (SELECT *, {ORDER_DAY_SQL} AS order_day, "
              f"{ORDER_DAY_SQL.replace('order_date', 'ship_date')} AS ship_day "
              "FROM (SELECT DISTINCT * FROM order_lines))")


def _usual_sql(column: str, key: str) -> str:
    return (f"(SELECT o.{column} FROM dated o WHERE o.{key} = d.{key} AND o.{column} IS NOT NULL "
            f"GROUP BY o.{column} ORDER BY count(*) DESC, o.{column} LIMIT 1)")


_CLEAN_VALUES_SQL = {
    "order_date": f"coalesce(order_day, {_usual_sql('order_day', 'order_id')}) AS order_day",
    "ship_date": "ship_day",
    "region": "coalesce((SELECT s.region FROM region_states s WHERE s.state = d.state), region) AS region",
    "customer_name": f"coalesce(customer_name, {_usual_sql('customer_name', 'customer_id')}) AS customer_name",
    "category": f"coalesce(category, {_usual_sql('category', 'product_id')}) AS category",
}
CLEAN_ORDER_LINES_SQL = (f"WITH {_DATED_SQL} SELECT "
                         + ", ".join(_CLEAN_VALUES_SQL.get(c, c) for c in ORDER_LINE_COLUMNS) + " FROM dated d")

COLLATED_SALES_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, CAST(rank AS INTEGER) AS rank, label_key, total_sales FROM ("
    "SELECT row_number() OVER (ORDER BY total_sales DESC NULLS LAST, label_key NULLS FIRST) AS rank, * FROM ("
    f"SELECT lower(strip_accents({column})) AS label_key, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales "
    f"FROM order_lines GROUP BY 1)) WHERE rank <= {kept or 'rank'}"
    for report, (column, kept) in COLLATED_REPORTS.items())


def _score_sql(value: str, worse: str) -> str:
    return (f"CASE WHEN c.{value} IS NOT NULL THEN CAST(1 + 5 * (SELECT count(*) FROM c w WHERE w.{value} {worse} c.{value}) "
            f"// (SELECT count({value}) FROM c) AS INTEGER) END")


CUSTOMER_RFM_SCORES_SQL = f"""
WITH {_DATED_SQL}, c AS (
  SELECT customer_id,
         CAST(datediff('day', max(order_day), (SELECT max(order_day) FROM dated)) AS INTEGER) AS recency_days,
         count(DISTINCT order_id) AS n_orders, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales
  FROM dated GROUP BY customer_id)
SELECT *, {_score_sql('recency_days', '>')} AS r_score, {_score_sql('n_orders', '<')} AS f_score,
       {_score_sql('total_sales', '<')} AS m_score FROM c
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
     n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
     p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_both
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, a.n AS orders_a, z.n AS orders_b,
       CAST(orders_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(a.n AS DOUBLE) * z.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n z ON z.product_id = product_b
"""

MONTHLY_SALES_REVISIONS_SQL = f"""
WITH {_DATED_SQL}, m AS (
  SELECT CAST(date_trunc('month', order_day) AS DATE) AS order_month,
         CAST(datediff('month', order_day, CAST(loaded_at AS TIMESTAMP)) AS INTEGER) AS months_late,
         count(*) AS n_lines, CAST(sum(sales) AS DECIMAL(28,4)) AS added_sales
  FROM dated WHERE order_day IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(sum(added_sales) OVER (PARTITION BY order_month ORDER BY months_late) AS DECIMAL(28,4)) AS known_sales
FROM m
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_DATED_SQL}, m AS (
  SELECT customer_id, sales, CAST(date_trunc('month', order_day) AS DATE) AS month,
         CAST(date_trunc('month', min(order_day) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
  FROM dated WHERE order_day IS NOT NULL),
s AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM m GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales
FROM m JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

DISCOUNT_PROFITABILITY_SQL = """
WITH l AS (SELECT DISTINCT row_id, sub_category, CASE WHEN NOT isnan(discount) THEN discount END AS discount, sales, profit
           FROM order_lines)
SELECT sub_category, discount, count(*) AS n_lines, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales,
       CAST(sum(profit) AS DECIMAL(28,4)) AS total_profit,
       CAST(sum(profit) AS DOUBLE) / nullif(CAST(sum(sales) AS DOUBLE), 0) AS profit_margin,
       (SELECT CAST(sum(h.profit) AS DECIMAL(28,4)) FROM l h
        WHERE h.sub_category IS NOT DISTINCT FROM l.sub_category AND h.discount >= l.discount) AS profit_at_or_above
FROM l GROUP BY sub_category, discount
"""

PRODUCT_ABC_CLASSES_SQL = """
WITH p AS (SELECT product_id, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales
           FROM (SELECT DISTINCT row_id, product_id, sales FROM order_lines) GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product_id) AS INTEGER) AS rank,
             sum(total_sales) FILTER (total_sales > 0) OVER (ORDER BY total_sales DESC NULLS LAST, product_id) AS upto,
             sum(total_sales) FILTER (total_sales > 0) OVER () AS total FROM p)
SELECT product_id, total_sales, rank,
       CASE WHEN total_sales > 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total_sales > 0 AND (upto - total_sales) * 5 < total * 4 THEN 'A'
            WHEN total_sales > 0 AND (upto - total_sales) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

# --- queries -----------------------------------------------------------------


def clean_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The clean order-line table, written to the database and read back; a rerun replaces it."""
    clean = order_insights.clean_order_lines(read_order_lines(spark, folder), read_region_states(spark, folder))
    return spark.table(load_table(clean, DATABASE, CLEAN_TABLE).table)


def collated_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by region, category, product and customer, ignoring case and accents of names."""
    lines = read_order_lines(spark, folder)
    order = by_total_then_key("total_sales", "label_key")
    reports = []
    for report, (column, kept) in COLLATED_REPORTS.items():
        totals = folded_sales(lines, column, "label_key", collate_text)
        ranked = (top_k(totals, kept, order) if kept
                  else totals.withColumn("rank", F.row_number().over(Window.orderBy(*order))))
        reports.append(ranked.select(F.lit(report).alias("report"), "rank", "label_key", "total_sales"))
    return reduce(DataFrame.union, reports)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer scored on how recently, how often and for how much they bought."""
    return order_insights.customer_scores(read_order_lines(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs of the same orders with their lift over chance."""
    return order_insights.products_bought_together(read_order_lines(spark, folder))


def monthly_sales_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals as known after each month of loading."""
    return order_insights.monthly_sales_revisions(read_order_lines(spark, folder))


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per sub-category: the last year as a test, and the next one."""
    return order_insights.monthly_sales_forecast(read_order_lines(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers won in each month come back in later months, and what they spend."""
    return order_insights.customer_cohorts(read_order_lines(spark, folder))


def discount_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """From which discount on each sub-category loses money."""
    return order_insights.discount_profitability(read_order_lines(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """All products in classes A, B and C, to see which few carry the business."""
    return order_insights.product_classes(read_order_lines(spark, folder))
