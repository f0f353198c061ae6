"""The sales report set over order lines.

Reports read the raw order-line table: every line counts, repeated
deliveries included, and labels compare exactly (case, accents and spaces
matter; a null label is its own group).  Dates are the order date parsed
as strict month/day/year text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import __version__
from shopfloor.functions.dates import parse_month_day_year
from shopfloor.operators import filters, grouping, profiling, quality, ranking
from shopfloor.schemas import ORDER_LINE_COLUMNS, ORDER_LINE_MEASURES, ORDER_LINES_SCHEMA
from shopfloor.session import files_version, input_tag, stored_table
from shopfloor.sources.tables import read_order_lines, read_region_states, table_path

# --- the same results as SQL statements (DuckDB) ----------------------------

# The strict month/day/year order date, as a DuckDB expression.
ORDER_DAY_SQL = ("CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
                 "THEN try_strptime(order_date, '%m/%d/%Y')::DATE END")

ALL_LINE_COLUMNS_SQL = ", ".join(ORDER_LINE_COLUMNS)

SALES_BY_REGION_SQL = """
SELECT region, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales
FROM order_lines GROUP BY region
ORDER BY total_sales DESC NULLS LAST, region ASC NULLS FIRST
"""

SALES_BY_CATEGORY_SQL = """
SELECT category, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales
FROM order_lines GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS FIRST
"""

AVG_SALES_BY_CATEGORY_SQL = """
SELECT category, CAST(sum(sales) AS DOUBLE) / count(sales) AS average_sales
FROM order_lines GROUP BY category
"""

QUANTITY_BY_CATEGORY_SQL = """
SELECT category, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM order_lines GROUP BY category
"""

WEST_REGION_LINES_SQL = "SELECT * FROM order_lines WHERE region = 'West'"

FURNITURE_LINES_SQL = "SELECT * FROM order_lines WHERE category = 'Furniture'"

LINES_SALES_ABOVE_500_SQL = "SELECT * FROM order_lines WHERE sales > 500"

NULL_CUSTOMER_LINES_SQL = "SELECT * FROM order_lines WHERE customer_name IS NULL"

ORDER_LINES_ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM order_lines"

ORDERS_IN_2016_SQL = f"""
SELECT * FROM order_lines
WHERE ({ORDER_DAY_SQL}) BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales
FROM (SELECT {ORDER_DAY_SQL} AS d, sales FROM order_lines)
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

MONTHLY_SALES_BY_REGION_SQL = f"""
SELECT region, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales
FROM (SELECT region, {ORDER_DAY_SQL} AS d, sales FROM order_lines)
GROUP BY 1, 2, 3
"""

SALES_2016_BY_REGION_SQL = f"""
SELECT region, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales
FROM order_lines
WHERE ({ORDER_DAY_SQL}) BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'
GROUP BY region
"""

PARSE_ORDER_DATES_SQL = f"""
SELECT row_id, order_date, d AS order_day, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month
FROM (SELECT row_id, order_date, {ORDER_DAY_SQL} AS d FROM order_lines)
"""

REPEATED_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS duplicate_count FROM order_lines
GROUP BY order_id HAVING count(*) > 1
"""

ORDER_TOTALS_SQL = """
SELECT order_id, count(*) AS n_lines, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM order_lines GROUP BY order_id
"""

REGION_CATEGORY_SALES_SQL = """
SELECT region, category, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM order_lines GROUP BY region, category
"""

TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST,
                                        product_name ASC NULLS FIRST) AS INTEGER) AS rank,
       product_name, total_sales
FROM (SELECT product_name, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales
      FROM order_lines GROUP BY product_name)
ORDER BY rank LIMIT 10
"""

TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST,
                                        customer_name ASC NULLS FIRST) AS INTEGER) AS rank,
       customer_name, total_sales
FROM (SELECT customer_name, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales
      FROM order_lines GROUP BY customer_name)
ORDER BY rank LIMIT 10
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, rank, product_name, total_sales FROM (
  SELECT category, product_name, total_sales,
         CAST(row_number() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST,
                                 product_name ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT category, product_name, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales
        FROM order_lines GROUP BY category, product_name))
WHERE rank <= 10
"""

ORDER_LINES_DEDUPE_SQL = """
SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id) = 1
"""

REGION_STATE_MISMATCH_SQL = """
SELECT o.row_id, o.state, o.region, r.region AS expected_region
FROM order_lines o LEFT JOIN region_states r ON o.state = r.state
WHERE o.region IS NULL OR r.region IS NULL OR o.region <> r.region
"""

ORDER_LINES_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN ({ORDER_DAY_SQL}) IS NULL THEN 'bad_order_date'
               WHEN sales IS NULL THEN 'missing_sales' END AS reason
FROM order_lines
"""

ORDER_LINES_QUALITY_SUMMARY_SQL = f"""
SELECT count(*) AS total_rows,
       count(DISTINCT row_id) AS distinct_rows,
       count(*) - count(DISTINCT row_id) AS copy_rows,
       count(*) FILTER (WHERE customer_name IS NULL) AS null_customer_rows,
       count(*) FILTER (WHERE ({ORDER_DAY_SQL}) IS NULL) AS bad_date_rows,
       count(*) FILTER (WHERE sales IS NULL) AS null_sales_rows,
       (SELECT count(*) FROM (SELECT order_id FROM order_lines GROUP BY order_id
                              HAVING count(*) > 1)) AS repeated_order_ids
FROM order_lines
"""

ORDER_LINES_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0) AS null_percent "
    f"FROM order_lines" for c in ORDER_LINE_COLUMNS)

ORDER_LINES_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, "
    + (f"CAST(sum({c}) AS DOUBLE) / nullif(count({c}), 0)" if c != "discount" else f"avg({c})")
    + f" AS mean, stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.5) AS median, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q3, max({c})::DOUBLE AS max FROM order_lines"
    for c in ORDER_LINE_MEASURES)

SALES_BOX_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(sales::DOUBLE, 0.25) AS q1, quantile_cont(sales::DOUBLE, 0.75) AS q3
           FROM order_lines)
SELECT o.* FROM order_lines o, q
WHERE o.sales::DOUBLE < q.q1 - 1.5 * (q.q3 - q.q1) OR o.sales::DOUBLE > q.q3 + 1.5 * (q.q3 - q.q1)
"""

ORDER_LINES_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT CAST({pos} AS INTEGER) AS position, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null_count FROM order_lines"
    for pos, f in enumerate(ORDER_LINES_SCHEMA.fields, start=1))

# The folded label (decomposed, marks removed, lower case, single spaces), in DuckDB.
def _folded_sql(column: str) -> str:
    return f"trim(regexp_replace(lower(strip_accents({column})), '\\s+', ' ', 'g'))"


REGION_SALES_FOLDED_SQL = f"""
SELECT {_folded_sql('region')} AS region_key, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales
FROM order_lines GROUP BY 1
"""

CUSTOMER_SALES_FOLDED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST,
                                        customer_key ASC NULLS FIRST) AS INTEGER) AS rank,
       customer_key, total_sales
FROM (SELECT {_folded_sql('customer_name')} AS customer_key,
             CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales
      FROM order_lines GROUP BY 1)
ORDER BY rank LIMIT 10
"""

SALES_HISTOGRAM_SQL = """
WITH v AS (SELECT sales::DOUBLE AS x FROM order_lines WHERE sales IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
e AS (SELECT lo, (hi - lo) / 30 AS w FROM s WHERE lo IS NOT NULL),
b AS (SELECT CAST(range AS INTEGER) AS bin, lo + range * w AS lower, lo + (range + 1) * w AS upper
      FROM e, range(30))
SELECT bin, lower, upper, (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR bin = 29)) AS count
FROM b ORDER BY bin
"""

# --- queries -----------------------------------------------------------------


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per region, largest first."""
    return grouping.sales_by_region(read_order_lines(spark, folder))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per product category, largest first."""
    return grouping.sales_by_category(read_order_lines(spark, folder))


def avg_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean line sales per product category."""
    return grouping.avg_sales_by_category(read_order_lines(spark, folder))


def quantity_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per product category."""
    return grouping.quantity_by_category(read_order_lines(spark, folder))


def west_region_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of the West region (exact label)."""
    return filters.lines_in_region(read_order_lines(spark, folder), "West")


def furniture_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of the Furniture category (exact label)."""
    return filters.lines_in_category(read_order_lines(spark, folder), "Furniture")


def lines_sales_above_500(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose sales amount exceeds 500."""
    return filters.lines_with_sales_above(read_order_lines(spark, folder), 500)


def null_customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines without a customer name."""
    return filters.lines_without_customer(read_order_lines(spark, folder))


def lines_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with ``order_month``, the first day of the month, stored by month.

    Built once for each state of the order-line files.  Reports on a range of dates
    read only its months.  Lines without a valid date lie under a null month.
    """
    version = input_tag(__version__, files_version(spark, table_path(folder, "order_lines")))
    lines = read_order_lines(spark, folder).withColumn("order_month", F.trunc(parse_month_day_year("order_date"), "month"))
    return stored_table(spark, "order_lines_by_month", version, lambda: lines.hint("rebalance", "order_month"),
                        ["order_month"], lines.schema)


def lines_dated(spark: SparkSession, folder: str, start: str, end: str) -> DataFrame:
    """Order lines with a date from ``start`` to ``end``, from the months between."""
    months = F.col("order_month").between(F.trunc(F.lit(start).cast("date"), "month"), F.lit(end).cast("date"))
    return filters.lines_in_date_range(lines_by_month(spark, folder).where(months), start, end).drop("order_month")


def orders_in_2016(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines dated in 2016."""
    return lines_dated(spark, folder, "2016-01-01", "2016-12-31")


def order_lines_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of order lines."""
    return profiling.row_count(read_order_lines(spark, folder))


def order_lines_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten order lines to look at (which ten is not fixed)."""
    return read_order_lines(spark, folder).limit(10)


def order_lines_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and non-null count of every order-line column."""
    return profiling.column_info(read_order_lines(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per calendar month of the order date."""
    return grouping.monthly_sales(read_order_lines(spark, folder))


def monthly_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per region and calendar month."""
    return grouping.monthly_sales_by_region(read_order_lines(spark, folder))


def sales_2016_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Total 2016 sales per region."""
    return grouping.sales_by(lines_dated(spark, folder, "2016-01-01", "2016-12-31"), ["region"])


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's order date as a date, with year and month."""
    day = parse_month_day_year("order_date")
    return read_order_lines(spark, folder).select(
        "row_id", "order_date", day.alias("order_day"),
        F.year(day).alias("year"), F.month(day).alias("month"))


def repeated_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order IDs on more than one line, with line counts."""
    return grouping.repeated_order_ids(read_order_lines(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales and units per order."""
    return grouping.order_totals(read_order_lines(spark, folder))


def region_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and units per (region, category)."""
    return grouping.region_category_sales(read_order_lines(spark, folder))


def top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling product names."""
    totals = grouping.sales_by(read_order_lines(spark, folder), ["product_name"])
    return ranking.top_k(totals, k, ranking.by_total_then_key("total_sales", "product_name"))


def top_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` customer names with the largest sales; shared names merge."""
    totals = grouping.sales_by(read_order_lines(spark, folder), ["customer_name"])
    return ranking.top_k(totals, k, ranking.by_total_then_key("total_sales", "customer_name"))


def top_products_by_category(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling product names within each category."""
    totals = grouping.sales_by(read_order_lines(spark, folder), ["category", "product_name"])
    return ranking.top_k_per_group(totals, ["category"], k,
                                   ranking.by_total_then_key("total_sales", "product_name"))


def customer_sales_folded(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top ``k`` customers with name spellings differing in case, accents or spacing merged."""
    totals = grouping.folded_sales(read_order_lines(spark, folder), "customer_name", "customer_key")
    return ranking.top_k(totals, k, ranking.by_total_then_key("total_sales", "customer_key"))


def region_sales_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per region with label spellings merged."""
    return grouping.folded_sales(read_order_lines(spark, folder), "region", "region_key")


def order_lines_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of every order line delivered more than once."""
    from shopfloor.operators.cleaning import drop_repeated_deliveries
    return drop_repeated_deliveries(read_order_lines(spark, folder))


def region_state_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose region disagrees with their state's region."""
    return quality.region_state_mismatch(read_order_lines(spark, folder),
                                         read_region_states(spark, folder))


def order_lines_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row data-quality report."""
    return quality.quality_summary(read_order_lines(spark, folder))


def order_lines_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per order-line column."""
    return profiling.null_counts(read_order_lines(spark, folder))


def order_lines_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the numeric measures, exact quartiles."""
    return profiling.numeric_summary(read_order_lines(spark, folder), ORDER_LINE_MEASURES)


def sales_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Histogram of line sales in ``bins`` equal-width bins."""
    from shopfloor.operators.distributions import histogram
    return histogram(read_order_lines(spark, folder), "sales", bins)


def sales_box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose sales lie outside the box-plot fences."""
    from shopfloor.operators.distributions import box_outliers
    return box_outliers(read_order_lines(spark, folder), "sales")


def ship_delay_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment per ship mode: lines, mean, min, quartiles, max.

    Repeated deliveries of a line are dropped first, since a copy is not
    another shipment; lines whose order or ship date does not parse are
    left out.  Quartiles are exact: a day count has few distinct values
    (bounded by the span of the dates), so ``percentile`` keeps a small
    value-to-count map per group.
    """
    from shopfloor.operators.cleaning import drop_repeated_deliveries
    lines = drop_repeated_deliveries(read_order_lines(spark, folder))
    delay = F.datediff(parse_month_day_year("ship_date"), parse_month_day_year("order_date"))
    days = lines.select("ship_mode", delay.alias("days")).where(F.col("days").isNotNull())
    return (days.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("days").alias("mean_days"),
        F.min("days").alias("min_days"),
        F.percentile("days", [0.25, 0.5, 0.75]).alias("q"),
        F.max("days").alias("max_days"))
        .select("ship_mode", "lines", "mean_days", "min_days",
                F.col("q")[0].alias("q1_days"), F.col("q")[1].alias("median_days"),
                F.col("q")[2].alias("q3_days"), "max_days"))


SHIP_DELAY_BY_MODE_SQL = f"""
WITH d AS (
  SELECT ship_mode,
         datediff('day', {ORDER_DAY_SQL},
                  CASE WHEN regexp_full_match(ship_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                       THEN try_strptime(ship_date, '%m/%d/%Y')::DATE END) AS days
  FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id) = 1))
SELECT ship_mode, count(*) AS lines, avg(days) AS mean_days, CAST(min(days) AS INTEGER) AS min_days,
       quantile_cont(days, 0.25) AS q1_days, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.75) AS q3_days, CAST(max(days) AS INTEGER) AS max_days
FROM d WHERE days IS NOT NULL GROUP BY ship_mode
"""
