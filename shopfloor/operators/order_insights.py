"""Deeper reports on order lines: a clean table, customer scores and cohorts, products
bought together, product classes, losses by discount, late revisions of monthly totals
and a sales forecast.

All take raw order lines, in which a line can be delivered more than once.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.dates import parse_month_day_year
from shopfloor.operators.cleaning import drop_repeated_deliveries
from shopfloor.operators.quantiles import values_at_ranks
from shopfloor.operators.ranking import running_totals
from shopfloor.session import stage_table

# Column with gaps -> identifier whose other lines show the missing value.
GAP_SOURCES = {"order_day": "order_id", "customer_name": "customer_id", "category": "product_id"}
MONEY = "decimal(28,4)"
# A product belongs to class A or B if the better ones hold less than this many twentieths of all sales.
CLASS_LIMITS = {"A": 16, "B": 19}


def clean_order_lines(lines: DataFrame, region_states: DataFrame) -> DataFrame:
    """One row per line with real dates, gaps filled from related lines and regions by state.

    A gap takes the most frequent value among lines with the same identifier,
    ties going to the smallest.  The few rows with gaps are looked up apart and
    joined back by ``row_id``, so a customer with a large share of the lines
    never gathers them in one task.  The distinct lines are written once, and each
    look-up reads only its own columns of them.  Lines without gaps take no part in
    that join, so they are never shuffled for it.
    """
    dated = stage_table(drop_repeated_deliveries(lines).select(*[
        parse_month_day_year(c).alias(c.replace("_date", "_day")) if c in ("order_date", "ship_date") else F.col(c)
        for c in lines.columns]), "distinct_lines")
    fills = []
    for column, key in GAP_SOURCES.items():
        gaps = dated.where(F.col(column).isNull()).select("row_id", key)
        counts = dated.where(F.col(column).isNotNull()).groupBy(key, column).agg(F.count(F.lit(1)).alias("n"))
        usual = counts.groupBy(key).agg(F.min_by(column, F.struct(-F.col("n"), F.col(column))).alias("fill"))
        fills.append(gaps.join(usual, key).select("row_id", *[
            (F.col("fill") if c == column else F.lit(None).cast(dated.schema[c].dataType)).alias(f"{c}_fill")
            for c in GAP_SOURCES]))
    by_line = (fills[0].union(fills[1]).union(fills[2]).groupBy("row_id")
               .agg(*[F.max(f"{c}_fill").alias(f"{c}_fill") for c in GAP_SOURCES]))
    states = region_states.select("state", F.col("region").alias("state_region"))
    replaced = {c: F.coalesce(c, f"{c}_fill").alias(c) for c in GAP_SOURCES}
    region = F.coalesce("state_region", "region").alias("region")
    has_gap = functools.reduce(Column.__or__, [F.col(c).isNull() for c in GAP_SOURCES])
    mended = dated.where(has_gap).join(by_line, "row_id", "left").select(
        *[replaced.get(c, F.col(c)) for c in dated.columns])
    return (mended.union(dated.where(~has_gap)).join(states, "state", "left")
            .select(*[region if c == "region" else F.col(c) for c in dated.columns]))


def customer_scores(lines: DataFrame) -> DataFrame:
    """Recency, number of orders and sales per customer, each scored from 1 (worst) to 5.

    A score is 1 plus the whole part of ``5 * worse / customers``, so it rises
    by one at each of four exact order statistics and needs no global ranking.
    The customers' totals are written once; the latest date, the order statistics
    and the scores are all taken from them.
    """
    once = drop_repeated_deliveries(lines.select("row_id", "order_id", "order_date", "customer_id", "sales"))
    per_order = once.groupBy("customer_id", "order_id").agg(
        F.max(parse_month_day_year("order_date")).alias("day"), F.sum("sales").alias("sales"))
    customers = stage_table(per_order.groupBy("customer_id").agg(
        F.max("day").alias("day"), F.count(F.lit(1)).alias("n_orders"), F.sum("sales").cast(MONEY).alias("total_sales")), "customer_totals")
    latest = customers.agg(F.max("day")).first()[0]
    customers = customers.withColumn("recency_days", F.datediff(F.lit(latest).cast("date"), "day"))

    def quintile_ends(n: int) -> list[int]:
        return sorted({-(-k * n // 5) - 1 for k in range(1, 5)})

    merits = {"r_score": -F.col("recency_days"), "f_score": F.col("n_orders"), "m_score": F.col("total_sales")}
    found = values_at_ranks(customers.select(*[m.alias(s) for s, m in merits.items()]), list(merits), quintile_ends)

    def score(name: str) -> Column:
        n, values = found[name]
        merit = merits[name].cast("double")
        total = F.lit(1)
        for k in range(1, 5) if n else ():
            total += F.when(merit > F.lit(values[-(-k * n // 5) - 1]), 1).otherwise(0)
        return F.when(merit.isNotNull(), total).cast("int").alias(name)

    return customers.select("customer_id", "recency_days", "n_orders", "total_sales", *map(score, merits))


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """How many customers won in a month buy again in each later month, and their sales.

    Lines are summed per customer and month first, so the largest customer is a few
    rows when the months of a customer meet.  Lines without a readable date are left out.
    """
    once = lines.select("row_id", "customer_id", "order_date", "sales").distinct()
    monthly = (once.select("customer_id", F.trunc(parse_month_day_year("order_date"), "month").alias("month"), "sales")
               .where(F.col("month").isNotNull()).groupBy("customer_id", "month").agg(F.sum("sales").alias("sales")))
    joined = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    cohorts = joined.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("sales").cast(MONEY).alias("total_sales"))
    # Everyone buys in the month that they are won in.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "n_customers",
        (F.col("n_customers") / F.col("cohort_size")).alias("retention"), "total_sales")


def discount_profitability(lines: DataFrame) -> DataFrame:
    """Sales and profit per sub-category and discount, and the profit of all lines with at least that discount.

    Where ``profit_at_or_above`` is negative, the sub-category would have earned more
    without these lines.  Lines without a discount form one row, which has no such profit.
    """
    once = lines.select("row_id", "sub_category", F.nanvl("discount", F.lit(None)).alias("discount"), "sales", "profit").distinct()
    by_discount = once.groupBy("sub_category", "discount").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("sales").cast(MONEY).alias("total_sales"),
        F.sum("profit").cast(MONEY).alias("total_profit"))
    higher = (Window.partitionBy("sub_category").orderBy(F.desc_nulls_last("discount"))
              .rowsBetween(Window.unboundedPreceding, 0))
    return by_discount.select(
        "*", F.try_divide(F.col("total_profit").cast("double"), F.col("total_sales").cast("double")).alias("profit_margin"),
        F.when(F.col("discount").isNotNull(), F.sum("total_profit").over(higher)).cast(MONEY).alias("profit_at_or_above"))


def product_classes(lines: DataFrame) -> DataFrame:
    """Products ranked by sales and sorted into classes A, B and C by their part in all sales.

    The product that crosses a limit still belongs to the better class.  Products
    without sales above 0 are in class C and have no share.
    """
    products = (lines.select("row_id", "product_id", "sales").distinct()
                .groupBy("product_id").agg(F.sum("sales").cast(MONEY).alias("total_sales")))
    gained = F.when(F.col("total_sales") > 0, F.col("total_sales")).otherwise(0)
    ranked = running_totals(products, [F.desc_nulls_last("total_sales"), F.asc("product_id")], {"rank": F.lit(1), "upto": gained})
    total = F.lit(ranked.agg(F.max("upto")).first()[0])
    better = F.col("upto") - F.col("total_sales")
    sold = F.col("total_sales") > 0
    classes = F.lit("C")
    for name, limit in reversed(CLASS_LIMITS.items()):
        classes = F.when(sold & (better * 20 < total * limit), name).otherwise(classes)
    return ranked.select("product_id", "total_sales", F.col("rank").cast("int").alias("rank"),
                         F.when(sold, F.col("upto").cast("double") / total.cast("double")).alias("cumulative_share"),
                         classes.alias("abc_class"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, how many orders do, and the lift over chance.

    An order holds few products, so pairing within orders stays near the input's size.
    """
    baskets = lines.select("order_id", "product_id").distinct()
    orders = lines.select("order_id").distinct().count()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    first = baskets.select("order_id", F.col("product_id").alias("product_a"))
    second = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (first.join(second, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both")))
    return (pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both").cast("double") * F.lit(float(orders))
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def monthly_sales_revisions(lines: DataFrame) -> DataFrame:
    """How each order month's total grew as its lines were loaded, by months of delay (UTC)."""
    once = lines.select("row_id", "order_date", "loaded_at", "sales").distinct()
    loaded = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    dated = once.select(F.trunc(parse_month_day_year("order_date"), "month").alias("order_month"),
                        loaded.alias("loaded"), "sales").where(F.col("order_month").isNotNull())
    late = (12 * (F.year("loaded") - F.year("order_month")) + F.month("loaded") - F.month("order_month")).cast("int")
    added = (dated.groupBy("order_month", late.alias("months_late"))
             .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("sales").cast(MONEY).alias("added_sales")))
    so_far = Window.partitionBy("order_month").orderBy("months_late").rowsBetween(Window.unboundedPreceding, 0)
    return added.withColumn("known_sales", F.sum("added_sales").over(so_far).cast(MONEY))


def _expected_sales(monthly: DataFrame, last: int) -> DataFrame:
    """``sub_category, at, forecast`` for the 12 months after month number ``last``.

    A sub-category's own sales of its last year are spread over the months as all
    sub-categories' sales were in up to three years, and scaled by the overall
    growth between the last two years.  Pooling evens out the chance ups and downs
    of single months.
    """
    age = F.lit(last) - F.col("at")
    known = monthly.where(age.between(0, 35)).withColumn("sales", F.coalesce("sales", F.lit(0)).cast("double"))
    by_month = {r["at"]: r["sales"] for r in known.groupBy("at").agg(F.sum("sales").alias("sales")).collect()}
    years = [[by_month.get(last - 12 * y - 11 + m, 0.0) for m in range(12)] for y in range(3)]
    totals = [sum(year) for year in years]
    shares = [[s / total for s in year] for year, total in zip(years, totals) if total > 0]
    growth = min(2.0, max(0.5, totals[0] / totals[1])) if totals[0] > 0 and totals[1] > 0 else 1.0
    season = [growth * sum(column) / len(shares) for column in zip(*shares)] if shares else [0.0] * 12
    months = F.array(*[F.struct(F.lit(last + 1 + m).alias("at"), F.lit(s).alias("share")) for m, s in enumerate(season)])
    level = monthly.groupBy("sub_category").agg(
        F.sum(F.when(age.between(0, 11), F.col("sales"))).cast("double").alias("level"))
    return (level.select("sub_category", F.coalesce("level", F.lit(0.0)).alias("level"), F.inline(months))
            .select("sub_category", "at", (F.col("level") * F.col("share")).alias("forecast")))


def monthly_sales_forecast(lines: DataFrame) -> DataFrame:
    """Expected monthly sales per sub-category for the next year and, as a test, the last one.

    The test year's forecasts use earlier sales only.
    """
    once = lines.select("row_id", "order_date", "sub_category", "sales").distinct()
    day = parse_month_day_year("order_date")
    monthly = (once.where(day.isNotNull() & F.col("sub_category").isNotNull())
               .groupBy("sub_category", (12 * F.year(day) + F.month(day) - 1).alias("at"))
               .agg(F.sum("sales").cast(MONEY).alias("sales")))
    last = monthly.agg(F.max("at")).first()[0] or 0
    forecasts = _expected_sales(monthly, last - 12).union(_expected_sales(monthly, last))
    actual = F.when(F.col("at") <= last, F.coalesce("sales", F.lit(0))).cast(MONEY)
    return (forecasts.join(monthly, ["sub_category", "at"], "left")
            .select("sub_category", F.floor(F.col("at") / 12).cast("int").alias("year"),
                    (F.col("at") % 12 + 1).cast("int").alias("month"), "forecast", actual.alias("actual_sales")))
