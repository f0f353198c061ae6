"""Worked examples of the order-line and listing reports, with expected rows written out."""

import datetime as dt
from decimal import Decimal

import pytest

from shopfloor.operators import filters, grouping, listing_insights, order_insights
from shopfloor.operators.ranking import by_total_then_key, top_k
from shopfloor.plans import order_reports
from shopfloor.schemas import ORDER_LINE_COLUMNS, ORDER_LINES_SCHEMA
from shopfloor.session import stage_table


def _lines(spark, *rows):
    defaults = {"order_id": "o1", "customer_id": "c1", "product_id": "p1", "sub_category": "Chairs",
                "loaded_at": dt.datetime(2016, 1, 9), "state": "Ohio", "region": "East"}
    return spark.createDataFrame([tuple((defaults | row).get(c) for c in ORDER_LINE_COLUMNS) for row in rows],
                                 ORDER_LINES_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clean_lines_fill_gaps_from_related_lines(spark):
    copy = dict(row_id=1, order_date="1/5/2016", customer_name="Ann", category="Furniture")
    lines = _lines(spark, copy, copy,
                   dict(row_id=2, order_date="TBD", customer_name="Zoe", category="Furniture"),
                   dict(row_id=3, order_date="1/4/2016", category="Art"),
                   dict(row_id=4, order_id="o2", customer_id="c2", product_id="p2", state="Nowhere", region="Wést"))
    states = spark.createDataFrame([("Ohio", "Central")], "state string, region string")
    got = order_insights.clean_order_lines(lines, states)
    day = dt.date(2016, 1, 4)
    # Ann and Zoe, and both dates, tie once copies count once; the smaller is taken.
    assert _rows(got.select("row_id", "order_day", "customer_name", "category", "region")) == [
        (1, dt.date(2016, 1, 5), "Ann", "Furniture", "Central"), (2, day, "Zoe", "Furniture", "Central"),
        (3, day, "Ann", "Art", "Central"), (4, None, None, None, "Wést")]


def test_clean_lines_join_fills_only_to_lines_with_gaps(spark):
    states = spark.createDataFrame([("Ohio", "Central")], "state string, region string")
    cleaned = order_insights.clean_order_lines(_lines(spark, dict(row_id=1)), states)
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString().split("\n")
    joined = next(i for i, line in enumerate(plan) if "Join LeftOuter, (row_id" in line)
    assert any("Filter" in line and "isnull(order_day" in line and " OR " in line for line in plan[joined + 1:joined + 3])


def test_ship_delays_count_copies_once(spark, scratch):
    line = dict(row_id=1, ship_mode="Air", order_date="1/5/2016", ship_date="1/7/2016")
    lines = _lines(spark, line, line, line | dict(row_id=2, ship_date="1/11/2016"), line | dict(row_id=3, ship_date="TBD"))
    lines.write.parquet(f"{scratch}/order_lines.parquet")
    delays = order_reports.ship_delay_by_mode(spark, scratch)
    assert _rows(delays) == [("Air", 2, 4.0, 2, 3.0, 4.0, 5.0, 6)]
    # Lines delivered once reach the report without being shuffled for the comparison.
    assert "LeftAnti" in delays._jdf.queryExecution().optimizedPlan().toString()


def test_customer_scores_share_ties_and_skip_nulls(spark):
    lines = _lines(spark, *[
        dict(row_id=i, order_id=f"o{i}", customer_id=f"c{i}", order_date=f"1/{i}/2016", sales=Decimal(10 if i < 4 else i))
        for i in range(1, 6)], dict(row_id=6, order_id="o6", customer_id="c6", order_date="TBD"))
    got = _rows(order_insights.customer_scores(lines).select("customer_id", "recency_days", "r_score", "f_score", "m_score"))
    # Sales 4 and 5 are the two lowest, the three tens tie above them.
    assert got == [("c1", 4, 1, 1, 3), ("c2", 3, 2, 1, 3), ("c3", 2, 3, 1, 3), ("c4", 1, 4, 1, 1), ("c5", 0, 5, 1, 2),
                   ("c6", None, None, 1, None)]


def test_customer_scores_sum_up_the_lines_once(spark):
    first = dict(row_id=1, order_date="1/5/2016", sales=Decimal(3))
    lines = _lines(spark, first, first, dict(row_id=2, order_id="o2"), dict(row_id=2, order_id="o2", order_date="1/6/2016"),
                   dict(row_id=3, order_id=None, customer_id=None, sales=Decimal(1)))
    scores = order_insights.customer_scores(lines)
    assert _rows(scores) == [("c1", 0, 2, Decimal(3), 1, 3, 3), (None, None, 1, Decimal(1), None, 1, 1)]
    assert "Aggregate" not in scores._jdf.queryExecution().optimizedPlan().toString()
    assert order_insights.customer_scores(lines.limit(0)).collect() == []


def test_customer_scores_leave_lines_without_copies_unshuffled(spark, monkeypatch):
    plans = {}
    monkeypatch.setattr(order_insights, "stage_table", lambda df, name: plans.update(
        {name: df._jdf.queryExecution().optimizedPlan().toString()}) or stage_table(df, name))
    order_insights.customer_scores(_lines(spark, dict(row_id=1)))
    assert "LeftAnti" in plans["customer_totals"]


def test_cohorts_follow_customers_from_their_first_month(spark):
    lines = _lines(spark, dict(row_id=1, order_date="1/31/2016", sales=Decimal(10)),
                   dict(row_id=2, order_date="1/1/2016", sales=Decimal(5), customer_id="c2"),
                   dict(row_id=3, order_date="2/1/2017", sales=Decimal(7)), dict(row_id=4, order_date="2/9/2017"),
                   dict(row_id=5, order_date="2/9/2017", customer_id="c3"), dict(row_id=6, order_date="TBD"))
    january, february = dt.date(2016, 1, 1), dt.date(2017, 2, 1)
    assert _rows(order_insights.customer_cohorts(lines)) == [
        (january, 0, 2, 2, 1.0, Decimal(15)), (january, 13, 2, 1, 0.5, Decimal(7)), (february, 0, 1, 1, 1.0, None)]


def test_profit_counts_lines_with_a_higher_discount(spark):
    lines = _lines(spark, dict(row_id=1, discount=0.0, sales=Decimal(10), profit=Decimal(4)),
                   dict(row_id=2, discount=-0.0, sales=Decimal(10), profit=Decimal(1)),
                   dict(row_id=3, discount=0.5, sales=Decimal(4), profit=Decimal(-3)), dict(row_id=4, discount=0.7),
                   dict(row_id=5, discount=float("nan"), sales=Decimal(0), profit=Decimal(1)), dict(row_id=6))
    got = _rows(order_insights.discount_profitability(lines).drop("sub_category"))
    assert got == [(0.0, 2, Decimal(20), Decimal(5), 0.25, Decimal(2)), (0.5, 1, Decimal(4), Decimal(-3), -0.75, Decimal(-3)),
                   (0.7, 1, None, None, None, None), (None, 2, Decimal(0), Decimal(1), None, None)]


def test_product_that_crosses_a_limit_stays_in_the_better_class(spark):
    sales = {"a": 50, "b": 30, "c": 10, "d": 5, "e": 5, "f": 0, "g": -4, "h": None}
    lines = _lines(spark, *[dict(row_id=i, product_id=p, sales=None if s is None else Decimal(s))
                            for i, (p, s) in enumerate(sales.items())])
    got = [(r["product_id"], r["rank"], r["cumulative_share"], r["abc_class"]) for r in
           order_insights.product_classes(lines).orderBy("rank").collect()]
    # Before c lie exactly 80% of sales, before e exactly 95%.
    assert got == [("a", 1, 0.5, "A"), ("b", 2, 0.8, "A"), ("c", 3, 0.9, "B"), ("d", 4, 0.95, "B"), ("e", 5, 1.0, "C"),
                   ("f", 6, None, "C"), ("g", 7, None, "C"), ("h", 8, None, "C")]


def test_products_bought_together_count_orders_not_lines(spark):
    lines = _lines(spark, dict(row_id=1, product_id="a"), dict(row_id=2, product_id="b"), dict(row_id=3, product_id="b"),
                   dict(row_id=4, order_id="o2", product_id="a"), dict(row_id=5, order_id="o3", product_id="c"))
    assert _rows(order_insights.products_bought_together(lines)) == [("a", "b", 1, 2, 1, 1.5)]


def test_revisions_add_up_late_lines(spark):
    lines = _lines(spark, dict(row_id=1, order_date="1/5/2016", sales=Decimal(10)),
                   dict(row_id=2, order_date="1/6/2016", sales=Decimal(5), loaded_at=dt.datetime(2017, 2, 1)),
                   dict(row_id=3, order_date="TBD", sales=Decimal(7)))
    january = dt.date(2016, 1, 1)
    assert _rows(order_insights.monthly_sales_revisions(lines)) == [
        (january, 0, 1, Decimal(10), Decimal(10)), (january, 13, 1, Decimal(5), Decimal(15))]


def test_test_forecasts_ignore_later_sales(spark):
    def forecasts(last_sales):
        rows = [dict(row_id=12 * y + m, order_date=f"{m}/1/{2014 + y}", sales=Decimal(m if y < 2 else last_sales))
                for y in range(3) for m in range(1, 13)]
        return _rows(order_insights.monthly_sales_forecast(_lines(spark, *rows)))

    low, high = forecasts(1), forecasts(1000)
    assert len(low) == 24
    assert [r[3] for r in low if r[1] == 2016] == [r[3] for r in high if r[1] == 2016]
    # The same year twice is expected a third time.
    assert {r[2]: round(r[3], 6) for r in low if r[1] == 2016} == {m: m for m in range(1, 13)}
    assert all(r[4] is None for r in low if r[1] == 2017)


def test_sellers_without_readable_name_form_one_group(spark):
    rows = [(1, "a", '{"seller_name": "S", "seller_rating": 4.0}', "10", 4.0),
            (2, "a", '{"seller_name": "S", "seller_rating": 4.0}', "10", 4.0),  # a copy
            (3, "a", '{"seller_name": "S", "seller_rating": 5}', "20", None),
            (4, "b", '{"seller_name": 7, "seller_rating": "5"}', "free", 2.0),
            (5, "c", "{broken", None, 3.0), (6, "c", None, "3", None)]
    typed = spark.createDataFrame(rows, "line_no long, product_id string, seller_information string, "
                                        "final_price string, rating double")
    assert _rows(listing_insights.seller_summary(typed)) == [
        ("S", 2, 1, 4.5, 15.0, 4.0), (None, 3, 2, None, 3.0, 2.5)]


def test_correlations_rank_ties_by_their_mean(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 10.0, 5.0), (2.0, 100.0, 5.0), (3.0, 1000.0, 5.0)],
                               "a double, b double, c double")
    got = {r["feature_a"] + r["feature_b"]: r for r in listing_insights.feature_correlations(df, ["a", "b", "c"]).collect()}
    assert got["ab"]["n_rows"] == 4
    assert got["ab"]["spearman"] == pytest.approx(0.9486832980505138)
    assert got["ac"]["pearson"] is None and got["bc"]["spearman"] is None


def test_filters_and_grouped_totals_on_written_out_lines(spark):
    desk = dict(row_id=1, order_id="o1", category="Furniture", product_name="Desk", customer_name="Ann",
                sales=Decimal(600), quantity=2)
    lines = _lines(spark, desk, desk,  # a copy, which these reports count
                   dict(row_id=2, order_id="o2", category="Furniture", product_name="Lamp", customer_name="Bob",
                        sales=Decimal(500), quantity=-1),
                   dict(row_id=3, order_id="o3", category="Art", product_name="Pen", sales=None, quantity=None),
                   dict(row_id=4, order_id="o4", product_name="Ink", customer_name="", sales=Decimal(500), quantity=3))

    def ids(df):
        return sorted(r["row_id"] for r in df.collect())

    assert ids(filters.lines_in_category(lines, "Furniture")) == [1, 1, 2]
    assert ids(filters.lines_with_sales_above(lines, 500)) == [1, 1]
    assert ids(filters.lines_without_customer(lines)) == [3]
    assert _rows(grouping.avg_sales_by_category(lines)) == [("Art", None), ("Furniture", 1700 / 3), (None, 500.0)]
    assert _rows(grouping.quantity_by_category(lines)) == [("Art", None), ("Furniture", 3), (None, 3)]
    assert _rows(grouping.repeated_order_ids(lines)) == [("o1", 2)]
    best = top_k(grouping.sales_by(lines, ["product_name"]), 3, by_total_then_key("total_sales", "product_name"))
    assert _rows(best) == [(1, "Desk", Decimal(1200)), (2, "Ink", Decimal(500)), (3, "Lamp", Decimal(500))]
