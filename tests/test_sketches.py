import os

from pyspark.sql import functions as F

from tests.oracle import canonical
from shopfloor.operators.near_duplicates import near_duplicate_groups
from shopfloor.plans import approximate
from shopfloor.sources.tables import read_order_lines


def test_heavy_hitters_within_error_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = read_order_lines(spark, folder)
    exact = {r[0]: float(r[1] or 0) for r in lines.groupBy("product_name").agg(F.sum("sales")).collect()}
    total = sum(v for v in exact.values())
    got = {r[0]: r[1] for r in approximate.approx_top_products(spark, folder).collect()}
    assert len(got) == 10
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.005 * total
    kth = sorted(exact.values(), reverse=True)[9]
    for name, value in exact.items():
        if value > kth + 0.01 * total:
            assert name in got


def test_heaviest_counts_every_key(spark):
    from shopfloor.operators.sketches import heaviest
    rows = [("hot", 100.0)] * 50 + [(f"k{i}", 1.0) for i in range(500)] + [(None, 30.0)] * 3 + [("back", -5.0), ("back", 9.0)]
    df = spark.createDataFrame(rows, "name string, w double").repartition(5)
    assert [tuple(r) for r in heaviest(df, "name", "w", 3).collect()] == [("hot", 5000.0), (None, 90.0), ("back", 4.0)]


def test_distinct_customers_close_and_exact_when_small(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = read_order_lines(spark, folder)
    exact = {r[0]: r[1] for r in lines.groupBy("region").agg(F.countDistinct("customer_id")).collect()}
    got = {r[0]: r[1] for r in approximate.approx_distinct_customers_by_region(spark, folder).collect()}
    assert set(got) == set(exact)
    for region, n in exact.items():
        if n < 100:
            assert got[region] == n
        else:
            assert abs(got[region] - n) <= 0.05 * n


def test_sales_quantile_estimates_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    values = sorted(float(r[0]) for r in read_order_lines(spark, folder).select("sales")
                    .where("sales IS NOT NULL").collect())
    n = len(values)
    for p, q in approximate.approx_sales_quantiles(spark, folder).collect():
        first = values.index(q)
        last = n - 1 - values[::-1].index(q)
        assert first - 0.001 * n <= p * n <= last + 1 + 0.001 * n


def test_near_duplicates_group_price_spellings(spark):
    rows = [(1, "P1", "Steel Mug", "₹1,299", "4.1"), (2, "P1", "steel  mug", "Rs. 1299.00", "4.1"),
            (3, "P1", "Steel Mug", "₹1,299", "4.1"), (4, "P2", "Steel Mug", "₹1,299", "4.1"),
            (5, "P3", "Lamp", "₹1,099 - ₹1,299", None), (6, "P3", "lamp ", "₹1,099 - ₹1,299", None)]
    df = spark.createDataFrame(rows, "line_no long, product_id string, title string, final_price string, rating string")
    got = canonical(near_duplicate_groups(df).collect())
    assert got == [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (5, 5, 2, 2), (6, 5, 2, 2)]


def test_near_duplicate_groups_hold_every_exact_copy(spark, data_root):
    from collections import Counter, defaultdict

    from shopfloor.sources.tables import read_listings
    listings = read_listings(spark, os.path.join(data_root, "odd"))
    data = [c for c in listings.columns if c != "line_no"]
    groups = {r["line_no"]: r for r in near_duplicate_groups(listings).collect()}
    by_raw = defaultdict(list)
    for r in listings.collect():
        by_raw[tuple(r[c] for c in data)].append(r["line_no"])
    for lines in by_raw.values():
        if len(lines) > 1:
            assert len({groups[n]["group_id"] for n in lines}) == 1
    sizes = Counter(r["group_id"] for r in groups.values())
    for r in groups.values():
        assert r["group_size"] == sizes[r["group_id"]] >= 2
        assert r["group_id"] == min(n for n, g in groups.items() if g["group_id"] == r["group_id"])
        assert 1 <= r["spellings"] <= r["group_size"]


def test_approximate_summary_keeps_exact_moments(spark, data_root):
    from shopfloor.plans import order_reports
    folder = os.path.join(data_root, "sf0.01")
    exact = {r["column_name"]: r for r in order_reports.order_lines_numeric_summary(spark, folder).collect()}
    approx = {r["column_name"]: r for r in approximate.approx_order_lines_summary(spark, folder).collect()}
    lines = read_order_lines(spark, folder)
    for name, row in approx.items():
        for stat in ("count", "mean", "std", "min", "max"):
            assert row[stat] == exact[name][stat], (name, stat)
        values = sorted(float(r[0]) for r in lines.select(name).where(F.col(name).isNotNull()).collect())
        n = len(values)
        for p, stat in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            q = row[stat]
            first, last = values.index(q), n - 1 - values[::-1].index(q)
            assert first - 0.001 * n <= p * n <= last + 1 + 0.001 * n, (name, stat)
