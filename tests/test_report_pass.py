import os

from shopfloor.operators import grouping, profiling, ranking
from shopfloor.operators.report_pass import GroupedTotals
from shopfloor.sources.tables import read_order_lines
from tests.oracle import canonical


def test_one_pass_reports_equal_the_direct_ones(spark, data_root):
    lines = read_order_lines(spark, os.path.join(data_root, "odd"))
    grouped = GroupedTotals(lines)
    order = ranking.by_total_then_key
    pairs = [
        (grouped.sales_by_region(), grouping.sales_by_region(lines), True),
        (grouped.sales_by_category(), grouping.sales_by_category(lines), True),
        (grouped.avg_sales_by_category(), grouping.avg_sales_by_category(lines), False),
        (grouped.quantity_by_category(), grouping.quantity_by_category(lines), False),
        (grouped.monthly_sales(), grouping.monthly_sales(lines), True),
        (grouped.repeated_order_ids(), grouping.repeated_order_ids(lines), False),
        (grouped.row_count(), profiling.row_count(lines), False),
        (grouped.top_products(), ranking.top_k(grouping.sales_by(lines, ["product_name"]), 10,
                                               order("total_sales", "product_name")), True),
        (grouped.top_customers(), ranking.top_k(grouping.sales_by(lines, ["customer_name"]), 10,
                                                order("total_sales", "customer_name")), True),
    ]
    for got, want, ordered in pairs:
        assert got.columns == want.columns
        g, w = got.collect(), want.collect()
        if ordered:
            assert [tuple(r) for r in g] == [tuple(r) for r in w]
        else:
            assert canonical(g) == canonical(w)


def test_report_run_counts_every_report(spark, data_root):
    from shopfloor.plans import order_reports, superstore
    folder = os.path.join(data_root, "odd")
    saved = superstore.sales_report_run(spark, folder).collect()
    manifest = {r["report"]: r["rows"] for r in saved}
    regions = spark.read.parquet({r["report"]: r["location"] for r in saved}["sales_by_region"])
    assert canonical(regions.collect()) == canonical(order_reports.sales_by_region(spark, folder).collect())
    direct = {
        "west_region_lines": order_reports.west_region_lines,
        "furniture_lines": order_reports.furniture_lines,
        "lines_sales_above_500": order_reports.lines_sales_above_500,
        "orders_in_2016": order_reports.orders_in_2016,
        "null_customer_lines": order_reports.null_customer_lines,
        "sales_by_region": order_reports.sales_by_region,
        "monthly_sales": order_reports.monthly_sales,
        "repeated_order_ids": order_reports.repeated_order_ids,
        "top_products": order_reports.top_products,
    }
    for name, query in direct.items():
        assert manifest[name] == query(spark, folder).count(), name
    assert manifest["preview"] == 10 and manifest["row_count"] == 1
    assert manifest["describe"] == 22 and manifest["quality_summary"] == 1
