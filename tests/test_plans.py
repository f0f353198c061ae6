"""The physical plans keep the properties that matter on large inputs."""

import os

import pytest

from shopfloor.plans import order_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_region_filter_reaches_the_scan(spark, folder):
    text = _formatted(order_reports.west_region_lines(spark, folder))
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,West)]" in text


def test_sales_filter_reaches_the_scan(spark, folder):
    text = _formatted(order_reports.lines_sales_above_500(spark, folder))
    assert "GreaterThan(sales,500" in text


def test_grouped_report_reads_only_its_columns(spark, folder):
    text = _formatted(order_reports.sales_by_region(spark, folder))
    assert "ReadSchema: struct<region:string,sales:decimal(18,4)>" in text
    assert text.count("HashAggregate") >= 2


def test_top_ten_avoids_a_full_sort(spark, folder):
    text = _formatted(order_reports.top_products(spark, folder))
    assert "TakeOrderedAndProject" in text


def test_top_ten_per_category_limits_before_the_shuffle(spark, folder):
    text = _formatted(order_reports.top_products_by_category(spark, folder))
    assert text.count("WindowGroupLimit") >= 2


def test_state_list_is_broadcast(spark, folder):
    text = _formatted(order_reports.region_state_mismatch(spark, folder))
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<row_id:bigint,state:string,region:string>" in text


def test_report_projections_stay_in_generated_code(spark, folder):
    text = _formatted(order_reports.parse_order_dates(spark, folder))
    assert "codegen id" in text and "ArrowEvalPython" not in text


def test_a_year_of_orders_reads_twelve_months(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    leaves = order_reports.orders_in_2016(spark, folder)._jdf.queryExecution().sparkPlan().collectLeaves()
    assert leaves.apply(0).selectedPartitions().partitionCount() == 12
    stored = order_reports.lines_by_month(spark, folder)
    assert stored.count() == order_reports.order_lines_row_count(spark, folder).first()[0]
    assert stored.where("order_month IS NULL").count() > 0
