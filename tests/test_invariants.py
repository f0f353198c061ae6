import os
from decimal import Decimal

from pyspark.sql import functions as F

from shopfloor.operators import grouping, profiling, quality
from shopfloor.sources.tables import read_order_lines
from tests.oracle import canonical


def _lines(spark, data_root):
    return read_order_lines(spark, os.path.join(data_root, "odd"))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    lines = _lines(spark, data_root)
    shuffled = lines.repartition(7, "customer_id")
    for report in (grouping.sales_by_region, grouping.monthly_sales, grouping.order_totals,
                   quality.quality_summary):
        assert canonical(report(lines).collect()) == canonical(report(shuffled).collect())
    a = profiling.numeric_summary(lines, ["sales", "quantity"]).collect()
    b = profiling.numeric_summary(shuffled, ["sales", "quantity"]).collect()
    for ra, rb in zip(a, b):
        assert ra["q1"] == rb["q1"] and ra["median"] == rb["median"] and ra["q3"] == rb["q3"]


def test_grouped_totals_add_up_to_the_grand_total(spark, data_root):
    lines = _lines(spark, data_root)
    grand = lines.agg(F.sum("sales")).first()[0]

    def total(df):
        return sum((r["total_sales"] for r in df.collect() if r["total_sales"] is not None), Decimal(0))

    assert total(grouping.sales_by_region(lines)) == grand
    assert total(grouping.sales_by_category(lines)) == grand
    assert total(grouping.monthly_sales(lines)) == grand
    assert total(grouping.region_category_sales(lines)) == grand
    assert total(grouping.folded_sales(lines, "region", "region_key")) == grand


def test_quality_summary_counts(spark, data_root):
    lines = _lines(spark, data_root)
    row = quality.quality_summary(lines).first()
    assert row["total_rows"] == lines.count()
    assert row["distinct_rows"] == lines.select("row_id").distinct().count()
    assert row["copy_rows"] == row["total_rows"] - row["distinct_rows"]
    assert row["null_customer_rows"] == lines.where(F.col("customer_name").isNull()).count()
