import os

from shopfloor.__main__ import main
from tests.oracle import canonical


def test_command_line_writes_a_query_result(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "by_region")
    main(["order_reports.sales_by_region", folder, "--out", out, "--format", "parquet"])
    from shopfloor.plans.order_reports import sales_by_region
    assert canonical(spark.read.parquet(out).collect()) == canonical(sales_by_region(spark, folder).collect())


def test_command_line_prints_a_query_result(spark, data_root, capsys):
    main(["order_reports.order_lines_row_count", os.path.join(data_root, "sf0.001"), "--show", "1"])
    assert "total_rows" in capsys.readouterr().out
