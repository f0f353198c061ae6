"""Inputs that must fail or keep their values instead of turning into nulls or merging."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from shopfloor.functions.numbers import plain_decimal_number
from shopfloor.operators.cleaning import drop_duplicate_rows
from shopfloor.plans import order_reports, order_streams, superstore
from shopfloor.sources.catalog import SchemaMismatch
from shopfloor.sources.text_types import typed_listings


@pytest.mark.parametrize("change", [
    lambda df: df.withColumnRenamed("region", "area"), lambda df: df.drop("region"),
    lambda df: df.withColumn("extra", F.lit(1)), lambda df: df.withColumn("quantity", F.col("quantity").cast("string"))])
def test_load_rejects_other_columns_and_keeps_the_table(spark, data_root, scratch, change):
    good = os.path.join(data_root, "sf0.001")
    before = superstore.order_lines_load(spark, good).count()
    change(spark.read.parquet(f"{good}/order_lines.parquet")).write.parquet(f"{scratch}/order_lines.parquet")
    with pytest.raises(SchemaMismatch):
        superstore.order_lines_load(spark, scratch)
    assert spark.table("superstore.superstore_data").count() == before


def test_long_integer_ids_stay_apart(spark):
    rows = [(1, "1234567890123456781", "9" * 25), (2, "1234567890123456782", "1")]
    typed = typed_listings(spark.createDataFrame(rows, "line_no long, product_id string, amount string"))
    assert dict(typed.dtypes) == {"line_no": "bigint", "product_id": "bigint", "amount": "double"}
    assert drop_duplicate_rows(typed).count() == 2


def test_line_break_is_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("4.3",), ("4.3\n",)], "rating string")
    assert [r[0] for r in rows.select(plain_decimal_number("rating")).collect()] == [4.3, None]


def test_replaced_file_starts_a_new_stream(spark, data_root, scratch):
    for name in ("sf0.001", "odd"):
        shutil.copy(os.path.join(data_root, name, "order_lines.parquet"), f"{scratch}/copy.parquet")
        os.chmod(f"{scratch}/copy.parquet", 0o644)
        os.replace(f"{scratch}/copy.parquet", f"{scratch}/order_lines.parquet")
        streamed = order_streams.streaming_order_lines_ingest(spark, scratch)
        assert streamed.count() == order_reports.order_lines_dedupe(spark, os.path.join(data_root, name)).count()
