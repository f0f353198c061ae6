import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import canonical
from shopfloor.plans.listing_export import export_cleaned_listings, read_cleaned_export
from shopfloor.plans.listing_prep import cleaned
from shopfloor.schemas import ORDER_LINES_SCHEMA
from shopfloor.sources.catalog import SchemaMismatch, load_table
from shopfloor.sources.csv_files import read_csv_text, write_csv
from shopfloor.sources.quoted_csv import read_listing_csv
from shopfloor.sources.tables import read_listings, read_order_lines
from shopfloor.sources.text_types import typed_listings


def test_csv_round_trip_keeps_quotes_line_breaks_and_spaces(spark, scratch):
    rows = [(1, 'say "hi", then\nleave', "  edges  "), (2, "", None), (3, "plain", "NA")]
    df = spark.createDataFrame(rows, "line_no long, a string, b string")
    folder = os.path.join(scratch, "csv")
    write_csv(df.orderBy("line_no"), folder)
    back = read_csv_text(spark, folder).orderBy(F.col("line_no").cast("long")).collect()
    # Empty text reads back as missing, like the empty-field token it is.
    assert [r["a"] for r in back] == ['say "hi", then\nleave', None, "plain"]
    assert [r["b"] for r in back] == ["  edges  ", None, "NA"]
    typed = read_listing_csv(spark, folder).orderBy("line_no").collect()
    assert [r["a"] for r in typed] == ['say "hi", then\nleave', None, "plain"]
    assert [r["b"] for r in typed] == ["  edges  ", None, None]


def test_listing_csv_files_read_back_as_typed_table(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    listings = read_listings(spark, folder)
    csv_folder = os.path.join(scratch, "listings_csv")
    write_csv(listings.repartitionByRange(3, "line_no").sortWithinPartitions("line_no"), csv_folder)
    got = read_listing_csv(spark, csv_folder)
    want = typed_listings(listings)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert canonical(got.collect()) == canonical(want.collect())


def test_export_writes_cleaned_rows_and_rerun_leaves_earlier_files(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    csv_folder = os.path.join(scratch, "in")
    write_csv(read_listings(spark, folder), csv_folder)
    out = os.path.join(scratch, "out")
    report = export_cleaned_listings(spark, csv_folder, out)
    again = export_cleaned_listings(spark, csv_folder, out)
    assert again.output != report.output
    assert canonical(read_cleaned_export(spark, again).collect()) == canonical(read_cleaned_export(spark, report).collect())
    back = read_cleaned_export(spark, report)
    want = cleaned(spark, folder).drop("line_no")
    assert back.schema.simpleString() == want.schema.simpleString()
    assert canonical(back.collect()) == canonical(want.collect())
    assert report.shape[1] == 11 and report.duplicate_rows >= 0
    assert all(v == 0 for k, v in report.nulls_after_fill.items() if report.nulls_before[k] < report.shape[0])


def test_one_name_shows_the_newest_complete_export(spark, data_root, scratch, monkeypatch):
    from shopfloor.plans import listing_export
    listings = read_listings(spark, os.path.join(data_root, "sf0.001"))
    name = ("shopfloor_exports", f"cleaned_{os.path.basename(scratch)}")
    for part, rows in (("a", listings.where("line_no <= 60")), ("b", listings)):
        write_csv(rows, f"{scratch}/{part}")
        report = export_cleaned_listings(spark, f"{scratch}/{part}", f"{scratch}/out", table=name)
        shown = spark.table(".".join(name))
        assert canonical(shown.collect()) == canonical(read_cleaned_export(spark, report).collect())

    def fail(df, folder):
        write_csv(df.limit(1), folder)
        raise OSError("stopped")

    monkeypatch.setattr(listing_export, "write_csv", fail)
    with pytest.raises(OSError):
        export_cleaned_listings(spark, f"{scratch}/a", f"{scratch}/out", table=name)
    assert spark.table(".".join(name)).count() == read_cleaned_export(spark, report).count()


def test_table_load_replaces_content_and_checks_schema(spark, data_root):
    lines = read_order_lines(spark, os.path.join(data_root, "sf0.001"))
    first = load_table(lines, "shopfloor_test", "lines", ORDER_LINES_SCHEMA)
    second = load_table(lines, "shopfloor_test", "lines", ORDER_LINES_SCHEMA)
    assert first.row_count == second.row_count == lines.count()
    assert first.location != second.location
    assert "lines" in second.tables
    assert [c for c, _ in second.description[:3]] == ["row_id", "order_id", "order_date"]
    table = spark.table("shopfloor_test.lines")
    assert canonical(table.collect()) == canonical(lines.collect())
    with pytest.raises(SchemaMismatch):
        load_table(lines.drop("loaded_at"), "shopfloor_test", "lines", ORDER_LINES_SCHEMA)
    assert spark.table("shopfloor_test.lines").count() == lines.count()


def test_file_order_follows_files_then_lines(spark, scratch):
    from shopfloor.sources.csv_files import with_file_order
    a = os.path.join(scratch, "files")
    os.makedirs(a)
    with open(os.path.join(a, "a.csv"), "w") as fh:
        fh.write("v\n1\n2\n")
    with open(os.path.join(a, "b.csv"), "w") as fh:
        fh.write("v\n" + "\n".join(str(i) for i in range(3, 200)) + "\n")
    df = with_file_order(read_csv_text(spark, a))
    head = [r["v"] for r in df.orderBy("_row_id").limit(2).collect()]
    tail = [r["v"] for r in df.orderBy(F.desc("_row_id")).limit(2).collect()]
    assert head == ["1", "2"] and tail == ["199", "198"]


def test_select_by_type(spark):
    from shopfloor.operators.profiling import select_by_type
    df = spark.createDataFrame([(1, "a", 2.0, "b")], "line_no long, s string, d double, t string")
    assert select_by_type(df, "numeric", exclude=["line_no"]).columns == ["d"]
    assert select_by_type(df, "text").columns == ["s", "t"]


def test_database_in_its_own_folder_keeps_current_database(spark, data_root, scratch):
    lines = read_order_lines(spark, os.path.join(data_root, "sf0.001")).limit(50)
    before = spark.catalog.currentDatabase()
    folder = os.path.join(scratch, "own_db")
    report = load_table(lines, "shopfloor_own_folder", "lines", ORDER_LINES_SCHEMA, database_folder=folder)
    assert report.location.startswith("file:" + folder) or report.location.startswith(folder)
    assert spark.catalog.currentDatabase() == before
    assert report.row_count == 50


def test_files_without_line_numbers_are_typed_and_cleaned_in_file_order(spark, scratch):
    from shopfloor.operators.products import clean_products, first_rows
    from shopfloor.sources.csv_files import with_file_order
    folder = os.path.join(scratch, "no_line_numbers")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-a.csv"), "w") as fh:
        fh.write("title,rating,ratings_count,initial_price,final_price\n"
                 "Mug,4.5,10,₹200,₹150\nLamp,NA,3,₹500,₹450\nMug,4.5,10,₹200,₹150\n")
    raw = with_file_order(read_csv_text(spark, folder))
    typed = typed_listings(raw, order_column="_row_id")
    assert typed.schema["rating"].dataType.simpleString() == "double"
    cleaned = clean_products(typed, order_column="_row_id")
    assert cleaned.count() == 2
    assert [r["title"] for r in first_rows(cleaned, 2, "_row_id").collect()] == ["Mug", "Lamp"]


def test_quarantine_puts_every_line_in_exactly_one_output(spark, data_root, scratch):
    from shopfloor.plans.superstore import split_quarantine
    lines = read_order_lines(spark, os.path.join(data_root, "odd"))
    held_folder = os.path.join(scratch, "held")
    counts = {r["reason"]: r["rows"] for r in
              split_quarantine(lines, held_folder, "shopfloor_quarantine_test", "accepted").collect()}
    accepted = spark.table("shopfloor_quarantine_test.accepted")
    held = spark.read.parquet(held_folder)
    assert sum(counts.values()) == lines.count()
    assert counts[None] == accepted.count()
    assert set(counts) <= {None, "bad_order_date", "missing_sales"}
    back = accepted.withColumn("reason", F.lit(None).cast("string")).unionByName(held)
    assert canonical(back.drop("reason").collect()) == canonical(lines.collect())
    assert held.where(F.col("reason") == "missing_sales").where(F.col("sales").isNotNull()).count() == 0
