from pyspark.sql import functions as F

from tests.oracle import canonical
from shopfloor.operators import cleaning, products, profiling
from shopfloor.sources.text_types import typed_listings

LISTING_DDL = ("line_no bigint, title string, category string, initial_price double, "
               "final_price string, rating double, ratings_count string")


def _pipeline_example(spark):
    # Hand-worked listing rows: a price written four ways, a duplicate made
    # by filling, and gaps in every kind of column.
    rows = [
        (0, "A", "x", 100.0, "$80", 4.0, "10"),
        (1, "A", "x", 100.0, None, 4.0, "10"),
        (2, "B", "y", None, "1,200.50", None, "many"),
        (3, "C", None, 300.0, "free", 2.0, "5"),
        (4, "D", "y", 500.0, "Rs. 499", 5.0, None),
        (5, "A", "x", 100.0, "80", 4.0, "10"),
    ]
    return spark.createDataFrame(rows, LISTING_DDL)


def test_clean_products_follows_stage_order(spark):
    cleaned = products.clean_products(_pipeline_example(spark)).orderBy("line_no")
    got = [(r["line_no"], r["category"], r["initial_price"], r["final_price"], r["rating"],
            r["ratings_count"], r["price_difference"], r["popularity_score"], r["quantity"],
            r["total_amount"]) for r in cleaned.collect()]
    assert got == [
        (0, "x", 100.0, 80.0, 4.0, 10.0, 20.0, 40.0, 1, 80.0),
        (2, "y", 100.0, 1200.5, 4.0, 0.0, -1100.5, 0.0, 1, 1200.5),
        (3, "x", 300.0, 80.0, 2.0, 5.0, 220.0, 10.0, 1, 80.0),
        (4, "y", 500.0, 0.499, 5.0, 10.0, 499.501, 50.0, 1, 0.499),
        (5, "x", 100.0, 80.0, 4.0, 10.0, 20.0, 40.0, 1, 80.0),
    ]


def test_median_fill_widens_longs_to_double(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v long")
    got = [r[0] for r in cleaning.fill_medians(df).collect()]
    assert got == [1.0, 2.0, 3.0, 4.0, 2.5]
    assert df.schema["v"].dataType.simpleString() == "bigint"


def test_mode_ties_go_to_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "v string")
    assert [r[0] for r in cleaning.fill_modes(df).collect()] == ["b", "a", "b", "a", "a"]


def test_all_null_columns_stay_null(spark):
    df = spark.createDataFrame([(None, None), (None, None)], "n double, s string")
    assert cleaning.fill_modes(cleaning.fill_medians(df)).collect() == [(None, None), (None, None)]


def test_drop_duplicates_keeps_first_and_is_idempotent(spark):
    df = spark.createDataFrame([(3, "a", None), (1, "a", None), (2, "b", 1.0), (4, "b", 1.0), (5, "b", 2.0)],
                               "line_no long, s string, d double")
    once = cleaning.drop_duplicate_rows(df)
    twice = cleaning.drop_duplicate_rows(once)
    assert sorted(r[0] for r in once.collect()) == [1, 2, 5]
    assert canonical(once.collect()) == canonical(twice.collect())
    dups = profiling.duplicate_row_count(df, exclude=["line_no"]).first()[0]
    assert dups == df.count() - once.count()


def test_text_typing_of_raw_listing_columns(spark):
    raw = spark.createDataFrame(
        [(1, "1", "1.5", "x", None, "NA"), (2, "-3", "2", "4", None, None), (3, "NA", "n/a", "", "N/A", "7")],
        "line_no long, a string, b string, c string, d string, e string")
    typed = typed_listings(raw)
    types = {f.name: f.dataType.simpleString() for f in typed.schema.fields}
    assert types == {"line_no": "bigint", "a": "bigint", "b": "double", "c": "string",
                     "d": "double", "e": "bigint"}
    assert typed.orderBy("line_no").select("c").collect()[2][0] is None


def test_gaps_remain_only_in_empty_columns(spark):
    raw = spark.createDataFrame(
        [(1, "t", "4.0", None, "₹10"), (2, None, None, None, None), (3, "t", "3.0", None, "₹20")],
        "line_no long, title string, rating string, seller_information string, final_price string")
    cleaned = products.clean_products(typed_listings(raw).withColumn("initial_price", F.lit("₹30"))
                                      .withColumn("ratings_count", F.lit("5")))
    nulls = {r["column_name"]: r["null_count"] for r in profiling.null_counts(cleaned).collect()}
    assert nulls.pop("seller_information") == 3
    assert set(nulls.values()) == {0}


def test_category_prices_and_last_rows_on_written_out_lines(spark):
    rows = [(1, "Toys", 10.0), (2, "Toys", 20.0), (3, "Books", 15.0), (4, None, 99.0), (5, "Games", 7.5), (6, "toys", 40.0)]
    df = spark.createDataFrame(rows, "line_no long, category string, final_price double").repartition(3)
    means = [("toys", 40.0), ("Books", 15.0), ("Toys", 15.0), ("Games", 7.5)]
    assert [tuple(r) for r in products.category_avg_price(df).collect()] == means
    assert [tuple(r) for r in products.top_categories_by_price(df, 3).collect()] == [(i, *m) for i, m in enumerate(means[:3], 1)]
    assert [r["line_no"] for r in products.last_rows(df, 2).collect()] == [5, 6]
    assert [r["line_no"] for r in products.last_rows(df, 9).collect()] == [1, 2, 3, 4, 5, 6]


def test_only_rows_with_repeated_keys_are_shuffled(spark, monkeypatch):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "d"), (None, "e"), (None, "e"), (None, None)]
    df = spark.createDataFrame(rows, "row_id long, name string")
    want = sorted(set(rows), key=repr)
    found = cleaning.drop_repeated_deliveries(df)
    assert sorted(map(tuple, found.collect()), key=repr) == want
    single = found._jdf.queryExecution().optimizedPlan().children().head()
    assert "LeftAnti" in single.toString() and "Aggregate" not in single.toString()
    monkeypatch.setattr(cleaning, "MOST_SENT_KEYS", 1)
    found = cleaning.drop_repeated_deliveries(df)
    assert sorted(map(tuple, found.collect()), key=repr) == want
    assert "RepartitionByExpression" in found._jdf.queryExecution().optimizedPlan().toString()


def test_many_repeated_keys_leave_other_rows_unshuffled(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "MOST_SENT_KEYS", 50)
    rows = [(i, f"line {i}") for i in range(1000)]
    df = spark.createDataFrame(rows + rows[::10] + [(5, "other"), (None, "a"), (None, "a")], "row_id long, name string")
    found = cleaning.drop_repeated_deliveries(df)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([*rows, (5, "other"), (None, "a")], key=repr)
    single = found._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "LeftAnti" in single and "Repartition" not in single and "Aggregate" not in single
