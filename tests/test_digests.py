from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopfloor.functions.digests import row_digest
from shopfloor.operators import cleaning
from shopfloor.operators.profiling import duplicate_row_count
from shopfloor.session import stage_table

ROWS = [(1, "a", None, 0.0), (2, None, "a", 0.0), (3, "a", None, -0.0), (4, "1:a", "", 1.0), (5, "", "1:a", 1.0), (6, None, None, None),
        (7, "-", None, None), (8, None, None, None), (9, "", "", float("nan")), (10, "", "", float("nan")), (11, "ab", "c", 2.0), (12, "a", "bc", 2.0)]
SCHEMA = "line_no long, `a.b` string, c string, d double"


def _by_grouping(df):
    return {r[0] for r in df.groupBy("`a.b`", "c", "d").agg(F.min("line_no")).select("min(line_no)").collect()}


@pytest.mark.parametrize("sent", [0, 100])
def test_rows_with_equal_digests_are_equal(spark, monkeypatch, sent):
    monkeypatch.setattr(cleaning, "MOST_SENT_COPIES", sent)
    df = spark.createDataFrame(ROWS, SCHEMA)
    kept = cleaning.drop_duplicate_rows(df)
    assert kept.columns == df.columns
    assert {r["line_no"] for r in kept.collect()} == _by_grouping(df) == {1, 2, 4, 5, 6, 7, 9, 11, 12}
    assert duplicate_row_count(df, exclude=["line_no"]).first()[0] == 3
    digests = [r[0] for r in df.where("line_no in (1, 2, 4, 5, 6, 7, 9, 11, 12)").select(row_digest(df, df.columns[1:])).collect()]
    assert all(a != b for a, b in combinations(digests, 2))


def test_only_rows_that_may_have_copies_are_joined(spark, monkeypatch):
    plans = {}
    monkeypatch.setattr(cleaning, "stage_table", lambda df, name: plans.update(
        {name: df._jdf.queryExecution().optimizedPlan().toString()}) or stage_table(df, name))
    cleaning.drop_duplicate_rows(spark.createDataFrame(ROWS, SCHEMA))
    assert plans["later_copies"].count("Join LeftSemi") == 2
    # The pass over all rows shuffles a hash of each, without its digest and place.
    keys = [line for line in plans["repeated_keys"].splitlines() if "Aggregate" in line]
    assert keys and all("min(" not in line for line in keys)


def test_whole_rows_are_no_shuffle_keys(spark, capsys):
    df = spark.createDataFrame(ROWS, SCHEMA)
    duplicate_row_count(df, exclude=["line_no"]).explain()
    keys = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert keys and all("digest" in line and "a.b" not in line for line in keys)


@pytest.mark.parametrize("listed", [0, 100])
def test_modes_take_the_smallest_of_the_most_frequent_values(spark, monkeypatch, listed):
    monkeypatch.setattr(cleaning, "MOST_LISTED_DIGESTS", listed)
    rows = [("b", "x", None, "q"), ("a", "y", None, None), ("b", "z", None, "q"), ("a", "w", None, "r"), (None, None, None, None), ("c", "v", None, None)]
    df = spark.createDataFrame(rows, "`tie.d` string, single string, empty string, clear string")
    assert cleaning.column_modes(df, df.columns) == {"tie.d": "a", "single": "v", "empty": None, "clear": "q"}
    assert cleaning.column_modes(df.limit(0), df.columns) == dict.fromkeys(df.columns)
