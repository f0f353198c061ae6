import os
import random

import pytest

from shopfloor.sources.csv_files import read_csv_text
from shopfloor.sources.quoted_csv import RecordBuilder, read_quoted_csv
from tests.oracle import canonical


@pytest.fixture
def small_ranges(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    spark.conf.set("spark.sql.files.openCostInBytes", "500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def _write(path, rows, end):
    def field(value):
        quoted = value is not None and any(c in value for c in '",\n\r ')
        return '"' + value.replace('"', '""') + '"' if quoted else value or ""
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(end.join(",".join(map(field, row)) for row in [("first name", "text", "n"), *rows]) + end)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_is_read_by_several_tasks_with_the_same_rows(spark, scratch, small_ranges, end):
    draw = random.Random(11)
    parts = ['"', "\n", "\n\n", ",", "word", "é", '""', " ", "x" * 40, '"\n"']
    if end == "\n":  # in other files Spark's reader turns these into line feeds
        parts.append("\r\n")
    rows = [(str(i), "".join(draw.choices(parts, k=draw.randrange(9))) or None, draw.choice(["1", None, "NA"])) for i in range(600)]
    rows[300] = ("300", "line\n" * 700, "1")  # longer than several ranges
    _write(os.path.join(scratch, "a.csv"), rows, end)
    _write(os.path.join(scratch, "b.csv"), rows[:3], end)
    found = read_quoted_csv(spark, scratch, order_column="at")
    lines = spark.read.text(os.path.join(scratch, "a.csv"))
    assert lines.rdd.getNumPartitions() > 10
    plain = read_csv_text(spark, scratch)
    assert found.drop("at").schema == plain.schema
    assert canonical(found.drop("at").collect()) == canonical(plain.collect())
    in_order = [r[0] for r in found.orderBy("at").collect()]
    assert in_order == [str(i) for i in [*range(600), *range(3)]]


def test_files_without_rows(spark, scratch):
    _write(os.path.join(scratch, "a.csv"), [], "\n")
    assert read_quoted_csv(spark, scratch).count() == 0


def test_ranges_that_start_inside_quotes():
    builder = RecordBuilder(True)
    rows = [r for line in ['rest of a "" field', 'end",2', "", '3,"open', "more"] for r in builder.add(line)]
    assert rows == [(0, 2, 'rest of a "" field\nend",2')]
    assert list(builder.finish()) == [(1, 1, '3,"open\nmore')]
