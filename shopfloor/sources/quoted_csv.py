"""Reading large CSV files with quoted line breaks by many tasks at once.

A line break ends a record only outside quotes, and a task that starts in the
middle of a file cannot see which it is.  The number of quotes before it tells:
after an odd number it starts inside a quoted field, as doubled quotes change
nothing.  So one scan counts the quotes of every byte range, and a second one puts the
lines of each range together to records.  Only records that cross from one range
into the next are shuffled.

Every field that holds a quote must itself be quoted, as ``write_csv`` and common
exports do; other files need :func:`shopfloor.sources.csv_files.read_csv_text`,
which reads each file in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.session import stage_table
from shopfloor.sources.csv_files import READ_OPTIONS, read_csv_text
from shopfloor.sources.text_types import typed_listings

_WHOLE, _BEGUN, _CONTINUED = 0, 1, 2
_RECORDS = pa.schema({"file": pa.string(), "start": pa.int64(), "place": pa.int64(), "part": pa.int8(), "record": pa.string()})
_MIN_PARTITIONS = "spark.sql.files.minPartitionNum"


class RecordBuilder:
    """Puts the lines of one byte range together to records.

    ``inside`` tells whether the range starts inside quotes.  Rows are ``place,
    part, record``; places count from 0 and part tells whole records from those that
    the range leaves unfinished and those that an earlier range began.
    """

    def __init__(self, inside: bool) -> None:
        self.inside, self.lines, self.place = inside, [], 0
        self.part = _CONTINUED if inside else _WHOLE

    def add(self, line: str) -> Iterator[tuple[int, int, str]]:
        self.lines.append(line)
        if line.count('"') % 2:
            self.inside = not self.inside
        if not self.inside:
            record = "\n".join(self.lines).removesuffix("\r")
            if record or self.part == _CONTINUED:  # empty lines are no records
                yield self.place, self.part, record
                self.place += 1
            self.lines, self.part = [], _WHOLE

    def finish(self) -> Iterator[tuple[int, int, str]]:
        if self.lines:
            yield self.place, self.part or _BEGUN, "\n".join(self.lines)


def _ranges_inside_quotes(lines: DataFrame) -> frozenset[tuple[str, int]]:
    """Byte ranges that start inside quotes; at most one for each split that Spark plans anyway."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).withColumn("before", F.sum("quotes").over(earlier))
    return frozenset((r["file"], r["start"]) for r in before.where(F.col("before") % 2 == 1).select("file", "start").collect())


def _records(lines: DataFrame) -> DataFrame:
    """``file, start, place, part, record`` of every byte range."""
    inside = _ranges_inside_quotes(lines)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, builder = None, RecordBuilder(False)
        for batch in batches:
            rows = []
            for file, start, line in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, start) != at:  # a task may read several ranges, one after the other
                    rows += [(*at, *r) for r in builder.finish()] if at else []
                    at = file, start
                    builder = RecordBuilder(at in inside)
                rows += [(*at, *r) for r in builder.add(line)]
            yield _batch(rows)
        yield _batch([(*at, *r) for r in builder.finish()] if at else [])

    return lines.mapInArrow(build, "file string, start long, place long, part byte, record string")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_RECORDS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RECORDS)], schema=_RECORDS)


def read_quoted_csv(spark: SparkSession, folder: str, schema: T.StructType | None = None,
                    order_column: str | None = None) -> DataFrame:
    """Every CSV file of ``folder`` with its header, as ``read_csv_text`` reads them.

    Large files are split like any text file.  The records are staged in the shared
    folder, so the files are parsed once however often the result is used.
    ``order_column`` adds the place of each row: its file, then its position there.
    Records end with a line feed, with or without a carriage return before it; line
    breaks inside fields stay as they are.
    """
    columns = schema or read_csv_text(spark, folder).schema
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    # Both scans must cut files at the same places, also if executors come or go between them.
    given = spark.conf.get(_MIN_PARTITIONS, None)
    spark.conf.set(_MIN_PARTITIONS, given or str(spark.sparkContext.defaultParallelism))
    try:
        records = stage_table(_records(lines), "csv_records")
    finally:
        if not given:
            spark.conf.unset(_MIN_PARTITIONS)
    order = Window.partitionBy("file").orderBy("start", "place")
    pieces = records.where(F.col("part") != _WHOLE).withColumn("number", F.count_if(F.col("part") == _BEGUN).over(order))
    joined = pieces.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "place", "record"))).alias("all")).select(
        "file", F.col("all")[0]["start"].alias("start"), F.col("all")[0]["place"].alias("place"),
        F.array_join(F.col("all")["record"], "\n").alias("record"))
    whole = records.where(F.col("part") == _WHOLE).select("file", "start", "place", "record")
    kinds = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in columns.fields)
    parsed = whole.unionByName(joined).where((F.col("start") > 0) | (F.col("place") > 0)).select(
        F.struct("file", "start", "place").alias("position"), F.from_csv("record", kinds, READ_OPTIONS).alias("values"))
    place = [F.col("position").alias(order_column)] if order_column else []
    return parsed.select(*[F.col("values").getField(f.name).alias(f.name) for f in columns.fields], *place)


def read_listing_csv(spark: SparkSession, folder: str, order_column: str = "line_no") -> DataFrame:
    """Listing CSV files typed column by column; ``order_column`` becomes bigint."""
    return typed_listings(read_quoted_csv(spark, folder), order_column)
