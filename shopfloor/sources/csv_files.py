"""CSV files of product listings: reading with full quoting fidelity and
writing the cleaned table back out.

Listing files quote fields with double quotes, double the quotes inside
them and may break lines inside quoted fields.  Spark's own reader needs
``multiLine`` for that, which makes each file one unsplittable task;
:mod:`shopfloor.sources.quoted_csv` splits large files.  Values are read as text and typed afterwards
(:mod:`shopfloor.sources.text_types`), so a stray ``NA`` never turns a numeric
column into text or back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv_text(spark: SparkSession, folder: str, multiline: bool = True,
                  schema: T.StructType | None = None) -> DataFrame:
    """Every CSV file of ``folder`` with its header; all values as text unless ``schema``."""
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(folder)


def with_file_order(df: DataFrame, column: str = "_row_id") -> DataFrame:
    """Adds an orderable position for files that carry no line number.

    ``(file path, position in the file's task)``: with ``multiLine`` every
    file is read by one task in file order, so the pair orders rows by file
    and then by line.  The task-level id alone would misorder several
    files, hence the path in front.
    """
    return df.withColumn(column, F.struct(F.col("_metadata.file_path").alias("file"),
                                          F.monotonically_increasing_id().alias("position")))


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder as UTF-8 CSV with a header, doubled quotes and untrimmed values.

    Row order within and across part files follows the order of ``df``.
    """
    df.write.options(**_WRITE_OPTIONS).csv(folder)
