"""The whole listing job: read the listing CSV files, profile them, clean
them and write the cleaned table as CSV."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopfloor.operators import products, profiling
from shopfloor.sources.catalog import check_schema, database_location, point_table
from shopfloor.sources.csv_files import READ_OPTIONS, read_csv_text, write_csv
from shopfloor.sources.quoted_csv import read_listing_csv, read_quoted_csv
from shopfloor.sources.text_types import typed_listings


@dataclass
class ExportReport:
    """Profiles taken along the way and where the cleaned table went."""

    output: str
    schema: T.StructType
    shape: tuple[int, int] = (0, 0)
    column_types: list[tuple[str, str]] = field(default_factory=list)
    nulls_before: dict[str, int] = field(default_factory=dict)
    duplicate_rows: int = 0
    nulls_after_fill: dict[str, int] = field(default_factory=dict)


def read_typed_listing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Listing CSV files read with their header and quoting, typed per column."""
    return read_listing_csv(spark, folder)


def export_cleaned_listings(spark: SparkSession, input_folder: str, output_folder: str,
                            order_column: str = "line_no", table: tuple[str, str] | None = None) -> ExportReport:
    """Read, profile, clean and write the listings.

    Every run writes its own new folder inside ``output_folder``, and the report
    names it: readers switch to the new export as a whole, and earlier ones stay
    until their owner removes them.  Rows are written in file order, without the
    order column and without an index.  The CSV files are parsed once.

    ``table`` is a database and a table name in the catalog that always show the
    newest complete export.  If the table exists with other columns or types,
    :class:`~shopfloor.sources.catalog.SchemaMismatch` is raised and nothing written.
    """
    typed = typed_listings(read_quoted_csv(spark, input_folder), order_column)
    info = profiling.column_info(typed, exclude=[order_column]).collect()
    rows = typed.count()
    duplicates = profiling.duplicate_row_count(typed, exclude=[order_column]).first()
    filled = products.fill_gaps(typed, order_column)
    nulls_after = profiling.null_counts(filled, exclude=[order_column], with_percent=False).collect()
    out = products.clean_filled(filled, order_column).orderBy(order_column).drop(order_column)
    if table:
        database_location(spark, table[0])
        if spark.catalog.tableExists(".".join(table)):
            check_schema(out, spark.table(".".join(table)).schema)
    output = f"{output_folder.rstrip('/')}/export-{uuid.uuid4().hex}"
    write_csv(out, output)
    if table:
        point_table(spark, *table, output, "csv", out.schema, READ_OPTIONS)
    return ExportReport(
        output=output, schema=out.schema, shape=(rows, len(info)),
        column_types=[(r["column_name"], r["data_type"]) for r in info],
        nulls_before={r["column_name"]: rows - r["non_null_count"] for r in info},
        duplicate_rows=duplicates["duplicate_rows"],
        nulls_after_fill={r["column_name"]: r["null_count"] for r in nulls_after})


def read_cleaned_export(spark: SparkSession, report: ExportReport) -> DataFrame:
    """The written cleaned table read back with its column types."""
    return read_csv_text(spark, report.output, schema=report.schema)
