"""Loading a DataFrame into the session catalog as a named table.

A load never leaves a half-written or doubled table: the rows are written
to a fresh folder first (the job commit makes the folder complete or
absent), and only then does the table switch to that folder in one catalog
update.  A rerun, including one after a stop part-way, writes another
fresh folder and switches again, so readers see either the previous
complete load or the new one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass
class LoadReport:
    """What a load checked and found."""

    table: str
    location: str
    row_count: int
    tables: list[str]
    description: list[tuple[str, str]]


class SchemaMismatch(ValueError):
    """The input's columns or types differ from the expected schema."""


def check_schema(df: DataFrame, expected: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless names and types match in order."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"expected columns {want}, got {got}")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def database_location(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Folder of ``database``, created (at ``location`` when given) if absent.

    The session's current database is left as it is.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def point_table(spark: SparkSession, database: str, table: str, location: str, source: str = "parquet",
                schema: T.StructType | None = None, options: dict[str, str] | None = None) -> None:
    """Make ``database.table`` show the finished files at ``location``.

    Its name switches from the earlier files to these at once, so a reader sees
    either all of the old content or all of the new.
    """
    name = f"{_quote(database)}.{_quote(table)}"
    if spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.catalog.createTable(f"{database}.{table}", path=location, source=source, schema=schema, **(options or {}))


def load_table(df: DataFrame, database: str, table: str,
               expected: T.StructType | None = None,
               database_folder: str | None = None) -> LoadReport:
    """Write ``df`` as table ``database.table``, replacing earlier content.

    Creates the database when absent (in ``database_folder`` when given)
    and, when ``expected`` is given, fails before writing anything if the
    columns or types differ.
    """
    spark = df.sparkSession
    if expected is not None:
        check_schema(df, expected)
    root = database_location(spark, database, database_folder)
    location = f"{root}/{table}/load-{uuid.uuid4().hex}"
    df.write.parquet(location)
    point_table(spark, database, table, location)
    name = f"{_quote(database)}.{_quote(table)}"
    loaded = spark.table(name)
    return LoadReport(
        table=f"{database}.{table}",
        location=location,
        row_count=loaded.count(),
        tables=[t.name for t in spark.catalog.listTables(database)],
        description=[(r["col_name"], r["data_type"]) for r in spark.sql(f"DESCRIBE TABLE {name}").collect()],
    )
