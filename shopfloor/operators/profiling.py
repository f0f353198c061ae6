"""Whole-table profiles: shape, column descriptions, null counts, numeric
summaries and duplicate counts.

Each profile is a single aggregate over all columns at once -- never one
job per column -- reshaped into one row per column with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.digests import row_digest
from shopfloor.functions.missing import is_missing
from shopfloor.operators.cleaning import value_counts
from shopfloor.operators.quantiles import approx_quantiles, exact_quantiles


def _data_columns(df: DataFrame, exclude: Sequence[str]) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name not in set(exclude)]


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def row_count(df: DataFrame) -> DataFrame:
    """``total_rows``: every row, nulls and copies included."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"))


def table_shape(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """``n_rows, n_columns`` where columns in ``exclude`` are not data columns."""
    n_columns = len(_data_columns(df, exclude))
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(n_columns).cast("int").alias("n_columns"))


def column_info(df: DataFrame, exclude: Sequence[str] = (),
                missing_tokens: bool = False) -> DataFrame:
    """``position, column_name, data_type, non_null_count`` per data column.

    ``data_type`` is the Spark SQL type name as Spark prints it.  With
    ``missing_tokens`` a text value that is a missing-value token is not
    counted as present.
    """
    fields = _data_columns(df, exclude)
    entries = []
    for pos, f in enumerate(fields, start=1):
        c = _col(f.name)
        present = F.count_if(~is_missing(c)) if missing_tokens and isinstance(f.dataType, T.StringType) \
            else F.count(c)
        entries.append(F.struct(F.lit(pos).cast("int").alias("position"),
                                F.lit(f.name).alias("column_name"),
                                F.lit(f.dataType.simpleString()).alias("data_type"),
                                present.cast("bigint").alias("non_null_count")))
    return df.agg(F.array(*entries).alias("e")).select(F.inline("e"))


def null_counts(df: DataFrame, exclude: Sequence[str] = (), missing_tokens: bool = False,
                with_percent: bool = True) -> DataFrame:
    """``column_name, null_count[, null_percent]`` per data column.

    ``null_percent`` is ``100 * null_count / rows`` and null for an empty
    table.  With ``missing_tokens`` the missing-value tokens of text
    columns count as null too.
    """
    fields = _data_columns(df, exclude)
    total = F.count(F.lit(1))
    entries = []
    for f in fields:
        c = _col(f.name)
        missing = is_missing(c) if missing_tokens and isinstance(f.dataType, T.StringType) else c.isNull()
        nulls = F.count_if(missing)
        parts = [F.lit(f.name).alias("column_name"), nulls.alias("null_count")]
        if with_percent:
            parts.append(F.try_divide(F.lit(100.0) * nulls, total).alias("null_percent"))
        entries.append(F.struct(*parts))
    return df.agg(F.array(*entries).alias("e")).select(F.inline("e"))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric data columns."""
    return [f.name for f in _data_columns(df, exclude) if isinstance(f.dataType, T.NumericType)]


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> DataFrame:
    """The numeric (``kind="numeric"``) or text (``kind="text"``) data columns."""
    wanted = {"numeric": T.NumericType, "text": T.StringType}[kind]
    return df.select(*[_col(f.name) for f in _data_columns(df, exclude)
                       if isinstance(f.dataType, wanted)])


def text_summary(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """``column_name, count, n_distinct, top_value, top_count`` per text column.

    Values compare exactly; of equally frequent ones the smallest is the top value.
    """
    found = value_counts(df, select_by_type(df, "text", exclude).columns)
    return df.sparkSession.createDataFrame(
        [(name, *counts) for name, counts in found.items()],
        "column_name string, count long, n_distinct long, top_value string, top_count long")


def _exact_mean(f: T.StructField) -> Column:
    c = _col(f.name)
    if isinstance(f.dataType, (T.DecimalType, T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        # Exact sum first: the mean then does not depend on merge order.
        return F.try_divide(F.sum(c).cast("double"), F.count(c))
    return F.avg(c.cast("double"))


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None,
                    exclude: Sequence[str] = (), approximate: bool = False) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per numeric column.

    Quartiles are exact and interpolate linearly at ``p * (n - 1)`` (see
    :func:`shopfloor.operators.quantiles.exact_quantiles`), or with
    ``approximate`` one-pass estimates within n/1000 ranks.  A column with
    no values gives count 0 and nulls.
    """
    names = list(columns) if columns is not None else numeric_columns(df, exclude)
    fields = {f.name: f for f in df.schema.fields}
    pick = approx_quantiles if approximate else exact_quantiles
    quartiles = pick(df, names, [0.25, 0.5, 0.75])
    entries = []
    for name in names:
        f = fields[name]
        v = _col(name).cast("double")
        q1, med, q3 = quartiles[name]
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            F.count(v).alias("count"),
            _exact_mean(f).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            F.lit(q1).cast("double").alias("q1"),
            F.lit(med).cast("double").alias("median"),
            F.lit(q3).cast("double").alias("q3"),
            F.max(v).alias("max"),
        ))
    return df.agg(F.array(*entries).alias("e")).select(F.inline("e"))


def duplicate_row_count(df: DataFrame, columns: Sequence[str] | None = None,
                        exclude: Sequence[str] = ()) -> DataFrame:
    """``duplicate_rows``: rows equal (nulls equal) to an earlier row.

    Rows are grouped by digest, so whole rows are not shuffled, and every task
    counts its copies first.
    """
    names = list(columns) if columns is not None else [f.name for f in _data_columns(df, exclude)]
    groups = df.select(row_digest(df, names).alias("digest")).groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint")
                      .alias("duplicate_rows"))
