"""Gap filling and de-duplication.

Fill statistics (exact medians, modes) are computed in distributed passes
and come back as one value per column; the fill itself is then a
``coalesce`` with a literal, a row-local projection that stays inside
whole-stage code generation.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.digests import row_digest
from shopfloor.operators.quantiles import exact_medians
from shopfloor.session import stage_table

# Leading values written into a query; more are joined.
MOST_LISTED_DIGESTS = 1000
# Order values of repeated rows sent to every task; more are joined.
MOST_SENT_COPIES = 500_000
# Entries of the list of repeated keys sent to every task; with more keys, an entry stands for several.
MOST_SENT_KEYS = 2_000_000


def _col(name: str):
    return F.col(f"`{name}`")


class ValueCounts(NamedTuple):
    """Non-null values of a column, different ones, and the most frequent one with its count."""

    count: int
    n_distinct: int
    top_value: str | None
    top_count: int


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column; ties go to the smallest."""
    return {c: found.top_value for c, found in value_counts(df, columns).items()}


def value_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, ValueCounts]:
    """How many values each column has, and its most frequent one; ties go to the smallest.

    Digests are counted first, so the shuffle does not grow with the length of the
    texts; then only the texts of the leading digests are read.  Where every
    value is a leading one, its smallest is simply the smallest of the column.
    """
    cols = list(columns)
    if not cols:
        return {}
    texts = df.select(*[_col(c).cast("string").alias(f"c{i}") for i, c in enumerate(cols)])
    digests = [row_digest(texts, [c]) for c in texts.columns]
    pairs = F.array(*[F.struct(F.lit(i).alias("column"), F.when(_col(c).isNotNull(), d).alias("digest"), _col(c).alias("value"))
                      for i, (c, d) in enumerate(zip(texts.columns, digests))])
    long = texts.select(F.inline(pairs)).where(F.col("digest").isNotNull())
    counts = stage_table(long.groupBy("column", "digest").agg(F.count(F.lit(1)).alias("n")), "value_counts")
    totals = {r["column"]: r for r in counts.groupBy("column").agg(
        F.max("n").alias("most"), F.sum("n").alias("values"), F.count(F.lit(1)).alias("different")).collect()}
    most = {i: r["most"] for i, r in totals.items()}
    leading = counts.where(F.lit(False) if not most else functools.reduce(
        Column.__or__, [(F.col("column") == i) & (F.col("n") == n) & (F.lit(n) > 1) for i, n in most.items()]))
    few = leading.limit(MOST_LISTED_DIGESTS + 1).collect()
    if len(few) > MOST_LISTED_DIGESTS:
        found = {r["column"]: r["value"] for r in long.join(leading, ["column", "digest"]).groupBy("column").agg(
            F.min("value").alias("value")).collect()}
    else:
        listed: dict[int, list[bytes]] = {}
        for r in few:
            listed.setdefault(r["column"], []).append(bytes(r["digest"]))
        found = texts.agg(F.lit(0), *[F.min(F.when(digests[i].isin(keys), _col(f"c{i}"))).alias(str(i))
                                      for i, keys in listed.items()]).first().asDict()
        found = {int(i): value for i, value in found.items() if i.isdigit() and int(i) in listed}
    single = [i for i, n in most.items() if n == 1]
    if single:
        found |= zip(single, texts.agg(*[F.min(f"c{i}") for i in single]).first())
    return {c: ValueCounts(totals[i]["values"], totals[i]["different"], found[i], most[i]) if i in totals
            else ValueCounts(0, 0, None, 0) for i, c in enumerate(cols)}


def columns_with_gaps(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """The columns that hold a null anywhere; only these need a fill value."""
    if not columns:
        return []
    row = df.agg(*[F.count_if(_col(c).isNull()) for c in columns]).first()
    return [c for c, nulls in zip(columns, row) if nulls]


def fill_medians(df: DataFrame, columns: Sequence[str] | None = None,
                 exclude: Sequence[str] = ()) -> DataFrame:
    """Numeric columns become double with nulls replaced by the exact median.

    Without ``columns`` every numeric column not in ``exclude`` is filled.
    A column without values stays null.
    """
    names = list(columns) if columns is not None else [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]
    medians = exact_medians(df, columns_with_gaps(df, names))
    return fill_values(df, dict.fromkeys(names) | medians, cast="double")


def fill_modes(df: DataFrame, columns: Sequence[str] | None = None,
               exclude: Sequence[str] = ()) -> DataFrame:
    """Text columns have nulls replaced by their mode."""
    names = list(columns) if columns is not None else [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in set(exclude)]
    return fill_values(df, column_modes(df, columns_with_gaps(df, names)))


def fill_values(df: DataFrame, values: dict, cast: str | None = None) -> DataFrame:
    """Replace nulls of each named column by its value (None leaves it as is)."""
    cols = []
    for name in df.columns:
        c = _col(name)
        if name in values:
            if cast:
                c = c.cast(cast)
            if values[name] is not None:
                c = F.coalesce(c, F.lit(values[name]).cast(cast) if cast else F.lit(values[name]))
            cols.append(c.alias(name))
        else:
            cols.append(c)
    return df.select(*cols)


def fill_constant(df: DataFrame, columns: Sequence[str], value) -> DataFrame:
    """Replace nulls of the named columns by a constant."""
    return fill_values(df, {c: value for c in columns})


def drop_duplicate_rows(df: DataFrame, order_column: str = "line_no") -> DataFrame:
    """One row per group of rows equal in every other column, nulls equal.

    The kept row is the one with the smallest ``order_column`` (the first
    occurrence), whose values must differ from row to row.  Running it twice
    changes nothing.

    Rows are compared by their digests.  Hashes of these show which rows may have a
    copy, and only those rows are shuffled with their digest and order column.  The
    later copies are then left out of a second scan; their list is sent to every task
    while it is short, and joined otherwise.
    """
    data = [c for c in df.columns if c != order_column]
    rows = stage_table(df.select(_col(order_column).alias("place"), row_digest(df, data).alias("digest")), "row_digests")
    repeated, listed, _ = _repeated_keys(rows, F.xxhash64("digest"), max(1, MOST_SENT_COPIES))
    compared = rows.join(repeated, listed, "left_semi")
    copied = compared.groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    later = stage_table(compared.join(copied, "digest").where(F.col("place") != F.col("first")).select("place"), "later_copies")
    if later.count() <= MOST_SENT_COPIES:
        later = F.broadcast(later)
    return df.join(later, _col(order_column) == F.col("place"), "left_anti")


def _repeated_keys(df: DataFrame, hashed: Column, most: int) -> tuple[DataFrame, Column, bool]:
    """A list of the hashes that several rows have, for a broadcast join, and the join's condition.

    With more than ``most`` of them, the list is a bit map of ``most`` entries, in which
    some other rows are found too; the last value says whether it is one.
    """
    repeated = stage_table(df.groupBy(hashed.alias("repeated_key")).agg(F.count(F.lit(1)).alias("copies"))
                           .where("copies > 1").select("repeated_key"), "repeated_keys")
    listed = hashed == F.col("repeated_key")
    many = repeated.count() > most
    if many:
        bit = "int(shiftrightunsigned(repeated_key, 58))"
        repeated = stage_table(repeated.groupBy(F.pmod("repeated_key", F.lit(most)).alias("repeated_entry"))
                               .agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("repeated_bits")), "repeated_key_bits")
        listed = ((F.pmod(hashed, F.lit(most)) == F.col("repeated_entry"))
                  & (F.getbit("repeated_bits", F.shiftrightunsigned(hashed, 58).cast("int")) == 1))
    return F.broadcast(repeated), listed, many


def drop_repeated_deliveries(df: DataFrame, key: str = "row_id") -> DataFrame:
    """One row of each set of exact copies.

    Copies agree in ``key``, so a row whose key no other row has is kept as it is,
    and only the rest are shuffled and compared.  The list of repeated keys, as
    hashes, is sent to every task while it is short.  A longer one is sent as a bit
    map of fixed size.  Some rows without copies share a bit with a repeated key, and
    are compared too.  There can then be many rows to compare, so they are shuffled
    first and no task has to hold those of a whole input split.
    """
    sent, listed, many = _repeated_keys(df, F.xxhash64(_col(key)), MOST_SENT_KEYS)
    single = df.join(sent, listed, "left_anti")
    compared = df.join(sent, listed, "left_semi")
    return single.union((compared.repartition(_col(key)) if many else compared).distinct())
