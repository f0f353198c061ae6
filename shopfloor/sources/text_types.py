"""Typing raw text columns the way a CSV reader infers them.

Raw listing files carry every value as text.  A column is typed:

* bigint when every present value is an integer literal within its range,
* double when every present value is a decimal number,
* string otherwise,

where "present" excludes nulls and the missing-value tokens, which become
null.  A column with no present value is typed double.

Inference is one aggregate over the whole input that returns a single row
of flags, the only row this package ever collects for typing.  The typed
frame is then a plain projection of casts, so it stays lazy and
pushdown-friendly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.missing import null_if_missing

# Integer literal; it is read as one only if it also fits a bigint.
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"
# Decimal number, with optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NUMBER_START = r"^[-+.0-9]$"


def infer_text_types(df: DataFrame, keep: tuple[str, ...] = ()) -> dict[str, T.DataType]:
    """Inferred type of every string column not listed in ``keep``."""
    text_cols = [f.name for f in df.schema.fields
                 if isinstance(f.dataType, T.StringType) and f.name not in keep]
    if not text_cols:
        return {}
    aggs = []
    for i, name in enumerate(text_cols):
        v = null_if_missing(F.col(name))
        # A number starts with a digit, a sign or a dot; testing that first
        # keeps the regular expressions off long free text.
        numeric_start = F.substring(v, 1, 1).rlike(_NUMBER_START)
        is_int = numeric_start & v.rlike(INTEGER_LITERAL) & v.try_cast("bigint").isNotNull()
        is_dec = numeric_start & v.rlike(DECIMAL_LITERAL)
        aggs.append(F.count(v).alias(f"p{i}"))
        aggs.append(F.count_if(v.isNotNull() & ~is_int).alias(f"ni{i}"))
        aggs.append(F.count_if(v.isNotNull() & ~is_dec).alias(f"nd{i}"))
    row = df.agg(*aggs).first()
    types: dict[str, T.DataType] = {}
    for i, name in enumerate(text_cols):
        if row[f"p{i}"] == 0:
            types[name] = T.DoubleType()
        elif row[f"ni{i}"] == 0:
            types[name] = T.LongType()
        elif row[f"nd{i}"] == 0:
            types[name] = T.DoubleType()
        else:
            types[name] = T.StringType()
    return types


def apply_text_types(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Null the missing tokens of the typed columns and cast them."""
    cols = []
    for f in df.schema.fields:
        if f.name in types:
            v = null_if_missing(F.col(f.name))
            target = types[f.name]
            if not isinstance(target, T.StringType):
                v = v.try_cast(target)
            cols.append(v.alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def typed_listings(raw: DataFrame, order_column: str = "line_no",
                   types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Raw listing text typed column by column; a text ``order_column`` becomes bigint.

    Pass ``types`` (as returned by :func:`infer_text_types`) to reuse an
    earlier inference and skip its pass over the data.
    """
    if order_column in raw.columns and isinstance(raw.schema[order_column].dataType, T.StringType):
        raw = raw.withColumn(order_column, F.col(order_column).cast("bigint"))
    if types is None:
        types = infer_text_types(raw, keep=(order_column,))
    return apply_text_types(raw, types)
