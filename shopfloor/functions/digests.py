"""Short keys for long rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text(field: T.StructField) -> Column:
    """The value as text, different for values that grouping tells apart."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        c = c + F.lit(0.0)  # -0.0 and 0.0 are equal
    if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(F.struct(c))
    return F.hex(c) if isinstance(field.dataType, T.BinaryType) else c.cast("string")


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """128 bits that are equal for rows equal in all of ``columns``, nulls included.

    Each value goes in with its length, so that neighbouring values cannot be
    taken for each other, and a null as a sign that no value has.
    """
    texts = [_text(df.schema[c]) for c in columns]
    return F.unhex(F.md5(F.concat(F.lit(""), *[
        F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary")))
