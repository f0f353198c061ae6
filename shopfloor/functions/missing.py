"""Missing-value tokens of raw text files.

A raw text value counts as missing when it is null or exactly one of the
tokens below (case and spaces matter).  These are the strings that
spreadsheet and data-frame CSV readers treat as "no value".
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as missing, compared exactly.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)


@functools.cache
def _token_array() -> Column:
    # Built once from SQL text: one call into the JVM instead of one per
    # token every time an expression is made.
    quoted = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in MISSING_TOKENS)
    return F.expr(f"array({quoted})")


def is_missing(col: Column | str) -> Column:
    """True when the text value is null or a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.array_contains(_token_array(), c)


def null_if_missing(col: Column | str) -> Column:
    """The text value, or null when it is a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.array_contains(_token_array(), c), c)
