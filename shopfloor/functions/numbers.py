"""Number parsing for listing prices and ratings.

Two rules, kept apart on purpose:

* prices use a lossy stripping rule: drop every character but digits and
  dots, then read what is left as a decimal number.  ``Rs. 499`` therefore
  reads as 0.499 (the dot of ``Rs.`` survives) and ``-5`` as 5.0;
* ratings are read only when the whole text is a plain decimal number, so
  ``1,234`` or ``unrated`` give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What may remain after stripping a price: digits with at most one dot.
_STRIPPED_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# A plain decimal number: optional sign, digits, optional dot with digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def keep_digits_and_dots(col: Column | str) -> Column:
    """The text with every character but 0-9 and '.' removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c.cast("string"), r"[^0-9.]", "")


def price_number(col: Column | str, data_type: T.DataType | None = None) -> Column:
    """A price as a double by the stripping rule; null when unreadable.

    When the column is already numeric the text round trip is skipped and
    the absolute value is taken, which is what stripping the sign does.
    """
    c = F.col(col) if isinstance(col, str) else col
    if data_type is not None and isinstance(data_type, T.NumericType):
        return F.abs(c.cast("double"))
    stripped = keep_digits_and_dots(c)
    return F.when(stripped.rlike(_STRIPPED_NUMBER), stripped.try_cast("double"))


def plain_decimal_number(col: Column | str, data_type: T.DataType | None = None) -> Column:
    """The text as a double when it is a plain decimal number, else null.

    A numeric column is returned as a double unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    if data_type is not None and isinstance(data_type, T.NumericType):
        return c.cast("double")
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast("double"))
