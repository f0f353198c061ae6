"""Listing lines that describe the same product, beyond exact copies.

Lines from combined sources repeat a product with cosmetic differences:
a price written ``Rs. 1299.00`` in one source and ``₹1,299`` in another,
a title in other case or spacing.  Two lines are near duplicates when they
agree on every data column after normalising it:

* prices are read as currency amounts (currency marks, spaces and
  thousands separators dropped); text that is not one amount, such as a
  range, is compared as normalised text;
* other text is compared in lower case with white-space runs made one
  space and edge spaces removed.

Groups are found by one aggregation on the normalised key (partial counts
per task, so a hot group is not gathered on one task) and joined back to
the lines; adaptive execution splits a skewed join partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_COLUMNS = ("initial_price", "final_price")
# Currency marks, spaces and thousands separators around a price amount.
_CURRENCY_NOISE = r"(₹|Rs\.?|INR|,|\s)"
_AMOUNT = r"^[0-9]+(\.[0-9]+)?$"


def normalized_text(col: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(col.cast("string")), r"\s+", " "))


def price_amount_key(col: Column) -> Column:
    """The amount as canonical text when the value is one currency amount."""
    stripped = F.regexp_replace(col.cast("string"), _CURRENCY_NOISE, "")
    amount = F.when(stripped.rlike(_AMOUNT), stripped.try_cast("decimal(38,6)"))
    return F.coalesce(amount.cast("string"), normalized_text(col))


def near_duplicate_groups(listings: DataFrame, order_column: str = "line_no",
                          columns: Sequence[str] | None = None) -> DataFrame:
    """``line_no, group_id, group_size, spellings`` for lines in groups of two or more.

    ``group_id`` is the smallest line number of the group and
    ``spellings`` the number of distinct raw rows in it, told apart by a
    64-bit hash of the raw values (1 means the group holds exact copies
    only).
    """
    names = list(columns) if columns is not None else [c for c in listings.columns if c != order_column]
    key = F.struct(*[(price_amount_key(F.col(c)) if c in PRICE_COLUMNS else normalized_text(F.col(c)))
                     .alias(c) for c in names])
    raw = F.xxhash64(*[F.col(c) for c in names])
    keyed = listings.select(F.col(order_column), key.alias("near_key"), raw.alias("raw_hash"))
    groups = (keyed.groupBy("near_key")
              .agg(F.min(order_column).alias("group_id"), F.count(F.lit(1)).alias("group_size"),
                   F.count_distinct("raw_hash").alias("spellings"))
              .where(F.col("group_size") > 1))
    return (keyed.join(groups, "near_key")
            .select(order_column, "group_id", "group_size", "spellings"))
