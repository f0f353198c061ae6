"""Row filters over order lines.

Every filter keeps all columns, including any the caller added, and drops
rows whose tested value is null.  Equality is binary by default (case,
accents and spaces matter); pass a collation such as ``UNICODE_CI_AI`` to
compare the way a case- and accent-insensitive database would.  Binary
comparisons reach the Parquet scan as pushed filters; collated ones do not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import parse_month_day_year


def _equals(column: str, value: str, collation: str | None):
    if collation:
        return F.collate(F.col(column), collation) == F.collate(F.lit(value), collation)
    return F.col(column) == F.lit(value)


def lines_in_region(lines: DataFrame, region: str = "West",
                    collation: str | None = None) -> DataFrame:
    """Lines of one sales region."""
    return lines.where(_equals("region", region, collation))


def lines_in_category(lines: DataFrame, category: str = "Furniture",
                      collation: str | None = None) -> DataFrame:
    """Lines of one product category."""
    return lines.where(_equals("category", category, collation))


def lines_with_sales_above(lines: DataFrame, threshold: float | int = 500) -> DataFrame:
    """Lines whose sales amount is strictly above ``threshold``."""
    return lines.where(F.col("sales") > F.lit(threshold))


def lines_in_date_range(lines: DataFrame, start: str | dt.date = "2016-01-01",
                        end: str | dt.date = "2016-12-31",
                        date_column: str = "order_date") -> DataFrame:
    """Lines whose parsed order date lies in [start, end]; bad dates are left out."""
    day = parse_month_day_year(date_column)
    return lines.where(day.between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))


def lines_without_customer(lines: DataFrame) -> DataFrame:
    """Lines whose customer name is null (an empty name is not null)."""
    return lines.where(F.col("customer_name").isNull())
