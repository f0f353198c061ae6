"""Order-date parsing.

Order dates arrive as month/day/year text such as ``11/8/2016``.  Only the
strict form is accepted: one or two digits for month and day, four for the
year, separated by ``/`` with nothing around them.  Anything else -- ISO
dates, trailing spaces, ``TBD``, impossible days such as ``2/30/2016`` --
becomes null rather than an error, so one bad line never stops a report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted order-date shape: M/D/YYYY with 1-2 digit month and day.
MONTH_DAY_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
MONTH_DAY_YEAR_FORMAT = "M/d/yyyy"


def parse_month_day_year(col: Column | str) -> Column:
    """Text in strict month/day/year form to a date; anything else to null.

    A column that is already a date passes through unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(MONTH_DAY_YEAR_PATTERN),
                  F.try_to_date(c, MONTH_DAY_YEAR_FORMAT))


def order_day(col: Column | str = "order_date") -> Column:
    """The parsed order date of a line."""
    return parse_month_day_year(col)
