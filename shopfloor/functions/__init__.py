"""Column expressions shared by the jobs."""

from shopfloor.functions.dates import order_day, parse_month_day_year
from shopfloor.functions.missing import MISSING_TOKENS, is_missing, null_if_missing
from shopfloor.functions.numbers import (
    keep_digits_and_dots, plain_decimal_number, price_number)
from shopfloor.functions.text import fold_text

__all__ = [
    "MISSING_TOKENS", "fold_text", "is_missing", "keep_digits_and_dots",
    "null_if_missing", "order_day", "parse_month_day_year",
    "plain_decimal_number", "price_number",
]
