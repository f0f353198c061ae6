"""Folding of free-typed labels.

Customer names and region labels are typed by people: case, accents and
spacing vary between lines that mean the same thing.  The folded form is
the Unicode canonical decomposition with combining marks removed, in lower
case, with white-space runs made one space and edge spaces removed.

Spark has no built-in Unicode decomposition, so folding is a vectorised
pandas UDF.  Callers apply it to distinct labels after a first aggregation,
never to every row, which keeps the Python work proportional to the number
of distinct spellings.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACES = re.compile(r"\s+")


def collate_label(value: str | None) -> str | None:
    """One label without accents and in lower case, its spaces kept."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


def fold_label(value: str | None) -> str | None:
    """Fold one label (plain Python, used inside the UDF and in tests)."""
    return None if value is None else _SPACES.sub(" ", collate_label(value)).strip()


@F.pandas_udf(T.StringType())
def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(fold_label, na_action="ignore")


def fold_text(col: Column | str) -> Column:
    """The folded form of a label; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return _fold_series(c)


@F.pandas_udf(T.StringType())
def _collate_series(values: pd.Series) -> pd.Series:
    return values.map(collate_label, na_action="ignore")


def collate_text(col: Column | str) -> Column:
    """The label as an accent- and case-insensitive database compares it; null stays null."""
    return _collate_series(F.col(col) if isinstance(col, str) else col)
