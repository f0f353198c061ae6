"""Exact and approximate quantiles that scale past one task.

Both start from KLL sketches, which hold a bounded sample of a column's values.
Tasks are put into groups, about the square root of their number, and sketches
merge first within a group and then across groups, so that no task has to merge
a sketch of every other task.  One scan serves all columns.

Exact quantiles (linear interpolation at position ``p * (n - 1)`` of the sorted
non-null values) repeat two steps until the wanted rank is settled:

1. the sketch proposes a narrow span of values that should hold the rank;
2. the next scan counts the values below, at the ends of and inside the span,
   which shows exactly where the rank lies, and sketches the inside.

A sketch of no more values than its size keeps them all, so a span that small
gives the value itself.  Ends of a span are counted apart from its inside, so a
value repeated a billion times is settled as soon as it becomes an end.  Each
scan shrinks the span some hundredfold, a span that missed is replaced by the
side on which the counts put the rank, and no task ever sorts a share of the
column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.ranking import running_totals

# Values a sketch keeps for exact quantiles; rank error about 0.1% of the span.
SKETCH_SIZE = 4096
# The same for approximate quantiles; rank error about 0.04%, 0.1% is never reached in practice.
APPROX_SKETCH_SIZE = 16384

Span = tuple  # (column, low, high); an end that is None is open


@dataclass
class _Rank:
    """The value at 0-based position ``rank`` of a column, known to lie inside ``outer``."""

    rank: int
    span: Span
    outer: Span
    value: float | None = None


def _value(column: str) -> Column:
    return F.col(f"`{column}`").cast("double")


def _merged(df: DataFrame, counts: dict[str, Column], sketched: dict[str, Column], size: int) -> DataFrame:
    """One row with sums of the ``counts`` and one sketch of each column of ``sketched``."""
    inputs = [c.alias(name) for name, c in {**counts, **sketched}.items()]
    # Group g holds the 2g + 1 tasks numbered from g * g on.
    by_task = df.select(*inputs, F.floor(F.sqrt(F.spark_partition_id())).alias("task_group"))
    grouped = by_task.groupBy("task_group").agg(
        *[F.sum(name).alias(name) for name in counts],
        *[F.kll_sketch_agg_double(name, F.lit(size)).alias(name) for name in sketched])
    return grouped.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts],
        *[F.kll_merge_agg_double(name, F.lit(size)).alias(name) for name in sketched])


def _measure(df: DataFrame, spans: list[Span], size: int) -> dict[Span, dict]:
    """Exact counts below, at the ends of and inside each span, and a sketch of the inside."""
    counts, sketched = {}, {}
    for i, (column, low, high) in enumerate(spans):
        v = F.when(~F.isnan(_value(column)), _value(column))
        inside = v.isNotNull()
        if low is not None:
            inside &= v > F.lit(low)
        if high is not None:
            inside &= v < F.lit(high)
        no = F.lit(False)
        for name, test in {
            "below": no if low is None else v < F.lit(low),
            "at_low": no if low is None else v == F.lit(low),
            "inside": inside,
            "at_high": no if high is None or high == low else v == F.lit(high),
            "nan": F.isnan(_value(column)),
        }.items():
            counts[f"{name}{i}"] = F.when(test, 1).otherwise(0)
        sketched[f"sketch{i}"] = F.when(inside, v)
    row = _merged(df, counts, sketched, size).first()
    names = ("below", "at_low", "inside", "at_high", "nan", "sketch")
    return {span: {name: row[f"{name}{i}"] for name in names} for i, span in enumerate(spans)}


def _settle(t: _Rank, found: dict, size: int) -> tuple[float, float] | None:
    """Place a rank by the counts of its span; returns the sketch positions to look up, if any."""
    column, low, high = t.span
    inner = t.rank - found["below"] - found["at_low"]
    if t.rank < found["below"]:
        t.span = t.outer = (column, t.outer[1], low)
    elif inner < 0:
        t.value = low
    elif inner < found["inside"]:
        t.outer = t.span
        position = (inner + 0.5) / found["inside"]
        if found["inside"] <= size:
            return position, position
        # Neighbouring ranks fall on the same steps and so share a span.
        step = 8 / size
        start = math.floor(position / step) - 1
        return max(0.0, start * step), min(1.0, (start + 3) * step)
    elif inner < found["inside"] + found["at_high"]:
        t.value = high
    else:
        t.span = t.outer = (column, high, t.outer[2])
    return None


def _exact_ranks(df: DataFrame, ranks: list[_Rank], found: dict[Span, dict], size: int) -> None:
    """Fill in the value of every rank; ``found`` holds the counts of their first spans."""
    while True:
        lookups = []
        for t in ranks:
            measured = found[t.span]
            positions = _settle(t, measured, size)
            if positions:
                lookups.append((t, measured, positions))
        if lookups:
            row = df.sparkSession.sql("SELECT 1").select(*[
                F.kll_sketch_get_quantile_double(F.lit(bytes(m["sketch"])), F.array(*map(F.lit, positions)))
                for _, m, positions in lookups]).first()
            for (t, m, _), (low, high) in zip(lookups, row):
                if m["inside"] <= size:
                    t.value = low
                else:
                    t.span = (t.span[0], low, high)
        ranks = [t for t in ranks if t.value is None]
        if not ranks:
            return
        found = _measure(df, list(dict.fromkeys(t.span for t in ranks)), size)


def values_at_ranks(df: DataFrame, columns: Sequence[str], ranks_of: Callable[[int], Iterable[int]],
                    sketch_size: int = SKETCH_SIZE) -> dict[str, tuple[int, dict[int, float]]]:
    """Exact values at positions of each column's sorted non-null values.

    ``ranks_of`` turns the number of values into the 0-based positions wanted.
    Gives ``{column: (number of values, {position: value})}``; NaN sorts last.
    """
    cols = list(dict.fromkeys(columns))
    if not cols:
        return {}
    found = _measure(df, [(c, None, None) for c in cols], sketch_size)
    totals, ranks = {}, {}
    for c in cols:
        whole = (c, None, None)
        numbers = found[whole]["inside"]
        totals[c] = numbers + found[whole]["nan"]
        ranks[c] = {r: _Rank(r, whole, whole, None if r < numbers else math.nan)
                    for r in (ranks_of(totals[c]) if totals[c] else ())}
    _exact_ranks(df, [t for c in cols for t in ranks[c].values() if t.value is None], found, sketch_size)
    return {c: (totals[c], {r: t.value for r, t in ranks[c].items()}) for c in cols}


def _neighbours(n: int, probabilities: Sequence[float]) -> set[int]:
    """Positions between which the quantiles of ``n`` sorted values lie."""
    return {edge for p in probabilities for edge in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}


def _interpolated(p: float, n: int, values: dict[int, float]) -> float:
    pos = p * (n - 1)
    low, high = values[math.floor(pos)], values[math.ceil(pos)]
    return low if low == high else low + (high - low) * (pos - math.floor(pos))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                    sketch_size: int = SKETCH_SIZE) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of each column, as ``{column: [q_p, ...]}``.

    Nulls are ignored and NaN counts as the largest value; a column without
    values gives ``None`` for every p.
    """
    found = values_at_ranks(df, columns, lambda n: _neighbours(n, probabilities), sketch_size)
    return {c: [_interpolated(p, n, values) if n else None for p in probabilities]
            for c, (n, values) in found.items()}


def counted_quantiles(counts: DataFrame, column: str, weight: str, probabilities: Sequence[float]) -> list[float | None]:
    """Exact interpolated quantiles of values that stand in ``column`` once each, with how often they occur."""
    values = counts.where(F.col(column).isNotNull()).select(_value(column).alias("value"), F.col(weight).alias("times"))
    upto = running_totals(values, [F.asc("value")], {"upto": F.col("times")})
    n = upto.agg(F.max("upto")).first()[0]
    if not n:
        return [None for _ in probabilities]
    wanted = _neighbours(n, probabilities)
    holds = [(F.col("upto") > position) & (F.col("upto") - F.col("times") <= position) for position in wanted]
    found = upto.agg(*[F.max(F.when(test, F.col("value"))) for test in holds]).first()
    return [_interpolated(p, n, dict(zip(wanted, found))) for p in probabilities]


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values for even counts)."""
    return {c: found[0] for c, found in exact_quantiles(df, columns, [0.5]).items()}


def quantile_estimates(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """One row with an array of estimates per column, null for a column without values.

    Takes one scan; each estimate is an input value within a thousandth of the ranks.
    """
    values = {c: _value(c) for c in columns}
    numbers = {f"n{i}": F.when(v.isNotNull() & ~F.isnan(v), 1).otherwise(0) for i, v in enumerate(values.values())}
    sketched = {f"sketch{i}": v for i, v in enumerate(values.values())}
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return _merged(df, numbers, sketched, APPROX_SKETCH_SIZE).select(*[
        F.when(F.col(f"n{i}") > 0, F.kll_sketch_get_quantile_double(f"sketch{i}", ps)).alias(c)
        for i, c in enumerate(values)])


def approx_quantiles(df: DataFrame, columns: Sequence[str],
                     probabilities: Sequence[float]) -> dict[str, list[float | None]]:
    """The row of :func:`quantile_estimates` as ``{column: [q_p, ...]}``."""
    if not columns:
        return {}
    row = quantile_estimates(df, columns, probabilities).first()
    return {c: list(row[c]) if row[c] is not None else [None] * len(probabilities) for c in columns}
