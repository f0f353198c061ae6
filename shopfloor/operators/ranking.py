"""Top-k rankings.

A global top k is a sort followed by a limit, which Spark runs as
``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge, so no full sort of the input happens.

A top k per group is a ``row_number`` window filtered to ``<= k``.  Spark
inserts a partial ``WindowGroupLimit`` before the shuffle, so every task
sends at most k rows per group; a hot group is cut down map-side instead of
landing whole on one reducer.

Running totals over a whole table need no single task either: rows are spread
over the tasks by range, added up within each range, and every range starts
from the sum of those before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import stage_table


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` in front.

    ``order`` must be a total order (end it with a unique key) so that the
    ranking is deterministic.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_column, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column],
                    rank_column: str = "rank") -> DataFrame:
    """Rows ranked ``1..k`` within each group by ``order``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_column, F.row_number().over(w)).where(F.col(rank_column) <= k)
    rest = [c for c in df.columns if c not in groups]
    return ranked.select(*groups, rank_column, *rest)


def by_total_then_key(total: str, key: str) -> list[Column]:
    """Largest total first with null totals last, ties by key with null first."""
    return [F.desc_nulls_last(total), F.asc_nulls_first(key)]


def running_totals(df: DataFrame, order: Sequence[Column], amounts: dict[str, Column]) -> DataFrame:
    """Add columns with the sum of each amount over a row and all rows before it.

    ``order`` must be a total order.  The rows are written once, by ranges, to the
    shared work folder.
    """
    rows = df.select("*", *[amount.alias(name) for name, amount in amounts.items()])
    ranges = stage_table(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    # One row per range, so this window stays small.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("_range").agg(*[F.sum(name).alias(name) for name in amounts])
    starts = sums.select("_range", *[F.sum(name).over(earlier).alias(f"_before_{name}") for name in amounts])
    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranges.join(F.broadcast(starts), "_range").select(*df.columns, *[
        (F.sum(name).over(so_far) + F.coalesce(f"_before_{name}", F.lit(0))).alias(name) for name in amounts])
