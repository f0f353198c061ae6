"""One-pass approximate aggregates for very large tables.

* distinct counts per group use HyperLogLog sketches (``hll_sketch_agg``),
  which merge across tasks in constant memory; groups estimated as small
  are then counted exactly;
* quantiles use KLL sketches (see ``quantiles``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.quantiles import quantile_estimates

# HyperLogLog size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Groups with fewer distinct values than this are counted exactly.
EXACT_BELOW = 100


def approx_distinct(column: str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))


def approx_distinct_by_group(df: DataFrame, group: str, column: str, result: str) -> DataFrame:
    """``group, result``: estimated distinct values per group, exact for small groups."""
    estimated = df.groupBy(group).agg(approx_distinct(column).alias("estimate"))
    # The estimate is off by far less than half, so no group below the limit is missed.
    small = estimated.where(F.col("estimate") < 2 * EXACT_BELOW).select(F.col(group).alias("_small"))
    exact = (df.select(group, column).join(small, F.col(group).eqNullSafe(F.col("_small")), "left_semi")
             .groupBy(group).agg(F.count_distinct(column).alias("exact")).withColumnRenamed(group, "_small"))
    return (estimated.join(exact, F.col(group).eqNullSafe(F.col("_small")), "left")
            .select(group, F.coalesce("exact", "estimate").alias(result)))


def approx_quantile_rows(df: DataFrame, column: str, probabilities: Sequence[float],
                         value_name: str) -> DataFrame:
    """``p, <value_name>``: one estimate per probability, null for an empty input."""
    probs = [float(p) for p in probabilities]
    ps = F.array(*[F.lit(p) for p in probs])
    est = quantile_estimates(df, [column], probs).withColumnRenamed(column, "q")
    rows = F.transform(F.sequence(F.lit(1), F.lit(len(probs))),
                       lambda i: F.struct(F.element_at(ps, i).alias("p"),
                                          F.element_at(F.col("q"), i).alias(value_name)))
    return est.select(F.inline(rows))


def heaviest(df: DataFrame, key: str, weight: str, k: int) -> DataFrame:
    """``key, estimated_<weight>``: the ``k`` keys with the largest totals, summed as doubles.

    Every key counts: a grouped sum shrinks to one row per key in each task
    anyway, and costs less than keeping only the leading keys would.
    """
    totals = df.groupBy(key).agg(F.coalesce(F.sum(F.col(weight).cast("double")), F.lit(0.0)).alias(f"estimated_{weight}"))
    return totals.orderBy(F.desc(f"estimated_{weight}"), F.asc_nulls_first(key)).limit(k)
