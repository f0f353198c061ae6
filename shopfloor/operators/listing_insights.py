"""Sellers behind the listings, and how listing features move together."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.numbers import plain_decimal_number, price_number
from shopfloor.session import stage_table


def seller_summary(typed: DataFrame, order_column: str = "line_no") -> DataFrame:
    """Listings, products, stated rating, median price and mean product rating per seller.

    Listings without a readable seller name form one row with a null name.
    Prices are counted per distinct value first, and medians read off running
    counts, so a large seller's listings are never held together.
    """
    lines = typed.drop(order_column).distinct()
    seller = F.try_parse_json(F.col("seller_information").cast("string"))

    def given(field: str, kinds: str, target: str):
        kind = F.schema_of_variant(F.try_variant_get(seller, f"$.{field}", "variant"))
        return F.when(kind.rlike(kinds), F.try_variant_get(seller, f"$.{field}", target))

    rows = lines.select(
        given("seller_name", "^STRING$", "string").alias("seller_name"), "product_id",
        given("seller_rating", "^(BIGINT|DECIMAL|DOUBLE|FLOAT)", "double").alias("stated"),
        price_number("final_price", typed.schema["final_price"].dataType).alias("price"),
        plain_decimal_number("rating", typed.schema["rating"].dataType).alias("rating"))
    sellers = rows.groupBy("seller_name").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_distinct("product_id").alias("n_products"),
        F.avg("stated").alias("seller_rating"), F.count("price").alias("prices"), F.avg("rating").alias("average_rating"))
    so_far = Window.partitionBy("seller_name").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    upto = (rows.where(F.col("price").isNotNull()).groupBy("seller_name", "price").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("upto", F.sum("n").over(so_far))
            .select(F.col("seller_name").alias("named"), "price", "n", "upto"))
    # 1-based positions of the two middle values, which are one for odd counts.
    lower, upper = F.floor((F.col("prices") + 1) / 2), F.floor(F.col("prices") / 2) + 1
    middle = ((F.col("upto") >= lower) & (F.col("upto") - F.col("n") < upper))
    medians = (upto.join(sellers.select("seller_name", "prices"), F.col("named").eqNullSafe(F.col("seller_name")))
               .where(middle).groupBy("named").agg(F.avg("price").alias("median_price")))
    return (sellers.join(medians, F.col("seller_name").eqNullSafe(F.col("named")), "left")
            .select("seller_name", "n_listings", "n_products", "seller_rating", "median_price", "average_rating"))


def mean_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``feature, value, rank`` per distinct non-null value of each column.

    Equal values share the mean of their ranks.  Distinct values are
    range-partitioned and ranked within their partition; only one row count per
    column and partition reaches the driver.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
    parts = stage_table(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()),
                        "value_counts")
    starts, seen = [], dict.fromkeys(columns, 0)
    for r in parts.groupBy("feature", "part").agg(F.sum("n").alias("n")).orderBy("part").collect():
        starts.append((r["feature"], r["part"], seen[r["feature"]]))
        seen[r["feature"]] += r["n"]
    offsets = df.sparkSession.createDataFrame(starts, "feature string, part int, start long")
    so_far = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("start") + F.sum("n").over(so_far)
    return (parts.join(F.broadcast(offsets), ["feature", "part"])
            .select("feature", "value", (upto - (F.col("n") - 1) / 2).alias("rank")))


def feature_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson and Spearman correlation of each pair of features.

    Each feature must either be present in every row or in none, as in the
    cleaned listings, so that one ranking serves all its pairs.  Both are null
    with fewer than two rows or a feature of a single value.
    """
    ranks = mean_ranks(df, features)
    rows = df.select(*features)
    for c in features:
        own = ranks.where(F.col("feature") == c).select(F.col("value").alias(c), F.col("rank").alias(f"{c}_rank"))
        rows = rows.join(own, c, "left")
    stats = df.agg(*[f(c) for c in features for f in (F.count, F.min, F.max, F.avg)]).first()
    varied, centred = set(), {}
    for i, c in enumerate(features):
        n, low, high, mean = stats[4 * i:4 * i + 4]
        if n and low < high:
            varied.add(c)
            centred |= {c: F.col(c) - F.lit(mean), f"{c}_rank": F.col(f"{c}_rank") - F.lit((n + 1) / 2)}
    products = [(a, b) for a, b in combinations_with_replacement(centred, 2)
                if a.endswith("_rank") == b.endswith("_rank")]
    sums = dict(zip(products, rows.agg(F.lit(0), *[F.sum(centred[a] * centred[b]) for a, b in products]).first()[1:]))

    def correlation(a: str, b: str) -> float:
        return max(-1.0, min(1.0, sums[a, b] / math.sqrt(sums[a, a]) / math.sqrt(sums[b, b])))

    pairs = []
    for (i, a), (j, b) in combinations(enumerate(features), 2):
        both = {a, b} <= varied
        pairs.append((a, b, min(stats[4 * i], stats[4 * j]), correlation(a, b) if both else None,
                      correlation(f"{a}_rank", f"{b}_rank") if both else None))
    return df.sparkSession.createDataFrame(
        pairs, "feature_a string, feature_b string, n_rows long, pearson double, spearman double")
