"""Hot keys (a third of all rows on one key) give the same answers as
brute force; the partial aggregation and group limits only change where
the work happens."""

import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from shopfloor.operators import grouping, ranking
from shopfloor.operators.quantiles import exact_quantiles


def _skewed_lines(spark, n=6000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        category = "Hot" if hot else rng.choice(["A", "B", None])
        product = "hot product" if hot and i % 2 == 0 else f"p{rng.randint(0, 300)}"
        sales = Decimal(rng.randint(1, 100000)) / 100 if rng.random() > 0.02 else None
        rows.append((i, category, product, sales))
    return spark.createDataFrame(rows, "row_id long, category string, product_name string, sales decimal(18,4)") \
        .repartition(16)


def test_top_k_per_group_with_a_hot_group(spark):
    lines = _skewed_lines(spark)
    totals = grouping.sales_by(lines, ["category", "product_name"])
    got = ranking.top_k_per_group(totals, ["category"], 5,
                                  ranking.by_total_then_key("total_sales", "product_name")).collect()
    sums = defaultdict(lambda: None)
    for r in lines.collect():
        key = (r["category"], r["product_name"])
        if r["sales"] is not None:
            sums[key] = (sums[key] or 0) + r["sales"]
        else:
            sums.setdefault(key, None)
    want = []
    for cat in {k[0] for k in sums}:
        members = [(p, s) for (c, p), s in sums.items() if c == cat]
        members.sort(key=lambda m: (m[1] is None, -(m[1] or 0), m[0] is not None, m[0] or ""))
        want += [(cat, i + 1, p, s) for i, (p, s) in enumerate(members[:5])]
    key = lambda r: (r[0] is None, r[0] or "", r[1])
    assert sorted((tuple(r) for r in got), key=key) == sorted(want, key=key)


def test_exact_quantiles_with_a_hot_value(spark):
    values = [7.0] * 3000 + [float(v) for v in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(16)
    probs = [0.1, 0.3, 0.5, 0.9]
    got = exact_quantiles(df, ["x"], probs)["x"]
    assert np.allclose(got, np.quantile(np.array(values), probs, method="linear"))


def test_folded_totals_with_a_hot_label(spark):
    lines = _skewed_lines(spark).withColumn(
        "category", F.when(F.col("row_id") % 7 == 0, F.lower("category")).otherwise(F.col("category")))
    got = {r[0]: r[1] for r in grouping.folded_sales(lines, "category", "category_key").collect()}
    want = defaultdict(lambda: None)
    for r in lines.collect():
        k = r["category"].lower() if r["category"] is not None else None
        if r["sales"] is not None:
            want[k] = (want[k] or 0) + r["sales"]
        else:
            want.setdefault(k, None)
    assert got == dict(want)
