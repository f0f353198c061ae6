import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from shopfloor.functions.text import fold_label
from shopfloor.plans import listing_prep


def test_folded_category_means_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = listing_prep.cleaned(spark, folder).select("category", "final_price").collect()
    sums, counts, labels = defaultdict(float), defaultdict(int), defaultdict(set)
    for category, price in rows:
        if category is None:
            continue
        key = fold_label(category)
        labels[key].add(category)
        if price is not None:
            sums[key] += price
            counts[key] += 1
    got = {r["category_key"]: (r["spellings"], r["average_price"])
           for r in listing_prep.folded_category_avg_price(spark, folder).collect()}
    assert set(got) == set(labels)
    for key, (spellings, mean) in got.items():
        assert spellings == len(labels[key])
        assert math.isclose(mean, sums[key] / counts[key], rel_tol=1e-12)
