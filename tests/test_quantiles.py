import random

import numpy as np
import pytest

from shopfloor.operators.quantiles import approx_quantiles, exact_medians, exact_quantiles


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x double")


def test_small_example_interpolates_linearly(spark):
    got = exact_quantiles(_frame(spark, [1.0, 2.0, 3.0, 4.0, None]), ["x"], [0.25, 0.5, 0.75])
    assert got["x"] == [1.75, 2.5, 3.25]


def test_empty_and_single_columns(spark):
    assert exact_quantiles(_frame(spark, [None, None]), ["x"], [0.5])["x"] == [None]
    assert exact_quantiles(_frame(spark, [7.0]), ["x"], [0.0, 0.5, 1.0])["x"] == [7.0, 7.0, 7.0]


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force_with_ties_and_nulls(spark, seed):
    rng = random.Random(seed)
    values = [float(rng.randint(0, 50)) if rng.random() > 0.1 else None for _ in range(3000)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(3000)]
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(_frame(spark, values), ["x"], probs)["x"]
    present = np.array([v for v in values if v is not None])
    want = np.quantile(present, probs, method="linear")
    assert np.allclose(got, want, rtol=0, atol=1e-9)


@pytest.mark.parametrize("hot_share", [0.0, 0.6])
def test_small_sketches_narrow_down_over_several_scans(spark, hot_share):
    rng = random.Random(3)
    values = [7.0 if rng.random() < hot_share else rng.uniform(-100, 100) for _ in range(20000)]
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    df = _frame(spark, values).repartition(9)
    got = exact_quantiles(df, ["x"], probs, sketch_size=64)["x"]
    assert np.allclose(got, np.quantile(values, probs), rtol=0, atol=1e-9)


def test_several_columns_in_one_call(spark):
    df = spark.createDataFrame([(i, float(i % 7), None) for i in range(101)], "a long, b double, c double")
    med = exact_medians(df, ["a", "b", "c"])
    assert med == {"a": 50.0, "b": 3.0, "c": None}


def test_approximate_quantiles_are_input_values_within_rank_error(spark):
    values = [float(v) for v in range(10000)]
    probs = [0.01, 0.5, 0.99]
    got = approx_quantiles(_frame(spark, values), ["x"], probs)["x"]
    for p, q in zip(probs, got):
        assert q in values
        assert abs(values.index(q) - p * len(values)) <= 0.001 * len(values)


def test_spans_that_miss_are_replaced_by_the_right_side(spark, monkeypatch):
    from shopfloor.operators import quantiles
    real = quantiles._settle
    misled = []

    def first_span_off_target(t, found, size):
        positions = real(t, found, size)
        if positions and found["inside"] > size and t not in misled:
            misled.append(t)
            return (0.7, 0.8) if positions[0] < 0.5 else (0.1, 0.2)
        return positions

    monkeypatch.setattr(quantiles, "_settle", first_span_off_target)
    values = [float(v) for v in range(1, 1001)]
    probs = [0.1, 0.25, 0.5, 0.9]
    got = exact_quantiles(_frame(spark, values), ["x"], probs, sketch_size=200)["x"]
    assert np.allclose(got, np.quantile(values, probs))
    assert misled


def test_nan_counts_as_the_largest_value(spark):
    got = exact_quantiles(_frame(spark, [1.0, 2.0, float("nan")]), ["x"], [0.0, 0.5, 1.0])["x"]
    assert got[:2] == [1.0, 2.0] and np.isnan(got[2])


def test_infinite_values_are_ranked_like_any_other(spark):
    values = [float("-inf")] * 3 + [1.0, 2.0, 3.0] + [float("inf")]
    got = exact_quantiles(_frame(spark, values), ["x"], [0.0, 0.25, 0.5, 1.0])["x"]
    assert got[0] == float("-inf") and got[2] == 1.0 and got[3] == float("inf")
