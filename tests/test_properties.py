"""Random inputs against brute-force answers."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from shopfloor.operators.quantiles import exact_quantiles

_values = st.lists(
    st.one_of(st.none(), st.integers(-5, 5).map(float),
              st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
    min_size=1, max_size=60)

_slow = settings(max_examples=12, deadline=None,
                 suppress_health_check=[HealthCheck.function_scoped_fixture])


@_slow
@given(values=_values, probs=st.lists(st.floats(0, 1), min_size=1, max_size=4))
def test_exact_quantiles_match_numpy(spark, values, probs):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, ["x"], probs)["x"]
    present = np.array([v for v in values if v is not None])
    if present.size == 0:
        assert got == [None] * len(probs)
        return
    want = np.quantile(present, probs, method="linear")
    assert np.allclose(got, want, rtol=1e-12, atol=1e-9)
