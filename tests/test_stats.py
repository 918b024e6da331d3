"""Grouped statistics against NumPy, including a group holding most rows."""

import numpy as np
import pytest

from featloom.operators.stats import group_quantile


@pytest.mark.parametrize("prob,buckets", [(0.5, 4), (0.25, 64), (0.9, 8)])
def test_group_quantile_matches_numpy(spark, prob, buckets):
    rng = np.random.default_rng(3)
    rows = [(0, float(v)) for v in rng.integers(0, 50, 5000)]          # one hot key with ties
    rows += [(k, float(v)) for k in range(1, 40) for v in rng.normal(size=int(k % 7) + 1)]
    rows += [(99, None), (99, 2.0)]
    df = spark.createDataFrame(rows, "k int, x double")
    got = {r["k"]: r["q"] for r in group_quantile(df, ["k"], "x", prob, buckets=buckets).collect()}
    for k in {r[0] for r in rows}:
        vals = np.array([v for kk, v in rows if kk == k and v is not None])
        assert abs(got[k] - np.quantile(vals, prob)) < 1e-9
