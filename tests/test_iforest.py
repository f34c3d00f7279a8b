import numpy as np
import pandas as pd
import pytest
from tripsentinel.operators.bands import exact_percentile


def series(n=400, spike_at=(37, 211)):
    rng = np.random.default_rng(1)
    v = rng.normal(100, 5, n)
    for i in spike_at:
        v[i] = 400.0
    return pd.DataFrame({"metric": "m", "hour": np.arange(n, dtype=np.int64), "value": v})


@pytest.mark.parametrize("n", [1, 2, 3, 20, 21, 30, 1000])
def test_exact_percentile_equals_numpy(spark, n):
    values = np.round(np.random.default_rng(n).normal(0, 3, n), 1)
    rows = spark.createDataFrame(pd.DataFrame({"v": values}))
    for fraction in (0.0, 0.05, 0.5, 1.0):
        assert exact_percentile(rows, "v", fraction, accuracy=200) == pytest.approx(np.quantile(values, fraction))
    assert exact_percentile(rows.limit(0), "v", 0.05) is None
