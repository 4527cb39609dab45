"""Exact quantiles equal those of the sorted values, however small the exact part is."""

from __future__ import annotations

import numpy as np
import pytest

from tabforge.operators.quantiles import exact_quantiles

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.mark.parametrize("max_values", [1, 50, 100_000])
def test_quantiles_match_sorted_values(spark, max_values):
    rng = np.random.default_rng(5)
    unique = rng.normal(0, 1e6, 5000)
    tied = np.where(rng.random(5000) < 0.6, 3.0, rng.integers(0, 9, 5000)).astype(float)
    gaps = [None if i % 3 == 0 else float(v) for i, v in enumerate(unique)]
    rows = [(float(u), float(t), g, None, 7) for u, t, g in zip(unique, tied, gaps)]
    df = spark.createDataFrame(rows, "unique double, tied double, gaps double, empty double, same int")
    got = exact_quantiles(df, df.columns, PROBABILITIES, max_values)
    assert got["empty"] is None and got["same"] == [7.0] * len(PROBABILITIES)
    for name, values in {"unique": unique, "tied": tied, "gaps": [g for g in gaps if g is not None]}.items():
        assert np.allclose(got[name], np.quantile(values, PROBABILITIES), rtol=1e-12, atol=1e-9), name
