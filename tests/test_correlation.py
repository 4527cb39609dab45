"""Correlations of many columns against a plain pairwise-complete version."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tabforge.operators.correlation import CoMoments, correlation_matrix


def test_sixty_columns_with_missing_values(spark):
    rng = np.random.default_rng(11)
    values = rng.normal(0, 1, (3000, 60)) @ rng.normal(0, 1, (60, 60)) + 1e6
    table = pd.DataFrame(values, columns=[f"c{i}" for i in range(60)])
    table = table.mask(rng.random(table.shape) < np.where(np.arange(60) % 3, 0.0, 0.2))
    table["c1"] = 0.1
    table.loc[table["c3"].notna(), "c2"] = 7.0  # constant only where c3 is present
    table["c4"] = None
    table = table.astype(float)
    schema = ", ".join(f"{c} double" for c in table.columns)
    got = correlation_matrix(spark.createDataFrame(table.replace({np.nan: None}), schema).repartition(7), list(table.columns))
    rows = {(r["col_a"], r["col_b"]): r["r"] for r in got.collect()}
    assert len(rows) == 3600
    want = table.corr()
    for (a, b), r in rows.items():
        if {a, b} & {"c1", "c4"} or {a, b} == {"c2", "c3"}:
            assert r is None, (a, b, r)
        else:
            assert np.isclose(r, want.loc[a, b], atol=1e-9) and r == rows[b, a], (a, b)


def test_a_task_sends_one_row_per_pair(spark):
    moments = CoMoments(3)
    for _ in range(50):
        moments.add(np.array([[1.0, 2.0, np.nan], [2.0, np.nan, 3.0], [4.0, 5.0, 6.0]]))
    assert moments.n.tolist() == [[150, 100, 100], [100, 100, 50], [100, 50, 100]]
    empty = spark.createDataFrame([], "x double, y double")
    assert [r["r"] for r in correlation_matrix(empty, ["x", "y"]).collect()] == [None] * 4
