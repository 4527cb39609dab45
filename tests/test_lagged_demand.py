"""Forecasts from earlier units and the learned blend."""

from __future__ import annotations

import itertools
import threading

import numpy as np
import pytest

from tabforge.ml import models
from tabforge.plans import lagged_demand as ld
from tabforge.plans import learned_blend as lb
from tests.oracle import assert_matches_sql, duck


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_panel_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(ld.lag_feature_panel(spark, data_dir), data_dir, ld.LAG_FEATURE_PANEL_SQL)


def test_forecast_beats_the_previous_month(spark, small_dir, scratch):
    rows = ld.lagged_demand_forecast(spark, small_dir, scratch).collect()
    ids = {r[0] for r in duck(small_dir).execute("SELECT ID FROM forecast_requests").fetchall()}
    assert len(rows) == len(ids) and {r["ID"] for r in rows} == ids
    assert all(0 <= r["item_cnt_month"] <= 20 for r in rows)
    error = spark.read.parquet(f"{scratch}/held_out_error").first()
    assert error["rows"] > 0 and error["model_mse"] < error["lag_1_mse"]
    assert spark.read.option("header", True).csv(f"{scratch}/submission").count() == len(ids)


def test_fit_reads_few_rows_that_stand_for_all(spark, small_dir, scratch, monkeypatch):
    panel = ld.with_predictors(ld.lag_feature_panel(spark, small_dir)).where("date_block_num BETWEEN 12 AND 33").persist()
    direct = models.fit_pooled_linear(panel, "predictors", "label")
    fit, read = models.fit_pooled_linear, []

    def counted(train, *args, **options):
        read.append((train.count(), fit(train, *args, **options)))
        return read[-1][1]

    monkeypatch.setattr(models, "fit_pooled_linear", counted)
    ld.lagged_demand_forecast(spark, small_dir, scratch)
    rows, model = read[-1]
    assert rows < panel.count() / 5
    assert np.allclose(model.coefficients.toArray(), direct.coefficients.toArray(), rtol=1e-6, atol=1e-9)
    assert np.isclose(model.intercept, direct.intercept)
    panel.unpersist()


def test_condensed_rows_keep_weights_and_constant_columns(spark):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(1e6, 3e4, 400), rng.integers(0, 2, 400), np.full(400, 7.0)])
    y, n = x[:, 0] / 1e5 - x[:, 1] + rng.normal(size=400), rng.integers(1, 5, 400)
    rows = [(a.tolist(), float(b), int(c), i % 3 == 0) for i, (a, b, c) in enumerate(zip(x, y, n))]
    train = spark.createDataFrame(rows, "x array<double>, y double, n int, late boolean").coalesce(1)
    few = models.condense(train, "x", "y", weight="n", by="late")
    assert few.count() <= 2 * (2 * 4 + 1)
    for part in ("late", "NOT late", "true"):
        got = models.fit_pooled_linear(few.where(part), "x", "y", weight="rows")
        want = models.fit_pooled_linear(train.where(part), "x", "y", weight="n")
        assert np.allclose(got.coefficients.toArray(), want.coefficients.toArray(), rtol=1e-7, atol=1e-12)
        assert np.isclose(got.intercept, want.intercept)
        assert np.isclose(got.summary.meanSquaredError, want.summary.meanSquaredError)


def test_weights_are_the_best_on_a_grid():
    rng = np.random.default_rng(5)
    grid = [np.array([a, b, 20 - a - b]) / 20 for a, b in itertools.product(range(21), repeat=2) if a + b <= 20]
    for case in range(30):
        errors = rng.normal(size=(50, 3)) * rng.uniform(0.1, 3, 3) + rng.normal(size=(50, 1))
        if case % 3 == 0:
            errors[:, 2] = errors[:, 0]
        moments = errors.T @ errors / 50
        weights = lb.blend_weights(moments)
        assert (weights >= 0).all() and np.isclose(weights.sum(), 1)
        assert weights @ moments @ weights <= min(w @ moments @ w for w in grid) + 1e-9
    assert np.isclose(lb.blend_weights(np.zeros((3, 3))).sum(), 1)


def test_independent_forecasts_run_at_the_same_time(spark):
    both_run = threading.Barrier(2, timeout=60)

    def job(session, data_dir, out):
        both_run.wait()
        return session.createDataFrame([(data_dir, out)], "data_dir string, out string")

    found = lb.side_by_side(spark, "tables", {"a": job, "b": job})
    assert [tuple(df.first()) for df in found] == [("tables", "a"), ("tables", "b")]


def test_blend_lies_between_its_forecasters(spark, odd_dir, scratch):
    rows = lb.learned_blend_forecast(spark, odd_dir, scratch).collect()
    carried = dict(duck(odd_dir).execute(
        "SELECT ID, least(greatest(coalesce(sum(item_cnt_day), 0), 0), 20) FROM forecast_requests r LEFT JOIN "
        "(SELECT * FROM daily_sales WHERE date_block_num = 33) s USING (shop_id, item_id) GROUP BY ID").fetchall())
    assert {r["ID"]: r["carry_forward"] for r in rows} == carried and len(rows) == len(carried)
    report = {r["forecaster"]: r for r in spark.read.parquet(f"{scratch}/weights").collect()}
    blend = report.pop("blend")["mean_squared_error"]
    assert all(blend <= r["mean_squared_error"] + 1e-9 for r in report.values())
    for r in rows:
        single = [r[f] for f in lb.FORECASTERS]
        assert min(single) <= r["item_cnt_month"] <= max(single)
        assert np.isclose(r["item_cnt_month"], sum(report[f]["weight"] * r[f] for f in lb.FORECASTERS))
