"""Model properties: fits beat trivial baselines, scores are complete and deterministic."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.ml import models
from tabforge.ml.networks import LstmWeights, dense_probability, fold_dense, lstm_forward, lstm_scorer
from tabforge.plans import forecasting as fc
from tabforge.plans import survival as sv
from tests.oracle import duck


def test_classifier_beats_majority_and_scores_every_test_row(spark, odd_dir):
    model, train, test = sv.fit_classifier(spark, odd_dir)
    rep = models.positive_probability(model, train).agg(
        F.avg((F.bround("probability", 0) == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("pos"),
    ).first()
    assert rep["acc"] > max(rep["pos"], 1 - rep["pos"])
    first = {r["PassengerId"]: r["probability"] for r in sv.scored(model, test).collect()}
    second = {r["PassengerId"]: r["probability"] for r in sv.scored(model, test).collect()}
    n_test = duck(odd_dir).execute("SELECT COUNT(*) FROM passengers_test").fetchone()[0]
    assert len(first) == n_test and first == second
    assert all(p is not None and 0.0 <= p <= 1.0 for p in first.values())


def test_survival_job_writes_submission(spark, odd_dir, scratch):
    sub = sv.passenger_survival_job(spark, odd_dir, out_dir=scratch)
    rows = sub.collect()
    assert {r["Survived"] for r in rows} <= {0, 1}
    back = spark.read.option("header", "true").csv(f"{scratch}/submission")
    assert back.count() == len(rows)
    rep = spark.read.parquet(f"{scratch}/baseline_agreement").first()
    assert rep["scored"] + rep["unscored"] == len(rows)


def test_loss_history_properties(spark, odd_dir):
    rows = sv.loss_history(spark, odd_dir).orderBy("iteration").collect()
    losses = [r["loss"] for r in rows]
    assert rows[0]["iteration"] == 1 and all(math.isfinite(x) and x >= 0 for x in losses)
    assert losses[-1] <= losses[0]
    for i, r in enumerate(rows, start=1):
        assert math.isclose(r["running_mean"], sum(losses[:i]) / i, rel_tol=1e-12)


def test_network_beats_majority(spark, odd_dir):
    train, test = sv._split(spark, odd_dir)
    model = models.fit_network(train)
    acc = models.positive_probability(model, train).agg(
        F.avg((F.bround("probability", 0) == F.col("label")).cast("double")).alias("acc"), F.avg("label").alias("pos")
    ).first()
    assert acc["acc"] > max(acc["pos"], 1 - acc["pos"])


def test_network_rows_are_spread_over_the_tasks(spark, monkeypatch):
    fitted_on = []
    fit = models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, data: fitted_on.append(data.rdd.getNumPartitions()) or fit(self, data))
    for rows in (100, 2 * models.ROWS_PER_TASK):
        train = spark.range(rows, numPartitions=1).selectExpr("array(id % 7D, id % 3D) AS features", "id % 2 AS label")
        models.fit_network(train, hidden=(2,), max_iter=1)
    assert fitted_on == [1, min(2, spark.sparkContext.defaultParallelism)]


def test_tree_fit_beats_constant(spark, small_dir):
    fitted = fc.demand_tree_fit(spark, small_dir)
    stats = fitted.agg(F.avg(F.pow(F.col("fitted") - F.col("label"), 2)).alias("mse"),
                       F.var_pop("label").alias("var")).first()
    assert stats["mse"] < stats["var"]


def test_tree_errors_per_tree(spark):
    rows = [(month, shop, item, 1, float(shop * item + month % 2)) for month in range(34) for shop in range(4) for item in range(6)]
    rows = spark.createDataFrame(rows, "date_block_num int, shop_id long, item_id long, item_category_id long, label double")
    shifted = rows.withColumn("label", F.when(F.col("date_block_num") == 33, 50.0).otherwise(F.col("label")))
    preset = models.TreePreset(trees=8, depth=1, learning_rate=0.5, min_rows_per_leaf=1)
    found = [fc.error_per_tree(table, preset).orderBy("trees").collect()
             for table in (rows, shifted, rows.where("date_block_num < 33"))]
    full, other, without = found
    assert [r["trees"] for r in full] == list(range(1, 9)) and sum(r["best"] for r in full) == 1
    spread = rows.where("date_block_num < 33").agg(F.var_pop("label")).first()[0]
    assert full[-1]["training_mse"] < full[0]["training_mse"] < spread
    assert [r["training_mse"] for r in full] == [r["training_mse"] for r in other] == [r["training_mse"] for r in without]
    assert full[-1]["held_out_mse"] < other[-1]["held_out_mse"]
    assert all(r["held_out_mse"] is None and not r["best"] for r in without)


def test_tree_forecast_one_finite_row_per_request(spark, small_dir, scratch):
    got = fc.tree_demand_forecast(spark, small_dir, out_dir=scratch).collect()
    ids = [r["ID"] for r in got]
    n = duck(small_dir).execute("SELECT COUNT(*) FROM forecast_requests").fetchone()[0]
    assert len(ids) == len(set(ids)) == n
    assert all(math.isfinite(r["item_cnt_month"]) for r in got)


def test_sequence_fit_recovers_planted_series(spark):
    rows = []
    for s in range(60):
        hist = [float(s % 7 + (s % 3) * t / 10) for t in range(34)]
        rows.append((s, hist[:33], hist[33], hist[1:]))
    panel = spark.createDataFrame(rows, "ID long, train_x array<double>, train_y double, next_x array<double>")
    model = models.fit_pooled_linear(panel)
    got = {r["ID"]: r["f"] for r in models.linear_predict(model, panel, "next_x", "f").collect()}
    for s, f in got.items():
        assert abs(f - (s % 7 + (s % 3) * 3.4)) < 1e-3


def test_sequence_fit_no_worse_than_carry_forward(spark, odd_dir):
    fitted = fc.sequence_forecast_fit(spark, odd_dir)
    mse = fitted.agg(F.avg(F.pow(F.col("fitted") - F.col("label"), 2))).first()[0]
    naive = fc.naive_forecast_mse(spark, odd_dir).first()["mse"]
    assert mse <= naive + 1e-9


def test_sequence_forecast_clipped_and_complete(spark, odd_dir, scratch):
    got = fc.sequence_demand_forecast(spark, odd_dir, out_dir=scratch).collect()
    n = duck(odd_dir).execute("SELECT COUNT(*) FROM forecast_requests").fetchone()[0]
    assert len(got) == n and all(0.0 <= r["item_cnt_month"] <= 20.0 for r in got)


def _rule_weights(sizes):
    ws = [np.array([[(((i + 2 * j + k) % 7) - 3) / 100 for j in range(sizes[k - 1])] for i in range(sizes[k])])
          for k in range(1, len(sizes))]
    bs = [np.full(sizes[k], 0.01) for k in range(1, len(sizes))]
    return ws, bs


def test_dense_fold_matches_layer_by_layer(spark):
    ws, bs = _rule_weights([6, 122, 32, 2, 1])
    x = np.array([3.0, 1.0, 22.0, 1.0, 0.0, 7.25])
    y = x
    for w, b in zip(ws, bs):
        y = w @ y + b
    want = 1 / (1 + math.exp(-y[0]))
    df = spark.createDataFrame([(1, x.tolist()), (2, [1.0, None, 3.0, 0.0, 0.0, 1.0])], "id long, f array<double>")
    got = {r["id"]: r["p"] for r in df.select("id", dense_probability(F.col("f"), ws, bs).alias("p")).collect()}
    assert math.isclose(got[1], want, rel_tol=1e-12)
    assert got[2] is None
    w, b = fold_dense(ws, bs)
    assert w.shape == (6,)


def _lstm_loop(x, w):
    units = w.recurrent.shape[0]
    h = np.zeros(units)
    c = np.zeros(units)
    sig = lambda v: 1 / (1 + np.exp(-v))
    for t in range(len(x)):
        z = np.array([x[t]]) @ w.kernel + h @ w.recurrent + w.bias
        i, f, g, o = sig(z[:units]), sig(z[units:2 * units]), np.tanh(z[2 * units:3 * units]), sig(z[3 * units:])
        c = f * c + i * g
        h = o * np.tanh(c)
    return float(h @ w.dense[:, 0] + w.dense_bias[0])


def test_lstm_udf_matches_step_loop(spark):
    rng = np.random.default_rng(3)
    units = 8
    w = LstmWeights(rng.normal(0, 0.3, (1, 4 * units)), rng.normal(0, 0.3, (units, 4 * units)),
                    rng.normal(0, 0.1, 4 * units), rng.normal(0, 0.3, (units, 1)), np.array([0.2]))
    series = [rng.normal(0, 2, 33).tolist() for _ in range(20)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(series)], "id long, x array<double>")
    got = {r["id"]: r["y"] for r in df.select("id", lstm_scorer(w)(F.col("x")).alias("y")).collect()}
    for i, s in enumerate(series):
        assert math.isclose(got[i], _lstm_loop(s, w), rel_tol=1e-9, abs_tol=1e-12)
    batch = lstm_forward(np.array(series)[:, :, None], w)
    assert np.allclose(batch, [got[i] for i in range(20)])


def test_classifiers_beat_majority_on_held_out_rows(spark, odd_dir):
    train, _ = sv._split(spark, odd_dir)
    fit_rows, held_out = train.randomSplit([0.8, 0.2], seed=11)
    for model in (models.fit_logistic(fit_rows), models.fit_network(fit_rows)):
        rep = models.positive_probability(model, held_out).agg(
            F.avg((F.bround("probability", 0) == F.col("label")).cast("double")).alias("acc"),
            F.avg("label").alias("pos"),
        ).first()
        assert rep["acc"] > max(rep["pos"], 1 - rep["pos"])


@pytest.mark.parametrize("job,sql", [(fc.cold_start_requests, fc.COLD_START_REQUESTS_SQL),
                                     (fc.request_coverage, fc.REQUEST_COVERAGE_SQL)], ids=["cold_start", "coverage"])
def test_request_reports_match_reference_sql(spark, odd_dir, small_dir, job, sql):
    from tests.oracle import assert_matches_sql

    for d in (odd_dir, small_dir):
        assert_matches_sql(job(spark, d), d, sql, rel=1e-9)


def test_backtest_ignores_the_month_it_forecasts(spark, small_dir, odd_dir, scratch):
    got = fc.demand_backtest(spark, small_dir, out_dir=scratch)
    n = duck(small_dir).execute("SELECT COUNT(*) FROM forecast_requests").fetchone()[0]
    assert got.count() == got.dropna().count() == n
    rows = fc.demand_rows(fc.RetailTables.load(spark, odd_dir), spark.read.parquet(f"{odd_dir}/forecast_requests.parquet"), 33)
    assert rows.agg(F.max("date_block_num")).first()[0] <= 32
    errors = spark.read.parquet(f"{scratch}/mean_squared_error").first().asDict()
    want = got.agg(F.avg(F.pow(F.col("tree") - F.col("actual"), 2))).first()[0]
    assert math.isclose(errors["tree"], want) and set(errors) == {"carry_forward", "tree", "sequence"}


def test_trees_use_the_category(spark):
    rows = spark.createDataFrame(
        [(s, i, i % 2, float(10 * (i % 2))) for s in range(10) for i in range(20)],
        "shop_id long, item_id long, item_category_id long, label double",
    )
    trees = models.fit_trees(rows, ["shop_id", "item_category_id"], "label", models.TreePreset(trees=5))
    requests = spark.createDataFrame([(3, 99, 1), (3, 98, 0)], "shop_id long, item_id long, item_category_id long")
    got = {r["item_id"]: r["f"] for r in models.tree_predict(*trees, requests, "f").collect()}
    assert got[99] > 9 and got[98] < 1


def test_trees_are_fitted_on_combinations_of_bins(spark, monkeypatch):
    rows = spark.range(6000).selectExpr("id % 3 AS shop_id", "id AS item_id", "IF(id < 3000, 1D, 5D) AS label")
    fitted_on = []
    fit = models.GBTRegressor.fit

    def counting(self, data):
        fitted_on.append((data.count(), data.rdd.getNumPartitions()))
        return fit(self, data)

    monkeypatch.setattr(models.GBTRegressor, "fit", counting)
    trees = models.fit_trees(rows, ["shop_id", "item_id"], "label", models.TreePreset(trees=2, bins=20))
    assert fitted_on[0][0] <= 3 * 20 and fitted_on[0][1] == 1
    asked = spark.createDataFrame([(1, -5), (1, 1000), (2, 5000), (0, 99999), (7, None)], "shop_id long, item_id long")
    got = {r["item_id"]: r["f"] for r in models.tree_predict(*trees, asked, "f").collect()}
    assert got[-5] == got[1000] and abs(got[1000] - 1) < 0.2 and abs(got[5000] - 5) < 0.2
    assert got[99999] == got[5000] == got[None]


def test_launch_sums_count_unsold_outlets(spark):
    from tabforge.plans import launches

    sales = spark.createDataFrame(
        [(1, 1, 0, 9.0), (1, 2, 3, 50.0), (1, 2, 4, 1.0), (2, 3, 30, -1.0), (9, 4, 5, 2.0)],
        "shop_id long, item_id long, date_block_num int, item_cnt_day double",
    )
    requests = spark.createDataFrame([(0, 1, 7), (1, 2, 7)], "ID long, shop_id long, item_id long")
    products = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "item_id long, item_category_id long")
    cells = launches.launch_cells(sales, requests, products)
    got = {(r.held_out, r.category, r.shop_id): (r.launches, r.units, r.squares) for r in cells.collect()}
    assert got == {
        (False, 5, 1): (1, 20.0, 400.0), (False, 5, 2): (1, 0.0, 0.0),
        (False, -1, 1): (1, 0.0, 0.0), (False, -1, 2): (1, 0.0, 0.0),
        (True, 5, 1): (1, 0.0, 0.0), (True, 5, 2): (1, 0.0, 0.0),
    }


def test_launch_model_beats_the_mean(spark, small_dir, odd_dir, scratch):
    from tabforge.plans import launches
    from tabforge.sources.tables import read_table

    tables = [read_table(spark, small_dir, t) for t in ("daily_sales", "forecast_requests", "products")]
    cells = launches.launch_cells(*tables)
    error = launches.launch_error(launches.fit_launches(cells), cells).first()
    assert error["model_mse"] <= error["mean_mse"] + 1e-9
    got = launches.cold_start_forecast(spark, odd_dir, out_dir=scratch).collect()
    assert {r["ID"] for r in got} == {r["ID"] for r in fc.cold_start_requests(spark, odd_dir).collect()}
    assert all(0 <= r["item_cnt_month"] <= 20 for r in got)
    assert spark.read.parquet(f"{scratch}/held_out_error").count() == 1


def test_prepared_features_predict_survival(spark, odd_dir, scratch):
    got = sv.prepared_survival_job(spark, odd_dir, out_dir=f"{scratch}/job").collect()
    n_test = duck(odd_dir).execute("SELECT COUNT(*) FROM passengers_test").fetchone()[0]
    assert len(got) == n_test and all(0 <= r["probability"] <= 1 for r in got)
    share = duck(odd_dir).execute("SELECT AVG(Survived) FROM passengers_train").fetchone()[0]
    majority = max(share, 1 - share)
    assert spark.read.parquet(f"{scratch}/job/training_accuracy").first()["accuracy"] > majority
    folds = sv.survival_cross_validation(spark, odd_dir, out_dir=f"{scratch}/folds").collect()
    assert all(r["fold"] == r["PassengerId"] % 5 for r in folds)
    report = spark.read.parquet(f"{scratch}/folds/accuracy").collect()
    overall = {r["features"]: r["accuracy"] for r in report if r["fold"] is None}
    assert len(report) == 12 and min(overall.values()) > majority
