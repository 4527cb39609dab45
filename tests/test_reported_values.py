"""Reports on tiny inputs with expected values written by hand."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark import SparkContext

from tabforge import storage
from tabforge.operators.correlation import correlation_matrix
from tabforge.operators.distributions import pairwise_density
from tabforge.plans import blend, ingest, inspection, passengers, survival
from tabforge.sources.csv_io import read_csv, write_csv
from tabforge.sources.tables import DAILY_SALES


def test_equal_ages_share_the_middle_bin(spark):
    ages = spark.createDataFrame([(1, 30.0), (2, 30.0)], "PassengerId long, Age double")
    rows = {tuple(r) for r in passengers.equal_width_bins(ages, "Age").collect()}
    assert rows == {(1, 2, 30.0, 30.0), (2, 2, 30.0, 30.0)}


def test_previous_price_needs_the_month_before(spark):
    lines = spark.createDataFrame([(1, 0, 10.0), (1, 1, 20.0), (1, 3, 40.0)],
                                  "item_id long, date_block_num int, item_price double")
    rows = {r["date_block_num"]: r["prev_mean_price"] for r in inspection.price_history(lines).collect()}
    assert rows == {0: None, 1: 10.0, 3: None}


def test_names_with_line_breaks_survive_csv(spark, scratch):
    names = spark.createDataFrame([(1, 'two\nlines, "quoted"'), (2, " plain ")], "id long, name string")
    path = os.path.join(scratch, "names")
    write_csv(names, path)
    assert {tuple(r) for r in read_csv(spark, path, names.schema, multiline=True).collect()} == {
        (1, 'two\nlines, "quoted"'), (2, " plain ")}


def test_wide_tables_correlate(spark):
    columns = [f"c{i}" for i in range(65)]
    rows = spark.createDataFrame([[float(i)] * 65 for i in range(3)], columns)
    assert {r["r"] for r in correlation_matrix(rows, columns).collect()} == {1.0}


def test_loss_history_begins_after_the_first_iteration(spark, small_dir):
    model, _, _ = survival.fit_classifier(spark, small_dir)
    rows = survival.loss_history(spark, small_dir).collect()
    assert len(rows) == model.summary.totalIterations
    assert rows[0]["loss"] < model.summary.objectiveHistory[0]


def test_rejected_lines_name_their_first_fault(spark, scratch):
    at = datetime(2024, 1, 1)
    lines = [  # made-up feed lines: one good, then one per fault
        {"date": "31.01.2013", "date_block_num": 0, "shop_id": 1, "item_id": 7, "item_cnt_day": 1.0},
        {"date": "31.02.2013", "date_block_num": 0, "shop_id": 2, "item_id": 7, "item_cnt_day": 1.0},
        {"date": "01.01.2013", "date_block_num": 0, "shop_id": None, "item_id": None, "item_cnt_day": 1.0},
        {"date": "01.01.2013", "date_block_num": 0, "shop_id": 4, "item_id": None, "item_cnt_day": 1.0},
        {"date": "bad", "date_block_num": None, "shop_id": 5, "item_id": 7, "item_cnt_day": 1.0},
        {"date": None, "date_block_num": 0, "shop_id": 6, "item_id": 7, "item_cnt_day": None},
    ]
    sales = spark.createDataFrame([{**x, "item_price": 9.5, "loaded_at": at} for x in lines], DAILY_SALES)
    ingest.ingest(sales, scratch)
    rows = {(r["shop_id"], r["reason"]) for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert rows == {(2, "bad_date"), (None, "null_shop_id"), (4, "null_item_id"), (5, "null_date_block_num"),
                    (6, "null_item_cnt_day")}
    assert [r["shop_id"] for r in ingest.read_accepted(spark, scratch).collect()] == [1]


def test_blend_tiers_and_weights(spark, small_dir, scratch):
    blend.forecast_blend(spark, small_dir, scratch).count()
    tiers = spark.read.parquet(f"{scratch}/tiers").collect()
    assert sorted(r["tier"] for r in tiers) == [1, 1, 1, 1, 2, 2, 3, 3, 4, 4]
    ranked = [r["mean_corr"] for r in sorted(tiers, key=lambda r: r["tier"])]
    assert min(ranked[:4]) >= max(ranked[4:6]) >= min(ranked[4:6]) >= max(ranked[6:8])
    weights = {r["column_name"]: r["weight"] for r in blend.blend_tier_weights_report(spark, small_dir).collect()}
    shares = {"p0": 500 / 6, "p1": 100 / 6, "p2": 50 / 13, "p3": 50 / 13, "p4": 12.5, "p5": 12.5, "p6": 20 / 13,
              "p7": 4 / 3, "p8": 2 / 3, "p9": 10 / 13}
    assert weights == pytest.approx({c: x / 137 for c, x in shares.items()})


def test_pairs_of_bins_are_counted(spark):
    rows = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (10.0, 10.0), (None, 5.0)], "a double, b double")
    assert {tuple(r) for r in pairwise_density(rows, ["a", "b"], 2).collect()} == {("a", "b", 0, 0, 2), ("a", "b", 1, 1, 1)}


def test_a_cluster_needs_a_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda self: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    settings = {"spark.sql.warehouse.dir": "file:/data/warehouse"}
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default=None: settings.get(key, default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.checkpoint_root(spark)
