"""Next-month demand forecasting: the requested panel, boosted trees, a pooled
sequence model and recurrent-network batch scoring.

The panel is built by one aggregate of the feed to (outlet, item) with one
conditional sum per month (one shuffle with map-side combining), followed by
one join with the requests; never-sold pairs and empty months are zero.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge import storage
from tabforge.functions.cleaning import clip
from tabforge.ml import models
from tabforge.ml.networks import LstmWeights, lstm_scorer
from tabforge.operators.joins import restrict_to_domain
from tabforge.operators.sizing import broadcast_if_small
from tabforge.plans.retail import MONTHS, RetailTables, cleaned_rollup, monthly_panel
from tabforge.sources.csv_io import write_csv
from tabforge.sources.tables import read_table

TREE_FEATURES = ["shop_id", "item_id"]
FORECAST_BOUNDS = (0.0, 20.0)


def request_history(sales: DataFrame, requests: DataFrame, months: int = MONTHS) -> DataFrame:
    """Per request: the 34-month history of netted units, its training window
    (months 0..32), label (month 33) and forecast window (months 1..33)."""
    panel = monthly_panel(sales.select("shop_id", "item_id", "date_block_num", "item_cnt_day"), months)
    joined = requests.select("ID", "shop_id", "item_id").join(panel, ["shop_id", "item_id"], "left")
    history = F.array(*[F.coalesce(F.col(f"m{k}"), F.lit(0.0)) for k in range(months)])
    return with_windows(joined.select("ID", "shop_id", "item_id", history.alias("history")), months)


def with_windows(panel: DataFrame, months: int) -> DataFrame:
    """Training window, label and forecast window from the first ``months`` months of ``history``."""
    return panel.withColumns({
        "train_x": F.slice("history", 1, months - 1),
        "train_y": F.element_at("history", months),
        "next_x": F.slice("history", 2, months - 1),
    })


def carry_forward_error(panel: DataFrame) -> DataFrame:
    """Squared error of forecasting month 33 by month 32, raw and clipped to [0, 20]."""
    last, target = F.col("history")[MONTHS - 2], F.col("history")[MONTHS - 1]
    lo, hi = FORECAST_BOUNDS
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(last - target, 2)).alias("mse"),
        F.avg(F.pow(clip(last, lo, hi) - clip(target, lo, hi), 2)).alias("clipped_mse"),
    )


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_history(read_table(spark, data_dir, "daily_sales"), read_table(spark, data_dir, "forecast_requests"))


def write_submission(df: DataFrame, path: str, data_dir: str) -> None:
    write_csv(df.select("ID", "item_cnt_month"), path, inputs=(data_dir,))


# ---------------------------------------------------------------- queries


def demand_panel_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zero-filled 34-month history of every request, written as a table."""
    path = out_dir or storage.job_dir(spark, "demand_panel_build")
    _panel(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def naive_forecast_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carry-forward forecast's error over the requested panel."""
    return carry_forward_error(_panel(spark, data_dir))


def demand_rows(t: RetailTables, requests: DataFrame, months: int = MONTHS) -> DataFrame:
    """Cleaned monthly totals of the first ``months`` months as training rows, for
    outlets and items that are requested (each tested alone)."""
    known = replace(t, sales=t.sales.where(F.col("date_block_num") < months))
    return restrict_to_domain(cleaned_rollup(known), requests, ["shop_id", "item_id"]).select(
        "date_block_num", "shop_id", "item_id", "item_category_id", F.col("item_cnt_month").alias("label")
    )


def _demand_trees(spark: SparkSession, data_dir: str):
    """The training rows and the boosted trees fitted on them, which are saved."""
    rows = demand_rows(RetailTables.load(spark, data_dir), read_table(spark, data_dir, "forecast_requests"))
    rows = storage.cut_lineage(rows, "demand-rows")
    binning, model = models.fit_trees(rows, TREE_FEATURES, "label")
    PipelineModel([binning, model]).write().overwrite().save(storage.job_dir(spark, "demand_trees", "model"))
    return rows, binning, model


def demand_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values of the boosted trees for their training rows."""
    rows, binning, model = _demand_trees(spark, data_dir)
    return models.tree_predict(binning, model, rows, "fitted").select(
        "date_block_num", "shop_id", "item_id", "label", "fitted"
    )


def tree_demand_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boosted-tree forecast of next-month units for every request; writes the submission."""
    _, binning, model = _demand_trees(spark, data_dir)
    requests = read_table(spark, data_dir, "forecast_requests")
    result = models.tree_predict(binning, model, requests, "item_cnt_month").select("ID", "item_cnt_month")
    result = storage.cut_lineage(result, "tree-forecast")
    write_submission(result, f"{out_dir or storage.job_dir(spark, 'tree_demand_forecast')}/submission", data_dir)
    return result


def error_per_tree(rows: DataFrame, preset: models.TreePreset = models.TreePreset()) -> DataFrame:
    """Error of the demand trees after each tree, on the months they are fitted on and
    on the last known month, which is held out. ``best`` marks the fewest trees with
    the lowest held-out error."""
    training, held_out = rows.where(F.col("date_block_num") < MONTHS - 1), rows.where(F.col("date_block_num") == MONTHS - 1)
    trees = models.fit_trees(training, TREE_FEATURES, "label", preset)
    training_mse = models.tree_errors(*trees, training, "label")
    held_out_mse = [None] * len(training_mse) if held_out.isEmpty() else models.tree_errors(*trees, held_out, "label")
    best = None if held_out_mse[0] is None else held_out_mse.index(min(held_out_mse))
    return rows.sparkSession.createDataFrame(
        [(i + 1, a, b, i == best) for i, (a, b) in enumerate(zip(training_mse, held_out_mse))],
        "trees int, training_mse double, held_out_mse double, best boolean",
    )


def tree_error_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the demand trees' error falls with each tree, to see how many are worth fitting."""
    requests = read_table(spark, data_dir, "forecast_requests")
    rows = demand_rows(RetailTables.load(spark, data_dir), requests)
    return error_per_tree(storage.cut_lineage(rows, "demand-rows"))


def fit_sequence_model(spark: SparkSession, data_dir: str):
    """The requests' histories, written once, and the pooled model fitted on them."""
    panel = storage.cut_lineage(_panel(spark, data_dir), "request_history")
    model = models.fit_pooled_linear(panel, "train_x", "train_y")
    model.write().overwrite().save(storage.job_dir(spark, "sequence_model", "model"))
    return panel, model


def sequence_forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted month-33 values of the pooled sequence model per request."""
    panel, model = fit_sequence_model(spark, data_dir)
    return models.linear_predict(model, panel, "train_x", "fitted").select(
        "ID", F.col("train_y").alias("label"), "fitted"
    )


def sequence_demand_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pooled sequence forecast from months 1..33, clipped to [0, 20]; writes the submission."""
    panel, model = fit_sequence_model(spark, data_dir)
    result = models.linear_predict(model, panel, "next_x", "raw").select(
        "ID", clip("raw", *FORECAST_BOUNDS).alias("item_cnt_month")
    )
    write_submission(result, f"{out_dir or storage.job_dir(spark, 'sequence_demand_forecast')}/submission", data_dir)
    return result


def demand_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three forecasts of the last known month beside what was sold in it.

    Both models are fitted as for the next month, but on the months before the
    last one. Each forecaster's mean squared error is written below ``out_dir``.
    """
    known = MONTHS - 1
    requests = read_table(spark, data_dir, "forecast_requests")
    panel = storage.cut_lineage(with_windows(_panel(spark, data_dir), known), "backtest_history")
    sequence = models.fit_pooled_linear(panel, "train_x", "train_y")
    rows = storage.cut_lineage(demand_rows(RetailTables.load(spark, data_dir), requests, known), "demand-rows")
    trees = models.fit_trees(rows, TREE_FEATURES, "label")
    scored = models.tree_predict(*trees, models.linear_predict(sequence, panel, "next_x", "sequence"), "tree")
    actual, carried = F.col("history")[known], F.col("history")[known - 1]
    forecasts = {"carry_forward": carried, "tree": F.col("tree"), "sequence": F.col("sequence")}
    result = storage.cut_lineage(
        scored.select("ID", *[clip(c, *FORECAST_BOUNDS).alias(n) for n, c in {"actual": actual, **forecasts}.items()]),
        "demand_backtest",
    )
    errors = result.agg(*[F.avg(F.pow(F.col(name) - F.col("actual"), 2)).alias(name) for name in forecasts])
    errors.write.mode("overwrite").parquet(
        f"{out_dir or storage.job_dir(spark, 'demand_backtest')}/mean_squared_error"
    )
    return result


def lstm_scores(panel: DataFrame, weights: LstmWeights, window: str = "next_x") -> DataFrame:
    """Recurrent-network output for each request's window, clipped forecast alongside."""
    lo, hi = FORECAST_BOUNDS
    raw = lstm_scorer(weights)(F.col(window))
    return panel.select("ID", raw.alias("prediction")).select(
        "ID", "prediction", clip("prediction", lo, hi).alias("item_cnt_month")
    )


def lstm_network_score(spark: SparkSession, data_dir: str, weights: LstmWeights) -> DataFrame:
    """Batch-score every request's 33-month forecast window with given LSTM weights."""
    return lstm_scores(_panel(spark, data_dir), weights)


# ------------------------------------------------- reference SQL (DuckDB)

DEMAND_PANEL_BUILD_SQL = (
    "WITH m AS (SELECT shop_id, item_id, "
    + ", ".join(f"SUM(CASE WHEN date_block_num = {k} THEN item_cnt_day ELSE 0.0 END) AS m{k}" for k in range(MONTHS))
    + " FROM daily_sales GROUP BY shop_id, item_id),\n"
    "h AS (SELECT r.ID, r.shop_id, r.item_id, ["
    + ", ".join(f"COALESCE(m.m{k}, 0.0)" for k in range(MONTHS))
    + "] AS history FROM forecast_requests r LEFT JOIN m ON r.shop_id = m.shop_id AND r.item_id = m.item_id)\n"
    f"SELECT ID, shop_id, item_id, history, history[1:{MONTHS - 1}] AS train_x, history[{MONTHS}] AS train_y, "
    f"history[2:{MONTHS}] AS next_x FROM h"
)

NAIVE_FORECAST_MSE_SQL = (
    "WITH p AS (" + DEMAND_PANEL_BUILD_SQL + "),\n"
    f"v AS (SELECT history[{MONTHS - 1}] AS a, history[{MONTHS}] AS b FROM p)\n"
    "SELECT COUNT(*) AS rows, AVG((a - b) * (a - b)) AS mse, "
    "AVG(power(LEAST(GREATEST(a, 0), 20) - LEAST(GREATEST(b, 0), 20), 2)) AS clipped_mse FROM v"
)


# ------------------------------------------------- request coverage reports


def cold_start(sales: DataFrame, requests: DataFrame, products: DataFrame) -> DataFrame:
    """Requests whose item never sold, with its category and that category's
    mean units per sold (outlet, item) pair in the feed's last month."""
    sold_items = sales.select("item_id").distinct()
    new = requests.select("ID", "shop_id", "item_id").join(sold_items, "item_id", "left_anti")
    last = sales.agg(F.max("date_block_num").alias("m")).first()["m"]
    items = broadcast_if_small(products.select("item_id", "item_category_id"))
    recent = (
        sales.where(F.col("date_block_num") == F.lit(last))
        .groupBy("shop_id", "item_id")
        .agg(F.sum("item_cnt_day").alias("units"))
        .join(items, "item_id")
        .groupBy("item_category_id")
        .agg(F.avg("units").alias("category_recent_units"))
    )
    return new.join(items, "item_id", "left").join(recent, "item_category_id", "left").select(
        "ID", "shop_id", "item_id", "item_category_id", "category_recent_units"
    )


def cold_start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested pairs whose item has no sales history, with a category-level demand hint."""
    return cold_start(
        read_table(spark, data_dir, "daily_sales"),
        read_table(spark, data_dir, "forecast_requests"),
        read_table(spark, data_dir, "products"),
    )


def coverage_of_requests(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """How many requested pairs, outlets and items have any sales line, and their shares."""
    pairs = sales.select("shop_id", "item_id").distinct().withColumn("__pair", F.lit(True))
    shops = sales.select("shop_id").distinct().withColumn("__shop", F.lit(True))
    items = sales.select("item_id").distinct().withColumn("__item", F.lit(True))
    tagged = (
        requests.select("ID", "shop_id", "item_id")
        .join(pairs, ["shop_id", "item_id"], "left")
        .join(shops, "shop_id", "left")
        .join(items, "item_id", "left")
    )
    counts = tagged.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("__pair")).alias("pairs_with_history"),
        F.count_distinct("shop_id").alias("shops"),
        F.count_distinct(F.when(F.col("__shop"), F.col("shop_id"))).alias("shops_with_history"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct(F.when(F.col("__item"), F.col("item_id"))).alias("items_with_history"),
    )
    return counts.select(
        "*",
        F.try_divide(F.col("pairs_with_history").cast("double"), F.col("requests")).alias("pair_share"),
        F.try_divide(F.col("shops_with_history").cast("double"), F.col("shops")).alias("shop_share"),
        F.try_divide(F.col("items_with_history").cast("double"), F.col("items")).alias("item_share"),
    )


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requested pairs, outlets and items that have sales history."""
    return coverage_of_requests(read_table(spark, data_dir, "daily_sales"), read_table(spark, data_dir, "forecast_requests"))


COLD_START_REQUESTS_SQL = """
WITH last AS (SELECT MAX(date_block_num) AS m FROM daily_sales),
recent AS (
  SELECT p.item_category_id, AVG(u.units) AS category_recent_units
  FROM (SELECT shop_id, item_id, SUM(item_cnt_day) AS units FROM daily_sales, last
        WHERE date_block_num = last.m GROUP BY shop_id, item_id) u
  JOIN products p ON u.item_id = p.item_id GROUP BY p.item_category_id
)
SELECT r.ID, r.shop_id, r.item_id, p.item_category_id, recent.category_recent_units
FROM forecast_requests r
LEFT JOIN products p ON r.item_id = p.item_id
LEFT JOIN recent ON p.item_category_id = recent.item_category_id
WHERE r.item_id NOT IN (SELECT DISTINCT item_id FROM daily_sales WHERE item_id IS NOT NULL)
"""

REQUEST_COVERAGE_SQL = """
WITH t AS (
  SELECT r.*,
    EXISTS (SELECT 1 FROM daily_sales s WHERE s.shop_id = r.shop_id AND s.item_id = r.item_id) AS has_pair,
    EXISTS (SELECT 1 FROM daily_sales s WHERE s.shop_id = r.shop_id) AS has_shop,
    EXISTS (SELECT 1 FROM daily_sales s WHERE s.item_id = r.item_id) AS has_item
  FROM forecast_requests r
),
c AS (
  SELECT COUNT(*) AS requests, COUNT(*) FILTER (WHERE has_pair) AS pairs_with_history,
         COUNT(DISTINCT shop_id) AS shops, COUNT(DISTINCT shop_id) FILTER (WHERE has_shop) AS shops_with_history,
         COUNT(DISTINCT item_id) AS items, COUNT(DISTINCT item_id) FILTER (WHERE has_item) AS items_with_history
  FROM t
)
SELECT *, CAST(pairs_with_history AS DOUBLE) / requests AS pair_share,
       CAST(shops_with_history AS DOUBLE) / shops AS shop_share,
       CAST(items_with_history AS DOUBLE) / items AS item_share
FROM c
"""
