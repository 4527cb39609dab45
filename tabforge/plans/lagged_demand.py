"""Demand forecasts from recent and year-old sales, months without sales included.

The panel has a row for every outlet and item that were both active in a month.
It is built per pair: the months in which both were active are the bits of one
number, so that a pair crosses the network once with its whole history and becomes
one row per month only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge import storage
from tabforge.functions.cleaning import clip
from tabforge.ml import models
from tabforge.operators.sizing import broadcast_if_small
from tabforge.plans.forecasting import FORECAST_BOUNDS, write_submission
from tabforge.plans.retail import MONTHS
from tabforge.sources.tables import read_table

LAGS = (1, 2, 3, 6, 12)


def _history(units: DataFrame, *keys: str) -> DataFrame:
    """Units of months 0 to ``MONTHS`` - 1 per key as an array, 0 where nothing was sold."""
    month = F.col("date_block_num")
    sums = [F.sum(F.when(month == k, F.col("units")).otherwise(0.0)) for k in range(MONTHS)]
    return units.groupBy(*keys).agg(F.array(*sums).alias("history"), F.min(month).alias("first_month"))


def active_months(units: DataFrame, requests: DataFrame) -> DataFrame:
    """(shop_id, item_id, months): bit m is set if outlet and item both have lines in
    month m, together or not; bit ``MONTHS`` if the pair is requested."""
    items = units.select("date_block_num", "item_id").distinct()
    outlets = storage.cut_lineage(units.select("date_block_num", "shop_id").distinct(), "active-outlets")
    bit = F.expr("shiftleft(1L, date_block_num)")
    both = items.repartition("item_id").join(broadcast_if_small(outlets), "date_block_num")
    requested = requests.select("shop_id", "item_id", F.lit(1 << MONTHS).cast("bigint").alias("bit"))
    return (
        both.select("shop_id", "item_id", bit.alias("bit")).unionByName(requested)
        .groupBy("shop_id", "item_id").agg(F.bit_or("bit").alias("months"))
    )


def histories(sales: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Active months and units per pair, and the units per item and per outlet."""
    units = storage.cut_lineage(
        sales.where(F.col("date_block_num").between(0, MONTHS - 1))
        .groupBy("date_block_num", "shop_id", "item_id").agg(F.sum("item_cnt_day").alias("units")),
        "monthly-units",
    )
    item = _history(units, "item_id").withColumnRenamed("history", "item_history")
    outlet = _history(units, "shop_id").select("shop_id", F.col("history").alias("shop_history"))
    item, outlet = storage.cut_lineage(item, "item-history"), storage.cut_lineage(outlet, "outlet-history")
    pairs = active_months(units, requests).join(
        _history(units, "shop_id", "item_id").drop("first_month"), ["shop_id", "item_id"], "left"
    )
    return pairs, item, outlet


def lag_panel(pairs: DataFrame, item: DataFrame, outlet: DataFrame, since: int = 0) -> DataFrame:
    """Units of each active pair and month from ``since`` on beside earlier units of the pair,
    the item and the outlet, from their ``histories``.

    The month after the last one has a row for each requested pair, without units.
    Lags that reach before the first month are NULL, as is the age of an item without lines.
    """
    joined = pairs.join(broadcast_if_small(item), "item_id", "left").join(broadcast_if_small(outlet), "shop_id", "left")
    active = F.filter(F.sequence(F.lit(since), F.lit(MONTHS)), lambda m: F.getbit("months", m) == 1)
    rows = joined.withColumn("date_block_num", F.explode(active))
    month = F.col("date_block_num")

    def earlier(history: str, lag: int):
        return F.when(month >= lag, F.coalesce(F.get(history, month - lag), F.lit(0.0)))

    return rows.select(
        "date_block_num", "shop_id", "item_id",
        F.when(month < MONTHS, earlier("history", 0)).alias("units"),
        *[earlier("history", k).alias(f"lag_{k}") for k in LAGS],
        earlier("item_history", 1).alias("item_lag_1"),
        earlier("shop_history", 1).alias("shop_lag_1"),
        (month - F.col("first_month")).alias("item_age"),
    )


def with_predictors(panel: DataFrame) -> DataFrame:
    """Adds ``label`` and ``predictors``. An item that never sold counts as new."""
    lags = [clip(f"lag_{k}", *FORECAST_BOUNDS) for k in LAGS]
    age = F.coalesce(F.col("item_age"), F.lit(0))
    others = [F.col("item_lag_1"), F.col("shop_lag_1"), age, (age == 0), (age == 1)]
    return panel.withColumns({
        "label": clip("units", *FORECAST_BOUNDS),
        "predictors": F.array(*[c.cast("double") for c in (*lags, *others)]),
    })


def _forecast(model, rows: DataFrame) -> DataFrame:
    scored = models.linear_predict(model, rows, "predictors", "raw")
    return scored.withColumn("forecast", clip("raw", *FORECAST_BOUNDS))


def held_out_error(model, rows: DataFrame) -> DataFrame:
    """Mean squared error over ``rows`` of a model that was fitted without them, and of
    the previous month's units."""
    carried = clip("lag_1", *FORECAST_BOUNDS)
    return _forecast(model, rows).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col("forecast") - F.col("label"), 2)).alias("model_mse"),
        F.avg(F.pow(carried - F.col("label"), 2)).alias("lag_1_mse"),
    )


# ---------------------------------------------------------------- queries


def lag_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table for forecasters that learn from history."""
    return lag_panel(*histories(read_table(spark, data_dir, "daily_sales"), read_table(spark, data_dir, "forecast_requests")))


def lagged_demand_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next-month units of every request, by one regression on earlier units.

    It is fitted on all months whose lags are known. The model, its error on the last
    known month when fitted without it, and the submission are written below ``out_dir``.
    """
    out = out_dir or storage.job_dir(spark, "lagged_demand_forecast")
    requests = read_table(spark, data_dir, "forecast_requests").select("ID", "shop_id", "item_id")
    pairs, item, outlet = histories(read_table(spark, data_dir, "daily_sales"), requests)
    # The pairs are far fewer than the rows of the panel, which are made anew when they are read.
    pairs = storage.cut_lineage(pairs, "pair-history")
    month = F.col("date_block_num")
    known = with_predictors(lag_panel(pairs, item, outlet, max(LAGS)).where(month < MONTHS))
    training = storage.cut_lineage(
        models.condense(known.withColumn("last", month == MONTHS - 1), "predictors", "label", by="last"), "training-rows"
    )
    late = storage.cut_lineage(
        with_predictors(lag_panel(pairs, item, outlet, MONTHS - 1))
        .select("date_block_num", "shop_id", "item_id", "lag_1", "label", "predictors"), "late-rows"
    )
    earlier = models.fit_pooled_linear(training.where("NOT last"), "predictors", "label", weight="rows")
    held_out_error(earlier, late.where(month == MONTHS - 1)).write.mode("overwrite").parquet(f"{out}/held_out_error")
    model = models.fit_pooled_linear(training, "predictors", "label", weight="rows")
    model.write().overwrite().save(f"{out}/model")
    forecasts = _forecast(model, late.where(month == MONTHS)).select("shop_id", "item_id", "forecast")
    result = requests.join(forecasts, ["shop_id", "item_id"]).select("ID", F.col("forecast").alias("item_cnt_month"))
    write_submission(result, f"{out}/submission", data_dir)
    return result


LAG_FEATURE_PANEL_SQL = (
    """
WITH u AS (SELECT date_block_num AS m, shop_id AS s, item_id AS i, SUM(item_cnt_day) AS n FROM daily_sales GROUP BY ALL),
items AS (SELECT m, i, SUM(n) AS n FROM u GROUP BY ALL),
shops AS (SELECT m, s, SUM(n) AS n FROM u GROUP BY ALL),
ages AS (SELECT i, MIN(m) AS m FROM u GROUP BY i),
g AS (SELECT m, s, i FROM shops JOIN items USING (m)
"""
    f"UNION ALL SELECT DISTINCT {MONTHS}, shop_id, item_id FROM forecast_requests)\n"
    f"SELECT g.m AS date_block_num, g.s AS shop_id, g.i AS item_id, CASE WHEN g.m < {MONTHS} THEN COALESCE(u0.n, 0) END AS units, "
    + ", ".join(f"CASE WHEN g.m >= {k} THEN COALESCE(u{k}.n, 0) END AS lag_{k}" for k in LAGS)
    + ", CASE WHEN g.m >= 1 THEN COALESCE(items.n, 0) END AS item_lag_1"
    ", CASE WHEN g.m >= 1 THEN COALESCE(shops.n, 0) END AS shop_lag_1, g.m - ages.m AS item_age\nFROM g "
    + " ".join(f"LEFT JOIN u u{k} ON u{k}.m = g.m - {k} AND u{k}.s = g.s AND u{k}.i = g.i" for k in (0, *LAGS))
    + " LEFT JOIN items ON items.m = g.m - 1 AND items.i = g.i LEFT JOIN shops ON shops.m = g.m - 1 AND shops.s = g.s"
    " LEFT JOIN ages ON ages.i = g.i"
)
