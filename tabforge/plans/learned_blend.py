"""A blend of the demand forecasters with weights learned on the last known month."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from itertools import combinations

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge import storage
from tabforge.functions.cleaning import clip
from tabforge.plans import forecasting
from tabforge.plans.forecasting import FORECAST_BOUNDS
from tabforge.plans.retail import MONTHS
from tabforge.sources.tables import read_table

FORECASTERS = ("tree", "sequence", "carry_forward")


def error_moments(rows: DataFrame, forecasts=FORECASTERS, actual: str = "actual") -> np.ndarray:
    """Mean products of the forecasters' errors, from one pass over ``rows``."""
    error = {f: F.col(f) - F.col(actual) for f in forecasts}
    means = rows.agg(*[F.avg(error[a] * error[b]) for a in forecasts for b in forecasts]).first()
    return np.array(means, dtype=float).reshape(len(forecasts), len(forecasts))


def blend_weights(moments: np.ndarray) -> np.ndarray:
    """Weights, none negative and adding up to 1, with the lowest mean squared error.

    As the weights add up to 1, the blend's error is the same blend of the single
    errors. The best weights are those of some group of forecasters for which only the
    sum is fixed; with a few forecasters all groups can be tried.
    """
    n, best, least = len(moments), None, np.inf
    for size in range(1, n + 1):
        for group in combinations(range(n), size):
            conditions = np.ones((size + 1, size + 1))
            conditions[:size, :size] = moments[np.ix_(group, group)]
            conditions[size, size] = 0
            solved = np.linalg.lstsq(conditions, np.eye(size + 1)[size], rcond=None)[0][:size]
            if (solved < 0).any() or solved.sum() == 0:
                continue
            weights = np.zeros(n)
            weights[list(group)] = solved / solved.sum()
            mse = weights @ moments @ weights
            if mse < least:
                best, least = weights, mse
    return best


def side_by_side(spark: SparkSession, data_dir: str, jobs: dict[str, Callable[..., DataFrame]]) -> list[DataFrame]:
    """Results of independent jobs, by output folder, that run at the same time.

    Fitting trees is a long row of short passes, which leave most of a cluster idle.
    """
    storage.checkpoint_root(spark)  # set up once, before several jobs ask for it
    with ThreadPoolExecutor(len(jobs)) as pool:
        runs = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), spark, data_dir, out)
            for out, job in jobs.items()
        ]
        return [run.result() for run in runs]


def learned_blend_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next-month units of every request: each forecaster's and their blend.

    The weights come from forecasts of the last known month by models that did not
    see it. Weights, held-out errors and the submission are written below ``out_dir``.
    """
    out = out_dir or storage.job_dir(spark, "learned_blend_forecast")
    backtest, tree, sequence = side_by_side(spark, data_dir, {
        f"{out}/backtest": forecasting.demand_backtest,
        f"{out}/tree": forecasting.tree_demand_forecast,
        f"{out}/sequence": forecasting.sequence_demand_forecast,
    })
    moments = error_moments(backtest)
    weights = blend_weights(moments)
    report = [(f, float(w), float(moments[i, i])) for i, (f, w) in enumerate(zip(FORECASTERS, weights))]
    report.append(("blend", 1.0, float(weights @ moments @ weights)))
    spark.createDataFrame(report, "forecaster string, weight double, mean_squared_error double").write.mode(
        "overwrite").parquet(f"{out}/weights")

    last = read_table(spark, data_dir, "daily_sales").where(F.col("date_block_num") == MONTHS - 1)
    sold = last.groupBy("shop_id", "item_id").agg(F.sum("item_cnt_day").alias("units"))
    requests = read_table(spark, data_dir, "forecast_requests").select("ID", "shop_id", "item_id")
    carried = requests.join(sold, ["shop_id", "item_id"], "left").select(
        "ID", F.coalesce("units", F.lit(0.0)).alias("carry_forward"))
    single = (
        carried.join(tree.withColumnRenamed("item_cnt_month", "tree"), "ID")
        .join(sequence.withColumnRenamed("item_cnt_month", "sequence"), "ID")
        .select("ID", *[clip(f, *FORECAST_BOUNDS).alias(f) for f in FORECASTERS])
    )
    blended = sum(F.col(f) * float(w) for f, w in zip(FORECASTERS, weights))
    within = F.least(F.greatest(blended, F.least(*FORECASTERS)), F.greatest(*FORECASTERS))
    result = storage.cut_lineage(single.withColumn("item_cnt_month", within), "learned-blend")
    forecasting.write_submission(result, f"{out}/submission", data_dir)
    return result
