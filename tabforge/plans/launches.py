"""Forecasts for items that have never sold, learned from earlier launches.

A new item is known by its category and its outlet alone, so all launches of a
category in an outlet get the same forecast. Sums per category and outlet are
then enough to fit the model and to measure its error; the launches themselves
are never multiplied by the outlets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge import storage
from tabforge.functions.cleaning import clip
from tabforge.ml import models
from tabforge.operators.similar_names import most_similar
from tabforge.operators.sizing import broadcast_if_small
from tabforge.plans.forecasting import FORECAST_BOUNDS
from tabforge.sources.tables import read_table

UNKNOWN_CATEGORY = -1
FIRST_HELD_OUT_MONTH = 22
PRIOR_LAUNCHES = 20.0


def with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``category``; an item missing from ``products`` is in the unknown one."""
    categories = products.select("item_id", F.col("item_category_id").alias("category"))
    joined = items.join(broadcast_if_small(categories), "item_id", "left")
    return joined.withColumn("category", F.coalesce("category", F.lit(UNKNOWN_CATEGORY).cast("bigint")))


def launch_cells(sales: DataFrame, requests: DataFrame, products: DataFrame) -> DataFrame:
    """Launches per category, requested outlet and period.

    An item launches in its first month with lines, unless that is month 0, whose
    items may be older. ``launches`` counts them, ``units`` and ``squares`` add up
    their clipped units of that month and the squares, 0 where nothing was sold.
    """
    first = sales.groupBy("item_id").agg(F.min("date_block_num").alias("date_block_num")).where("date_block_num > 0")
    launched = with_category(first, products).withColumn("held_out", F.col("date_block_num") >= FIRST_HELD_OUT_MONTH)
    launched = storage.cut_lineage(launched, "first-months")
    outlets = storage.cut_lineage(requests.select("shop_id").distinct(), "requested-outlets")
    sold = (
        sales.join(broadcast_if_small(launched), ["item_id", "date_block_num"])
        .join(broadcast_if_small(outlets), "shop_id", "left_semi")
        .groupBy("held_out", "category", "shop_id", "item_id")
        .agg(clip(F.sum("item_cnt_day"), *FORECAST_BOUNDS).alias("y"))
        .groupBy("held_out", "category", "shop_id")
        .agg(F.sum("y").alias("units"), F.sum(F.col("y") * F.col("y")).alias("squares"))
    )
    counts = launched.groupBy("held_out", "category").agg(F.count(F.lit(1)).alias("launches"))
    every_outlet = outlets.agg(F.sort_array(F.collect_set("shop_id")).alias("shops")).first()["shops"]
    cells = counts.withColumn("shop_id", F.explode(F.lit(every_outlet).cast("array<bigint>")))
    return cells.join(sold, ["held_out", "category", "shop_id"], "left").fillna(0.0, ["units", "squares"])


@dataclass(frozen=True)
class LaunchModel:
    """Launch units from a category's and an outlet's mean, by least squares."""

    mean: float
    categories: DataFrame
    outlets: DataFrame
    regression: object | None

    def forecast(self, rows: DataFrame, out: str) -> DataFrame:
        """Adds ``out`` within the forecast bounds; an unfamiliar category or outlet counts as average."""
        if self.regression is None:
            return rows.withColumn(out, F.lit(self.mean))
        raw = models.linear_predict(self.regression, self.encode(rows), "launch_means", "raw")
        return raw.select(*rows.columns, clip("raw", *FORECAST_BOUNDS).alias(out))

    def encode(self, rows: DataFrame) -> DataFrame:
        category, outlet = F.coalesce("category_mean", F.lit(self.mean)), F.coalesce("shop_id_mean", F.lit(self.mean))
        joined = rows.join(broadcast_if_small(self.categories), "category", "left").join(
            broadcast_if_small(self.outlets), "shop_id", "left"
        )
        return joined.select(*rows.columns, F.array(category, outlet, category * outlet).alias("launch_means"))


def fit_launches(cells: DataFrame) -> LaunchModel:
    """Fit on ``launch_cells``. Means are drawn towards the overall mean as if
    ``PRIOR_LAUNCHES`` average launches had been seen. Without launches or units
    every forecast is 0."""
    total = cells.agg(F.sum("units").alias("units"), F.sum("launches").alias("launches")).first()
    mean = float(total["units"]) / total["launches"] if total["launches"] else 0.0

    def means(key: str) -> DataFrame:
        drawn = (F.sum("units") + PRIOR_LAUNCHES * mean) / (F.sum("launches") + PRIOR_LAUNCHES)
        return cells.groupBy(key).agg(drawn.alias(f"{key}_mean"))

    model = LaunchModel(mean, means("category"), means("shop_id"), None)
    if mean == 0.0:
        return model
    rows = model.encode(cells).withColumn("y", F.col("units") / F.col("launches"))
    regression = models.fit_pooled_linear(rows, "launch_means", "y", weight="launches")
    return LaunchModel(mean, model.categories, model.outlets, regression)


def launch_error(model: LaunchModel, cells: DataFrame) -> DataFrame:
    """Mean squared error over all launches of ``cells``, of the model and of its overall mean."""

    def error(f):
        squared = F.col("squares") - 2 * f * F.col("units") + f * f * F.col("launches")
        return F.try_divide(F.sum(squared), F.sum("launches"))

    return model.forecast(cells, "forecast").agg(
        F.coalesce(F.sum("launches"), F.lit(0)).alias("examples"),
        error(F.col("forecast")).alias("model_mse"),
        error(F.lit(model.mean)).alias("mean_mse"),
    )


def cold_start_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next-month units of requested items that never sold, from category and outlet.

    The error on the later launches, of a model fitted on the earlier ones, is
    written below ``out_dir`` beside that of the earlier launches' mean.
    """
    sales = read_table(spark, data_dir, "daily_sales")
    requests = read_table(spark, data_dir, "forecast_requests").select("ID", "shop_id", "item_id")
    products = read_table(spark, data_dir, "products")
    cells = storage.cut_lineage(launch_cells(sales, requests, products), "launches")
    launch_error(fit_launches(cells.where("NOT held_out")), cells.where("held_out")).write.mode("overwrite").parquet(
        f"{out_dir or storage.job_dir(spark, 'cold_start_forecast')}/held_out_error"
    )
    sold = storage.cut_lineage(sales.select("item_id").distinct(), "sold-items")
    cold = requests.join(broadcast_if_small(sold), "item_id", "left_anti")
    return fit_launches(cells).forecast(with_category(cold, products), "item_cnt_month").select(
        "ID", "shop_id", "item_id", "item_cnt_month"
    )


def lookalikes(sales: DataFrame, requests: DataFrame, products: DataFrame) -> DataFrame:
    """(item_id, lookalike_id, similarity) of each requested item without sales."""
    names = products.select(F.col("item_id").alias("id"), F.col("item_name").alias("name"))
    sold = storage.cut_lineage(sales.select(F.col("item_id").alias("id")).distinct(), "sold-items")
    requested = requests.select(F.col("item_id").alias("id")).distinct()
    cold = names.join(requested.join(sold, "id", "left_anti"), "id", "left_semi").distinct()
    matches = most_similar(cold, names.join(sold, "id", "left_semi"))
    return cold.select("id").distinct().join(matches, "id", "left").select(
        F.col("id").alias("item_id"), F.col("match").alias("lookalike_id"), "similarity"
    )


def cold_item_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested item that never sold, the sold item with the most similar name.

    Its sales can stand in for the missing history. Items that share no part of
    their name with any sold item have no look-alike.
    """
    tables = [read_table(spark, data_dir, name) for name in ("daily_sales", "forecast_requests", "products")]
    return storage.finish(spark, lambda: lookalikes(*tables), "lookalikes")
