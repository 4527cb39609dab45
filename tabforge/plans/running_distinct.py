"""Distinct items and outlet-item pairs per month and to date, from stored sketches.

Each month of the feed is kept as two small sketches of fixed size. Sketches merge,
so the numbers to date come from the stored months alone, and a new delivery never
needs the lines of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge import storage
from tabforge.operators.profile import distinct_sketch
from tabforge.sources.tables import read_table

SKETCHES = "items binary, pairs binary, date_block_num int"


def store_months(sales: DataFrame, path: str) -> None:
    """Adds the delivered months to the sketches below ``path``, or replaces them.

    ``sales`` holds all lines of one or more months; other months stay as they are.
    """
    pairs = sales.select("date_block_num", "item_id", F.concat_ws(":", "shop_id", "item_id").alias("pair"))
    sketches = pairs.groupBy("date_block_num").agg(
        distinct_sketch("item_id").alias("items"), distinct_sketch("pair").alias("pairs"))
    sketches.select("items", "pairs", "date_block_num").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("date_block_num").parquet(path)


def stored_counts(spark: SparkSession, path: str) -> DataFrame:
    """Estimates per stored month: its own distinct items and pairs, and those of all
    months up to it together. The window spans one row per month."""
    to_date = Window.orderBy("date_block_num").rowsBetween(Window.unboundedPreceding, 0)
    return spark.read.schema(SKETCHES).parquet(path).select(
        "date_block_num",
        *[F.hll_sketch_estimate(c).alias(c) for c in ("items", "pairs")],
        *[F.hll_sketch_estimate(F.hll_union_agg(c).over(to_date)).alias(f"{c}_to_date") for c in ("items", "pairs")],
    )


def running_distinct_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Takes all months of the feed as delivered and returns the counts so far."""
    path = f"{out_dir or storage.job_dir(spark, 'running_distinct_counts')}/months"
    store_months(read_table(spark, data_dir, "daily_sales"), path)
    return stored_counts(spark, path)
