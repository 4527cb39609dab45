"""Merge delivered months of sales into a stored monthly rollup.

A delivery is every feed line of one or more months. Merging replaces the
stored rows of exactly those months (a dynamic partition overwrite of their
partitions) with the delivery's totals, so redelivering a month is
idempotent and deliveries may arrive in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge import storage
from tabforge.sources.tables import read_table

MERGE_SCHEMA = T.StructType(
    [
        T.StructField("date_block_num", T.IntegerType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_cnt_month", T.DoubleType()),
        T.StructField("line_count", T.LongType()),
    ]
)
KEYS = ["date_block_num", "shop_id", "item_id"]


def delivery_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*KEYS).agg(
        F.sum("item_cnt_day").alias("item_cnt_month"), F.count(F.lit(1)).alias("line_count")
    )


def merge_delivery(sales: DataFrame, months: Sequence[int], path: str) -> None:
    """Replace the stored ``months`` below ``path`` with their totals from ``sales``.

    A month without lines gets one row that is NULL but for the month, which
    ``stored_rollup`` skips: an overwrite leaves months alone that it has no row for.
    """
    if not len(months):
        return
    totals = delivery_totals(sales.where(F.col("date_block_num").isin(list(months))))
    every = sales.sparkSession.createDataFrame([(m,) for m in months], "date_block_num int")
    emptied = every.distinct().join(totals.select("date_block_num").distinct(), "date_block_num", "left_anti")
    totals.unionByName(emptied, allowMissingColumns=True).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("date_block_num").parquet(path)


def stored_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The stored totals of all months."""
    return spark.read.schema(MERGE_SCHEMA).parquet(path).select(*MERGE_SCHEMA.names).where("line_count IS NOT NULL")


def rollup_month_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed in two deliveries, the later months first, then deliver the last
    and the first month again; the stored table equals the full rollup."""
    path = f"{out_dir or storage.job_dir(spark, 'rollup_month_merge')}/rollup"
    sales = read_table(spark, data_dir, "daily_sales")
    months = sorted(r[0] for r in sales.select("date_block_num").distinct().collect() if r[0] is not None)
    if not months:
        return spark.createDataFrame([], MERGE_SCHEMA)
    half = len(months) // 2
    for delivered in (months[half:], months[:half], months[-1:], months[:1]):
        merge_delivery(sales, delivered, path)
    return stored_rollup(spark, path)


ROLLUP_MONTH_MERGE_SQL = """
SELECT date_block_num, shop_id, item_id, SUM(item_cnt_day) AS item_cnt_month, COUNT(*) AS line_count
FROM daily_sales WHERE date_block_num IS NOT NULL GROUP BY date_block_num, shop_id, item_id
"""
