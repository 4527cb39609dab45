"""Sales feed ingest: typed read, validation, quarantine, month-partitioned output.

Validation rejects a line when a key (shop_id, item_id, item_cnt_day,
date_block_num) is NULL or when its date text is not a real day-first date.
Everything else -- odd prices, returns, outliers, unknown items, repeats --
passes unchanged for the cleaning jobs to handle. Accepted lines are written
partitioned by month, so a month filter reads only its own files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge import storage
from tabforge.functions.dates import parse_day_first
from tabforge.plans.retail import SALES_COLUMNS
from tabforge.sources.tables import read_table

ACCEPTED_COLUMNS = ["sale_date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day", "loaded_at"]
ACCEPTED_SCHEMA = (
    "sale_date date, shop_id bigint, item_id bigint, item_price double, item_cnt_day double, loaded_at timestamp, "
    "date_block_num int"
)
KEYS = ["shop_id", "item_id", "item_cnt_day", "date_block_num"]


def rejection_reason(sale_date: Column) -> Column:
    """Reason code of a rejected line, NULL for an accepted one."""
    reason = None
    for k in KEYS:
        cond = F.col(k).isNull()
        reason = F.when(cond, F.lit(f"null_{k}")) if reason is None else reason.when(cond, F.lit(f"null_{k}"))
    return reason.when(sale_date.isNull(), F.lit("bad_date"))


def tag_lines(sales: DataFrame) -> DataFrame:
    """Feed lines with their parsed sale_date and rejection reason."""
    d = parse_day_first("date")
    return sales.select(*SALES_COLUMNS, d.alias("sale_date")).withColumn("reason", rejection_reason(F.col("sale_date")))


def accepted(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull()).select(*SALES_COLUMNS, "reason")


def ingest(sales: DataFrame, out_dir: str) -> None:
    """Write accepted lines by month and rejects to quarantine, replacing earlier output."""
    tagged = tag_lines(sales)
    accepted(tagged).write.mode("overwrite").partitionBy("date_block_num").parquet(f"{out_dir}/accepted")
    rejected(tagged).write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def read_accepted(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted lines written below ``out_dir``, also if there are none."""
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(f"{out_dir}/accepted").select(*ACCEPTED_COLUMNS)


def sales_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the feed, quarantine rejects and write accepted lines by month."""
    base = out_dir or storage.job_dir(spark, "sales_ingest")
    ingest(read_table(spark, data_dir, "daily_sales"), base)
    return read_accepted(spark, base)


_DATE_OK = r"regexp_full_match(date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')"

SALES_INGEST_SQL = f"""
WITH p AS (SELECT *, CASE WHEN {_DATE_OK} THEN try_strptime(date, '%d.%m.%Y')::DATE END AS sale_date FROM daily_sales)
SELECT sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day, loaded_at FROM p
WHERE sale_date IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL AND item_cnt_day IS NOT NULL
  AND date_block_num IS NOT NULL
"""
