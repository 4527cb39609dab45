"""Streaming jobs over the daily feed.

Every job keeps its progress (source offsets and aggregation state) in a
checkpoint folder under the session's shared checkpoint root and writes
through an exactly-once or idempotent sink, so a stop and restart resumes
where it left off without losing or double-counting lines. Jobs run with an
``availableNow`` trigger by default: they process everything present and
stop; a scheduler can rerun them, or ``trigger`` can be set for a continuous
run.

For large state, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider before the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge import storage
from tabforge.functions.cleaning import line_revenue
from tabforge.functions.dates import parse_day_first, utc_midnight_micros
from tabforge.operators.sizing import broadcast_if_small
from tabforge.plans import ingest
from tabforge.plans.forecasting import request_history
from tabforge.sources.tables import read_table
from tabforge.streaming.sources import table_stream
from tabforge.streaming.totals import latest_totals, write_totals

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("date_block_num", T.IntegerType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_cnt_month", T.DoubleType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
    ]
)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("date_block_num", T.IntegerType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_cnt_month", T.DoubleType()),
    ]
)
ROLLUP_KEYS = ["date_block_num", "shop_id", "item_id"]


def _run(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def monthly_rollup_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep units and revenue per (month, outlet, item) current as lines stream in.

    Raw values, no cleaning: returns net, a NULL price adds nothing to revenue
    while its quantity counts, and a late line updates its own month whenever
    it arrives. The streaming aggregate's state holds the running totals, and
    each micro-batch stores those that it changed.
    """
    base = out_dir or storage.job_dir(spark, "monthly_rollup_stream")
    lines = table_stream(spark, data_dir, "daily_sales", max_files_per_trigger)
    totals = lines.groupBy(*ROLLUP_KEYS).agg(
        F.sum("item_cnt_day").alias("item_cnt_month"),
        F.sum(F.coalesce(line_revenue("item_price", "item_cnt_day"), F.lit(0).cast("decimal(29,2)"))).alias("revenue"),
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(write_totals(f"{base}/rollup"))
    )
    _run(writer, trigger)
    return latest_totals(spark, f"{base}/rollup", ROLLUP_SCHEMA, ROLLUP_KEYS)


def request_history_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each requested pair's 34-month history current as lines stream in.

    Lines of pairs nobody requested are dropped by a stream-static semi-join
    before the aggregate; the histories are assembled from the monthly totals
    on demand.
    """
    base = out_dir or storage.job_dir(spark, "request_history_stream")
    requests = read_table(spark, data_dir, "forecast_requests")
    pairs = broadcast_if_small(requests.select("shop_id", "item_id").distinct())
    lines = table_stream(spark, data_dir, "daily_sales", max_files_per_trigger)
    totals = (
        lines.join(pairs, ["shop_id", "item_id"], "left_semi")
        .groupBy(*ROLLUP_KEYS)
        .agg(F.sum("item_cnt_day").alias("item_cnt_month"))
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(write_totals(f"{base}/monthly"))
    )
    _run(writer, trigger)
    monthly = latest_totals(spark, f"{base}/monthly", HISTORY_SCHEMA, ROLLUP_KEYS).withColumnRenamed("item_cnt_month", "item_cnt_day")
    return request_history(monthly, requests).select("ID", "shop_id", "item_id", "history")


def sales_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate the feed as it streams in: accepted lines appended by month,
    rejects to quarantine with a reason.

    Two file-sink queries share the validation; a file sink commits each
    micro-batch in its own log, so readers see every line exactly once even
    across restarts.
    """
    base = out_dir or storage.job_dir(spark, "sales_ingest_stream")
    tagged = ingest.tag_lines(table_stream(spark, data_dir, "daily_sales", max_files_per_trigger))
    _run(
        ingest.accepted(tagged)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("date_block_num")
        .option("path", f"{base}/accepted")
        .option("checkpointLocation", f"{base}/checkpoint_accepted"),
        trigger,
    )
    _run(
        ingest.rejected(tagged)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{base}/quarantine")
        .option("checkpointLocation", f"{base}/checkpoint_quarantine"),
        trigger,
    )
    return ingest.read_accepted(spark, base)


# -------------------------------------------------------- closed-month revenue

MONTH_TOTALS = T.StructType(
    [
        T.StructField("sale_month", T.DateType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("units", T.DoubleType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
        T.StructField("dropped_lines", T.LongType()),
        T.StructField("closes_us", T.LongType()),
        T.StructField("newest_us", T.LongType()),
    ]
)
RESULT_COLUMNS = ["sale_month", "shop_id", "units", "revenue", "dropped_lines"]


def month_totals(lines: DataFrame, grace_days: int) -> DataFrame:
    """Per (sale month, outlet): units and revenue of the lines that arrived
    before the month's cutoff, the number of later lines, the cutoff and the
    newest arrival. Lines whose date does not parse are left out."""
    d = parse_day_first("date")
    month = F.trunc("d", "month")
    parsed = lines.select(d.alias("d"), "shop_id", "item_cnt_day", "item_price", "loaded_at").where("d IS NOT NULL")
    keyed = parsed.select(
        month.alias("sale_month"),
        "shop_id",
        F.col("item_cnt_day").alias("qty"),
        line_revenue("item_price", "item_cnt_day").alias("rev"),
        F.unix_micros("loaded_at").alias("loaded_us"),
        utc_midnight_micros(F.date_add(F.add_months(month, 1), grace_days)).alias("closes_us"),
    )
    on_time = F.col("loaded_us") < F.col("closes_us")
    nothing = F.lit(0).cast("decimal(38,2)")
    return keyed.groupBy("sale_month", "shop_id").agg(
        F.coalesce(F.sum(F.when(on_time, F.col("qty"))), F.lit(0.0)).alias("units"),
        F.coalesce(F.sum(F.when(on_time, F.col("rev"))).cast("decimal(38,2)"), nothing).alias("revenue"),
        F.sum(F.when(on_time, 0).otherwise(1)).alias("dropped_lines"),
        F.max("closes_us").alias("closes_us"),
        F.max("loaded_us").alias("newest_us"),
    )


def _publish_months(spark: SparkSession, base: str):
    """Sink that keeps the totals and publishes each month once, on its close."""
    published = T.StructType([*MONTH_TOTALS.fields, T.StructField("batch", T.LongType())])

    def write(totals: DataFrame, batch_id: int) -> None:
        totals.write.mode("overwrite").parquet(f"{base}/totals")
        rows = spark.read.schema(MONTH_TOTALS).parquet(f"{base}/totals")
        newest = rows.agg(F.max("newest_us")).first()[0]
        closed = rows.where(F.col("closes_us") <= F.lit(newest))
        if storage.path_exists(spark, f"{base}/closed"):
            before = spark.read.schema(published).parquet(f"{base}/closed").where(F.col("batch") < batch_id)
            closed = closed.join(before.select("sale_month").distinct(), "sale_month", "left_anti")
        closed.select(*MONTH_TOTALS.names).write.mode("overwrite").parquet(f"{base}/closed/batch={batch_id}")

    return write


def closed_month_revenue(spark: SparkSession, data_dir: str, grace_days: int = 7, out_dir: str | None = None,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly revenue per outlet counting only lines that arrive before the
    month's end plus ``grace_days``; later lines are dropped and counted.

    A streaming aggregate holds one row of state per month and outlet, and a
    line's own arrival time alone decides whether it counts, so neither the
    order nor the size of micro-batches matters. Once the newest arrival has
    passed a month's cutoff, the month's rows are published below ``closed``
    in the output folder, once; a replayed micro-batch replaces what it had
    published. The result has every month so far, with the late lines counted
    after its close.
    """
    base = out_dir or storage.job_dir(spark, "closed_month_revenue")
    lines = table_stream(spark, data_dir, "daily_sales", max_files_per_trigger)
    writer = (
        month_totals(lines, grace_days).writeStream.outputMode("complete")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(_publish_months(spark, base))
    )
    _run(writer, trigger)
    if not storage.path_exists(spark, f"{base}/totals"):
        return spark.createDataFrame([], MONTH_TOTALS).select(*RESULT_COLUMNS)
    return spark.read.schema(MONTH_TOTALS).parquet(f"{base}/totals").select(*RESULT_COLUMNS)
