"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabforge.functions.cleaning import line_revenue
from tabforge.plans import forecasting, ingest
from tabforge.plans import rollup_merge as rm
from tabforge.sources.tables import read_table
from tabforge.streaming import jobs
from tabforge.streaming.totals import latest_totals, write_totals
from tests.oracle import _rows, _rounded, _sort_key, assert_matches_sql


def _same(a, b):
    ra = sorted(_rows(a.collect()), key=lambda r: _sort_key(_rounded(r)))
    rb = sorted(_rows(b.collect()), key=lambda r: _sort_key(_rounded(r)))
    assert len(ra) == len(rb)
    assert ra == rb


@pytest.fixture()
def split_feed(odd_dir, scratch):
    """The odd feed sorted by load time and cut into three files, released one at a time."""
    table = pq.read_table(os.path.join(odd_dir, "daily_sales.parquet")).sort_by("loaded_at")
    src = os.path.join(scratch, "src")
    os.makedirs(os.path.join(src, "daily_sales.parquet"))
    for name in ["forecast_requests", "products", "outlets", "product_categories"]:
        pq.write_table(pq.read_table(os.path.join(odd_dir, f"{name}.parquet")), os.path.join(src, f"{name}.parquet"))
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]

    def release(k):
        pq.write_table(table.slice(cuts[k], cuts[k + 1] - cuts[k]),
                       os.path.join(src, "daily_sales.parquet", f"part-{k}.parquet"))

    return src, release


def _expected_rollup(spark, data_dir):
    sales = read_table(spark, data_dir, "daily_sales")
    return sales.groupBy("date_block_num", "shop_id", "item_id").agg(
        F.sum("item_cnt_day").alias("item_cnt_month"),
        F.sum(F.coalesce(line_revenue("item_price", "item_cnt_day"), F.lit(0).cast("decimal(29,2)"))).alias("revenue"),
    )


def _sold(day, shop, units, price, loaded):
    return {"date": day, "date_block_num": 0, "shop_id": shop, "item_id": 1, "item_price": price,
            "item_cnt_day": units, "loaded_at": dt.datetime.fromisoformat(loaded + "+00:00")}


def test_rollup_stream_survives_restart(spark, split_feed, scratch, odd_dir):
    src, release = split_feed
    out = os.path.join(scratch, "out")
    release(0)
    jobs.monthly_rollup_stream(spark, src, out_dir=out).count()
    release(1)
    release(2)
    final = jobs.monthly_rollup_stream(spark, src, out_dir=out)
    _same(final, _expected_rollup(spark, odd_dir))
    again = jobs.monthly_rollup_stream(spark, src, out_dir=out)
    _same(again, _expected_rollup(spark, odd_dir))


def test_history_stream_survives_restart(spark, split_feed, scratch, odd_dir):
    src, release = split_feed
    out = os.path.join(scratch, "out")
    release(0)
    jobs.request_history_stream(spark, src, out_dir=out).count()
    release(1)
    release(2)
    final = jobs.request_history_stream(spark, src, out_dir=out)
    want = forecasting.demand_panel_build(spark, odd_dir, out_dir=os.path.join(scratch, "panel")).select(
        "ID", "shop_id", "item_id", "history"
    )
    _same(final, want)


def test_ingest_stream_equals_batch_across_restart(spark, split_feed, scratch, odd_dir):
    src, release = split_feed
    out = os.path.join(scratch, "out")
    release(0)
    jobs.sales_ingest_stream(spark, src, out_dir=out).count()
    release(1)
    release(2)
    final = jobs.sales_ingest_stream(spark, src, out_dir=out)
    batch = ingest.sales_ingest(spark, odd_dir, out_dir=os.path.join(scratch, "batch"))
    _same(final, batch)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert final.count() + quarantine.count() == read_table(spark, odd_dir, "daily_sales").count()


def test_closed_months_count_lines_by_their_own_arrival(spark, scratch):
    """Equal load times on both sides of a file border, a restart and late lines."""
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(os.path.join(src, "daily_sales.parquet"))
    files = [
        [_sold("05.01.2021", 1, 2.0, 10.0, "2021-01-06T00:00:00"), _sold("06.01.2021", 1, 1.0, 10.0, "2021-01-07T00:00:00")],
        [_sold("06.01.2021", 1, 4.0, 10.0, "2021-01-07T00:00:00"), _sold("07.01.2021", 1, 1.0, None, "2021-01-06T12:00:00")],
        [_sold("09.02.2021", 2, 3.0, 1.5, "2021-02-10T00:00:00"), _sold("31.01.2021", 1, 9.0, 10.0, "2021-02-08T00:00:00"),
         _sold("31.01.2021", 3, 9.0, 10.0, "2021-02-09T00:00:00"), _sold("31.13.2021", 1, 9.0, 10.0, "2021-02-09T00:00:00")],
    ]
    january, february = dt.date(2021, 1, 1), dt.date(2021, 2, 1)
    want = [
        {(january, 1, 3.0, 30, 0)},
        {(january, 1, 8.0, 70, 0)},
        {(january, 1, 8.0, 70, 1), (january, 3, 0.0, 0, 1), (february, 2, 3.0, 4.5, 0)},
    ]
    schema = pa.schema([("date", pa.string()), ("date_block_num", pa.int32()), ("shop_id", pa.int64()), ("item_id", pa.int64()),
                        ("item_price", pa.float64()), ("item_cnt_day", pa.float64()), ("loaded_at", pa.timestamp("us", "UTC"))])
    for i, rows in enumerate(files):
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(src, "daily_sales.parquet", f"part-{i}.parquet"))
        got = {tuple(r) for r in jobs.closed_month_revenue(spark, src, out_dir=out).collect()}
        assert got == want[i]
    closed = spark.read.parquet(os.path.join(out, "closed")).select("sale_month").distinct().collect()
    assert [r[0] for r in closed] == [january]


def test_latest_batch_wins_and_a_replay_replaces_its_own(spark, scratch):
    write, path = write_totals(os.path.join(scratch, "totals")), os.path.join(scratch, "totals")
    assert latest_totals(spark, path, jobs.HISTORY_SCHEMA, jobs.ROLLUP_KEYS).count() == 0
    batches = [[(0, 1, 1, 5.0), (0, 2, 1, 6.0), (None, 2, None, 1.0)], [(0, 1, 1, 7.0), (None, 2, None, None)], []]
    for batch_id, rows in [*enumerate(batches), (1, batches[1]), (10, [(0, 2, 1, 8.0)])]:
        write(spark.createDataFrame(rows, jobs.HISTORY_SCHEMA), batch_id)
    got = latest_totals(spark, path, jobs.HISTORY_SCHEMA, jobs.ROLLUP_KEYS).collect()
    assert {tuple(r) for r in got} == {(0, 1, 1, 7.0), (0, 2, 1, 8.0), (None, 2, None, None)} and len(got) == 3


def test_emptied_month_loses_its_rows(spark, scratch):
    sales = spark.createDataFrame([(0, 1, 1, 5.0), (1, 1, 1, 6.0)], jobs.HISTORY_SCHEMA).withColumnRenamed(
        "item_cnt_month", "item_cnt_day")
    rm.merge_delivery(sales, [0, 1], f"{scratch}/rollup")
    rm.merge_delivery(sales.where("date_block_num = 1"), [0], f"{scratch}/rollup")
    assert [tuple(r) for r in rm.stored_rollup(spark, f"{scratch}/rollup").collect()] == [(1, 1, 1, 6.0, 1)]


def test_ingest_without_an_accepted_line(spark, scratch):
    pq.write_table(pa.table({"date": ["x"], "date_block_num": pa.array([0], pa.int32()), "shop_id": [1], "item_id": [1],
                             "item_price": [1.0], "item_cnt_day": [1.0],
                             "loaded_at": pa.array([0], pa.timestamp("us", "UTC"))}),
                   os.path.join(scratch, "daily_sales.parquet"))
    assert ingest.sales_ingest(spark, scratch, out_dir=os.path.join(scratch, "out")).count() == 0


def test_batch_ingest_rerun_replaces_output(spark, odd_dir, scratch):
    first = ingest.sales_ingest(spark, odd_dir, out_dir=scratch).count()
    second = ingest.sales_ingest(spark, odd_dir, out_dir=scratch).count()
    assert first == second
    parts = [p for p in os.listdir(os.path.join(scratch, "accepted")) if p.startswith("date_block_num=")]
    assert len(parts) == 34


def test_month_merge_is_idempotent_in_any_order(spark, odd_dir, scratch):
    sales, path = read_table(spark, odd_dir, "daily_sales"), os.path.join(scratch, "rollup")
    for months in [[5], [33], [0], [5], [12], [m for m in range(34) if m not in (5, 33, 0, 12)], [33]]:
        rm.merge_delivery(sales, months, path)
    assert_matches_sql(rm.stored_rollup(spark, path), odd_dir, rm.ROLLUP_MONTH_MERGE_SQL)
    assert_matches_sql(rm.rollup_month_merge(spark, odd_dir, out_dir=os.path.join(scratch, "job")), odd_dir,
                       rm.ROLLUP_MONTH_MERGE_SQL)
