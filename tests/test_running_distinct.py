"""Distinct counts from stored months, delivered in any order and more than once."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabforge.plans import running_distinct as rd
from tabforge.sources.tables import read_table


def exact(sales):
    rows = [(r["date_block_num"], r["shop_id"], r["item_id"]) for r in sales.select("date_block_num", "shop_id", "item_id").distinct().collect()]
    out = {}
    for month in {m for m, _, _ in rows}:
        own, past = [r for r in rows if r[0] == month], [r for r in rows if r[0] <= month]
        out[month] = [len({i for _, _, i in own}), len({r[1:] for r in own}), len({i for _, _, i in past}), len({r[1:] for r in past})]
    return out


def close(counts, want):
    rows = {r["date_block_num"]: tuple(r)[1:] for r in counts.collect()}
    assert rows.keys() == want.keys()
    assert all(abs(a - b) <= 0.05 * b for month in want for a, b in zip(rows[month], want[month]))


def test_deliveries_in_any_order(spark, odd_dir, scratch):
    sales = read_table(spark, odd_dir, "daily_sales")
    parts = [F.col("date_block_num") >= 20, F.col("date_block_num") < 12, F.col("date_block_num").between(12, 19)]
    rd.store_months(sales.where("date_block_num = 5").limit(3), scratch)  # replaced by the full month below
    for part in [*parts, parts[1]]:
        rd.store_months(sales.where(part), scratch)
    close(rd.stored_counts(spark, scratch), exact(sales))


def test_whole_feed(spark, small_dir, scratch):
    close(rd.running_distinct_counts(spark, small_dir, scratch), exact(read_table(spark, small_dir, "daily_sales")))
