"""Properties: results do not depend on partitioning; totals, present values
and bounds are kept; column functions agree with plain Python."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabforge.functions.binning import threshold_bins
from tabforge.functions.cleaning import clip
from tabforge.functions.forecast import round_half_even, weighted_blend
from tabforge.operators.distributions import right_closed_bin, right_closed_edges
from tabforge.plans import blend, passengers, retail
from tabforge.sources.tables import read_table
from tests.oracle import _rows, _rounded, _sort_key


def _sorted(df):
    return sorted(_rows(df.collect()), key=lambda r: _sort_key(_rounded(r)))


def test_flagship_does_not_depend_on_partitioning(spark, odd_dir):
    want = _sorted(retail.shop_category_revenue(spark, odd_dir))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        got = _sorted(retail.shop_category_revenue(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.files.maxPartitionBytes", old_bytes)
    assert got == want


def test_pivot_keeps_each_pairs_total(spark, odd_dir):
    panel = retail.pivot_panel(spark, odd_dir)
    row_total = sum(F.col(f"m{k}") for k in range(34))
    totals = read_table(spark, odd_dir, "daily_sales").groupBy("shop_id", "item_id").agg(F.sum("item_cnt_day").alias("t"))
    bad = panel.join(totals, ["shop_id", "item_id"]).where(F.abs(row_total - F.col("t")) > 1e-6)
    assert bad.count() == 0
    assert panel.count() == totals.count()


def test_imputation_keeps_present_ages(spark, odd_dir):
    train, test = passengers.load(spark, odd_dir)
    raw = passengers.stack(train, test).select("PassengerId", F.col("Age").alias("raw"))
    out = passengers.impute_age_by_group(spark, odd_dir).join(raw, "PassengerId")
    assert out.where(F.col("raw").isNotNull() & ((F.col("Age") != F.col("raw")) | F.col("imputed"))).count() == 0


def test_blend_lies_within_non_negative_inputs(spark, odd_dir):
    scores = read_table(spark, odd_dir, "blend_scores")
    cols = blend.FORECAST_COLUMNS
    nonneg = scores.where(F.least(*cols) >= 0)
    out = nonneg.select(weighted_blend().alias("b"), F.least(*cols).alias("lo"), F.greatest(*cols).alias("hi"))
    assert out.where((F.col("b") < F.col("lo") - 1e-12) | (F.col("b") > F.col("hi") + 1e-12)).count() == 0


values = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(values)
def test_column_functions_agree_with_python(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x double")
    edges = [16.0, 32.0, 48.0, 64.0]
    rows = df.select(
        "i", "x",
        clip("x", 0.0, 20.0).alias("c"),
        threshold_bins(F.col("x"), edges).alias("t"),
        round_half_even(F.col("x") / 1e6).alias("r"),
    ).collect()
    for r in rows:
        x = r["x"]
        if x is None:
            assert r["c"] is None and r["t"] is None and r["r"] is None
            continue
        assert r["c"] == min(max(x, 0.0), 20.0)
        assert r["t"] == sum(1 for e in edges if x > e)
        assert r["r"] == round(x / 1e6)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(-1e3, 1e3, allow_nan=False), min_size=1, max_size=30))
def test_right_closed_bins_agree_with_python(spark, xs):
    lo, hi = min(xs), max(xs)
    edges = right_closed_edges(lo, hi, 5)
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(right_closed_bin(F.col("x"), edges)).collect()]
    want = [sum(1 for e in edges[1:-1] if x > e) for x in xs]
    assert got == want
    assert all(0 <= b <= 4 for b in got)
    assert math.isclose(edges[-1], hi) or lo == hi
