"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from tabforge.plans import inspection, passengers, retail


def _plan(df) -> str:
    """Executed plan text with scan metadata (pushed filters) in full."""
    conf = df.sparkSession.conf
    old = conf.get("spark.sql.maxMetadataStringLength")
    conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.maxMetadataStringLength", old)


def test_flagship_pushes_filters_and_broadcasts_dimensions(spark, small_dir):
    plan = _plan(retail.shop_category_revenue(spark, small_dir))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") == 3
    assert "GreaterThan(item_price,0.0)" in plan
    assert "LessThan(item_price,100000.0)" in plan
    assert "LessThan(item_cnt_day,1000.0)" in plan


def test_price_repair_does_not_shuffle_the_feed(spark, small_dir):
    plan = _plan(retail.clean_sales(spark, small_dir))
    semi_joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)
    assert "GreaterThan(item_price,0.0)" in plan


def test_cleaning_joins_each_dimension_once(spark, small_dir):
    plan = _plan(retail.clean_sales(spark, small_dir))
    for dimension in ("products", "product_categories", "outlets"):
        assert len([x for x in plan.splitlines() if "FileScan" in x and f"/{dimension}.parquet" in x]) == 1, dimension


def test_monthly_rollup_scans_and_shuffles_the_feed_once(spark, small_dir):
    plan = _plan(retail.monthly_rollup(spark, small_dir))
    assert len([line for line in plan.splitlines() if "FileScan" in line and "daily_sales" in line]) == 1
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "job",
    [
        retail.clean_sales,
        retail.peak_revenue_groups,
        retail.pivot_panel,
        inspection.invalid_sales_rows,
        inspection.sales_correlation_matrix,
        inspection.calendar_counts,
        passengers.passenger_feature_table,
        passengers.target_rate,
        passengers.describe_categorical,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
