"""Retail jobs against reference SQL on the sample tables and the odd tables."""

from __future__ import annotations

import pytest

from tabforge.plans import demand_reports as reports
from tabforge.plans import demand_reports_sql as reports_sql
from tabforge.plans import retail
from tests.oracle import assert_matches_sql

CASES = [
    (retail.shop_category_revenue, retail.SHOP_CATEGORY_REVENUE_SQL),
    (retail.sales_star_join, retail.SALES_STAR_JOIN_SQL),
    (retail.price_repair, retail.PRICE_REPAIR_SQL),
    (retail.clean_sales, retail.CLEAN_SALES_SQL),
    (retail.monthly_rollup, retail.MONTHLY_ROLLUP_SQL),
    (retail.monthly_revenue, retail.MONTHLY_REVENUE_SQL),
    (retail.monthly_shop_revenue, retail.MONTHLY_SHOP_REVENUE_SQL),
    (retail.monthly_category_revenue, retail.MONTHLY_CATEGORY_REVENUE_SQL),
    (retail.peak_revenue_groups, retail.PEAK_REVENUE_GROUPS_SQL),
    (retail.pivot_panel, retail.PIVOT_PANEL_SQL),
    (retail.item_revenue_ranking, retail.ITEM_REVENUE_RANKING_SQL),
    (retail.sales_without_repeats, retail.SALES_WITHOUT_REPEATS_SQL),
    (retail.request_star_join, retail.REQUEST_STAR_JOIN_SQL),
    (reports.cleaning_audit, reports_sql.CLEANING_AUDIT_SQL),
    (reports.forecast_revenue_outlook, reports_sql.FORECAST_REVENUE_OUTLOOK_SQL),
    (reports.outlet_item_seasonality, reports_sql.OUTLET_ITEM_SEASONALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_retail_matches_reference_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_flagship_on_sample(spark, small_dir):
    assert_matches_sql(retail.shop_category_revenue(spark, small_dir), small_dir, retail.SHOP_CATEGORY_REVENUE_SQL)


def test_dimension_hygiene_matches_reference_sql(spark, odd_dir, small_dir):
    from tabforge.plans import dimensions as dm

    for data_dir in (odd_dir, small_dir):
        assert_matches_sql(dm.outlet_canonical_ids(spark, data_dir), data_dir, dm.OUTLET_CANONICAL_IDS_SQL)
        assert_matches_sql(dm.product_name_duplicates(spark, data_dir), data_dir, dm.PRODUCT_NAME_DUPLICATES_SQL)
    assert_matches_sql(dm.canonical_shop_revenue(spark, odd_dir), odd_dir, dm.CANONICAL_SHOP_REVENUE_SQL)


def test_outlet_key_merges_temporary_and_blank_variants(spark):
    from pyspark.sql import functions as F

    from tabforge.plans import dimensions as dm

    # Made-up outlet names for the test.
    names = ['!Город ТЦ "Мега" (врем.)', 'Город ТЦ "Мега"', "Город  ул. Ленина, 5 ", "Город ул. Ленина, 5"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = [r[0] for r in df.select(dm.outlet_name_key(F.col("n"))).collect()]
    assert keys[0] == keys[1] and keys[2] == keys[3] and keys[0] != keys[2]


def test_repaired_lines_meet_the_limits_with_their_new_price(spark):
    from tabforge.plans.cleaning_steps import CLEANED, JOINED, month_item_totals

    lines = spark.createDataFrame(
        [
            (1, 1, 0, 10.0, 2.0), (1, 1, 0, 20.0, -1.0), (1, 1, 0, -1.0, 3.0),  # repaired to 15
            (1, 2, 0, 200000.0, 1.0), (1, 2, 0, -1.0, 1.0),  # the new price is over the limit
            (1, 3, 0, -1.0, 1.0), (1, 3, 0, None, 1.0),  # no valid price at all
        ],
        "shop_id long, item_id long, date_block_num int, item_price double, item_cnt_day double",
    )
    rows = {r.item_id: r for r in month_item_totals(lines, [JOINED, CLEANED]).collect()}
    assert [tuple(map(float, rows[i].quantity_trimmed)) for i in (1, 2, 3)] == [(3, 5, 65), (0, 0, 0), (0, 0, 0)]
    assert [tuple(map(float, rows[i].joined)) for i in (1, 2, 3)] == [(3, 4, -3), (2, 2, 199999), (2, 2, -1)]


def test_audit_totals_items_singly_only_for_negative_prices(spark, monkeypatch):
    from tabforge.plans import cleaning_steps, demand_reports
    from tabforge.plans.retail import RetailTables

    lines = [(0, 1, item, 10.0, 2.0) for item in range(50)] + [(0, 1, 3, -1.0, 1.0), (0, 9, 4, 10.0, 1.0), (0, 1, 5, None, -1.0)]
    sales = spark.createDataFrame(
        lines, "date_block_num int, shop_id long, item_id long, item_price double, item_cnt_day double")
    tables = RetailTables(
        sales=sales,
        products=spark.range(50).selectExpr("id AS item_id", "7L AS item_category_id", "'x' AS item_name"),
        categories=spark.sql("SELECT 7L AS item_category_id, 'c' AS item_category_name"),
        outlets=spark.sql("SELECT 1L AS shop_id, 's' AS shop_name"),
    )
    groups, totals = [], cleaning_steps.month_item_totals

    def counting(*args):
        found = totals(*args)
        groups.append(found.count())
        return found

    monkeypatch.setattr(cleaning_steps, "month_item_totals", counting)
    got = {r.step: (r.lines, r.units, float(r.revenue)) for r in demand_reports.audit_cleaning(tables).collect()}
    assert sorted(groups) == [1, 2]
    assert got == {0: (53, 101.0, 1009.0), 1: (52, 100.0, 999.0), 2: (52, 100.0, 1010.0), 3: (52, 101.0, 1010.0),
                   4: (51, 101.0, 1010.0), 5: (51, 101.0, 1010.0)}
