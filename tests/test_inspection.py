"""Inspection reports against reference SQL on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabforge.plans import inspection as ins
from tests.oracle import assert_matches_sql, duck

CASES = [
    (ins.invalid_sales_rows, ins.INVALID_SALES_ROWS_SQL),
    (ins.parse_sale_dates, ins.PARSE_SALE_DATES_SQL),
    (ins.peer_price_means, ins.PEER_PRICE_MEANS_SQL),
    (ins.late_arrival_report, ins.LATE_ARRIVAL_REPORT_SQL),
    (ins.distinct_request_values, ins.DISTINCT_REQUEST_VALUES_SQL),
    (ins.column_extremes, ins.COLUMN_EXTREMES_SQL),
    (ins.distinct_counts, ins.DISTINCT_COUNTS_SQL),
    (ins.box_stats, ins.BOX_STATS_SQL),
    (ins.sigma_bounds, ins.SIGMA_BOUNDS_SQL),
    (ins.restrict_training_domain, ins.RESTRICT_TRAINING_DOMAIN_SQL),
    (ins.compare_cardinality, ins.COMPARE_CARDINALITY_SQL),
    (ins.calendar_counts, ins.CALENDAR_COUNTS_SQL),
    (ins.group_mean_ci, ins.GROUP_MEAN_CI_SQL),
    (ins.sales_correlation_matrix, ins.SALES_CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_inspection_matches_reference_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql, rel=1e-7, abs_tol=1e-7)


def test_restriction_reports_outlets_and_items_on_each_side(spark, odd_dir, scratch):
    ins.restrict_training_domain(spark, odd_dir, scratch).count()
    assert_matches_sql(spark.read.parquet(f"{scratch}/cardinality"), odd_dir, ins.COMPARE_CARDINALITY_SQL)


def test_approx_distinct_within_five_percent(spark, odd_dir):
    exact = ins.distinct_counts(spark, odd_dir).first().asDict()
    approx = ins.approx_distinct_counts(spark, odd_dir).first().asDict()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, (k, v, approx[k])


def test_approx_quantiles_rank_error(spark, odd_dir):
    con = duck(odd_dir)
    prices = sorted(r[0] for r in con.execute("SELECT item_price FROM daily_sales WHERE item_price IS NOT NULL").fetchall())
    n = len(prices)
    rows = ins.approx_price_quantiles(spark, odd_dir).collect()
    assert [r["p"] for r in rows] == ins.QUANTILE_PROBABILITIES
    for r in rows:
        below_eq = sum(1 for x in prices if x <= r["value"])
        above_eq = sum(1 for x in prices if x >= r["value"])
        assert r["value"] in set(prices)
        assert below_eq >= (r["p"] - 0.01) * n and above_eq >= (1 - r["p"] - 0.01) * n


def test_strict_dates_fail_on_malformed(spark, odd_dir):
    from tabforge.sources.tables import read_table

    sales = read_table(spark, odd_dir, "daily_sales")
    with pytest.raises(Exception):
        ins.sale_date_parts(sales, strict=True).agg(F.count("sale_date")).collect()


@pytest.mark.parametrize("job,sql", [(ins.item_price_history, ins.ITEM_PRICE_HISTORY_SQL),
                                     (ins.sales_lifecycle, ins.SALES_LIFECYCLE_SQL)], ids=["price", "lifecycle"])
def test_price_and_lifecycle_reports(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql, rel=1e-7, abs_tol=1e-7)
