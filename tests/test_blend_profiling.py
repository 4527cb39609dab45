"""Blend, profile and CSV jobs against reference SQL and exact round trips."""

from __future__ import annotations

import pytest

from tabforge.plans import blend as bl
from tabforge.plans import profiling as pr
from tests.oracle import assert_matches_sql

CASES = [
    (bl.score_correlation_matrix, bl.SCORE_CORRELATION_MATRIX_SQL),
    (bl.mean_correlation_report, bl.MEAN_CORRELATION_SQL),
    (bl.correlation_tiers_report, bl.CORRELATION_TIERS_SQL),
    (bl.clip_forecasts, bl.CLIP_FORECASTS_SQL),
    (bl.forecast_blend, bl.BLEND_SQL),
    (bl.submission_csv_write, bl.BLEND_SQL),
    (bl.submission_coverage_check, bl.SUBMISSION_COVERAGE_CHECK_SQL),
    (pr.table_info, pr.TABLE_INFO_SQL),
    (pr.null_counts, pr.NULL_COUNTS_SQL),
    (pr.table_profile_report, pr.TABLE_PROFILE_REPORT_SQL),
    (pr.passenger_profile_report, pr.PASSENGER_PROFILE_REPORT_SQL),
    (pr.csv_roundtrip_scan, pr.CSV_ROUNDTRIP_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql, rel=1e-7, abs_tol=1e-7)


def test_tier_weights_sum_to_one(spark, odd_dir):
    rows = bl.blend_tier_weights_report(spark, odd_dir).collect()
    assert len(rows) == 10
    assert abs(sum(r["weight"] for r in rows) - 1.0) < 1e-12
    assert sorted(r["tier"] for r in rows) == [1, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_blend_edge_cases(spark):
    cols = {f"p{k}": float(k) for k in range(10)}
    df = spark.createDataFrame([(1, *cols.values()), (2, *([-2.0] * 10)), (3, *([None] + [1.0] * 9))],
                               "ID long, " + ", ".join(f"p{k} double" for k in range(10)))
    got = {r["ID"]: r["item_cnt_month"] for r in bl.blend(df).collect()}
    assert abs(got[1] - 1.308160) < 1e-6
    assert got[2] == 2.0
    assert got[3] is None


def test_csv_keeps_quotes_blanks_and_empty_strings(spark, scratch):
    from tabforge.sources.csv_io import read_csv, write_csv
    from pyspark.sql import types as T

    # Made-up rows for the test: quotes, commas, Cyrillic text, blanks, NULL and an empty string.
    rows = [("A \"b\", c", 1), ("Склад  ", 2), (None, 3), ("", 4), (" lead", 5)]
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.LongType())])
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{scratch}/t")
    back = {r["id"]: r["name"] for r in read_csv(spark, f"{scratch}/t", schema).collect()}
    assert back == {i: n for n, i in rows}
    with pytest.raises(ValueError):
        write_csv(df, scratch, inputs=(f"{scratch}/t",))
