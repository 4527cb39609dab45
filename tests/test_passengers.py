"""Passenger jobs: reference SQL where it can state the result, brute force elsewhere."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tabforge.plans import passengers as ps
from tests.oracle import assert_matches_sql, duck

CASES = [
    (ps.impute_age_by_group, ps.IMPUTE_AGE_BY_GROUP_SQL),
    (ps.passenger_feature_table, ps.PASSENGER_FEATURE_TABLE_SQL),
    (ps.one_hot_passengers, ps.ONE_HOT_PASSENGERS_SQL),
    (ps.assemble_passenger_features, ps.ASSEMBLE_PASSENGER_FEATURES_SQL),
    (ps.passenger_preview, ps.PASSENGER_PREVIEW_SQL),
    (ps.target_rate, ps.TARGET_RATE_SQL),
    (ps.value_shares, ps.VALUE_SHARES_SQL),
    (ps.describe_numeric, ps.DESCRIBE_NUMERIC_SQL),
    (ps.describe_categorical, ps.DESCRIBE_CATEGORICAL_SQL),
    (ps.attach_baseline_predictions, ps.ATTACH_BASELINE_PREDICTIONS_SQL),
    (ps.prediction_agreement, ps.PREDICTION_AGREEMENT_SQL),
    (ps.pairwise_density, ps.PAIRWISE_DENSITY_SQL),
    (ps.impute_by_aggregate, ps.IMPUTE_BY_AGGREGATE_SQL),
    (ps.age_density_by_facet, ps.AGE_DENSITY_BY_FACET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_passengers_match_reference_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql, rel=1e-7, abs_tol=1e-7)


def _stacked(data_dir) -> pd.DataFrame:
    con = duck(data_dir)
    tr = con.execute("SELECT * FROM passengers_train").df()
    te = con.execute("SELECT * FROM passengers_test").df()
    return pd.concat([tr, te], ignore_index=True)


def test_equal_width_bins_brute_force(spark, odd_dir):
    feats = ps.passenger_feature_table(spark, odd_dir).select("PassengerId", "Age").toPandas()
    got = ps.age_equal_width_bins(spark, odd_dir).toPandas().set_index("PassengerId")
    lo, hi = feats.Age.min(), feats.Age.max()
    inner = [lo + k * (hi - lo) / 5 for k in range(1, 5)]
    for pid, age in zip(feats.PassengerId, feats.Age):
        assert got.loc[pid, "bin"] == sum(1 for e in inner if e < age)
    assert len(got) == len(feats)


def test_target_rate_by_bin_brute_force(spark, odd_dir):
    tr = duck(odd_dir).execute("SELECT * FROM passengers_train").df()
    got = ps.target_rate_by_bin(spark, odd_dir).toPandas()
    for col in ["Age", "Fare"]:
        v = tr[[col, "Survived"]].dropna()
        lo, hi = v[col].min(), v[col].max()
        inner = [lo + k * (hi - lo) / 5 for k in range(1, 5)]
        b = v[col].apply(lambda x: sum(1 for e in inner if e < x))
        part = got[got.column_name == col].set_index("bin")
        assert list(part.index.sort_values()) == [0, 1, 2, 3, 4]
        for k in range(5):
            sel = v.Survived[b == k]
            assert part.loc[k, "n"] == len(sel)
            if len(sel):
                assert math.isclose(part.loc[k, "rate"], sel.mean(), rel_tol=1e-9)
            else:
                assert pd.isna(part.loc[k, "rate"])
        assert math.isclose(part.loc[0, "bin_lo"], lo - 0.001 * (hi - lo))
        assert math.isclose(part.loc[4, "bin_hi"], hi)


def test_age_histogram_counts_and_widths(spark, odd_dir):
    allp = _stacked(odd_dir)
    got = ps.age_histogram(spark, odd_dir).toPandas()
    raw = got[got.stage == "raw"].sort_values("bin")
    ages = allp.Age.dropna().to_numpy()
    n, lo, hi = len(ages), ages.min(), ages.max()
    q1, q3 = np.quantile(ages, [0.25, 0.75])
    sturges = (hi - lo) / (math.log2(n) + 1)
    width = min(sturges, 2 * (q3 - q1) / n ** (1 / 3)) if q3 > q1 else sturges
    bins = max(1, math.ceil((hi - lo) / width))
    assert len(raw) == bins
    counts, _ = np.histogram(ages, bins=bins, range=(lo, hi))
    assert raw.n.tolist() == counts.tolist()
    imputed = got[got.stage == "imputed"]
    assert imputed.n.sum() == len(allp)


def test_faceted_histogram_brute_force(spark, odd_dir):
    tr = duck(odd_dir).execute("SELECT * FROM passengers_train").df()
    tr = tr[tr.Age.notna()]
    got = ps.faceted_histogram(spark, odd_dir).toPandas()
    for s in [0, 1]:
        sub = tr[tr.Survived == s].Age.to_numpy()
        counts, _ = np.histogram(sub, bins=20, range=(sub.min(), sub.max()))
        mine = got[got.facet == f"Survived={s}"].sort_values("bin")
        assert mine.n.tolist() == counts.tolist()
    for cls in sorted(tr.Pclass.unique()):
        sub = tr[(tr.Pclass == cls) & (tr.Survived == 1)].Age.to_numpy()
        if len(sub):
            counts, _ = np.histogram(sub, bins=20, range=(sub.min(), sub.max()))
            mine = got[got.facet == f"Pclass={cls},Survived=1"].sort_values("bin")
            assert mine.n.tolist() == counts.tolist()
    assert set(got.facet) >= {"Sex=male,Survived=1", "Sex=female,Survived=0"}


def test_kernel_density_brute_force(spark, odd_dir):
    ages = _stacked(odd_dir).Age.dropna().to_numpy()
    n, s = len(ages), ages.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(ages.min(), ages.max(), 200)
    want = np.exp(-(((grid[:, None] - ages[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    got = ps.age_kernel_density(spark, odd_dir).toPandas().sort_values("k")
    assert got.k.tolist() == list(range(200))
    np.testing.assert_allclose(got.x.to_numpy(), grid, rtol=1e-9)
    np.testing.assert_allclose(got.density.to_numpy(), want, rtol=1e-7)


def test_approx_median_impute_rank_window(spark, odd_dir):
    allp = _stacked(odd_dir)
    exact = ps.impute_age_by_group(spark, odd_dir).toPandas().set_index("PassengerId")
    approx = ps.approx_median_impute(spark, odd_dir).toPandas().set_index("PassengerId")
    assert (exact.imputed == approx.loc[exact.index, "imputed"]).all()
    keyed = allp.dropna(subset=ps.GROUP_KEYS)
    groups = {k: sorted(g.Age.dropna()) for k, g in keyed.groupby(ps.GROUP_KEYS)}
    for _, row in keyed[keyed.Age.isna()].iterrows():
        ages = groups.get(tuple(row[k] for k in ps.GROUP_KEYS), [])
        pid = row.PassengerId
        if not ages:
            assert pd.isna(approx.loc[pid, "Age"])
            continue
        m = len(ages)
        v = approx.loc[pid, "Age"]
        ranks = [i + 1 for i, a in enumerate(ages) if a == v]
        assert ranks and min(abs(r - (m + 1) / 2) for r in ranks) <= 0.01 * m + 1


def test_ingest_quarantines_repeats_and_bad_values(spark, odd_dir, scratch):
    allp = _stacked(odd_dir)
    counts = allp.PassengerId.value_counts()
    bad = (
        allp.PassengerId.map(counts).gt(1)
        | ~allp.Sex.isin(["male", "female"])
        | ~allp.Pclass.isin([1, 2, 3])
    )
    out = ps.passenger_ingest(spark, odd_dir, out_dir=scratch)
    accepted = out.count()
    rejected = spark.read.parquet(f"{scratch}/quarantine").count()
    assert accepted == int((~bad).sum())
    assert accepted + rejected == len(allp)
    assert out.select("PassengerId").distinct().count() == accepted
    again = ps.passenger_ingest(spark, odd_dir, out_dir=scratch)
    assert again.count() == accepted


def test_bin_index_on_exact_edges(spark):
    from pyspark.sql import functions as F

    from tabforge.operators.distributions import bin_index

    lo, hi, n = 0.42, 80.0, 20
    width = (hi - lo) / n
    values = [lo + k * width for k in range(n)] + [hi, lo, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(bin_index(F.col("v"), F.lit(lo), F.lit(hi), n)).collect()]
    assert got == list(range(n)) + [n - 1, 0, None]
