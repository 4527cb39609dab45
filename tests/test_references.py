"""Unknown references, travelling parties and look-alike names."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tabforge.operators import similar_names
from tabforge.operators.similar_names import most_similar
from tabforge.plans import integrity, launches, parties
from tests.oracle import assert_matches_sql, duck


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_reports_match_reference_sql(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    report = integrity.key_integrity_report(spark, data_dir, scratch)
    assert_matches_sql(report, data_dir, integrity.KEY_INTEGRITY_REPORT_SQL)
    for r in report.collect():
        kept = spark.read.parquet(f"{scratch}/quarantine/{r['table_name']}")
        assert kept.where(kept["failed_column"] == r["column_name"]).count() == r["orphan_rows"]
    assert_matches_sql(parties.travel_party_features(spark, data_dir), data_dir, parties.TRAVEL_PARTY_FEATURES_SQL)


def parts(name):
    name = " ".join(name.lower().split())
    return {name[i : i + 3] for i in range(max(1, len(name) - 2))}


def plain(asked, known):
    out = {}
    for i, name in asked:
        a, best = parts(name), None
        for j, other in known:
            b = parts(other)
            score = (-len(a & b) / len(a | b), j)
            if a & b and (best is None or score < best):
                best = score
        if best:
            out[i] = (best[1], -best[0])
    return out


def test_most_similar_matches_full_comparison(spark):
    rng = random.Random(3)
    words = ["red", "Green", "blue ", "Ёлка", "x", "box", "the", "THE", "42", "\"a\""]
    names = [" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(240)]
    names += ["", "  ", "q", "Q ", "zz top", "the " * 900]
    rows = list(enumerate(names))
    asked, known = rows[::3], [r for r in rows if r[0] % 3]
    table = [spark.createDataFrame(x, "id long, name string") for x in (asked + [(9000, None)], known + [(9001, None)])]
    got = most_similar(*table).collect()
    assert {r["id"]: (r["match"], r["similarity"]) for r in got} == plain(asked, known)
    assert len(got) == len({r["id"] for r in got})


def test_names_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(8)
    names = [" ".join(rng.choices(["a", "bo", "common", "shared", "Жук", "part"], k=rng.randint(0, 5))) for _ in range(300)]
    rows = list(enumerate(names))
    asked, known = rows[::4], [r for r in rows if r[0] % 4]
    monkeypatch.setattr(similar_names, "PAIRS_AT_ONCE", 500)
    left, right = (pa.table(dict(zip(("id", "name"), map(list, zip(*x))))) for x in (asked, known[::-1]))
    closest = similar_names.closest(left, right).to_pylist()
    assert len(closest) <= len(asked)
    assert {r["id"]: (r["match"], r["similarity"]) for r in closest} == plain(asked, known)
    monkeypatch.setattr(similar_names, "ASKED_PER_BLOCK", 9)
    monkeypatch.setattr(similar_names, "KNOWN_PER_BLOCK", 20)
    got = most_similar(*(spark.createDataFrame(x, "id long, name string") for x in (asked, known))).collect()
    assert {r["id"]: (r["match"], r["similarity"]) for r in got} == plain(asked, known)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_lookalikes_of_items_that_never_sold(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    products = con.execute("SELECT DISTINCT item_id, item_name FROM products").fetchall()
    sold = {r[0] for r in con.execute("SELECT DISTINCT item_id FROM daily_sales").fetchall()}
    requested = {r[0] for r in con.execute("SELECT DISTINCT item_id FROM forecast_requests").fetchall()}
    cold = [p for p in products if p[0] in requested - sold]
    want = plain(cold, [p for p in products if p[0] in sold])
    got = [tuple(r) for r in launches.cold_item_lookalikes(spark, data_dir).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted((i, *want.get(i, (None, None))) for i, _ in cold)
