"""Neighbours against a full comparison."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tabforge.llm import nearest_vectors as nv


def plain(rows, every=7, k=10):
    ok = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
          if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in ok:
        if q % every == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in ok if i != q)[:k]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("page_rows", [4096, 16])
def test_matches_full_comparison(spark, monkeypatch, page_rows):
    monkeypatch.setattr(nv, "PAGE_ROWS", page_rows)
    rng = random.Random(8)
    vectors = [[rng.gauss(0, 1) * (1 + i % 5) for _ in range(8)] for i in range(300)]
    vectors += [vectors[0]] * 40 + [[0.0] * 8, [1.0, 2.0], [], None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    rows = list(enumerate(vectors))
    table = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    got = nv.nearest(table, table.where(F.col("vec_id") % 7 == 0)).collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_queries_visit_the_nearest_pages_only(spark, monkeypatch):
    monkeypatch.setattr(nv, "PAGE_ROWS", 50)
    rng = random.Random(9)
    middles = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(20)]
    vectors = []
    for i in range(2000):
        middle = middles[i % 20]
        length = math.sqrt(sum(x * x for x in middle))
        vectors.append((i, [x / length + rng.gauss(0, 0.01) for x in middle]))
    table = nv.whole_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    longest = max(sum(x * x for x in r["vector"]) for r in table.collect())
    tree = nv.grow_tree(table, 8, float(longest), 2000)
    sizes = [r["count"] for r in tree.paged(1).groupBy("page").count().collect()]
    assert sum(sizes) == 2000 and len(sizes) == tree.pages.sum() and max(sizes) <= 150
    queries = table.where("vec_id % 100 < 20").withColumn("least", F.lit(0.99 * 1024 * 1024 * 0.95))
    n = queries.count()
    visited = [tree.visits(queries, turn, 1).count() for turn in range(3)]
    assert visited[0] == n and n < sum(visited) < n * len(sizes) / 4
    everything = [tree.visits(queries.withColumn("least", F.lit(float("-inf"))), turn, 1) for turn in range(3)]
    pairs = everything[0].unionByName(everything[1]).unionByName(everything[2]).select("page", "vec_id")
    assert pairs.count() == pairs.distinct().count() == n * len(sizes)


def test_crowds_of_equal_and_equally_distant_vectors(spark, monkeypatch):
    monkeypatch.setattr(nv, "PAGE_ROWS", 16)
    monkeypatch.setattr(nv, "QUERY_BLOCK", 20)
    ones = [[float(i == j) for j in range(60)] for i in range(60)]
    rows = list(enumerate(ones + [[0.5] * 60] * 200 + ones))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, nv.nearest(table, table.where("vec_id % 7 = 0")).collect())) == plain(rows)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nv.nearest(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 2048 * 1024)]
    assert nv.nearest(table.limit(0), table).count() == 0
    assert nv.nearest(table, table.limit(0)).count() == 0
