"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tabforge.llm import vector_codes as vc


def plain(rows, parts=8, entries=16, rounds=6):
    """{vec_id: (code, error)} and the codebooks' digest, by full comparison."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[cut[e][p] for e in range(min(entries, len(kept)))] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut:
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(own) for c in zip(*own)] if own else old for own, old in zip(members, book)]
    codes = {}
    for (i, _), v in zip(kept, cut):
        found = [nearest(v[p], books[p]) for p in range(parts)]
        codes[i] = ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found))
    flat = ",".join(str(c) for book in books for entry in book for c in entry)
    return codes, hashlib.sha256(flat.encode()).hexdigest()


def made_up_rows(n=300):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(16)], rng.choice([None, 1, 1, 2]))
            for i in range(n)]
    rows += [(n + i, rows[0][1], 7) for i in range(50)]
    odd = [None, [None] * 16, [float("nan")] * 16, [float("-inf"), *[0.0] * 15]]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)]


def write(spark, rows, folder):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    table.write.parquet(f"{folder}/embeddings.parquet")
    return [tuple(r) for r in table.collect()]


@pytest.mark.parametrize("n", [300, 5])
def test_codes_match_full_comparison(spark, scratch, n):
    rows = write(spark, made_up_rows(n), scratch)
    want, digest = plain(rows)
    label_of = {i: label for i, _, label in rows}
    totals = {}
    for i, (_, error) in want.items():
        totals[label_of[i]] = totals.get(label_of[i], 0) + error
    got = vc.embedding_codes(spark, scratch).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want
    assert len(got) == len(want)
    assert all(r["label_error"] == totals[label_of[r["vec_id"]]] for r in got)
    assert {r["codebooks_sha256"] for r in got} == {digest}


def test_search_finds_the_nearest_entry_and_the_lower_of_equals():
    rng = np.random.default_rng(3)
    for size in (1, 2, 40):
        book, points = rng.integers(-4, 5, (size, 2)), rng.integers(-6, 7, (500, 2))
        full = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        best, distance = vc.nearest_entries(points, book)
        assert (best == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def test_no_vectors_repeated_ids_and_uneven_lengths(spark, scratch):
    write(spark, [(1, None, None)], scratch)
    assert vc.embedding_codes(spark, scratch).count() == 0
    table = spark.createDataFrame([(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (None, [3.0, 2.0], 0)],
                                  "vec_id long, embedding array<double>, code int")
    books = vc.fit_codebooks(table, parts=2)
    assert vc.encode_vectors(table, books).count() == 3
    assert vc.encode_vectors(table.limit(0), books).count() == 0
    uneven = spark.createDataFrame([(1, [1.0] * 8), (2, [1.0] * 9)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="same length"):
        vc.fit_codebooks(uneven)
