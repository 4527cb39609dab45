"""Running totals, ranks and grouped medians against sorted lists."""

from __future__ import annotations

import random
import statistics
from itertools import accumulate

from pyspark.sql import functions as F

from tabforge.operators.profile import value_shares
from tabforge.operators.running import exact_group_medians, running_totals


def test_running_totals_over_all_rows(spark):
    numbers = random.Random(1).sample(range(10_000), 3000)
    df = spark.createDataFrame([(n, n % 7) for n in numbers], "id long, amount long")
    got = running_totals(df, [F.col("id").desc()], {"upto": F.col("amount"), "rank": F.lit(1)}).collect()
    ordered = sorted(numbers, reverse=True)
    want = {n: (total, i) for i, (n, total) in enumerate(zip(ordered, accumulate(n % 7 for n in ordered)), 1)}
    assert {r["id"]: (r["upto"], r["rank"]) for r in got} == want
    assert {(r["upto_total"], r["rank_total"]) for r in got} == {(sum(n % 7 for n in numbers), 3000)}


def test_medians_of_a_group_that_spans_many_ranges(spark):
    rng = random.Random(2)
    rows = [("large", i % 2, rng.random()) for i in range(20_001)]
    rows += [(name, 1, float(rng.randrange(5))) for name in "abcdefgh" for _ in range(rng.randrange(1, 9))]
    rows += [("large", None, 1.0), (None, 1, 2.0), ("none", 1, None)]
    df = spark.createDataFrame(rows, "name string, side int, x double")
    got = {(r["name"], r["side"]): r["median"] for r in exact_group_medians(df, "x", ["name", "side"]).collect()}
    groups = {}
    for name, side, x in rows:
        if None not in (name, side, x):
            groups.setdefault((name, side), []).append(x)
    assert got == {key: statistics.median(values) for key, values in groups.items()}


def test_shares_of_many_values(spark):
    values = [str(v) for v in range(2000) for _ in range(v % 3 + 1)]
    got = value_shares(spark.createDataFrame([(v,) for v in [*values, None]], "v string"), "v")
    counts = {v: values.count(v) for v in set(values)}
    ordered = sorted(counts, key=lambda v: (-counts[v], v))
    assert {r["v"]: (r["n"], r["rank"]) for r in got.collect()} == {v: (counts[v], i) for i, v in enumerate(ordered, 1)}
    assert abs(got.agg(F.sum("share")).first()[0] - 1) < 1e-9
    assert value_shares(spark.createDataFrame([], "v string"), "v").count() == 0
