"""Loading CSV deliveries with damaged records, made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tabforge.sources.csv_io import load_csv

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.LongType())])


@pytest.mark.parametrize("multiline", [False, True])
def test_damaged_records_keep_their_text(spark, scratch, multiline):
    sound = ['"a ""b"", c",1', " d ,2", '"",3', ",4", "Ж,5"]
    damaged = ["no comma", "x,1,2", "x,n/a", "y,1.5", '"q, ""r""",']
    with open(f"{scratch}/delivery.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(["name,id", *sound[:2], *damaged[:4], *sound[2:]]) + "\n")
    loaded = load_csv(spark, f"{scratch}/delivery.csv", SCHEMA, f"{scratch}/quarantine", multiline=multiline)
    rows = {tuple(r) for r in loaded.collect()}
    assert rows == {('a "b", c', 1, None), (" d ", 2, None), ("", 3, None), (None, 4, None), ("Ж", 5, None),
                    *((None, None, raw) for raw in damaged[:4])}
    assert {r["raw"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == set(damaged[:4])
    with pytest.raises(Exception):
        load_csv(spark, f"{scratch}/delivery.csv", SCHEMA, f"{scratch}/unused", strict=True, multiline=multiline).collect()


def test_line_breaks_inside_quotes(spark, scratch):
    with open(f"{scratch}/delivery.csv", "w", encoding="utf-8") as file:
        file.write('name,id\n"two\nlines",1\n"two\nlines",x\n')
    loaded = load_csv(spark, f"{scratch}/delivery.csv", SCHEMA, f"{scratch}/quarantine", multiline=True)
    assert {tuple(r) for r in loaded.collect()} == {("two\nlines", 1, None), (None, None, '"two\nlines",x')}
