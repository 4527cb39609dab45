"""Tables that jobs write on their way, and their removal."""

from __future__ import annotations

import os

import pytest

from tabforge import storage


def _folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_finish_keeps_the_result_alone(spark):
    before = storage.cut_lineage(spark.range(3), "before")
    folders = []

    def inner():
        numbers = storage.cut_lineage(spark.range(5), "inner")
        folders.append(_folder(numbers))
        return numbers.where("id > 1")

    def outer():
        numbers = storage.finish(spark, inner)
        folders.append(_folder(numbers))
        assert [os.path.exists(f) for f in folders] == [False, True]
        return numbers.where("id > 2")

    result = storage.finish(spark, outer)
    assert sorted(r["id"] for r in result.collect()) == [3, 4]
    assert before.count() == 3 and not any(map(os.path.exists, folders))


def test_finish_removes_tables_of_a_failed_job(spark):
    folders = []

    def fails():
        folders.append(_folder(storage.cut_lineage(spark.range(5))))
        raise ValueError("no result")

    with pytest.raises(ValueError, match="no result"):
        storage.finish(spark, fails)
    assert len(folders) == 1 and not os.path.exists(folders[0])


def test_shuffle_files_go_with_each_written_table(spark, scratch):
    def shuffled(name):
        rows = spark.range(100).repartition(3, "id")
        rows.write.parquet(f"{scratch}/{name}")
        return rows

    before = spark.conf.get(storage._CLEANUP, None)
    with pytest.raises(RuntimeError), storage.shuffles_removed(spark):
        shuffled("inside")
        assert spark.conf.get(storage._CLEANUP) == "true"
        raise RuntimeError
    assert spark.conf.get(storage._CLEANUP, None) == before
    assert shuffled("after").count() == spark.read.parquet(f"{scratch}/inside").count() == 100
