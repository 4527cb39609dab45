"""Every operator and pipeline stage on rows that repeat, have no id or hold nulls everywhere."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabforge.llm import (
    byte_bpe, nearest_vectors, packing, personal_data, quality_classifier, quality_rules, repeated_passages, simhash,
    token_counts, url_templates,
)
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def rows(spark):
    """Each row three times, once more without its id, and two rows of nulls."""
    rng = random.Random(12)
    docs = documents(spark, [*ODD_TEXTS, *(prose(rng, 150) for _ in range(6))])
    nulls = spark.createDataFrame([(None, None, None)] * 2, docs.schema)
    for other in (docs, docs, docs.withColumn("doc_id", F.lit(None).cast("long")), nulls):
        docs = docs.unionByName(other)
    return docs.cache()


def test_each_row_has_a_result(spark, rows):
    tokenizer = token_counts.read_tokenizer(os.environ["TOKENIZER_DIR"])
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE), "rb") as file:
        ranks = file.read()
    whole = rows.count()
    results = {
        "simhash": simhash.near_duplicates(rows),
        "byte_bpe": byte_bpe.decode_ids(byte_bpe.encode_texts(rows, ranks), ranks),
        "quality_rules": quality_rules.judge(rows, None),
        "token_counts": token_counts.count_tokens(rows, tokenizer),
        "quality_classifier": quality_classifier.score_quality(rows, None),
        "packing": packing.pack(rows, tokenizer, length=1 << 20).where("start = 0"),
        "personal_data": personal_data.find_personal_data(rows),
        "repeated_passages": repeated_passages.cut_repeats(rows),
        "url_templates": url_templates.judge_urls(rows.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"))),
    }
    assert {name: found.count() for name, found in results.items()} == dict.fromkeys(results, whole)


def test_long_repeated_rows_leave_nothing(rows):
    left = repeated_passages.cut_repeats(rows).where("n_bytes >= 400")
    assert left.count() == 6 * 4 and left.where("n_removed < n_bytes OR n_spans != 1").count() == 0


def test_pipeline_stages_take_the_rows(spark, rows, tmp_path):
    labels = spark.createDataFrame([(None, None, None), (11, None, 0), (11, 1, None), (11, 1, None), (12, 0, 1)],
                                   "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows, str(tmp_path)).count() > 0, name


def test_a_repeated_query_is_asked_once(spark):
    rng = random.Random(13)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(30)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    queries = table.where("vec_id % 10 = 0")
    once = sorted(map(tuple, nearest_vectors.nearest(table, queries).collect()))
    twice = sorted(map(tuple, nearest_vectors.nearest(table, queries.unionByName(queries)).collect()))
    assert len(once) == 30 and twice == once
