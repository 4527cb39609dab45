"""Token counts of documents for a word-level BPE vocabulary.

Most words of a text are vocabulary strings. Which of them encode alone as one
token is proved once with the tokenizer itself; those are counted directly, and
only the other words are merged.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.common import column_ddl, column_values, read_table, slices
from tabforge.llm.word_bpe import prove_whole_tokens, worker_bpe

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_TOKENS = 2048


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file's content; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs`` (doc_id, text).

    ``tokenizer`` is the content of a tokenizer file. No token is added for the
    begin or end of a text; the strings of special tokens inside a text count
    as those tokens. A null or empty text has no tokens. Repeated rows are
    counted each, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, prove_whole_tokens(tokenizer)))

    def counted(batches):
        counter = worker_bpe(*shared.value)
        for batch in slices(batches):
            counts = [counter.count(t or "") for t in column_values(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", "text", n_bytes).mapInArrow(
        counted, f"{column_ddl(docs, 'doc_id')}, n_bytes long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length in bytes and tokens of every document, and whether it is too long."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), read_tokenizer(tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
