"""Quality rules: statistics of a document, judged by boosted trees.

Two fixed rules reject very short and very repetitive documents. The others are
judged by gradient-boosted trees over document statistics, fitted on a bounded
sample of labelled documents. More symbols, repeated lines and repeated words
can only lower a document's probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.boosted_trees import Trees, fit_trees
from tabforge.llm.common import column_ddl, column_values, read_table, slices

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Labelled documents that the trees are fitted on, at most.
FIT_ROWS = 20_000
KEEP_PROBABILITY = 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Inputs of the trees, and in which direction each may move the probability.
FEATURES = {
    "words": 0, "mean word length": 0, "symbols": -1, "repeated lines": -1, "repeated words": -1,
    "capitals": 0, "digits": 0, "sentence marks": 0, "exclamation marks": 0, "lines": 0,
}
_SPACES = [9, 10, 11, 12, 13, 32]
_SYMBOLS = list(b"#*$%&|<>")
_MULTIPLIERS = np.random.default_rng(5).integers(1 << 62, size=WINDOW_WORDS, dtype=np.int64) * 2 + 1


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside a run of ``window`` words that occurs twice or more.

    Runs are compared by 64-bit hashes of their words.
    """
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    n = len(words) - window + 1
    runs = sum(hashes[i : i + n] * _MULTIPLIERS[i] for i in range(window))
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.isin(runs, again)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    covered[:n] += starts
    covered[window:] -= starts
    return int((np.cumsum(covered[:-1]) > 0).sum())


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts of ``COUNTS`` and the values of ``FEATURES`` for one text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    of = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    chars = int(len(raw) - of[0x80:0xC0].sum() - of[_SPACES].sum())
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    counts = [len(words), chars, int(of[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(words)]
    n, c = max(1, len(words)), max(1, chars)
    return counts, [
        float(len(words)), chars / n, counts[2] / c, counts[3] / max(1, len(lines)), counts[4] / n,
        of[65:91].sum() / c, of[48:58].sum() / c, (of[44] + of[46]) / n, of[33] / n, len(lines) / n,
    ]


def base_failed(counts: np.ndarray) -> np.ndarray:
    """The fixed rules, on rows of ``COUNTS``."""
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])


def fit_rules(docs: DataFrame, labels: DataFrame) -> Trees | None:
    """Trees that tell label 1 from label 0 in ``labels`` (doc_id, quality).

    Fitted on at most ``FIT_ROWS`` labelled rows, picked by a hash of their id.
    None if they do not hold both labels. A repeated id counts once, with its
    smallest text.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "quality").limit(FIT_ROWS)
    )

    def measured(batches):
        for batch in slices(batches):
            features = [statistics(t)[1] for t in column_values(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(features, pa.list_(pa.float64()))], names=["quality", "features"]
            )

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample.distinct()), "doc_id")
        .groupBy("doc_id", "quality").agg(F.min("text").alias("text")).select("text", "quality")
        .mapInArrow(measured, "quality int, features array<double>").toPandas()
    )
    if rows["quality"].nunique() < 2:
        return None
    rows = rows.iloc[np.lexsort(np.stack(rows["features"].to_list()).T)]  # the same trees however the rows arrive
    return fit_trees(np.stack(rows["features"].to_list()), rows["quality"].to_numpy(float), np.array(list(FEATURES.values())))


def _verdicts(texts: list, trees: Trees | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    measured = [statistics(t) for t in texts]
    counts = np.array([c for c, _ in measured], dtype=np.int64).reshape(-1, len(COUNTS))
    failed = base_failed(counts)
    kept = ~failed
    if trees is not None and len(measured):
        kept &= trees.probability(np.array([f for _, f in measured])) >= KEEP_PROBABILITY
    return counts, failed, kept


def judge(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """(doc_id, the counts, base_failed, kept) of every row of ``docs``.

    A null or empty text has no words and fails. Without trees only the fixed
    rules decide. Repeated rows are judged each; other columns are ignored, and an
    empty table gives an empty result.
    """
    def judged(batches):
        for batch in slices(batches):
            counts, failed, kept = _verdicts(column_values(batch, "text"), trees)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in counts.T.copy()), pa.array(failed), pa.array(kept)],
                names=["doc_id", *COUNTS, "base_failed", "kept"],
            )

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(
        judged, f"{column_ddl(docs, 'doc_id')}, {counts}, base_failed boolean, kept boolean"
    )


def keep_good(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns; repeated rows
    are judged each."""
    def kept_rows(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(_verdicts(column_values(batch, "text"), trees)[2]))

    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema.fields])
    return docs.mapInArrow(kept_rows, schema)


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with trees fitted on the labels."""
    docs = read_table(spark, data_dir, "documents")
    return judge(docs, fit_rules(docs, read_table(spark, data_dir, "labels")))
