"""Quality scores learnt from trusted positives and unlabelled text.

Documents labelled good are the positives; all others are unlabelled, good or
not. First the share of good documents (the class prior) is estimated: a
classifier of positives against unlabelled text ranks both, and no threshold
can pass a smaller part of the unlabelled text than the prior's part of the
positives. Then the non-negative unbiased risk is minimised: what the
positives, weighted by the prior, add to the unlabelled text's risk of being
called good is taken off again, and that difference may not fall below zero.

Inputs are the frequencies of characters and a few ratios of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.common import column_ddl, column_values, read_table, slices

#: Positives and unlabelled documents that the model is fitted on, at most.
FIT_POSITIVES = 10_000
FIT_UNLABELLED = 10_000
GOOD_SCORE = 0.3
HELD_OUT_OF = 5
#: Share of the positives that a threshold must pass to count for the prior.
LEAST_PASSED = 0.3
#: Thresholds that are tried for the prior.
THRESHOLDS = 64
STEPS = 600
L2 = 1e-4


def text_features(text: str | None) -> np.ndarray:
    """Square roots of character frequencies, word length and variety."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    words = raw.split()
    n = max(1, len(words))
    features = np.empty(132)
    features[:128] = np.sqrt(counts[:128] / max(1, len(raw)))
    features[128] = np.sqrt(counts[128:].sum() / max(1, len(raw)))
    features[129] = min(len(raw) / n, 40) / 10
    features[130] = len(set(words)) / n
    features[131] = min(np.log1p(len(words)), 5.0) / 5  # tells only short texts apart
    return features


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _standardised(features, self.mean, self.spread) @ self.weights + self.bias

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features))


def _standardised(features: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Features in deviations from their mean; a rare character counts for a few at most."""
    return np.clip((features - mean) / spread, -4, 4)


def _minimise(gradient, size: int) -> np.ndarray:
    """Adam on the full sample."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, STEPS + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def prior_thresholds(positives: np.ndarray) -> np.ndarray:
    """Scores at which the positives and the other documents are compared."""
    return np.quantile(positives, np.linspace(0, 1 - LEAST_PASSED, THRESHOLDS))


def estimate_prior(positives: np.ndarray, passed: np.ndarray, documents: int) -> float:
    """The share of positives among ``documents``, from the scores of known ones and
    the number of documents that pass each of their thresholds.

    Every threshold gives an upper bound. The lowest would be too low by
    chance on small samples, so the threshold is chosen with the error that
    its counts may have.
    """
    of_positives = np.array([(positives >= t).mean() for t in prior_thresholds(positives)])
    of_unlabelled = passed / documents
    error = np.sqrt(1 / len(positives)) + np.sqrt(1 / documents)
    best = np.argmin((of_unlabelled + error) / of_positives)
    return float(np.clip(of_unlabelled[best] / of_positives[best], 0.01, 0.99))


def fit_positive_unlabelled(positives: np.ndarray, unlabelled: np.ndarray, count_passing) -> QualityModel:
    """The model of least non-negative risk for two arrays of features.

    ``count_passing(model, thresholds)`` tells how many of all documents a ranking
    model puts at each threshold or above, and the number of documents.
    """
    both = np.concatenate([positives, unlabelled])
    mean, spread = both.mean(axis=0), both.std(axis=0) + 1e-3
    p, u = (np.column_stack([_standardised(x, mean, spread), np.ones(len(x))]) for x in (positives, unlabelled))

    def against_unlabelled(w):
        return -p.T @ _sigmoid(-p @ w) / len(p) + u.T @ _sigmoid(u @ w) / len(u) + L2 * w

    ranking = _minimise(against_unlabelled, p.shape[1])
    known = p @ ranking
    ranked = QualityModel(mean, spread, ranking[:-1], float(ranking[-1]), 0.0)
    prior = estimate_prior(known, *count_passing(ranked, prior_thresholds(known)))

    def non_negative(w):
        p_score, u_score = p @ w, u @ w
        as_bad = np.logaddexp(0, u_score).mean() - prior * np.logaddexp(0, p_score).mean()
        bad = u.T @ _sigmoid(u_score) / len(u) - prior * (p.T @ _sigmoid(p_score)) / len(p)
        if as_bad < 0:  # the positives are over-fitted: go back
            return -bad
        return -prior * (p.T @ _sigmoid(-p_score)) / len(p) + bad + L2 * w

    w = _minimise(non_negative, p.shape[1])
    return QualityModel(mean, spread, w[:-1], float(w[-1]), prior)


def held_out(doc_id="doc_id"):
    """Whether a document is kept from fitting, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_OF == 0, F.lit(False))


def count_passing(docs: DataFrame, model: QualityModel, thresholds: np.ndarray) -> tuple[np.ndarray, int]:
    """How many rows of ``docs`` score each of the ascending thresholds or more, and
    the number of rows. Every task sends one row."""
    def counted(batches):
        passed, n = np.zeros(len(thresholds), dtype=np.int64), 0
        for batch in slices(batches):
            if batch.num_rows:
                logits = model.logits(np.stack([text_features(t) for t in batch.column(0).to_pylist()]))
                passed += len(logits) - np.searchsorted(np.sort(logits), thresholds, side="left")
                n += len(logits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(thresholds) + 1)), pa.array([*passed, n])], names=["i", "n"])

    sums = docs.select("text").mapInArrow(counted, "i long, n long").groupBy("i").agg(F.sum("n").alias("n"))
    found = {r["i"]: r["n"] for r in sums.collect()}
    return np.array([found[i] for i in range(len(thresholds))]), found[len(thresholds)]


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fits on documents that are not held out: those labelled good, and a
    sample of all. The share of good documents is estimated over all that are not
    held out. None if there are no positives. A repeated id counts once in the
    sample, with its smallest text."""
    in_order = F.xxhash64("doc_id")
    positives = (
        labels.where("quality = 1 AND doc_id IS NOT NULL").where(~held_out())
        .select("doc_id").orderBy(in_order, "doc_id").limit(FIT_POSITIVES)
    )
    unlabelled = (
        docs.where("doc_id IS NOT NULL").where(~held_out())
        .select("doc_id").orderBy(in_order, "doc_id").limit(FIT_UNLABELLED)
    )
    sample = positives.withColumn("positive", F.lit(True)).unionByName(unlabelled.withColumn("positive", F.lit(False)))

    def measured(batches):
        for batch in slices(batches):
            features = [text_features(t) for t in column_values(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(features, pa.list_(pa.float64()))], names=["doc_id", "positive", "features"]
            )

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample.distinct()), "doc_id")
        .groupBy("doc_id", "positive").agg(F.min("text").alias("text"))
        .mapInArrow(measured, f"{column_ddl(docs, 'doc_id')}, positive boolean, features array<double>").toPandas()
    )
    if not rows["positive"].any():
        return None
    rows = rows.sort_values("doc_id", kind="stable")
    features, positive = np.stack(rows["features"].to_list()), rows["positive"].to_numpy(bool)
    everything = docs.where(~held_out())
    return fit_positive_unlabelled(
        features[positive], features[~positive], lambda model, thresholds: count_passing(everything, model, thresholds))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text), from 0 to 1.

    A null text scores like an empty one. Without a model every score is 0.5.
    Repeated rows are scored each; other columns are ignored.
    """
    def scored(batches):
        for batch in slices(batches):
            texts = column_values(batch, "text")
            scores = np.full(len(texts), 0.5)
            if model is not None and texts:
                scores = model.scores(np.stack([text_features(t) for t in texts]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, f"{column_ddl(docs, 'doc_id')}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and class of every document, with the held-out ones marked."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(docs, fit_quality_model(docs, read_table(spark, data_dir, "labels")))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
