"""Pearson correlation of column pairs, mean correlation and tiers.

Every task turns its rows into one matrix of co-moments: for each pair of columns
the number of rows with both values, the means of both and their centred products.
Only these matrices are shuffled, and they merge without loss of precision.
r = sxy / sqrt(sxx * syy), NULL for a constant column or fewer than two rows. Each
unordered pair is computed once and emitted in both orders, so the result is
exactly symmetric.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class CoMoments:
    """Co-moments of all column pairs (a, b) over the rows where both are present.

    ``mean[a, b]`` and ``square[a, b]`` belong to column a, ``product`` to the pair.
    """

    def __init__(self, columns: int):
        self.n, self.mean, self.square, self.product = (np.zeros((columns, columns)) for _ in range(4))

    def add(self, rows: np.ndarray) -> None:
        """Adds rows; NaN marks a missing value."""
        present = ~np.isnan(rows)
        if present.all():
            return self._add_complete(rows, np.arange(rows.shape[1]))
        patterns, which = np.unique(np.packbits(present, axis=1), axis=0, return_inverse=True)
        for i in range(len(patterns)):
            same = rows[which.ravel() == i]
            columns = np.flatnonzero(~np.isnan(same[0]))
            if len(columns):
                self._add_complete(same[:, columns], columns)

    def _add_complete(self, rows: np.ndarray, columns: np.ndarray) -> None:
        # Centred on a value of the column itself, a constant column has no spread at all.
        nearest = np.abs(rows - rows.mean(axis=0)).argmin(axis=0)
        centre = rows[nearest, np.arange(len(columns))]
        rows, n = rows - centre, len(rows)
        total = rows.sum(axis=0)
        product = rows.T @ rows - np.outer(total, total) / n
        at = np.ix_(columns, columns)
        before, together = self.n[at], self.n[at] + n
        gap = np.where(before > 0, (centre + total / n)[:, None] - self.mean[at], 0)
        weight = before * n / together
        self.product[at] += product + gap * gap.T * weight
        self.square[at] += np.maximum(np.diag(product), 0)[:, None] + gap**2 * weight
        self.mean[at] = np.where(before > 0, self.mean[at] + gap * n / together, (centre + total / n)[:, None])
        self.n[at] = together


def co_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(a, b, n, mean_a, mean_b, sxx, syy, sxy) per pair of column positions, a <= b,
    over the rows where both columns hold a number. NaN counts as missing."""
    count = len(columns)
    a, b = np.triu_indices(count)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = CoMoments(count)
        for batch in batches:
            if batch.num_rows:
                moments.add(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float))
        found = [moments.n[a, b], moments.mean[a, b], moments.mean[b, a], moments.square[a, b], moments.square[b, a],
                 moments.product[a, b]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(a), pa.array(b), *map(pa.array, found)],
            names=["a", "b", "n", "mean_a", "mean_b", "sxx", "syy", "sxy"])

    parts = df.select(*[F.col(c).cast("double") for c in columns]).mapInArrow(
        summed, "a long, b long, n double, mean_a double, mean_b double, sxx double, syy double, sxy double"
    ).where(F.col("n") > 0)
    # The means are measured from one of them, so that equal ones add no spread.
    pair = Window.partitionBy("a", "b")
    x, y = F.col("mean_a") - F.min("mean_a").over(pair), F.col("mean_b") - F.min("mean_b").over(pair)
    n = F.col("n")

    def merged(own: str, left: str, right: str):
        between = F.sum(n * F.col(left) * F.col(right)) - F.sum(n * F.col(left)) * F.sum(n * F.col(right)) / F.sum(n)
        return F.sum(own) + between

    return parts.select("*", x.alias("x"), y.alias("y")).groupBy("a", "b").agg(
        F.sum(n).alias("n"),
        (F.min("mean_a") + F.sum(n * F.col("x")) / F.sum(n)).alias("mean_a"),
        (F.min("mean_b") + F.sum(n * F.col("y")) / F.sum(n)).alias("mean_b"),
        merged("sxx", "x", "x").alias("sxx"), merged("syy", "y", "y").alias("syy"), merged("sxy", "x", "y").alias("sxy"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows (col_a, col_b, r) for every ordered pair, diagonal included.

    Pairs that no row fills have r NULL.
    """
    names = F.array(*map(F.lit, columns))
    every = df.sparkSession.createDataFrame(
        [(i, j) for i in range(len(columns)) for j in range(i, len(columns))], "a long, b long")
    valid = (F.col("sxx") > 0) & (F.col("syy") > 0)
    clipped = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    r = F.when(valid & (F.col("a") == F.col("b")), F.lit(1.0)).when(valid, clipped)
    upper = every.join(co_moments(df, columns), ["a", "b"], "left").select(
        F.get(names, F.col("a").cast("int")).alias("col_a"), F.get(names, F.col("b").cast("int")).alias("col_b"), r.alias("r"))
    both = F.when(F.col("col_a") == F.col("col_b"), F.array(F.struct("col_a", "col_b"))).otherwise(
        F.array(F.struct("col_a", "col_b"), F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"))))
    return upper.select(F.inline(both), "r")


def mean_correlation(matrix: DataFrame) -> DataFrame:
    """Each column's mean r with all columns, itself included; NULL r skipped."""
    return matrix.groupBy(F.col("col_a").alias("column_name")).agg(F.avg("r").alias("mean_corr"))


def correlation_tiers(means: DataFrame, sizes: Sequence[int] = (4, 2, 2)) -> DataFrame:
    """Rank columns by mean correlation (descending, ties by name, NULL last)
    and cut the ranks into tiers of the given sizes, then one tier for the rest.

    The ranking window spans one row per column, a table bounded by the
    column count.
    """
    order = Window.orderBy(F.col("mean_corr").desc_nulls_last(), F.col("column_name").asc())
    ranked = means.withColumn("rank", F.row_number().over(order))
    tier = None
    upper = 0
    for t, size in enumerate(sizes, start=1):
        upper += size
        cond = F.col("rank") <= upper
        tier = F.when(cond, F.lit(t)) if tier is None else tier.when(cond, F.lit(t))
    tier = tier.otherwise(F.lit(len(sizes) + 1))
    return ranked.select("column_name", "mean_corr", F.col("rank").cast("int").alias("rank"), tier.cast("int").alias("tier"))
