"""MLlib estimators for the survival classifier and the demand forecasters.

Training data is persisted for the iterative fits and released afterwards;
fitted models are small and are saved to shared storage. Scoring is a plain
``transform`` -- deterministic, with no dropout or sampling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import Bucketizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SURVIVAL_TERMS = ["Pclass", "Sex", "Age", "SibSp", "Parch", "Fare"]
#: Combinations of bins per task when trees are fitted; more tasks cost more than they save.
CELLS_PER_TASK = 100_000
#: Rows that are worth a task of their own when a network is fitted.
ROWS_PER_TASK = 5_000


@dataclass(frozen=True)
class TreePreset:
    """Boosted-tree settings; the default is the forecasting job's preset."""

    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.03
    bins: int = 255
    min_rows_per_leaf: int = 20
    feature_fraction: str = "all"
    seed: int = 7


def fill_feature_gaps(df: DataFrame, means: Sequence[float], column: str = "features") -> DataFrame:
    """Replace NULL elements of an array feature column by fitted per-position means."""
    filled = F.array(*[F.coalesce(F.col(column)[i], F.lit(float(m))) for i, m in enumerate(means)])
    return df.withColumn(column, filled)


def feature_means(df: DataFrame, width: int, column: str = "features") -> list[float]:
    row = df.agg(*[F.avg(F.col(column)[i]).alias(f"m{i}") for i in range(width)]).first()
    return [0.0 if row[f"m{i}"] is None else float(row[f"m{i}"]) for i in range(width)]


def with_vector(df: DataFrame, array_col: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def fit_logistic(train: DataFrame, max_iter: int = 20, label: str = "label"):
    """Logistic regression: a linear map of the features and a sigmoid."""
    data = with_vector(train).select("vec", label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LogisticRegression(featuresCol="vec", labelCol=label, maxIter=max_iter, regParam=0.0,
                                standardization=True, family="binomial", tol=1e-9)
        return lr.fit(data)
    finally:
        data.unpersist()


def fit_network(train: DataFrame, hidden: Sequence[int] = (122, 32, 2), max_iter: int = 100,
                step: float = 0.01, seed: int = 7, label: str = "label"):
    """Multilayer perceptron with sigmoid hidden layers and a two-way softmax
    output (the same function as one sigmoid unit), on standardised inputs."""
    data = with_vector(train).select("vec", F.col(label).cast("double").alias(label)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        # Small files may leave all rows to a few tasks, which each iteration would wait for.
        tasks = min(data.count() // ROWS_PER_TASK, data.sparkSession.sparkContext.defaultParallelism)
        spread = data.repartition(tasks) if tasks > 1 else data
        width = len(data.first()["vec"])
        pipe = Pipeline(
            stages=[
                StandardScaler(inputCol="vec", outputCol="scaled", withMean=True, withStd=True),
                MultilayerPerceptronClassifier(
                    featuresCol="scaled", labelCol=label, layers=[width, *hidden, 2], maxIter=max_iter,
                    stepSize=step, seed=seed, solver="l-bfgs",
                ),
            ]
        )
        return pipe.fit(spread)
    finally:
        data.unpersist()


def positive_probability(model, df: DataFrame) -> DataFrame:
    """Adds ``probability`` = P(class 1) for each row of ``df`` (array ``features``)."""
    scored = model.transform(with_vector(df))
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1].cast("double"))


def _bin_edges(train: DataFrame, feature: str, bins: int) -> list[float]:
    """Where the bins of a feature meet: between all its values if there are at most
    ``bins``, else where they hold about equally many rows."""
    column = F.col(feature).cast("double")
    known = train.select(column.alias("value")).where(column.isNotNull() & ~F.isnan(column))
    values = sorted(r["value"] for r in known.distinct().limit(bins + 1).collect())
    if len(values) <= bins:
        return [(a + b) / 2 for a, b in zip(values, values[1:])] or [0.0]
    shares = [k / bins for k in range(1, bins)]
    return sorted(set(known.approxQuantile("value", shares, 1 / (4 * bins))))


def fit_trees(train: DataFrame, features: Sequence[str], label: str, preset: TreePreset = TreePreset()):
    """Gradient-boosted regression trees of ``label`` on ``features``.

    Splits lie between the preset's bins, so rows with equal bins always share a leaf.
    They are replaced by one row with their mean label and their number as its weight:
    the squared error of every split changes by the same constant, and the trees stay
    the same. Each of the hundreds of passes over the table then costs as much as it has
    different combinations of bins, however many rows there are, and needs few tasks.

    ``train`` is read several times. Spark checkpoints the boosting state every 10
    iterations into the session's checkpoint folder, so a lost executor costs at most
    ten trees of recomputation.
    """
    names = [f"__bin_{f}" for f in features]
    edges = [[-math.inf, *_bin_edges(train, f, preset.bins), math.inf] for f in features]
    bucketizer = Bucketizer(splitsArray=edges, inputCols=list(features), outputCols=names, handleInvalid="keep")
    binning = PipelineModel([bucketizer, VectorAssembler(inputCols=names, outputCol="vec", handleInvalid="keep")])
    cells = bucketizer.transform(train).groupBy(*names).agg(
        F.avg(F.col(label).cast("double")).alias("__y"), F.count(F.lit(1)).cast("double").alias("__rows")
    )
    # A plain array has no column attributes, by which bins would count as categories without order.
    data = cells.select(array_to_vector(F.array(*names)).alias("vec"), "__y", "__rows").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        size = data.agg(F.sum("__rows").alias("rows"), F.count(F.lit(1)).alias("cells")).first()
        gbt = GBTRegressor(
            featuresCol="vec", labelCol="__y", maxIter=preset.trees, maxDepth=preset.depth,
            stepSize=preset.learning_rate, maxBins=preset.bins, weightCol="__rows",
            minWeightFractionPerNode=min(preset.min_rows_per_leaf / size["rows"], 0.499),
            featureSubsetStrategy=preset.feature_fraction, subsamplingRate=1.0, seed=preset.seed,
            checkpointInterval=10, lossType="squared",
        )
        model = gbt.fit(data.coalesce(1 + size["cells"] // CELLS_PER_TASK))
    finally:
        data.unpersist()
    return binning, model


def tree_errors(binning, model, rows: DataFrame, label: str) -> list[float]:
    """Mean squared error over ``rows`` of the first tree, the first two, and so on.

    One pass over the rows scores all trees; each row counts once.
    """
    data = binning.transform(rows).select(
        "vec", F.col(label).cast("double").alias("__y"), F.lit(1.0).alias("__rows"))
    return model.evaluateEachIteration(data, "squared")


def tree_predict(binning, model, df: DataFrame, out: str = "prediction") -> DataFrame:
    scored = model.transform(binning.transform(df))
    return scored.select(*df.columns, F.col("prediction").alias(out))


def _condensed(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most two rows per column and one more that have the total weight, the means and the
    products of all columns of the given rows, and therefore the same least-squares fit."""
    count = 2 * values.shape[1]
    if len(values) <= count + 1:
        return values, weights
    total = weights.sum()
    # Measured from a row, a constant column has no spread at all.
    rows = values - values[0]
    mean = weights @ rows / total
    rows = rows - mean
    spread = np.sqrt(weights @ rows**2 / total)
    spread[(values == values[0]).all(axis=0)] = 0
    scaled = rows / np.where(spread > 0, spread, 1)
    size, direction = np.linalg.eigh((scaled * weights[:, None]).T @ scaled / total)
    # Whole weights keep sums over a constant column of whole numbers exact, so that it has no variance.
    each = total // count or total / count
    steps = (direction * np.sqrt(np.maximum(size, 0) * total / (2 * each))).T * spread
    steps = np.concatenate([steps, -steps, np.zeros((1, len(size)))])
    return values[0] + mean + steps, np.append(np.full(count, each), max(total - count * each, 0))


def condense(train: DataFrame, inputs: str, label: str, weight: str | None = None, by: str | None = None) -> DataFrame:
    """(inputs, label, ``rows``[, by]): a few rows per task that regressions of ``label`` on
    the ``inputs`` array cannot tell from all rows of ``train``, read once.

    ``rows`` is how many rows each one stands for. Rows that differ in the boolean ``by``
    are kept apart. Rows without a label or with a missing input are refused, as by the fit.
    """
    group = F.lit(False) if by is None else F.col(by)
    rows = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    data = train.select(
        F.col(inputs).cast("array<double>").alias("x"), F.col(label).cast("double").alias("y"), rows.alias("n"), group.alias("g")
    )

    def condensed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y, n, g = (batch.column(i) for i in range(4))
            flat = x.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            values = np.column_stack([flat, y.to_numpy(zero_copy_only=False)]).astype(float)
            if not np.isfinite(values).all():
                raise ValueError("a regression needs finite inputs and labels")
            weights, groups = n.to_numpy(zero_copy_only=False), g.to_numpy(zero_copy_only=False).astype(bool)
            for key in np.unique(groups).tolist():
                some = groups == key
                before = held.get(key, (values[:0], weights[:0]))
                held[key] = _condensed(*(np.concatenate(p) for p in zip(before, (values[some], weights[some]))))
        for key, (values, weights) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(values[:, :-1])), pa.array(values[:, -1]), pa.array(weights), pa.array([key] * len(values))],
                names=["x", "y", "n", "g"])

    few = data.mapInArrow(condensed, "x array<double>, y double, n double, g boolean")
    kept = [F.col("x").alias(inputs), F.col("y").alias(label), F.col("n").alias("rows")]
    return few.select(*kept, *([] if by is None else [F.col("g").alias(by)]))


def fit_pooled_linear(train: DataFrame, inputs: str = "train_x", label: str = "train_y", weight: str | None = None):
    """One least-squares regression over all rows: ``label`` on the values of
    the ``inputs`` array, with an intercept, solved exactly from the distributed
    normal equations. ``weight`` optionally names how many rows each one stands for."""
    rows = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    data = train.select(
        array_to_vector(F.col(inputs)).alias("vec"), F.col(label).alias("__y"), rows.alias("__rows")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LinearRegression(featuresCol="vec", labelCol="__y", weightCol="__rows", regParam=0.0, solver="auto", fitIntercept=True,
                              standardization=False)
        return lr.fit(data)
    finally:
        data.unpersist()


def linear_predict(model, df: DataFrame, inputs: str, out: str) -> DataFrame:
    return model.transform(df.withColumn("vec", array_to_vector(F.col(inputs)))).drop("vec").withColumnRenamed(
        "prediction", out
    )
