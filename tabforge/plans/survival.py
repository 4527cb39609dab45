"""Passenger survival classification: fit, score, evaluate and submit.

The classifier sees six raw features (class, sex code, age with -1 for
missing, siblings, parents, fare with the training median for missing). It is
fitted on labelled rows only; any remaining gap in a feature (a sex value
that is neither 'male' nor 'female') takes the feature's training mean, so
every passenger gets a probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge import storage
from tabforge.functions.forecast import round_half_even
from tabforge.ml import models
from tabforge.ml.metrics import accuracy_report, agreement
from tabforge.operators.joins import union_by_name
from tabforge.plans.passengers import assembled_features, one_hot_passengers
from tabforge.sources.csv_io import write_csv
from tabforge.sources.tables import read_table

NOT_FEATURES = ("PassengerId", "Survived", "is_train")
FOLDS = 5


def prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputed, banded and one-hot passenger table as one feature array per
    passenger, shaped like the raw classifier features."""
    table = one_hot_passengers(spark, data_dir)
    features = F.array(*[F.col(c).cast("double") for c in table.columns if c not in NOT_FEATURES])
    return table.select(
        "PassengerId", "is_train", features.alias("features"), F.col("Survived").cast("double").alias("label")
    )


def filled(rows: DataFrame, fitted_on: DataFrame) -> DataFrame:
    """Gaps in the feature array take the feature's mean over ``fitted_on``."""
    width = fitted_on.agg(F.max(F.size("features"))).first()[0] or 0
    return models.fill_feature_gaps(rows, models.feature_means(fitted_on, width)) if width else rows


def _split(spark: SparkSession, data_dir: str, features=assembled_features):
    """Labelled and unlabelled feature rows, written once and read back."""
    feats = storage.cut_lineage(features(spark, data_dir), "survival_features")
    train = feats.where(F.col("is_train") & F.col("label").isNotNull())
    rows = filled(feats, train)
    return rows.where(F.col("is_train") & F.col("label").isNotNull()), rows.where(~F.col("is_train"))


def fit_classifier(spark: SparkSession, data_dir: str, max_iter: int = 20, features=assembled_features,
                   name: str = "survival_classifier"):
    """Fitted logistic model and the filled training and test feature rows."""
    train, test = _split(spark, data_dir, features)
    model = models.fit_logistic(train, max_iter=max_iter)
    model.write().overwrite().save(storage.job_dir(spark, name, "model"))
    return model, train, test


def scored(model, rows: DataFrame) -> DataFrame:
    return models.positive_probability(model, rows).select(
        "PassengerId", "label", "probability", round_half_even(F.col("probability")).alias("Survived")
    )


def survival_classifier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the fitted classifier (intercept and six terms); the
    training accuracy is written beside the saved model."""
    model, train, _ = fit_classifier(spark, data_dir)
    report = accuracy_report(scored(model, train), "probability", "label")
    report.write.mode("overwrite").parquet(storage.job_dir(spark, "survival_classifier", "training_accuracy"))
    terms = [("intercept", float(model.intercept))] + [
        (name, float(w)) for name, w in zip(models.SURVIVAL_TERMS, model.coefficients.toArray())
    ]
    return spark.createDataFrame(terms, "term string, weight double")


def survival_classifier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and 0/1 class for every unlabelled passenger."""
    model, _, test = fit_classifier(spark, data_dir)
    return scored(model, test).select("PassengerId", "probability", "Survived")


def passenger_survival_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on labelled passengers, score the rest, write the submission and
    the accuracy and baseline-agreement reports."""
    base = out_dir or storage.job_dir(spark, "passenger_survival_job")
    model, train, test = fit_classifier(spark, data_dir)
    accuracy_report(scored(model, train), "probability", "label").write.mode("overwrite").parquet(
        f"{base}/training_accuracy"
    )
    submission = scored(model, test).select("PassengerId", "Survived")
    write_csv(submission, f"{base}/submission", inputs=(data_dir,))
    baseline = read_table(spark, data_dir, "baseline_submission")
    compared = submission.join(baseline.select("PassengerId", F.col("Survived").alias("baseline")), "PassengerId", "left")
    agreement(compared.withColumn("pred", F.col("Survived").cast("double")), "pred", "baseline").write.mode(
        "overwrite"
    ).parquet(f"{base}/baseline_agreement")
    return submission


def prepared_survival_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on the prepared feature table, score the unlabelled passengers and write
    the submission and the training accuracy."""
    name = "prepared_survival_job"
    base = out_dir or storage.job_dir(spark, name)
    model, train, test = fit_classifier(spark, data_dir, features=prepared_features, name=name)
    accuracy_report(scored(model, train), "probability", "label").write.mode("overwrite").parquet(
        f"{base}/training_accuracy"
    )
    result = scored(model, test).select("PassengerId", "probability", "Survived")
    write_csv(result.select("PassengerId", "Survived"), f"{base}/submission", inputs=(data_dir,))
    return result


def out_of_fold(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``rows`` with the ``probability`` given by a model fitted on the other folds.

    The fold is PassengerId modulo ``folds``. A fold without any labelled row
    outside it gets 0.5.
    """
    rows = rows.withColumn("fold", F.pmod("PassengerId", F.lit(folds)).cast("int"))
    parts = []
    for k in range(folds):
        others, own = rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)
        if others.isEmpty():
            part = own.withColumn("probability", F.lit(0.5))
        else:
            part = models.positive_probability(models.fit_logistic(filled(others, others)), filled(own, others))
        parts.append(part.select("PassengerId", "fold", "label", "probability"))
    return union_by_name(parts)


def survival_cross_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every labelled passenger's probability from models that never saw it, with raw
    and with prepared features; the accuracy per feature set and fold (NULL: all
    folds) is written below ``out_dir``."""
    scores = {}
    for name, features in {"raw": assembled_features, "prepared": prepared_features}.items():
        rows = storage.cut_lineage(features(spark, data_dir).where("is_train"), f"{name}_features")
        scores[name] = out_of_fold(rows)
    result = storage.cut_lineage(
        scores["raw"]
        .withColumnRenamed("probability", "raw_probability")
        .join(scores["prepared"].select("PassengerId", F.col("probability").alias("prepared_probability")), "PassengerId")
        .select("PassengerId", "fold", F.col("label").cast("int").alias("Survived"), "raw_probability",
                "prepared_probability"),
        "survival_cross_validation",
    )
    hits = result.select("fold", F.inline(F.array(*[
        F.struct(F.lit(name).alias("features"),
                 (round_half_even(F.col(f"{name}_probability")) == F.col("Survived")).cast("int").alias("hit"))
        for name in scores
    ])))
    report = hits.groupingSets([["features", "fold"], ["features"]], "features", "fold").agg(
        F.avg("hit").alias("accuracy")
    )
    report.write.mode("overwrite").parquet(f"{out_dir or storage.job_dir(spark, 'survival_cross_validation')}/accuracy")
    return result


def survival_network_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layered network 6-122-32-2 with a two-way output, scored on unlabelled passengers."""
    train, test = _split(spark, data_dir)
    model = models.fit_network(train)
    model.write().overwrite().save(storage.job_dir(spark, "survival_network", "model"))
    return scored(model, test).select("PassengerId", "probability", "Survived")


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training objective after each optimizer iteration of the classifier, with its running mean.

    The history is model metadata with one value per iteration (at most
    the iteration limit), returned as a small table.
    """
    model, _, _ = fit_classifier(spark, data_dir)
    history = list(model.summary.objectiveHistory)[1:]  # the first is the loss before any iteration
    rows = []
    total = 0.0
    for i, loss in enumerate(history, start=1):
        total += loss
        rows.append((i, float(loss), total / i))
    return spark.createDataFrame(rows, "iteration int, loss double, running_mean double")


def training_accuracy(probabilities: DataFrame) -> DataFrame:
    """rows, correct, accuracy and mse of per-passenger probabilities ``p``
    against ``Survived``."""
    return accuracy_report(probabilities, "p", "Survived")
