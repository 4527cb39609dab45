"""Evaluation aggregates: squared error, accuracy, agreement with a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.forecast import round_half_even


def accuracy_report(df: DataFrame, probability: str, label: str) -> DataFrame:
    """rows, correct (rounded probability equals label), accuracy, and the
    mean squared error of the probability."""
    predicted = round_half_even(F.col(probability))
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(predicted == F.col(label)).alias("correct"),
        F.avg(F.pow(F.col(probability) - F.col(label), 2)).alias("mse"),
    ).select("rows", "correct", F.try_divide(F.col("correct").cast("double"), F.col("rows")).alias("accuracy"), "mse")


def agreement(df: DataFrame, prediction: str, baseline: str) -> DataFrame:
    """scored and unscored rows, real matches, and matches / scored."""
    return df.agg(
        F.count(F.col(prediction)).alias("scored"),
        F.count_if(F.col(prediction).isNull()).alias("unscored"),
        F.count_if(F.col(prediction) == F.col(baseline)).alias("matches"),
    ).select(
        "scored", "unscored", "matches", F.try_divide(F.col("matches").cast("double"), F.col("scored")).alias("agreement")
    )
