"""Travelling parties: passengers who share a ticket, and the fate of their companions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.plans.passengers import stack
from tabforge.sources.tables import read_table


def party_features(passengers: DataFrame) -> DataFrame:
    """Party size, fare per person and the survival of labelled companions.

    ``passengers`` holds both manifests, told apart by ``is_train``. A passenger's
    own label never enters their own row. Without a ticket one travels alone.
    Parties are counted before they are joined back, so that a ticket shared by
    very many passengers needs no large task.
    """
    parties = passengers.where(F.col("Ticket").isNotNull()).groupBy("Ticket").agg(
        F.count(F.lit(1)).alias("size"),
        F.count_if("is_train").alias("labelled"),
        F.sum(F.when(F.col("is_train"), F.col("Survived"))).alias("survivors"),
    )
    own = F.col("is_train").cast("int")
    size = F.coalesce(F.col("size"), F.lit(1))
    companions = F.coalesce(F.col("labelled") - own, F.lit(0)).cast("bigint")
    survivors = F.col("survivors") - F.when(F.col("is_train"), F.col("Survived")).otherwise(0)
    return passengers.join(parties, "Ticket", "left").select(
        "PassengerId", "is_train", size.cast("bigint").alias("party_size"),
        (F.col("Fare") / size).alias("fare_per_person"),
        companions.alias("known_companions"),
        F.when(companions > 0, survivors / companions).alias("companion_survival"),
    )


def travel_party_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's party, as features for the survival classifiers."""
    return party_features(stack(read_table(spark, data_dir, "passengers_train"), read_table(spark, data_dir, "passengers_test")))


TRAVEL_PARTY_FEATURES_SQL = """
WITH p AS (
  SELECT PassengerId, TRUE AS is_train, Ticket, Fare, Survived FROM passengers_train
  UNION ALL SELECT PassengerId, FALSE, Ticket, Fare, NULL FROM passengers_test
)
SELECT p.PassengerId, p.is_train, COUNT(*) AS party_size, p.Fare / COUNT(*) AS fare_per_person,
       COUNT(*) FILTER (WHERE o.is_train AND o.PassengerId <> p.PassengerId) AS known_companions,
       AVG(o.Survived) FILTER (WHERE o.PassengerId <> p.PassengerId) AS companion_survival
FROM p JOIN p o ON o.Ticket = p.Ticket
GROUP BY p.PassengerId, p.is_train, p.Fare
"""
