"""Running totals over tables of any size, in a given order, within groups or not.

A window without a partition key puts the whole table into one task, and one with
a frequent key puts that group there. Here the rows are first dealt into ranges of
the wanted order. Totals run inside each range, and every range starts from the
sum of the ranges before it, of which there is one number per range and group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.storage import cut_lineage


def running_totals(df: DataFrame, order: Sequence[Column], amounts: Mapping[str, Column],
                   within: Sequence[str] = ()) -> DataFrame:
    """``df`` with, for each named amount, its running total in ``<name>`` and the
    total of the whole group in ``<name>_total``.

    ``order`` must tell all rows of a group apart, or equal rows are taken in any
    order. ``within`` names the columns of a group, NULLs forming one of their own;
    without it all rows are one group. The dealt rows are written once, because
    ranges may fall differently when they are computed again.
    """
    groups = [F.col(c) for c in within]
    named = df.select("*", *[amount.alias(name) for name, amount in amounts.items()])
    dealt = cut_lineage(
        named.repartitionByRange(*groups, *order).withColumn("__range", F.spark_partition_id()), "ranges"
    )
    sums = dealt.groupBy("__range", *within).agg(*[F.sum(name).alias(f"__{name}") for name in amounts])
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    earlier = group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("__range").alias("__of"), *[F.col(c).alias(f"__of_{c}") for c in within],
        *[F.coalesce(F.sum(f"__{name}").over(earlier), F.lit(0)).alias(f"__before_{name}") for name in amounts],
        *[F.sum(f"__{name}").over(group).alias(f"{name}_total") for name in amounts],
    )
    same = F.col("__range") == F.col("__of")
    for c in within:
        same = same & dealt[c].eqNullSafe(F.col(f"__of_{c}"))
    up_to_here = Window.partitionBy("__range", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = dealt.select(
        *df.columns, "__range", *[F.sum(name).over(up_to_here).alias(name) for name in amounts]
    )
    return running.join(starts, same).select(
        *df.columns,
        *[(F.col(name) + F.col(f"__before_{name}")).alias(name) for name in amounts],
        *[f"{name}_total" for name in amounts],
    )


def exact_group_medians(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """(keys, median) of the present ``value`` per group with all keys present: the
    middle value, or the mean of the two middle ones.

    Equal values are counted first. No task holds a group: its distinct values are
    spread over ranges, and the running count tells which of them lie in the middle.
    """
    values = df.dropna(subset=[value, *keys]).groupBy(*keys, F.col(value).cast("double").alias("__value")).agg(
        F.count(F.lit(1)).alias("__copies"))
    counted = running_totals(values, [F.col("__value")], {"__upto": F.col("__copies")}, within=keys)
    n, upto = F.col("__upto_total"), F.col("__upto")

    def holds(rank: Column) -> Column:
        return (rank < upto) & (rank >= upto - F.col("__copies"))

    lower, upper = holds(F.floor((n - 1) / 2)), holds(F.floor(n / 2))
    return counted.where(lower | upper).groupBy(*keys).agg(
        ((F.min("__value") + F.max("__value")) / 2).alias("median"))
