"""Value cleaning: floors, peer repair, trims, revenue.

Money is multiplied and summed as DECIMAL so that totals are exact and do not
depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.operators.sizing import broadcast_if_small
from tabforge.storage import cut_lineage


PRICE_TYPE = "decimal(18,2)"
QUANTITY_TYPE = "decimal(10,0)"


def line_revenue(price: str | Column = "item_price", quantity: str | Column = "item_cnt_day") -> Column:
    """Price as DECIMAL(18,2) times quantity as DECIMAL(10,0): a DECIMAL(29,2)."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return p.cast(PRICE_TYPE) * q.cast(QUANTITY_TYPE)


def floor_at(c: str | Column, floor: float = 0.0) -> Column:
    """Values below ``floor`` become ``floor``; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < floor, F.lit(float(floor))).otherwise(col)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Bound values to [lo, hi], inclusive; NULL stays NULL (unlike least/greatest)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < lo, F.lit(float(lo))).when(col > hi, F.lit(float(hi))).otherwise(col)


def below(c: str, limit: float) -> Column:
    """Strict ``c < limit``; a NULL fails the test."""
    return F.col(c).isNotNull() & (F.col(c) < limit)


def repair_from_peers(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    flag: str | None = None,
) -> DataFrame:
    """Replace each negative ``value`` with the mean of positive values of the
    same ``keys`` group (every line counted), NULL when the group has none.

    Only the few groups that hold a negative value are aggregated. The
    negative lines are rare: they are materialised once in the shared
    checkpoint folder, and their distinct keys are measured. When the keys
    pass the broadcast size check, they select the peer lines with a
    broadcast semi-join inside the scan stage, so only matching positive
    lines are ever shuffled; otherwise a sort-merge semi-join (pruned by
    Spark's runtime Bloom filter) does the same. Lines without a negative
    value pass through untouched, so the bulk of the table is never
    shuffled and a hot group cannot stall one task. ``flag`` names an
    optional boolean column that marks the repaired lines. NaN is neither
    negative nor valid, so ``df`` may hold stored values as they are, which
    lets the comparisons reach a Parquet scan.
    """
    keys = list(keys)
    negative = F.col(value) < 0
    bad = cut_lineage(df.where(negative), "negative_values")
    bad_keys = broadcast_if_small(bad.select(*keys).distinct())
    peer_means = (
        df.where((F.col(value) > 0) & ~F.isnan(value))
        .join(bad_keys, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.avg(value).alias("__peer_mean"))
    )
    repaired = bad.join(peer_means, keys, "left").withColumn(value, F.col("__peer_mean")).drop("__peer_mean")
    kept = df.where(~negative | F.col(value).isNull())
    if flag:
        repaired = repaired.withColumn(flag, F.lit(True))
        kept = kept.withColumn(flag, F.lit(False))
    cols = df.columns + ([flag] if flag else [])
    return kept.select(*cols).unionByName(repaired.select(*cols))
