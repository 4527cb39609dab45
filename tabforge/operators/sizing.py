"""Size checks that gate broadcast joins.

A broadcast copies one side of a join to every executor, so it is only safe
for a side whose size is known to be small. ``broadcast_if_small`` sums the
side's bytes on the cluster and leaves a side that is too large to a shuffled
join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BYTES = 256 * 1024 * 1024

_FIXED_WIDTH = {
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.LongType: 8,
    T.FloatType: 4,
    T.DoubleType: 8,
    T.DateType: 4,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.BooleanType: 1,
}


def _row_bytes(df: DataFrame):
    """Approximate in-memory width of each row as a Column."""
    parts = [F.lit(8)]
    for field in df.schema.fields:
        width = _FIXED_WIDTH.get(type(field.dataType))
        if width is not None:
            parts.append(F.lit(width))
        elif isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + 8)
        else:
            parts.append(F.lit(64))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_bytes`` bytes, by a distributed sum."""
    return int(df.agg(F.sum(_row_bytes(df))).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it passes the size check, else leave it
    to a shuffled join."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
