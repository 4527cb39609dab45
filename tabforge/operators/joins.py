"""Joins and set operations: domain restriction, removal and patching by value.

All joins are equi-joins with SQL semantics: NULL keys never match (a
``null_safe`` option exists where a caller matches on values, not keys).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.operators.sizing import broadcast_if_small


def restrict_to_domain(df: DataFrame, domain: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows whose value in each of ``columns`` occurs in ``domain``.

    Each column is tested alone (two chained semi-joins), not as a tuple.
    The distinct domain values are small, so each semi-join is broadcast when
    the size check allows it.
    """
    out = df
    for c in columns:
        values = domain.select(c).where(F.col(c).isNotNull()).distinct()
        out = out.join(broadcast_if_small(values), c, "left_semi")
    return out.select(*df.columns)


def unknown_references(df: DataFrame, parents: Mapping[str, DataFrame], failed: str) -> DataFrame:
    """Rows whose value in a column does not occur in the column of the same name of its parent.

    ``parents`` maps columns to tables. A row comes once for each column that fails,
    which ``failed`` names. All columns are tested in one pass over ``df``.
    """
    out, tests = df, []
    for i, (c, parent) in enumerate(parents.items()):
        known = parent.select(c).where(F.col(c).isNotNull()).distinct().withColumn(f"__known_{i}", F.lit(True))
        out = out.join(broadcast_if_small(known), c, "left")
        tests.append(F.when(F.col(f"__known_{i}").isNull(), F.lit(c)))
    return out.select(*df.columns, F.explode(F.array_compact(F.array(*tests))).alias(failed))


def anti_join_values(df: DataFrame, bad: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove rows equal to a row of ``bad`` on all ``columns``, NULL matching NULL.

    Lines without a key are matched on their values; every copy of a listed
    line goes. The listed rows are deduplicated before the join.
    """
    listed = bad.select(*columns).distinct()
    cond = None
    for c in columns:
        term = df[c].eqNullSafe(listed[c])
        cond = term if cond is None else cond & term
    return df.join(broadcast_if_small(listed), cond, "left_anti")


def patch_from_table(
    df: DataFrame,
    corrections: DataFrame,
    keys: Sequence[str],
    target: str,
    new_value: str,
) -> DataFrame:
    """Overwrite ``target`` from a keyed corrections table.

    Rows matching a correction on ``keys`` take its ``new_value``; other rows
    keep theirs. ``corrections`` must be unique on ``keys``.
    """
    fixes = corrections.select(*keys, F.col(new_value).alias("__new"), F.lit(True).alias("__hit"))
    joined = df.join(broadcast_if_small(fixes), list(keys), "left")
    return joined.select(
        *[
            F.when(F.col("__hit"), F.col("__new")).otherwise(F.col(c)).alias(c)
            if c == target
            else F.col(c)
            for c in df.columns
        ]
    )


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append rows aligned by column name; a column missing on one side is NULL there."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def distinct_values(df: DataFrame, columns: Sequence[str], value_type: str | None = None) -> DataFrame:
    """One row per distinct ``(column_name, value)`` over ``columns``, NULLs skipped."""
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        (F.col(c).cast(value_type) if value_type else F.col(c)).alias("value"),
                    )
                    for c in columns
                ]
            )
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    return stacked.where(F.col("value").isNotNull()).distinct()
