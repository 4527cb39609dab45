"""Recoding and indicator columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_values(value: Column, mapping: Mapping[object, object]) -> Column:
    """Look ``value`` up in a literal map; unmapped values and NULL give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), value)


def indicator_columns(value: Column, levels: Sequence[object], prefix: str, drop_first: bool = True) -> list[Column]:
    """One 0/1 column ``<prefix>_<level>`` per level; a value outside the
    levels, or NULL, gives all zeros. The levels are fixed by the caller so
    the output schema never depends on the data."""
    chosen = list(levels)[1:] if drop_first else list(levels)
    return [
        F.coalesce((value == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{prefix}_{str(lv).replace('.', '_')}")
        for lv in chosen
    ]
