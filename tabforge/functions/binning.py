"""Right-closed threshold codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def threshold_bins(value: Column, edges: Sequence[float]) -> Column:
    """Code 0 for value <= edges[0], 1 for <= edges[1], ..., len(edges) above
    the last edge; NULL stays NULL. One CASE expression."""
    out = None
    for code, edge in enumerate(edges):
        cond = value <= F.lit(float(edge))
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.when(value.isNotNull(), F.lit(len(edges)))
