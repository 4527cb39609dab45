"""Forecast post-processing: clipping, rounding to a class, weighted blends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforge.functions.cleaning import clip

# The fixed nested blend weights: group weight, then each column's inner weight.
BLEND_WEIGHTS: list[tuple[float, dict[str, float]]] = [
    (10.0, {"p2": 5.0, "p3": 5.0, "p6": 2.0, "p9": 1.0}),
    (25.0, {"p4": 1.0, "p5": 1.0}),
    (2.0, {"p7": 2.0, "p8": 1.0}),
    (100.0, {"p0": 5.0, "p1": 1.0}),
]


def round_half_even(p: Column) -> Column:
    """0/1 class from a probability; exactly 0.5 gives 0."""
    return F.bround(p, 0).cast("int")


def weighted_blend(weights: Sequence[tuple[float, Mapping[str, float]]] = BLEND_WEIGHTS) -> Column:
    """| sum_g W_g * (sum_i w_i x_i / sum_i w_i) / sum_g W_g |, NULL if any input is NULL."""
    total = sum(g for g, _ in weights)
    outer = None
    for group_weight, inner in weights:
        inner_sum = None
        for col, w in inner.items():
            term = F.lit(w) * F.col(col)
            inner_sum = term if inner_sum is None else inner_sum + term
        part = F.lit(group_weight) * inner_sum / F.lit(sum(inner.values()))
        outer = part if outer is None else outer + part
    return F.abs(outer / F.lit(total))


def column_weights(weights: Sequence[tuple[float, Mapping[str, float]]] = BLEND_WEIGHTS) -> dict[str, float]:
    """Each column's share of the blend; the shares sum to 1."""
    total = sum(g for g, _ in weights)
    out = {}
    for group_weight, inner in weights:
        s = sum(inner.values())
        for col, w in inner.items():
            out[col] = w / s * group_weight / total
    return out


__all__ = ["BLEND_WEIGHTS", "clip", "column_weights", "round_half_even", "weighted_blend"]
