"""Exact quantiles of columns of any size, with bounded memory in every task.

Spark's exact ``percentile`` keeps each distinct value of a column in one task.
Here the first scan, which can take other aggregates along, draws a sketch of each
column. The sketch names two values that almost surely enclose each quantile. The
last scan takes the exact percentile of a column in which all values outside these
brackets are drawn together to one value per gap: this keeps the order, so quantiles
inside a bracket stay what they are, and one outside its bracket is noticed and
searched again. Only where a bracket would still hold too many values is it narrowed
first by a sketch of its own. Two scans do for about 25 million rows, three for
about a billion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Most values that a bracket may hold in the last scan.
MAX_VALUES = 100_000
#: Size of a sketch, and the distance in rank at which its values enclose a quantile.
SKETCH_SIZE = 8000
MARGIN = 0.002

#: Shares of the values of a bracket at which a sketch of its own is read.
STEPS = 100

Bracket = tuple[float, float]


def _sketched(x: Column, shares: Sequence[float]) -> Column:
    """Roughly the values at the given shares of ``x``; NULL without values."""
    sketch = F.kll_sketch_agg_double(x, F.lit(SKETCH_SIZE))
    return F.when(F.count(x) > 0, F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, shares))))


def _drawn_together(x: Column, brackets: Sequence[Bracket]) -> Column:
    """``x`` inside the brackets; one value for each gap between and beside them."""
    merged: list[list[float]] = []
    for low, high in sorted(brackets):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(high, merged[-1][1])
        else:
            merged.append([low, high])
    first, last = merged[0][0], merged[-1][1]
    gaps = [first - abs(first) - 1, *[a[1] / 2 + b[0] / 2 for a, b in zip(merged, merged[1:])]]
    drawn = F
    for gap, (low, high) in zip(gaps, merged):
        drawn = drawn.when(x < low, F.lit(gap)).when(x <= high, x)
    return drawn.when(x.isNotNull(), F.lit(last + abs(last) + 1))


def _narrowed(df: DataFrame, wide: dict[tuple[str, float], Bracket], counts: dict[str, int], margin: float) -> dict:
    """Closer brackets for (column, probability), with about the number of values in them."""
    looks = []
    for (column, _), (low, high) in wide.items():
        x = F.col(column).cast("double")
        inside = F.when((x >= low) & (x <= high), x)
        looks.append(F.struct(F.count_if(x < low), F.count(inside), _sketched(inside, [i / STEPS for i in range(STEPS + 1)])))
    closer = {}
    for ((column, p), _), (below, size, steps) in zip(wide.items(), df.agg(*looks).first()):
        place = (p * (counts[column] - 1) - below) / size * STEPS
        first, last = (min(max(int(place + d), 0), STEPS) for d in (-margin * STEPS, margin * STEPS + 1))
        closer[column, p] = (steps[first], steps[last]), size * (last - first) / STEPS
    return closer


def quantiles_and_summary(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                          summary: Sequence[Column] = (), max_values: int = MAX_VALUES,
                          ) -> tuple[dict[str, list[float] | None], Row]:
    """Quantiles of each numeric column's non-NULL values, interpolated at position
    p * (n - 1), and the row of the aggregates ``summary`` from the first scan.

    A column without values has None. ``max_values`` bounds the values that one
    bracket may hold; it does not change the result.
    """
    found: dict[str, list[float] | None] = dict.fromkeys(columns)
    missing, margin, figures = list(columns), MARGIN, None
    while missing or figures is None:
        taken = [F.lit(0), *summary] if figures is None else [F.lit(0)]
        shares = [share for p in probabilities for share in (max(p - margin, 0.0), min(p + margin, 1.0))]
        row = df.agg(*taken, *[F.count(c) for c in missing], *[_sketched(F.col(c).cast("double"), shares) for c in missing]).first()
        figures = row[1:len(taken)] if figures is None else figures
        counts = dict(zip(missing, row[len(taken):]))
        ends = dict(zip(missing, row[len(taken) + len(missing):]))
        missing = [c for c in missing if counts[c]]
        brackets = {(c, p): b for c in missing for p, b in zip(probabilities, zip(ends[c][::2], ends[c][1::2]))}
        sizes = {(c, p): 2 * margin * counts[c] for c, p in brackets}
        while wide := {k: b for k, b in brackets.items() if sizes[k] > max_values and b[0] < b[1]}:
            for key, (bracket, size) in _narrowed(df, wide, counts, margin).items():
                stuck = bracket == brackets[key]
                brackets[key], sizes[key] = bracket, 0 if stuck else size
        if missing:
            drawn = df.select(*[_drawn_together(F.col(c).cast("double"), [brackets[c, p] for p in probabilities]).alias(c)
                                for c in missing])
            wanted = F.array(*[F.lit(float(p)) for p in probabilities])
            found |= {c: list(v) for c, v in zip(missing, drawn.agg(*[F.percentile(c, wanted) for c in missing]).first())}
        missing = [c for c in missing if not all(
            brackets[c, p][0] <= value <= brackets[c, p][1] for p, value in zip(probabilities, found[c]))]
        margin *= 4
    return found, figures


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                    max_values: int = MAX_VALUES) -> dict[str, list[float] | None]:
    """Quantiles of each numeric column, as in ``quantiles_and_summary``."""
    return quantiles_and_summary(df, columns, probabilities, max_values=max_values)[0] if columns else {}
