"""Distribution summaries: histograms, densities, box statistics, equal-width bins.

Each returns the small table behind a chart. Ranges and other scalars are
computed by one aggregate and returned to the driver as a handful of numbers;
the per-row work (binning, counting) stays on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.operators.quantiles import exact_quantiles
from tabforge.operators.sizing import broadcast_if_small
from tabforge.storage import cut_lineage

#: Bandwidths within which a Gaussian kernel counts: beyond, it is below 1e-22 of its peak.
KERNEL_REACH = 10.0


def bin_index(value: Column, lo: Column, hi: Column, bins: Column | int) -> Column:
    """Left-closed equal-width bin of ``value`` over [lo, hi], the last bin
    also holding ``hi``; a zero-width range puts everything in bin 0.

    The quotient estimate is corrected against the reported edges
    ``lo + k * (hi - lo) / bins``, so a value on an edge always falls in the
    bin that edge opens, whatever the rounding of the division.
    """
    nb = F.lit(bins) if isinstance(bins, int) else bins
    width = (hi - lo) / nb
    raw = F.floor((value - lo) / width).cast("int")
    est = F.when(raw < 0, F.lit(0)).when(raw > nb - 1, nb - 1).otherwise(raw)
    lower_edge = lo + est * width
    upper_edge = lo + (est + 1) * width
    fixed = (
        F.when((value < lower_edge) & (est > 0), est - 1)
        .when((value >= upper_edge) & (est < nb - 1), est + 1)
        .otherwise(est)
    )
    return F.when(value.isNull(), F.lit(None).cast("int")).when(hi == lo, F.lit(0)).otherwise(fixed)


def auto_bin_count(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """Bins for an automatic histogram: the smaller of the Sturges and
    Freedman-Diaconis widths (Sturges alone when the IQR is 0), at least one."""
    if n <= 0 or hi <= lo:
        return 1
    sturges = (hi - lo) / (math.log2(n) + 1.0)
    iqr = q3 - q1
    width = sturges if iqr <= 0 else min(sturges, 2.0 * iqr / n ** (1.0 / 3.0))
    return max(1, int(math.ceil((hi - lo) / width)))


def auto_histogram(df: DataFrame, column: str) -> DataFrame:
    """Counts per automatic equal-width bin of ``column``'s non-NULL values.

    Columns: bin (from 0), bin_lo, bin_hi, n; empty bins included, so counts
    sum to the non-NULL count.
    """
    x = F.col(column).cast("double")
    values = df.select(x.alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
    ).first()
    spark = df.sparkSession
    if not stats["n"]:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, n bigint")
    n, lo, hi = int(stats["n"]), float(stats["lo"]), float(stats["hi"])
    bins = auto_bin_count(n, lo, hi, *exact_quantiles(values, ["v"], [0.25, 0.75])["v"])
    return fixed_histogram(values, "v", bins, lo, hi)


def fixed_histogram(df: DataFrame, column: str, bins: int, lo: float, hi: float) -> DataFrame:
    """Counts of ``column`` in ``bins`` equal-width, left-closed bins over a
    known [lo, hi], every bin present."""
    spark = df.sparkSession
    counts = (
        df.where(F.col(column).isNotNull())
        .select(bin_index(F.col(column).cast("double"), F.lit(lo), F.lit(hi), bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    width = (hi - lo) / bins
    edges = spark.createDataFrame(
        [(k, lo + k * width, hi if k == bins - 1 else lo + (k + 1) * width) for k in range(bins)],
        "bin int, bin_lo double, bin_hi double",
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def faceted_histogram(df: DataFrame, value: str, facet_labels: Sequence[Column], bins: int = 20) -> DataFrame:
    """Equal-width histograms of ``value`` per facet, each facet over its own range.

    ``facet_labels`` are string expressions; every row contributes once per
    label that is non-NULL. Facet ranges form a small table (one row per
    facet) joined back after a size check. Columns: facet, bin, bin_lo,
    bin_hi, n; all ``bins`` bins of each facet appear.
    """
    rows = df.where(F.col(value).isNotNull()).select(
        F.col(value).cast("double").alias("v"), F.explode(F.array(*facet_labels)).alias("facet")
    ).where(F.col("facet").isNotNull())
    ranges = rows.groupBy("facet").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    ranges = broadcast_if_small(cut_lineage(ranges, "facet-ranges"))
    counts = (
        rows.join(ranges, "facet")
        .select("facet", bin_index(F.col("v"), F.col("lo"), F.col("hi"), bins).alias("bin"))
        .groupBy("facet", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    grid = ranges.select("facet", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["facet", "bin"], "left").select(
        "facet",
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def kernel_density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points across the observed range.

    No rows when there are fewer than two values or all are equal.
    """
    return faceted_density(df, column, [F.lit("all")], points).drop("facet")


def faceted_density(df: DataFrame, value: str, facet_labels: Sequence[Column], points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``value`` per facet, each over its own range.

    ``facet_labels`` are string expressions; every row counts once per label
    that is non-NULL. Bandwidth is Scott's rule, h = s * n^(-1/5) with the
    sample standard deviation. Equal values are counted first, and each distinct
    value meets only the grid points within ``KERNEL_REACH`` bandwidths, beyond which
    its kernel adds nothing at double precision. A facet with fewer than two values,
    or one value repeated, has no rows.
    """
    rows = df.where(F.col(value).isNotNull()).select(
        F.col(value).cast("double").alias("v"), F.explode(F.array(*facet_labels)).alias("facet")
    ).where(F.col("facet").isNotNull())
    counts = cut_lineage(rows.groupBy("facet", "v").agg(F.count(F.lit(1)).alias("copies")), "value-counts")
    n, mean = F.sum("copies"), F.sum(F.col("copies") * F.col("v")) / F.sum("copies")
    centres = counts.groupBy("facet").agg(n.alias("n"), mean.alias("mean"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    centred = counts.join(centres.where("lo < hi"), "facet")
    spread = F.sum(F.col("copies") * F.pow(F.col("v") - F.col("mean"), 2))
    stats = cut_lineage(centred.groupBy("facet", "n", "lo", "hi").agg(
        (F.sqrt(spread / (F.col("n") - 1)) * F.pow(F.col("n"), F.lit(-0.2))).alias("h")), "facet-ranges")
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    x = F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    first = F.greatest(F.ceil((F.col("v") - F.col("lo") - KERNEL_REACH * F.col("h")) / step), F.lit(0)).cast("int")
    last = F.least(F.floor((F.col("v") - F.col("lo") + KERNEL_REACH * F.col("h")) / step), F.lit(points - 1)).cast("int")
    z = (F.col("x") - F.col("v")) / F.col("h")
    mass = (
        counts.join(stats, "facet")
        .select("*", first.alias("first"), last.alias("last")).where("first <= last")
        .select("*", F.explode(F.sequence("first", "last")).alias("k"))
        .withColumn("x", x)
        .groupBy("facet", "k")
        .agg(F.sum(F.col("copies") * F.exp(-0.5 * z * z)).alias("mass"))
    )
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k")).withColumn("x", x)
    density = F.coalesce("mass", F.lit(0.0)) / (F.col("n") * F.col("h") * math.sqrt(2.0 * math.pi))
    return grid.join(mass, ["facet", "k"], "left").select("facet", "k", "x", density.alias("density"))


def pairwise_density(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Two-dimensional bin counts for every ordered pair (col_x before col_y).

    Each column is binned once over its own range. Rows are counted per
    combination of bins first, and only those few combinations are expanded
    into pairs. Only cells with rows appear.
    """
    cols = list(columns)
    ranges = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"{c}__lo") for c in cols],
        *[F.max(F.col(c).cast("double")).alias(f"{c}__hi") for c in cols],
    ).first()
    binned = []
    for c in cols:
        lo, hi = ranges[f"{c}__lo"], ranges[f"{c}__hi"]
        if lo is None:
            binned.append(F.lit(None).cast("int").alias(c))
        else:
            binned.append(bin_index(F.col(c).cast("double"), F.lit(float(lo)), F.lit(float(hi)), bins).alias(c))
    combinations = df.select(*binned).groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    pairs = [
        F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), F.col(x).alias("bin_x"), F.col(y).alias("bin_y"))
        for i, x in enumerate(cols)
        for y in cols[i + 1 :]
    ]
    exploded = combinations.select("_rows", F.inline(F.array(*pairs)))
    return (
        exploded.where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
        .groupBy("col_x", "col_y", "bin_x", "bin_y")
        .agg(F.sum("_rows").alias("n"))
    )


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles (exact, interpolated), whiskers at the furthest values within
    1.5 IQR of the box, and the count of values beyond them, per column.

    The columns are written once, as they are read several times."""
    spark = df.sparkSession
    df = cut_lineage(df.select(*columns), "box-values")
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    aggs = []
    fences = {}
    for c in columns:
        q = qs[c]
        if q is None:
            fences[c] = None
            continue
        q1, med, q3 = (float(v) for v in q)
        iqr = q3 - q1
        lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        fences[c] = (q1, med, q3, iqr)
        x = F.col(c).cast("double")
        aggs += [
            F.min(F.when(x >= lo_f, x)).alias(f"{c}__wlo"),
            F.max(F.when(x <= hi_f, x)).alias(f"{c}__whi"),
            F.count_if((x < lo_f) | (x > hi_f)).alias(f"{c}__out"),
        ]
    tallies = df.agg(*aggs).first() if aggs else None
    rows = []
    for c in columns:
        f = fences[c]
        if f is None:
            rows.append((c, None, None, None, None, None, None, 0))
        else:
            rows.append((c, *f, tallies[f"{c}__wlo"], tallies[f"{c}__whi"], int(tallies[f"{c}__out"])))
    return spark.createDataFrame(
        rows,
        "column_name string, q1 double, median double, q3 double, iqr double, whisker_lo double, "
        "whisker_hi double, outliers bigint",
    )


def right_closed_edges(lo: float, hi: float, bins: int = 5) -> list[float]:
    """Edges of ``bins`` right-closed equal-width bins over [lo, hi]: the
    lowest edge is lowered by 0.1% of the range; a zero-width range spreads
    the edges evenly from lo - 0.1%|lo| to hi + 0.1%|hi|."""
    if hi == lo:
        a, b = lo - 0.001 * abs(lo), hi + 0.001 * abs(hi)
        return [a + k * (b - a) / bins for k in range(bins + 1)]
    inner = [lo + k * (hi - lo) / bins for k in range(1, bins)]
    return [lo - 0.001 * (hi - lo), *inner, hi]


def right_closed_bin(value: Column, edges: Sequence[float]) -> Column:
    """Number of inner edges strictly below ``value``: its right-closed bin."""
    inner = edges[1:-1]
    out = F.lit(0)
    for e in inner:
        out = out + F.when(value > F.lit(e), 1).otherwise(0)
    return F.when(value.isNotNull(), out)


def column_range(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    row = df.agg(F.min(F.col(column).cast("double")).alias("lo"), F.max(F.col(column).cast("double")).alias("hi")).first()
    return row["lo"], row["hi"]
