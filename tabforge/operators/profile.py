"""Profiling aggregates: shapes, missing values, numeric and text summaries.

Each profile is a single aggregate over the table -- one pass, one small
shuffle of partial results -- whose one wide row is then turned into one
row per column. No job runs per column. Exact quartiles take a pass or two more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.operators.quantiles import quantiles_and_summary
from tabforge.operators.running import running_totals

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
QUARTILES = [0.25, 0.5, 0.75]


def is_numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, NUMERIC_TYPES)


def type_name(field: T.StructField) -> str:
    """SQL name of a column's type: bigint, int, double, string, timestamp, ..."""
    return field.dataType.simpleString()


def _unpivot_row(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def _numeric_summary(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.struct(F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"), F.max(x).alias("max"))


def column_profile(
    df: DataFrame,
    table_name: str,
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """One row per column: type, row and value counts, and for numeric columns
    mean, sample standard deviation, min, quartiles and max.

    Quartiles are exact and linearly interpolated (position p*(n-1)); the scan that
    takes all other figures also prepares them. ``exact=False`` takes them from a
    sketch in that same scan and needs no other.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if is_numeric(f)]
    figures = [F.count(F.lit(1)), *[F.count(F.col(f.name)) for f in fields], *map(_numeric_summary, numeric)]
    if exact:
        quartiles, found = quantiles_and_summary(df, numeric, QUARTILES, figures)
    else:
        sketches = [F.percentile_approx(F.col(c).cast("double"), QUARTILES, accuracy) for c in numeric]
        found = df.agg(*figures, *sketches).first()
        quartiles = dict(zip(numeric, found[len(figures):]))
    rows, present = found[0], found[1 : 1 + len(fields)]
    summaries = dict(zip(numeric, found[1 + len(fields):]))
    profile = []
    for f, filled in zip(fields, present):
        mean, stddev, low, high = summaries.get(f.name, (None,) * 4)
        middle = quartiles.get(f.name) or (None,) * 3
        profile.append((table_name, f.name, type_name(f), rows, filled, rows - filled, mean, stddev, low, *middle, high))
    return df.sparkSession.createDataFrame(
        profile,
        "table_name string, column_name string, data_type string, row_count bigint, non_null bigint, nulls bigint, "
        "mean double, stddev double, min double, q25 double, q50 double, q75 double, max double",
    )


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position from 1, type, table rows, non-NULL values."""
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"{c}__nn") for c in df.columns])
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(type_name(f)).alias("data_type"),
            F.col("__rows").alias("row_count"),
            F.col(f"{f.name}__nn").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(_unpivot_row(structs))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """NULLs per column and their share of the table's rows."""
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in df.columns],
    )
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.try_divide(F.col(f"{c}__nulls").cast("double"), F.col("__rows")).alias("null_share"),
        )
        for c in df.columns
    ]
    return wide.select(_unpivot_row(structs))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """count, mean, std (n-1), min, exact quartiles and max per numeric column."""
    cols = list(columns) if columns else [f.name for f in df.schema.fields if is_numeric(f)]
    prof = column_profile(df.select(*cols), "", exact=exact)
    return prof.select(
        "column_name",
        F.col("non_null").alias("count"),
        "mean",
        F.col("stddev").alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: non-NULL count, distinct values, most frequent value
    (ties to the smallest in binary order) and its frequency.

    Values are counted by one (column, value) aggregate, so a column with a
    handful of values is combined map-side and a high-cardinality column is
    spread over all tasks. All-NULL columns still get their row.
    """
    spark = df.sparkSession
    cols = list(columns) if columns else [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("distinct"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v"))).alias("top"),
        F.max("n").alias("freq"),
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, __pos int")
    return (
        names.join(per_col, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
            "top",
            F.coalesce("freq", F.lit(0)).cast("bigint").alias("freq"),
        )
    )


def _distinct_bits(df: DataFrame, column: str) -> DataFrame:
    """Distinct whole numbers per stretch of numbers: each sets one bit of a bitmap,
    and the bitmaps of a stretch are joined before they are shuffled."""
    x = F.col(column).cast("bigint")
    return df.where(x.isNotNull()).groupBy(F.bitmap_bucket_number(x)).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(x))).alias("n"))


def distinct_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Exact number of distinct non-NULL values per column, named by ``columns``
    (output -> input), in one row.

    Every column has its own scan of that column alone, as counting several in one
    scan would copy each row once per column and shuffle the copies. Whole numbers
    are kept as bits wherever these take no more room than the numbers themselves.
    """
    whole = [c for c in columns.values() if isinstance(df.schema[c].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]
    extents = df.agg(F.lit(0), *[F.struct(F.min(c), F.max(c), F.count(c)) for c in whole]).first()[1:]
    dense = {c for c, (low, high, n) in zip(whole, extents) if n and high - low <= 64 * n}
    counted = None
    for name, column in columns.items():
        if column in dense:
            one = _distinct_bits(df, column).agg(F.sum("n").alias("n"))
        else:
            one = df.select(column).where(F.col(column).isNotNull()).distinct().agg(F.count(F.lit(1)).alias("n"))
        one = one.select(F.lit(name).alias("name"), "n")
        counted = one if counted is None else counted.unionByName(one)
    return counted.agg(*[F.max(F.when(F.col("name") == name, F.col("n"))).alias(name) for name in columns])


def distinct_sketch(column: str, size: int = 14) -> Column:
    """A mergeable sketch of a column's distinct non-NULL values. At size 14 its
    estimate has a standard error of 0.8%; small counts are exact."""
    return F.hll_sketch_agg(F.col(column).cast("string"), F.lit(size))


def approx_distinct_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Like ``distinct_counts``, but estimated in a single scan of bounded memory."""
    return df.agg(*[F.coalesce(F.hll_sketch_estimate(distinct_sketch(c)), F.lit(0)).alias(name) for name, c in columns.items()])


def extremes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lowest and highest non-NULL value per column."""
    wide = df.agg(*[F.min(c).cast("double").alias(f"{c}__min") for c in columns],
                  *[F.max(c).cast("double").alias(f"{c}__max") for c in columns])
    return wide.select(
        _unpivot_row(
            [
                F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
                for c in columns
            ]
        )
    )


def sigma_bounds(df: DataFrame, columns: Sequence[str], k: float = 3.0) -> DataFrame:
    """Mean +/- k sample standard deviations per column, with the number of
    values above and below the limits.

    Two passes: one aggregate for the moments, whose few scalars come back to
    the driver, and one counting pass with the limits as literals.
    """
    moments = df.agg(
        *[F.avg(c).alias(f"{c}__mean") for c in columns], *[F.stddev_samp(c).alias(f"{c}__std") for c in columns]
    ).first()
    counts = []
    rows = []
    for c in columns:
        mean, std = moments[f"{c}__mean"], moments[f"{c}__std"]
        lower = None if mean is None or std is None else mean - k * std
        upper = None if mean is None or std is None else mean + k * std
        rows.append((c, mean, std, lower, upper))
        up = F.lit(upper).cast("double")
        lo = F.lit(lower).cast("double")
        counts.append(F.count_if(F.col(c) > up).alias(f"{c}__above"))
        counts.append(F.count_if(F.col(c) < lo).alias(f"{c}__below"))
    tallies = df.agg(*counts)
    return tallies.select(
        _unpivot_row(
            [
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(mean).cast("double").alias("mean"),
                    F.lit(std).cast("double").alias("std"),
                    F.lit(lower).cast("double").alias("lower"),
                    F.lit(upper).cast("double").alias("upper"),
                    F.col(f"{c}__above").alias("above"),
                    F.col(f"{c}__below").alias("below"),
                )
                for c, mean, std, lower, upper in rows
            ]
        )
    )


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each non-NULL value, ranked largest first (ties by value).

    Values are counted first and ranked by running totals over ranges, so a column
    may have any number of distinct values.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    amounts = {"rank": F.lit(1), "__upto": F.col("n")}
    ranked = running_totals(counts, [F.col("n").desc(), F.col(column).asc()], amounts)
    return ranked.select(column, "n", (F.col("n") / F.col("__upto_total")).alias("share"), "rank")


def target_rate(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Mean of a 0/1 target per value of each column, ranked highest first.

    The columns are unpivoted so all of them share one aggregate; values are
    given as text and NULL values form no row.
    """
    from pyspark.sql import Window

    pairs = df.select(
        F.col(target).alias("__y"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("kv"),
    ).select("kv.column_name", "kv.value", "__y")
    grouped = pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("__y").alias("rate")
    )
    order = Window.partitionBy("column_name").orderBy(F.col("rate").desc_nulls_last(), F.col("value").asc())
    return grouped.withColumn("rank", F.row_number().over(order))
