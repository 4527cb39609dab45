"""Table-level reports: shapes, missing values, column profiles, CSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge import storage
from tabforge.operators import profile as prof
from tabforge.operators.joins import union_by_name
from tabforge.sources.csv_io import read_csv, write_csv
from tabforge.sources.tables import PASSENGER_TABLES, RETAIL_TABLES, SCHEMAS, read_table

DIMENSIONS = {
    "outlets": ("shop_name", "shop_id"),
    "products": ("item_name", "item_id"),
    "product_categories": ("item_category_name", "item_category_id"),
}


def _per_table(spark: SparkSession, data_dir: str, tables: list[str], fn) -> DataFrame:
    return union_by_name([fn(read_table(spark, data_dir, t), t) for t in tables])


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of every input table with position, type and non-NULL count, plus row count."""
    return _per_table(spark, data_dir, RETAIL_TABLES + PASSENGER_TABLES, prof.table_shape)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the passenger manifests and the sales feed."""
    return _per_table(spark, data_dir, ["passengers_train", "passengers_test", "daily_sales"], prof.null_counts)


def table_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row per column of the six retail tables."""
    return _per_table(spark, data_dir, RETAIL_TABLES, prof.column_profile)


def passenger_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row per column of the passenger manifests and the baseline file."""
    return _per_table(spark, data_dir, PASSENGER_TABLES, prof.column_profile)


def csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each dimension table as headed CSV and read it back with declared types."""
    frames = []
    for table, (name_col, id_col) in DIMENSIONS.items():
        path = f"{out_dir}/{table}"
        write_csv(read_table(spark, data_dir, table), path, inputs=(data_dir,))
        back = read_csv(spark, path, SCHEMAS[table], multiline=True)
        frames.append(back.select(F.lit(table).alias("table_name"), F.col(name_col).alias("name"),
                                  F.col(id_col).cast(T.LongType()).alias("id")))
    return union_by_name(frames)


def csv_roundtrip_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dimension tables after a CSV write and typed read, tagged by table."""
    return csv_roundtrip(spark, data_dir, out_dir or storage.job_dir(spark, "csv_roundtrip_scan"))


# ------------------------------------------------- reference SQL (DuckDB)

_TYPE_NAMES = {
    T.LongType: "bigint",
    T.IntegerType: "int",
    T.DoubleType: "double",
    T.StringType: "string",
    T.TimestampType: "timestamp",
}


def _profile_sql(tables: list[str]) -> str:
    names = ["mean", "stddev", "min", "q25", "q50", "q75", "max"]
    parts = []
    for t in tables:
        for f in SCHEMAS[t].fields:
            c = f'"{f.name}"'
            x = f"CAST({c} AS DOUBLE)"
            if isinstance(f.dataType, prof.NUMERIC_TYPES):
                exprs = [f"AVG({x})", f"STDDEV_SAMP({x})", f"MIN({x})", f"quantile_cont({x}, 0.25)",
                         f"quantile_cont({x}, 0.5)", f"quantile_cont({x}, 0.75)", f"MAX({x})"]
            else:
                exprs = ["CAST(NULL AS DOUBLE)"] * 7
            stats = ", ".join(f"{e} AS {n}" for e, n in zip(exprs, names))
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{_TYPE_NAMES[type(f.dataType)]}' AS data_type, "
                f"COUNT(*) AS row_count, COUNT({c}) AS non_null, COUNT(*) - COUNT({c}) AS nulls, {stats} FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


def _info_sql(tables: list[str]) -> str:
    parts = []
    for t in tables:
        for i, f in enumerate(SCHEMAS[t].fields):
            c = f'"{f.name}"'
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i + 1} AS position, "
                f"'{_TYPE_NAMES[type(f.dataType)]}' AS data_type, COUNT(*) AS row_count, COUNT({c}) AS non_null FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


def _nulls_sql(tables: list[str]) -> str:
    parts = []
    for t in tables:
        for f in SCHEMAS[t].fields:
            c = f'"{f.name}"'
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, COUNT(*) - COUNT({c}) AS nulls, "
                f"CAST(COUNT(*) - COUNT({c}) AS DOUBLE) / COUNT(*) AS null_share FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_INFO_SQL = _info_sql(RETAIL_TABLES + PASSENGER_TABLES)
NULL_COUNTS_SQL = _nulls_sql(["passengers_train", "passengers_test", "daily_sales"])
TABLE_PROFILE_REPORT_SQL = _profile_sql(RETAIL_TABLES)
PASSENGER_PROFILE_REPORT_SQL = _profile_sql(PASSENGER_TABLES)
CSV_ROUNDTRIP_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {n} AS name, {i} AS id FROM {t}" for t, (n, i) in DIMENSIONS.items()
)
