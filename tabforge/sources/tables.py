"""Declared schemas of the retail and passenger tables, and their reader.

Tables are stored as one Parquet dataset per table, ``<root>/<name>.parquet``
(a file or a folder of part files). Reading with a declared schema keeps the
output types stable however the files were produced, and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAILY_SALES = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("date_block_num", T.IntegerType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("item_cnt_day", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("item_name", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_category_id", T.LongType()),
    ]
)

PRODUCT_CATEGORIES = T.StructType(
    [
        T.StructField("item_category_name", T.StringType()),
        T.StructField("item_category_id", T.LongType()),
    ]
)

OUTLETS = T.StructType(
    [
        T.StructField("shop_name", T.StringType()),
        T.StructField("shop_id", T.LongType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
    ]
)

BLEND_SCORES = T.StructType(
    [T.StructField("ID", T.LongType())]
    + [T.StructField(f"p{k}", T.DoubleType()) for k in range(15)]
)

_PASSENGER_FIELDS = [
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.IntegerType()),
    T.StructField("Pclass", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.IntegerType()),
    T.StructField("Parch", T.IntegerType()),
    T.StructField("Ticket", T.StringType()),
    T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()),
    T.StructField("Embarked", T.StringType()),
]

PASSENGERS_TRAIN = T.StructType(_PASSENGER_FIELDS)
PASSENGERS_TEST = T.StructType([f for f in _PASSENGER_FIELDS if f.name != "Survived"])

BASELINE_SUBMISSION = T.StructType(
    [
        T.StructField("PassengerId", T.LongType()),
        T.StructField("Survived", T.DoubleType()),
        T.StructField("Survived_pre", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "daily_sales": DAILY_SALES,
    "products": PRODUCTS,
    "product_categories": PRODUCT_CATEGORIES,
    "outlets": OUTLETS,
    "forecast_requests": FORECAST_REQUESTS,
    "blend_scores": BLEND_SCORES,
    "passengers_train": PASSENGERS_TRAIN,
    "passengers_test": PASSENGERS_TEST,
    "baseline_submission": BASELINE_SUBMISSION,
}

RETAIL_TABLES = [
    "daily_sales",
    "products",
    "product_categories",
    "outlets",
    "forecast_requests",
    "blend_scores",
]
PASSENGER_TABLES = ["passengers_train", "passengers_test", "baseline_submission"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return posixpath.join(root, f"{name}.parquet")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into NULL so that aggregates skip it and comparisons fail.

    Only floating columns are touched; other columns keep their plain
    attribute references, so filters on them still reach the Parquet scan.
    """
    floating = {
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    if not floating:
        return df
    return df.select(
        *[
            F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)).alias(c)
            if c in floating
            else F.col(c)
            for c in df.columns
        ]
    )


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | None = None,
    nan_as_null: bool = True,
    where: Column | None = None,
) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    ``where`` filters the stored values before NaN becomes NULL, so Spark can
    push it into the Parquet scan (row-group statistics skip whole groups).
    Use it for predicates that reject NaN and NULL alike -- a comparison
    such as ``x < limit`` does, since NaN sorts above every number in Spark.
    Unknown table names need an explicit ``schema``.
    """
    declared = schema if schema is not None else SCHEMAS.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    df = reader.parquet(table_path(root, name))
    if where is not None:
        df = df.where(where)
    return nan_to_null(df) if nan_as_null else df
