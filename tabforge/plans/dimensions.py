"""Dimension hygiene: outlets and products listed more than once.

Outlets are sometimes listed twice under two ids -- a temporary name marked
with a leading '!' and a trailing '(врем.)', or the same name with a
trailing blank. Product names repeat, exactly or in another case with a
trailing blank. These jobs map each row to a canonical id (the smallest id
sharing its normalised name), so revenue can be merged per real outlet.
Groups are found with a partially aggregated ``groupBy`` and joined back,
so no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.sizing import broadcast_if_small
from tabforge.plans.retail import RetailTables, cleaned_rollup
from tabforge.sources.tables import read_table

# Marks of a temporary outlet name: a leading '!' and a trailing '(врем.)'.
TEMPORARY_PREFIX = "!"
TEMPORARY_SUFFIX = "(врем.)"


def outlet_name_key(name: Column) -> Column:
    """Outlet name without temporary marks, outer blanks or doubled blanks, lower-cased."""
    trimmed = F.trim(name)
    no_prefix = F.when(trimmed.startswith(TEMPORARY_PREFIX), F.substring(trimmed, 2, 1 << 30)).otherwise(trimmed)
    no_suffix = F.regexp_replace(no_prefix, r"\(врем\.\)$", "")
    return F.lower(F.regexp_replace(F.trim(no_suffix), r"\s+", " "))


def product_name_key(name: Column) -> Column:
    """Product name lower-cased without outer blanks."""
    return F.lower(F.trim(name))


def canonical_ids(df: DataFrame, id_col: str, key: Column) -> DataFrame:
    """Each row with its name key, the smallest id sharing the key, and the
    number of distinct ids that share it."""
    keyed = df.withColumn("name_key", key)
    groups = keyed.groupBy("name_key").agg(
        F.min(id_col).alias("canonical_id"), F.count_distinct(id_col).alias("copies")
    )
    return keyed.join(groups, "name_key")


# ---------------------------------------------------------------- queries


def outlet_canonical_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outlet with its normalised name, canonical id and number of ids sharing it."""
    outlets = read_table(spark, data_dir, "outlets")
    return canonical_ids(outlets, "shop_id", outlet_name_key(F.col("shop_name"))).select(
        "shop_id", "shop_name", "name_key", "canonical_id", "copies"
    )


def product_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose name repeats another product's name, exactly or in another
    case with outer blanks, with the canonical (smallest) id of each name."""
    products = read_table(spark, data_dir, "products")
    return (
        canonical_ids(products, "item_id", product_name_key(F.col("item_name")))
        .where(F.col("copies") > 1)
        .select("item_id", "item_name", "name_key", "canonical_id", "copies")
    )


def canonical_shop_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned revenue and units per month and canonical outlet, merging outlets
    that are listed under two ids."""
    t = RetailTables.load(spark, data_dir)
    mapping = broadcast_if_small(
        canonical_ids(t.outlets, "shop_id", outlet_name_key(F.col("shop_name"))).select("shop_id", "canonical_id")
    )
    rollup = cleaned_rollup(t).join(mapping, "shop_id")
    return rollup.groupBy("date_block_num", F.col("canonical_id").alias("shop_id")).agg(
        F.sum("revenue").alias("revenue"), F.sum("item_cnt_month").alias("units")
    )


# ------------------------------------------------- reference SQL (DuckDB)

_OUTLET_KEY = (
    "lower(regexp_replace(trim(regexp_replace(CASE WHEN starts_with(trim(shop_name), '!') "
    "THEN substr(trim(shop_name), 2) ELSE trim(shop_name) END, '\\(врем\\.\\)$', '')), '\\s+', ' ', 'g'))"
)

OUTLET_CANONICAL_IDS_SQL = f"""
WITH k AS (SELECT shop_id, shop_name, {_OUTLET_KEY} AS name_key FROM outlets),
g AS (SELECT name_key, MIN(shop_id) AS canonical_id, COUNT(DISTINCT shop_id) AS copies FROM k GROUP BY name_key)
SELECT k.shop_id, k.shop_name, k.name_key, g.canonical_id, g.copies FROM k JOIN g ON k.name_key = g.name_key
"""

PRODUCT_NAME_DUPLICATES_SQL = """
WITH k AS (SELECT item_id, item_name, lower(trim(item_name)) AS name_key FROM products),
g AS (SELECT name_key, MIN(item_id) AS canonical_id, COUNT(DISTINCT item_id) AS copies FROM k GROUP BY name_key)
SELECT k.item_id, k.item_name, k.name_key, g.canonical_id, g.copies FROM k JOIN g ON k.name_key = g.name_key
WHERE g.copies > 1
"""


def _canonical_revenue_sql() -> str:
    from tabforge.plans.retail import _CLEAN_CTE

    return _CLEAN_CTE + f""",
k AS (SELECT shop_id, {_OUTLET_KEY} AS name_key FROM outlets),
g AS (SELECT name_key, MIN(shop_id) AS canonical_id FROM k GROUP BY name_key),
m AS (SELECT k.shop_id, g.canonical_id FROM k JOIN g ON k.name_key = g.name_key)
SELECT c.date_block_num, m.canonical_id AS shop_id, SUM(c.revenue) AS revenue, SUM(c.item_cnt_day) AS units
FROM clean c JOIN m ON c.shop_id = m.shop_id GROUP BY 1, 2
"""


CANONICAL_SHOP_REVENUE_SQL = _canonical_revenue_sql()
