"""Retail sales jobs: denormalise, clean, roll up and report revenue.

The daily feed is the only large table. Every job here keeps it on the
executors: dimensions are joined by broadcast after a size check, grouping
uses Spark's partial (map-side) aggregation so a hot outlet or item never
lands whole in one task, and the rare repairs touch only the lines that need
them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.cleaning import below, floor_at, line_revenue, repair_from_peers
from tabforge.operators.running import running_totals
from tabforge.operators.sizing import broadcast_if_small
from tabforge.plans.cleaning_steps import CLEANED, MONTH_KEYS, PRICE_LIMIT, QUANTITY_LIMIT, REVENUE_TYPE, month_item_totals
from tabforge.sources.tables import nan_to_null, read_table

MONTHS = 34
SALES_COLUMNS = [
    "date",
    "date_block_num",
    "shop_id",
    "item_id",
    "item_price",
    "item_cnt_day",
    "loaded_at",
]


@dataclass(frozen=True)
class RetailTables:
    """The retail star schema: the daily feed and its dimensions."""

    sales: DataFrame
    products: DataFrame
    categories: DataFrame
    outlets: DataFrame

    @staticmethod
    def load(spark: SparkSession, data_dir: str, nan_as_null: bool = True) -> "RetailTables":
        """``nan_as_null=False`` keeps the feed's stored values, for jobs whose
        price filters should reach the Parquet scan."""
        return RetailTables(
            sales=read_table(spark, data_dir, "daily_sales", nan_as_null=nan_as_null),
            products=read_table(spark, data_dir, "products"),
            categories=read_table(spark, data_dir, "product_categories"),
            outlets=read_table(spark, data_dir, "outlets"),
        )


def item_dimension(products: DataFrame, categories: DataFrame, with_name: bool = False) -> DataFrame:
    """Products with their category name: the two small dimensions joined once,
    so the fact table meets a single broadcast item table."""
    cols = ["item_id", "item_category_id"] + (["item_name"] if with_name else [])
    return products.select(*cols).join(
        broadcast_if_small(categories.select("item_category_id", "item_category_name")),
        "item_category_id",
    )


def denormalize(sales: DataFrame, products: DataFrame, categories: DataFrame, outlets: DataFrame,
                with_item_name: bool = True) -> DataFrame:
    """Inner joins of the feed with item, category and outlet attributes.

    Lines whose item, category or outlet is unknown drop out; repeated lines
    stay repeated. Columns: the feed's, then item_name, item_category_id,
    item_category_name, shop_name.
    """
    items = item_dimension(products, categories, with_name=with_item_name)
    shops = outlets.select("shop_id", "shop_name")
    joined = sales.join(broadcast_if_small(items), "item_id").join(broadcast_if_small(shops), "shop_id")
    extra = (["item_name"] if with_item_name else []) + ["item_category_id", "item_category_name", "shop_name"]
    return joined.select(*[c for c in sales.columns], *extra)


def clean(t: RetailTables) -> DataFrame:
    """The denormalised lines after the forecasting job's cleaning, in its fixed order.

    1. a negative price takes the mean positive price of its outlet, item and
       month (NULL if none); joins keep or drop such a group as a whole, so the
       feed is repaired first and joined once;
    2. a negative quantity becomes 0;
    3. keep price < 100000 and quantity < 1000 (NULL prices drop);
    4. revenue = price as DECIMAL(18,2) times quantity as DECIMAL(10,0).
    """
    repaired = repair_from_peers(t.sales, "item_price", MONTH_KEYS)
    lines = denormalize(repaired, t.products, t.categories, t.outlets, with_item_name=False)
    floored = lines.withColumn("item_cnt_day", floor_at("item_cnt_day", 0.0))
    kept = floored.where(below("item_price", PRICE_LIMIT) & below("item_cnt_day", QUANTITY_LIMIT))
    return kept.withColumn("revenue", line_revenue("item_price", "item_cnt_day"))


def cleaned_lines(t: RetailTables) -> DataFrame:
    """Cleaned, denormalised sales lines with line revenue."""
    return clean(t).select(
        "date_block_num",
        "shop_id",
        "item_id",
        "item_category_id",
        "shop_name",
        "item_category_name",
        "item_price",
        "item_cnt_day",
        "revenue",
    )


def cleaned_rollup(t: RetailTables) -> DataFrame:
    """Cleaned units and revenue per observed (month, outlet, item): the training grain.

    One scan and one shuffle of the feed. The dimensions are joined to the
    groups, not to the lines, and add item_category_id, item_category_name and
    shop_name; groups of an unknown item or outlet drop out.
    """
    totals = month_item_totals(t.sales, [CLEANED]).where(F.col(CLEANED.name).lines > 0)
    groups = totals.select(
        "date_block_num",
        "shop_id",
        "item_id",
        F.col(CLEANED.name).units.alias("item_cnt_month"),
        F.col(CLEANED.name).revenue.alias("revenue"),
    )
    return denormalize(groups, t.products, t.categories, t.outlets, with_item_name=False)


def minimal_clean_filter():
    """Valid price below the outlier limit and quantity below its limit; NULL
    and NaN fail (NaN sorts above every number), so the test can run on the
    stored values inside the Parquet scan."""
    price, qty = F.col("item_price"), F.col("item_cnt_day")
    return (price > 0) & (price < PRICE_LIMIT) & (qty < QUANTITY_LIMIT)


def revenue_by_shop_category(t: RetailTables) -> DataFrame:
    """Monthly units and revenue per outlet name and category name after the
    minimal cleaning (valid price, quantity below the outlier limit, returns
    floored at zero). ``t.sales`` must already hold only valid lines, as
    ``shop_category_revenue`` reads them with ``minimal_clean_filter``.

    The feed is joined with its dimensions and partially aggregated straight to
    (month, outlet name, category name), which bounds the last shuffle by the
    number of such groups. Dimensions are broadcast if their size allows.
    """
    qty = floor_at("item_cnt_day", 0.0)
    lines = t.sales.where(minimal_clean_filter()).select(
        "date_block_num",
        "shop_id",
        "item_id",
        qty.alias("qty"),
        line_revenue("item_price", qty).alias("rev"),
    )
    items = broadcast_if_small(item_dimension(t.products, t.categories))
    shops = broadcast_if_small(t.outlets.select("shop_id", "shop_name"))
    joined = lines.join(items, "item_id").join(shops, "shop_id")
    return joined.groupBy("date_block_num", "shop_name", "item_category_name").agg(
        F.sum("qty").alias("item_cnt_month"),
        F.sum("rev").alias("revenue"),
    )


def peak_groups(rollup: DataFrame) -> DataFrame:
    """Best month, month-outlet and month-category by revenue, ties kept.

    The three groupings are one GROUPING SETS aggregate (one pass over the
    monthly rollup, one shuffle); each grouping's maximum is found over its few group
    rows, whose number is bounded by months times outlets or categories.
    """
    sets = rollup.groupingSets(
        [["date_block_num"], ["date_block_num", "shop_name"], ["date_block_num", "item_category_name"]],
        "date_block_num",
        "shop_name",
        "item_category_name",
    ).agg(
        F.sum("revenue").alias("revenue"),
        F.grouping_id().alias("gid"),
    )
    labelled = sets.select(
        F.when(F.col("gid") == 3, F.lit("month"))
        .when(F.col("gid") == 1, F.lit("month_shop"))
        .otherwise(F.lit("month_category"))
        .alias("grouping"),
        "date_block_num",
        F.when(F.col("gid") == 1, F.col("shop_name"))
        .when(F.col("gid") == 2, F.col("item_category_name"))
        .alias("group_name"),
        "revenue",
    )
    tops = labelled.groupBy("grouping").agg(F.max("revenue").alias("peak"))
    return (
        labelled.join(F.broadcast(tops), "grouping")
        .where(F.col("revenue") == F.col("peak"))
        .select("grouping", "date_block_num", "group_name", "revenue")
    )


def monthly_panel(sales: DataFrame, months: int = MONTHS, value: str = "item_cnt_day") -> DataFrame:
    """Wide panel: one row per sold (outlet, item), columns m0..m{months-1}.

    Each column is a conditional sum in one aggregate (one shuffle with
    map-side combining), so every month column exists even when no line
    falls in it, and empty months are 0. Returns are netted, not floored.
    """
    month = F.col("date_block_num")
    sums = [
        F.sum(F.when(month == k, F.col(value)).otherwise(F.lit(0.0))).alias(f"m{k}")
        for k in range(months)
    ]
    return sales.groupBy("shop_id", "item_id").agg(*sums)


# ---------------------------------------------------------------- queries


def sales_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales denormalised with item, category and outlet attributes."""
    t = RetailTables.load(spark, data_dir)
    return denormalize(t.sales, t.products, t.categories, t.outlets)


def price_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales with each negative price replaced by its peers' mean valid price."""
    sales = read_table(spark, data_dir, "daily_sales", nan_as_null=False)
    repaired = repair_from_peers(sales, "item_price", MONTH_KEYS, flag="repaired")
    return nan_to_null(repaired.select(*SALES_COLUMNS, "repaired"))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasting job's cleaned, denormalised sales lines with revenue."""
    return cleaned_lines(RetailTables.load(spark, data_dir, nan_as_null=False))


def shop_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units and revenue per outlet name and category name."""
    t = RetailTables.load(spark, data_dir)
    sales = read_table(spark, data_dir, "daily_sales", where=minimal_clean_filter())
    return revenue_by_shop_category(RetailTables(sales, t.products, t.categories, t.outlets))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned units and revenue per observed month, outlet and item."""
    return cleaned_rollup(RetailTables.load(spark, data_dir)).select(
        "date_block_num", "shop_id", "item_id", "item_cnt_month", "revenue"
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned revenue and units per month."""
    rollup = cleaned_rollup(RetailTables.load(spark, data_dir))
    return rollup.groupBy("date_block_num").agg(
        F.sum("revenue").alias("revenue"), F.sum("item_cnt_month").alias("units")
    )


def monthly_shop_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned revenue per month and outlet name (names group exactly as stored)."""
    rollup = cleaned_rollup(RetailTables.load(spark, data_dir))
    return rollup.groupBy("date_block_num", "shop_name").agg(F.sum("revenue").alias("revenue"))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned revenue per month and category name."""
    rollup = cleaned_rollup(RetailTables.load(spark, data_dir))
    return rollup.groupBy("date_block_num", "item_category_name").agg(F.sum("revenue").alias("revenue"))


def peak_revenue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best month, month-outlet and month-category by cleaned revenue, ties kept."""
    return peak_groups(cleaned_rollup(RetailTables.load(spark, data_dir)))


def item_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All items by cleaned revenue, highest first, with their running share of the total."""
    rollup = cleaned_rollup(RetailTables.load(spark, data_dir))
    items = rollup.groupBy("item_id").agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))
    order = [F.col("revenue").desc(), F.col("item_id").asc()]
    ranked = running_totals(items, order, {"rank": F.lit(1), "running_revenue": F.col("revenue")})
    return ranked.select(
        "rank", "item_id", "revenue", F.col("running_revenue").cast(REVENUE_TYPE).alias("running_revenue"),
        F.try_divide(F.col("running_revenue").cast("double"), F.col("running_revenue_total").cast("double")).alias("running_share"),
    ).withColumn("rank", F.col("rank").cast("bigint"))


def pivot_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide monthly panel of raw netted units per sold outlet-item pair."""
    return monthly_panel(read_table(spark, data_dir, "daily_sales"))


def sales_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line of the feed once, with the number of times it was delivered.

    Lines are compared on all their columns, a missing price equal to another.
    """
    return read_table(spark, data_dir, "daily_sales").groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def request_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast requests with the attributes of their item, category and outlet.

    Requests whose item, category or outlet is unknown drop out.
    """
    t = RetailTables.load(spark, data_dir)
    requests = read_table(spark, data_dir, "forecast_requests").select("ID", "shop_id", "item_id")
    return denormalize(requests, t.products, t.categories, t.outlets)


# ------------------------------------------------- reference SQL (DuckDB)

_STAR_JOIN_CTE = """
joined AS (
  SELECT s.date, s.date_block_num, s.shop_id, s.item_id, s.item_price, s.item_cnt_day,
         s.loaded_at, p.item_name, p.item_category_id, c.item_category_name, o.shop_name
  FROM daily_sales s
  JOIN products p ON s.item_id = p.item_id
  JOIN product_categories c ON p.item_category_id = c.item_category_id
  JOIN outlets o ON s.shop_id = o.shop_id
)"""

_CLEAN_CTE = (
    "WITH"
    + _STAR_JOIN_CTE
    + """,
peers AS (
  SELECT shop_id, item_id, date_block_num, AVG(item_price) AS peer_mean
  FROM joined WHERE item_price > 0 GROUP BY shop_id, item_id, date_block_num
),
repaired AS (
  SELECT j.date_block_num, j.shop_id, j.item_id, j.item_category_id, j.shop_name,
         j.item_category_name,
         CASE WHEN j.item_price < 0 THEN p.peer_mean ELSE j.item_price END AS item_price,
         CASE WHEN j.item_cnt_day < 0 THEN 0.0 ELSE j.item_cnt_day END AS item_cnt_day
  FROM joined j LEFT JOIN peers p
    ON j.shop_id = p.shop_id AND j.item_id = p.item_id AND j.date_block_num = p.date_block_num
),
clean AS (
  SELECT *, CAST(item_price AS DECIMAL(18,2)) * CAST(item_cnt_day AS DECIMAL(10,0)) AS revenue
  FROM repaired WHERE item_price < 100000 AND item_cnt_day < 1000
)
"""
)

ITEM_REVENUE_RANKING_SQL = _CLEAN_CTE + """,
items AS (SELECT item_id, SUM(revenue) AS revenue FROM clean GROUP BY item_id),
ranked AS (
  SELECT *, ROW_NUMBER() OVER w AS rank, SUM(revenue) OVER w AS running_revenue, SUM(revenue) OVER () AS total
  FROM items WINDOW w AS (ORDER BY revenue DESC, item_id ROWS UNBOUNDED PRECEDING)
)
SELECT rank, item_id, revenue, running_revenue,
       CASE WHEN total <> 0 THEN CAST(running_revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS running_share
FROM ranked
"""

SALES_STAR_JOIN_SQL = "WITH" + _STAR_JOIN_CTE + "\nSELECT * FROM joined"

PRICE_REPAIR_SQL = """
WITH peers AS (
  SELECT shop_id, item_id, date_block_num, AVG(item_price) AS peer_mean
  FROM daily_sales WHERE item_price > 0 GROUP BY shop_id, item_id, date_block_num
)
SELECT s.date, s.date_block_num, s.shop_id, s.item_id,
       CASE WHEN s.item_price < 0 THEN p.peer_mean ELSE s.item_price END AS item_price,
       s.item_cnt_day, s.loaded_at, COALESCE(s.item_price < 0, FALSE) AS repaired
FROM daily_sales s LEFT JOIN peers p
  ON s.shop_id = p.shop_id AND s.item_id = p.item_id AND s.date_block_num = p.date_block_num
"""

CLEAN_SALES_SQL = _CLEAN_CTE + """
SELECT date_block_num, shop_id, item_id, item_category_id, shop_name, item_category_name,
       item_price, item_cnt_day, revenue
FROM clean
"""

SHOP_CATEGORY_REVENUE_SQL = """
SELECT s.date_block_num, o.shop_name, c.item_category_name,
       SUM(CASE WHEN s.item_cnt_day < 0 THEN 0.0 ELSE s.item_cnt_day END) AS item_cnt_month,
       SUM(CAST(s.item_price AS DECIMAL(18,2))
           * CAST(CASE WHEN s.item_cnt_day < 0 THEN 0.0 ELSE s.item_cnt_day END AS DECIMAL(10,0)))
         AS revenue
FROM daily_sales s
JOIN products p ON s.item_id = p.item_id
JOIN product_categories c ON p.item_category_id = c.item_category_id
JOIN outlets o ON s.shop_id = o.shop_id
WHERE s.item_price > 0 AND s.item_price < 100000 AND s.item_cnt_day < 1000
GROUP BY s.date_block_num, o.shop_name, c.item_category_name
"""

MONTHLY_ROLLUP_SQL = _CLEAN_CTE + """
SELECT date_block_num, shop_id, item_id, SUM(item_cnt_day) AS item_cnt_month,
       SUM(revenue) AS revenue
FROM clean GROUP BY date_block_num, shop_id, item_id
"""

MONTHLY_REVENUE_SQL = _CLEAN_CTE + """
SELECT date_block_num, SUM(revenue) AS revenue, SUM(item_cnt_day) AS units
FROM clean GROUP BY date_block_num
"""

MONTHLY_SHOP_REVENUE_SQL = _CLEAN_CTE + """
SELECT date_block_num, shop_name, SUM(revenue) AS revenue
FROM clean GROUP BY date_block_num, shop_name
"""

MONTHLY_CATEGORY_REVENUE_SQL = _CLEAN_CTE + """
SELECT date_block_num, item_category_name, SUM(revenue) AS revenue
FROM clean GROUP BY date_block_num, item_category_name
"""

PEAK_REVENUE_GROUPS_SQL = _CLEAN_CTE + """,
g AS (
  SELECT 'month' AS grouping, date_block_num, CAST(NULL AS VARCHAR) AS group_name,
         SUM(revenue) AS revenue FROM clean GROUP BY date_block_num
  UNION ALL
  SELECT 'month_shop', date_block_num, shop_name, SUM(revenue)
  FROM clean GROUP BY date_block_num, shop_name
  UNION ALL
  SELECT 'month_category', date_block_num, item_category_name, SUM(revenue)
  FROM clean GROUP BY date_block_num, item_category_name
)
SELECT grouping, date_block_num, group_name, revenue
FROM g WHERE revenue = (SELECT MAX(revenue) FROM g g2 WHERE g2.grouping = g.grouping)
"""

PIVOT_PANEL_SQL = (
    "SELECT shop_id, item_id, "
    + ", ".join(
        f"SUM(CASE WHEN date_block_num = {k} THEN item_cnt_day ELSE 0.0 END) AS m{k}"
        for k in range(MONTHS)
    )
    + " FROM daily_sales GROUP BY shop_id, item_id"
)

SALES_WITHOUT_REPEATS_SQL = """
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, loaded_at, COUNT(*) AS copies
FROM daily_sales GROUP BY ALL
"""

REQUEST_STAR_JOIN_SQL = """
SELECT r.ID, r.shop_id, r.item_id, p.item_name, p.item_category_id, c.item_category_name, o.shop_name
FROM forecast_requests r
JOIN products p ON r.item_id = p.item_id
JOIN product_categories c ON p.item_category_id = c.item_category_id
JOIN outlets o ON r.shop_id = o.shop_id
"""
