"""Inspection reports over the sales feed: bad lines, dates, extremes, spreads.

These run before cleaning to show what the cleaning will change, and after it
to summarise what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.dates import parse_day_first, utc_date
from tabforge.operators import distributions as dist
from tabforge.operators import profile as prof
from tabforge.operators.correlation import correlation_matrix
from tabforge.operators.joins import distinct_values, restrict_to_domain
from tabforge.operators.sizing import broadcast_if_small
from tabforge.plans.retail import (
    PRICE_LIMIT,
    QUANTITY_LIMIT,
    SALES_COLUMNS,
    RetailTables,
    clean,
    cleaned_lines,
    denormalize,
    monthly_rollup,
)
from tabforge.sources.tables import read_table
from tabforge.storage import cut_lineage, job_dir

QUANTILE_PROBABILITIES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.25, 0.75]
SALES_NUMERIC = ["date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day", "item_category_id"]


def suspect_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with a suspect price or quantity, with its reason codes in a
    fixed order: null_price, negative_price, price_outlier, return,
    quantity_outlier, unknown_item."""
    known = broadcast_if_small(products.select("item_id").distinct().withColumn("__known", F.lit(True)))
    tagged = sales.join(known, "item_id", "left")
    price, qty = F.col("item_price"), F.col("item_cnt_day")
    checks = [
        ("null_price", price.isNull()),
        ("negative_price", price < 0),
        ("price_outlier", price >= PRICE_LIMIT),
        ("return", qty < 0),
        ("quantity_outlier", qty >= QUANTITY_LIMIT),
        ("unknown_item", F.col("__known").isNull()),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    reasons = F.filter(codes, lambda c: c.isNotNull())
    return (
        tagged.select(*SALES_COLUMNS, reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def sale_date_parts(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Day-first date text parsed to a DATE and split into day, month, year."""
    d = parse_day_first("date", strict=strict)
    return sales.select("date", "shop_id", "item_id", "item_cnt_day", d.alias("sale_date")).select(
        "*",
        F.dayofmonth("sale_date").alias("sale_day"),
        F.month("sale_date").alias("sale_month"),
        F.year("sale_date").alias("sale_year"),
    )


def peer_means(sales: DataFrame) -> DataFrame:
    """Per (month, outlet, item) holding a negative price: its bad and valid
    line counts and the mean valid price.

    The negative lines are few; their keys prune the valid lines with a
    semi-join before the valid prices are aggregated.
    """
    keys = ["date_block_num", "shop_id", "item_id"]
    bad = sales.where(F.col("item_price") < 0).groupBy(*keys).agg(F.count(F.lit(1)).alias("bad_lines"))
    valid = (
        sales.where(F.col("item_price") > 0)
        .join(broadcast_if_small(bad.select(*keys)), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("valid_lines"), F.avg("item_price").alias("mean_valid_price"))
    )
    return bad.join(valid, keys, "left").select(
        *keys,
        "bad_lines",
        F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
        "mean_valid_price",
    )


def late_arrivals(sales: DataFrame) -> DataFrame:
    """Per sale month: lines, lines that reached the warehouse after the month
    ended (by UTC date of arrival), their units, and the longest delay in days."""
    parsed = sales.select(
        parse_day_first("date").alias("d"), "item_cnt_day", utc_date("loaded_at").alias("arrived")
    ).where(F.col("d").isNotNull())
    late = F.col("arrived") > F.last_day("d")
    return parsed.groupBy(F.trunc("d", "month").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(late).alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("item_cnt_day"))), F.lit(0.0)).alias("late_units"),
        F.max(F.datediff("arrived", "d")).cast("int").alias("max_delay_days"),
    )


def clean_lines_with_dates(t: RetailTables) -> DataFrame:
    """Cleaned denormalised lines that keep their date text."""
    return clean(t)


def cardinality(sides: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct shop_id and item_id per named side."""
    out = None
    for side, df in sides.items():
        one = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("shop_id").alias("shops"),
            F.count_distinct("item_id").alias("items"),
        ).select(F.lit(side).alias("side"), "rows", "shops", "items")
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------- queries


def invalid_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line with a suspect price or quantity and its reasons."""
    return suspect_lines(read_table(spark, data_dir, "daily_sales"), read_table(spark, data_dir, "products"))


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale dates parsed leniently (malformed text gives NULL) with their parts."""
    return sale_date_parts(read_table(spark, data_dir, "daily_sales"))


def peer_price_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-price statistics of every outlet-item-month holding a negative price."""
    return peer_means(read_table(spark, data_dir, "daily_sales"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month, how much of the feed arrived after the month had ended."""
    return late_arrivals(read_table(spark, data_dir, "daily_sales"))


def restricted_rollup(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Monthly training totals, the requests, and the totals restricted to
    requested outlets and requested items (each tested alone)."""
    rollup = cut_lineage(monthly_rollup(spark, data_dir), "monthly-rollup")
    requests = read_table(spark, data_dir, "forecast_requests")
    return rollup, requests, restrict_to_domain(rollup, requests, ["shop_id", "item_id"])


def restrict_training_domain(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly training rows whose outlet and item are both requested somewhere.

    Writes the distinct outlets and items before and after to ``cardinality``.
    """
    rollup, requests, restricted = restricted_rollup(spark, data_dir)
    sides = cardinality({"train": rollup, "requests": requests, "train_restricted": restricted})
    base = out_dir or job_dir(spark, "restrict_training_domain")
    sides.write.mode("overwrite").parquet(f"{base}/cardinality")
    return restricted


def compare_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct outlets and items on each side, before and after restriction."""
    rollup, requests, restricted = restricted_rollup(spark, data_dir)
    return cardinality({"train": rollup, "requests": requests, "train_restricted": restricted})


def distinct_request_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct outlets and items that forecasts are requested for."""
    return distinct_values(read_table(spark, data_dir, "forecast_requests"), ["shop_id", "item_id"], "bigint")


def calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines per calendar year and per month of the year (line counts)."""
    lines = clean_lines_with_dates(RetailTables.load(spark, data_dir, nan_as_null=False))
    dated = lines.select(parse_day_first("date").alias("d")).where(F.col("d").isNotNull())
    sets = dated.select(F.year("d").alias("y"), F.month("d").alias("m")).groupingSets([["y"], ["m"]], "y", "m").agg(
        F.count(F.lit(1)).alias("lines"), F.grouping_id().alias("gid")
    )
    return sets.select(
        F.when(F.col("gid") == 1, F.lit("year")).otherwise(F.lit("month")).alias("part"),
        F.when(F.col("gid") == 1, F.col("y")).otherwise(F.col("m")).cast("int").alias("value"),
        "lines",
    )


def group_mean_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line revenue per category and per outlet with a 95% normal interval."""
    lines = cleaned_lines(RetailTables.load(spark, data_dir, nan_as_null=False)).select(
        "item_category_id", "shop_id", F.col("revenue").cast("double").alias("rev")
    )
    sets = lines.groupingSets([["item_category_id"], ["shop_id"]], "item_category_id", "shop_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rev").alias("mean"),
        F.stddev_samp("rev").alias("s"),
        F.grouping_id().alias("gid"),
    )
    half = F.lit(1.96) * F.col("s") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return sets.select(
        F.when(F.col("gid") == 1, F.lit("category")).otherwise(F.lit("shop")).alias("grouping"),
        F.when(F.col("gid") == 1, F.col("item_category_id")).otherwise(F.col("shop_id")).alias("group_id"),
        "n",
        "mean",
        F.when(ok, F.col("mean") - half).alias("ci_lo"),
        F.when(ok, F.col("mean") + half).alias("ci_hi"),
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of raw price and quantity."""
    t = RetailTables.load(spark, data_dir)
    lines = denormalize(t.sales, t.products, t.categories, t.outlets, with_item_name=False)
    return dist.box_stats(lines, ["item_price", "item_cnt_day"])


def sigma_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-sigma limits of raw price and quantity with the lines beyond them."""
    t = RetailTables.load(spark, data_dir)
    lines = denormalize(t.sales, t.products, t.categories, t.outlets, with_item_name=False)
    return prof.sigma_bounds(lines, ["item_price", "item_cnt_day"])


def column_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest raw price and daily quantity."""
    return prof.extremes(read_table(spark, data_dir, "daily_sales"), ["item_price", "item_cnt_day"])


_DISTINCT = {"shops": "shop_id", "items": "item_id", "months": "date_block_num", "dates": "date", "prices": "item_price"}


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct outlets, items, months, date texts and prices."""
    return prof.distinct_counts(read_table(spark, data_dir, "daily_sales"), _DISTINCT)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct counts of the same columns, from sketches of fixed size."""
    return prof.approx_distinct_counts(read_table(spark, data_dir, "daily_sales"), _DISTINCT)


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Deciles and quartiles of raw prices from a sketch with rank error 1/accuracy."""
    sales = read_table(spark, data_dir, "daily_sales")
    qs = sales.agg(F.percentile_approx("item_price", QUANTILE_PROBABILITIES, accuracy).alias("q"))
    return qs.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES]).alias("p"), F.col("q").alias("value")
            )
        )
    ).select(F.col("p").cast("double").alias("p"), F.col("value").cast("double").alias("value"))


def sales_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of numeric columns of raw denormalised lines."""
    t = RetailTables.load(spark, data_dir)
    lines = denormalize(t.sales, t.products, t.categories, t.outlets, with_item_name=False)
    return correlation_matrix(lines, SALES_NUMERIC)


# ------------------------------------------------- reference SQL (DuckDB)

_DATE_OK = r"regexp_full_match(date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')"
_PARSED = f"CASE WHEN {_DATE_OK} THEN try_strptime(date, '%d.%m.%Y')::DATE END"

INVALID_SALES_ROWS_SQL = """
WITH known AS (SELECT DISTINCT item_id FROM products),
tagged AS (
  SELECT s.*, list_filter([
      CASE WHEN s.item_price IS NULL THEN 'null_price' END,
      CASE WHEN s.item_price < 0 THEN 'negative_price' END,
      CASE WHEN s.item_price >= 100000 THEN 'price_outlier' END,
      CASE WHEN s.item_cnt_day < 0 THEN 'return' END,
      CASE WHEN s.item_cnt_day >= 1000 THEN 'quantity_outlier' END,
      CASE WHEN k.item_id IS NULL THEN 'unknown_item' END], lambda x: x IS NOT NULL) AS reasons
  FROM daily_sales s LEFT JOIN known k ON s.item_id = k.item_id
)
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, loaded_at, reasons
FROM tagged WHERE len(reasons) > 0
"""

PARSE_SALE_DATES_SQL = f"""
WITH p AS (SELECT date, shop_id, item_id, item_cnt_day, {_PARSED} AS sale_date FROM daily_sales)
SELECT date, shop_id, item_id, item_cnt_day, sale_date,
       CAST(day(sale_date) AS INTEGER) AS sale_day, CAST(month(sale_date) AS INTEGER) AS sale_month,
       CAST(year(sale_date) AS INTEGER) AS sale_year
FROM p
"""

PEER_PRICE_MEANS_SQL = """
SELECT date_block_num, shop_id, item_id,
       COUNT(*) FILTER (WHERE item_price < 0) AS bad_lines,
       COUNT(*) FILTER (WHERE item_price > 0) AS valid_lines,
       AVG(item_price) FILTER (WHERE item_price > 0) AS mean_valid_price
FROM daily_sales GROUP BY date_block_num, shop_id, item_id
HAVING COUNT(*) FILTER (WHERE item_price < 0) > 0
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH p AS (
  SELECT {_PARSED} AS d, item_cnt_day, CAST(timezone('UTC', loaded_at) AS DATE) AS arrived
  FROM daily_sales
)
SELECT CAST(date_trunc('month', d) AS DATE) AS sale_month, COUNT(*) AS total_lines,
       COUNT(*) FILTER (WHERE arrived > last_day(d)) AS late_lines,
       COALESCE(SUM(item_cnt_day) FILTER (WHERE arrived > last_day(d)), 0.0) AS late_units,
       CAST(MAX(arrived - d) AS INTEGER) AS max_delay_days
FROM p WHERE d IS NOT NULL GROUP BY 1
"""

DISTINCT_REQUEST_VALUES_SQL = """
SELECT DISTINCT 'shop_id' AS column_name, shop_id AS value FROM forecast_requests
UNION ALL
SELECT DISTINCT 'item_id', item_id FROM forecast_requests
"""

COLUMN_EXTREMES_SQL = """
SELECT 'item_price' AS column_name, MIN(item_price) AS min, MAX(item_price) AS max FROM daily_sales
UNION ALL
SELECT 'item_cnt_day', MIN(item_cnt_day), MAX(item_cnt_day) FROM daily_sales
"""

DISTINCT_COUNTS_SQL = """
SELECT COUNT(DISTINCT shop_id) AS shops, COUNT(DISTINCT item_id) AS items,
       COUNT(DISTINCT date_block_num) AS months, COUNT(DISTINCT date) AS dates,
       COUNT(DISTINCT item_price) AS prices
FROM daily_sales
"""

_JOINED_RAW = """
WITH joined AS (
  SELECT s.*, p.item_category_id FROM daily_sales s
  JOIN products p ON s.item_id = p.item_id
  JOIN product_categories c ON p.item_category_id = c.item_category_id
  JOIN outlets o ON s.shop_id = o.shop_id
)"""

BOX_STATS_SQL = _JOINED_RAW + """,
v AS (SELECT 'item_price' AS column_name, item_price AS x FROM joined WHERE item_price IS NOT NULL
      UNION ALL SELECT 'item_cnt_day', item_cnt_day FROM joined WHERE item_cnt_day IS NOT NULL),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY column_name)
SELECT q.column_name, q1, median, q3, q3 - q1 AS iqr,
       MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       COUNT(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v ON q.column_name = v.column_name
GROUP BY q.column_name, q1, median, q3
"""

SIGMA_BOUNDS_SQL = _JOINED_RAW + """,
v AS (SELECT 'item_price' AS column_name, item_price AS x FROM joined
      UNION ALL SELECT 'item_cnt_day', item_cnt_day FROM joined),
m AS (SELECT column_name, AVG(x) AS mean, STDDEV_SAMP(x) AS std FROM v GROUP BY column_name)
SELECT m.column_name, mean, std, mean - 3 * std AS lower, mean + 3 * std AS upper,
       COUNT(*) FILTER (WHERE x > mean + 3 * std) AS above,
       COUNT(*) FILTER (WHERE x < mean - 3 * std) AS below
FROM m JOIN v ON m.column_name = v.column_name
GROUP BY m.column_name, mean, std
"""

RESTRICT_TRAINING_DOMAIN_SQL = None  # filled below from the cleaning CTE


def _restrict_sql() -> str:
    from tabforge.plans.retail import _CLEAN_CTE

    return _CLEAN_CTE + """,
rollup AS (
  SELECT date_block_num, shop_id, item_id, SUM(item_cnt_day) AS item_cnt_month, SUM(revenue) AS revenue
  FROM clean GROUP BY date_block_num, shop_id, item_id
)
SELECT * FROM rollup
WHERE shop_id IN (SELECT shop_id FROM forecast_requests)
  AND item_id IN (SELECT item_id FROM forecast_requests)
"""


def _compare_sql() -> str:
    from tabforge.plans.retail import _CLEAN_CTE

    return _CLEAN_CTE + """,
rollup AS (
  SELECT date_block_num, shop_id, item_id FROM clean GROUP BY date_block_num, shop_id, item_id
),
restricted AS (
  SELECT * FROM rollup
  WHERE shop_id IN (SELECT shop_id FROM forecast_requests)
    AND item_id IN (SELECT item_id FROM forecast_requests)
)
SELECT 'train' AS side, COUNT(*) AS rows, COUNT(DISTINCT shop_id) AS shops, COUNT(DISTINCT item_id) AS items
FROM rollup
UNION ALL
SELECT 'requests', COUNT(*), COUNT(DISTINCT shop_id), COUNT(DISTINCT item_id) FROM forecast_requests
UNION ALL
SELECT 'train_restricted', COUNT(*), COUNT(DISTINCT shop_id), COUNT(DISTINCT item_id) FROM restricted
"""


def _calendar_sql() -> str:
    from tabforge.plans.retail import _STAR_JOIN_CTE

    return "WITH" + _STAR_JOIN_CTE + f""",
peers AS (
  SELECT shop_id, item_id, date_block_num, AVG(item_price) AS peer_mean
  FROM joined WHERE item_price > 0 GROUP BY shop_id, item_id, date_block_num
),
repaired AS (
  SELECT j.date,
         CASE WHEN j.item_price < 0 THEN p.peer_mean ELSE j.item_price END AS item_price,
         CASE WHEN j.item_cnt_day < 0 THEN 0.0 ELSE j.item_cnt_day END AS item_cnt_day
  FROM joined j LEFT JOIN peers p
    ON j.shop_id = p.shop_id AND j.item_id = p.item_id AND j.date_block_num = p.date_block_num
),
dated AS (
  SELECT {_PARSED} AS d FROM repaired WHERE item_price < 100000 AND item_cnt_day < 1000
)
SELECT 'year' AS part, CAST(year(d) AS INTEGER) AS value, COUNT(*) AS lines
FROM dated WHERE d IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'month', CAST(month(d) AS INTEGER), COUNT(*) FROM dated WHERE d IS NOT NULL GROUP BY 2
"""


def _group_mean_sql() -> str:
    from tabforge.plans.retail import _CLEAN_CTE

    return _CLEAN_CTE + """,
r AS (SELECT item_category_id, shop_id, CAST(revenue AS DOUBLE) AS rev FROM clean),
g AS (
  SELECT 'category' AS grouping, item_category_id AS group_id, COUNT(*) AS n, AVG(rev) AS mean,
         STDDEV_SAMP(rev) AS s FROM r GROUP BY item_category_id
  UNION ALL
  SELECT 'shop', shop_id, COUNT(*), AVG(rev), STDDEV_SAMP(rev) FROM r GROUP BY shop_id
)
SELECT grouping, group_id, n, mean,
       CASE WHEN n >= 2 THEN mean - 1.96 * s / sqrt(n) END AS ci_lo,
       CASE WHEN n >= 2 THEN mean + 1.96 * s / sqrt(n) END AS ci_hi
FROM g
"""


def _sales_corr_sql() -> str:
    cols = SALES_NUMERIC
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                r = f"CASE WHEN var_samp({a}) > 0 THEN 1.0 END"
            else:
                r = (
                    f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
                )
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM joined")
    return _JOINED_RAW + "\n" + "\nUNION ALL\n".join(parts)


RESTRICT_TRAINING_DOMAIN_SQL = _restrict_sql()
COMPARE_CARDINALITY_SQL = _compare_sql()
CALENDAR_COUNTS_SQL = _calendar_sql()
GROUP_MEAN_CI_SQL = _group_mean_sql()
SALES_CORRELATION_MATRIX_SQL = _sales_corr_sql()


# ------------------------------------------------ price and lifecycle reports


def price_history(lines: DataFrame) -> DataFrame:
    """Per item and month: lines, mean, lowest and highest price, and the
    previous month's mean (a window over each item's few month rows), NULL if
    the item had no line in that month."""
    from pyspark.sql import Window

    monthly = lines.groupBy("item_id", "date_block_num").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("item_price").alias("mean_price"),
        F.min("item_price").alias("min_price"),
        F.max("item_price").alias("max_price"),
    )
    by_item = Window.partitionBy("item_id").orderBy("date_block_num")
    adjoining = F.lag("date_block_num").over(by_item) == F.col("date_block_num") - 1
    return monthly.withColumn("prev_mean_price", F.when(adjoining, F.lag("mean_price").over(by_item)))


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price statistics per item after cleaning, with the prior month's mean."""
    return price_history(cleaned_lines(RetailTables.load(spark, data_dir, nan_as_null=False)))


def lifecycle(sales: DataFrame) -> DataFrame:
    """First and last month with units sold, and active months, per outlet and
    per item, flagged when they start after the feed's first month or stop
    before its last."""
    sold = sales.where(F.col("item_cnt_day") > 0).select("shop_id", "item_id", "date_block_num")
    bounds = sold.agg(F.min("date_block_num").alias("lo"), F.max("date_block_num").alias("hi")).first()
    sets = sold.groupingSets([["shop_id"], ["item_id"]], "shop_id", "item_id").agg(
        F.min("date_block_num").alias("first_month"),
        F.max("date_block_num").alias("last_month"),
        F.count_distinct("date_block_num").alias("active_months"),
        F.grouping_id().alias("gid"),
    )
    lo = F.lit(bounds["lo"]).cast("int")
    hi = F.lit(bounds["hi"]).cast("int")
    return sets.select(
        F.when(F.col("gid") == 1, F.lit("shop")).otherwise(F.lit("item")).alias("entity"),
        F.when(F.col("gid") == 1, F.col("shop_id")).otherwise(F.col("item_id")).alias("entity_id"),
        "first_month",
        "last_month",
        "active_months",
        (F.col("first_month") > lo).alias("starts_late"),
        (F.col("last_month") < hi).alias("stops_early"),
    )


def sales_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each outlet and each item first and last sold, and for how many months."""
    return lifecycle(read_table(spark, data_dir, "daily_sales"))


def _price_history_sql() -> str:
    from tabforge.plans.retail import _CLEAN_CTE

    return _CLEAN_CTE + """,
m AS (SELECT item_id, date_block_num, COUNT(*) AS lines, AVG(item_price) AS mean_price,
             MIN(item_price) AS min_price, MAX(item_price) AS max_price FROM clean GROUP BY 1, 2)
SELECT m.*, p.mean_price AS prev_mean_price
FROM m LEFT JOIN m p ON p.item_id = m.item_id AND p.date_block_num = m.date_block_num - 1
"""


ITEM_PRICE_HISTORY_SQL = _price_history_sql()

SALES_LIFECYCLE_SQL = """
WITH s AS (SELECT shop_id, item_id, date_block_num FROM daily_sales WHERE item_cnt_day > 0),
b AS (SELECT MIN(date_block_num) AS lo, MAX(date_block_num) AS hi FROM s),
e AS (
  SELECT 'shop' AS entity, shop_id AS entity_id, MIN(date_block_num) AS first_month, MAX(date_block_num) AS last_month,
         COUNT(DISTINCT date_block_num) AS active_months FROM s GROUP BY shop_id
  UNION ALL
  SELECT 'item', item_id, MIN(date_block_num), MAX(date_block_num), COUNT(DISTINCT date_block_num) FROM s GROUP BY item_id
)
SELECT e.*, e.first_month > b.lo AS starts_late, e.last_month < b.hi AS stops_early FROM e, b
"""
