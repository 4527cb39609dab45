"""Reports that put cleaned sales and blended forecasts side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.sizing import broadcast_if_small
from tabforge.plans import cleaning_steps as steps
from tabforge.plans.blend import blend
from tabforge.plans.retail import MONTHS, RetailTables, cleaned_lines, cleaned_rollup, item_dimension
from tabforge.sources.tables import read_table
from tabforge.storage import cut_lineage

AUDITED_STEPS = [
    steps.JOINED,
    steps.PRICE_REPAIRED,
    steps.QUANTITY_FLOORED,
    steps.PRICE_TRIMMED,
    steps.CLEANED,
]
HALF_YEAR = 6
LAST_YEAR = range(MONTHS - 12, MONTHS)


def audit_cleaning(t: RetailTables) -> DataFrame:
    """Lines, units and revenue left per month after each cleaning step, from the
    delivered feed (step 0) to the cleaned lines (step 5).

    Only outlets, items and months with a negative price are totalled one by one, as
    their other lines give the price. All other lines are added up per month at once.
    """
    items = item_dimension(t.products, t.categories).select("item_id", F.lit(True).alias("known_item"))
    shops = t.outlets.select("shop_id", F.lit(True).alias("known_shop"))
    lines = t.sales.join(broadcast_if_small(items), "item_id", "left").join(broadcast_if_small(shops), "shop_id", "left")
    lines = lines.withColumn("known", F.coalesce(F.col("known_item") & F.col("known_shop"), F.lit(False)))
    repaired = cut_lineage(t.sales.where("item_price < 0").select(*steps.MONTH_KEYS).distinct(), "negative-prices")
    repaired = broadcast_if_small(repaired)
    month = ["date_block_num", "known"]
    tagged = (
        steps.month_item_totals(lines.join(repaired, steps.MONTH_KEYS, "left_anti"), AUDITED_STEPS, month)
        .unionByName(
            steps.month_item_totals(
                lines.join(repaired, steps.MONTH_KEYS, "left_semi"), AUDITED_STEPS, [*steps.MONTH_KEYS, "known"]
            ).drop("shop_id", "item_id")
        )
    )
    known = F.col("known")
    after = [(0, "delivered", F.col(steps.JOINED.name))]
    after += [(i, s.name, F.when(known, F.col(s.name))) for i, s in enumerate(AUDITED_STEPS, start=1)]
    rows = tagged.select(
        "date_block_num",
        F.inline(F.array(*[
            F.struct(
                F.lit(i).alias("step"),
                F.lit(name).alias("name"),
                F.coalesce(total.lines, F.lit(0)).alias("lines"),
                F.coalesce(total.units, F.lit(0.0)).alias("units"),
                F.coalesce(total.revenue, F.lit(0).cast(steps.REVENUE_TYPE)).alias("revenue"),
            )
            for i, name, total in after
        ])),
    )
    return rows.groupBy("date_block_num", "step", "name").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )


def latest_prices(clean_lines: DataFrame) -> DataFrame:
    """Each item's mean cleaned price in the latest month in which it has lines."""
    monthly = clean_lines.groupBy("item_id", "date_block_num").agg(F.avg("item_price").alias("price"))
    return monthly.groupBy("item_id").agg(F.max_by("price", "date_block_num").alias("price"))


def revenue_outlook(requests: DataFrame, forecasts: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Expected units and revenue per outlet and category; ``unpriced_units`` are
    forecasts of items that have no price, which count in units alone."""
    units, price = F.coalesce("item_cnt_month", F.lit(0.0)), F.col("price")
    priced = (
        requests.select("ID", "shop_id", "item_id")
        .join(forecasts, "ID", "left")
        .join(broadcast_if_small(products.select("item_id", "item_category_id")), "item_id", "left")
        .join(prices, "item_id", "left")
    )
    return priced.groupBy("shop_id", "item_category_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(units).alias("units"),
        F.sum(F.coalesce(units * price, F.lit(0.0))).alias("revenue"),
        F.sum(F.when(price.isNull(), units).otherwise(F.lit(0.0))).alias("unpriced_units"),
    )


def seasonal_profile(rollup: DataFrame) -> DataFrame:
    """Seasonal index of each category and month of the year.

    The index is the month's units over their centred twelve-month mean, whose
    two outermost months count half, averaged over the years that have one.
    """
    units = [
        F.coalesce(F.sum(F.when(F.col("date_block_num") == m, F.col("item_cnt_month"))), F.lit(0.0))
        for m in range(MONTHS)
    ]
    history = rollup.groupBy("item_category_id").agg(F.array(*units).alias("u"))

    def ratio(month: int):
        inner = [F.col("u")[m] for m in range(month - HALF_YEAR + 1, month + HALF_YEAR)]
        level = (sum(inner, (F.col("u")[month - HALF_YEAR] + F.col("u")[month + HALF_YEAR]) / 2)) / 12
        return F.when(level > 0, F.col("u")[month] / level)

    centred = range(HALF_YEAR, MONTHS - HALF_YEAR)
    by_month = [
        F.struct(
            F.lit(k + 1).alias("month_of_year"),
            F.array_compact(F.array(*[ratio(m) for m in centred if m % 12 == k])).alias("ratios"),
        )
        for k in range(12)
    ]
    total = F.aggregate("ratios", F.lit(0.0), lambda a, r: a + r)
    return history.select("item_category_id", F.inline(F.array(*by_month))).select(
        "item_category_id",
        "month_of_year",
        F.when(F.size("ratios") > 0, total / F.size("ratios")).alias("seasonal_index"),
        F.size("ratios").alias("months"),
    )


def forecast_level(rollup: DataFrame, requests: DataFrame, forecasts: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's forecasts over the monthly mean of the same pairs' last twelve months."""
    past = (
        rollup.where(F.col("date_block_num").isin(*LAST_YEAR))
        .groupBy("shop_id", "item_id")
        .agg(F.sum("item_cnt_month").alias("past_units"))
    )
    compared = (
        requests.select("ID", "shop_id", "item_id")
        .join(forecasts, "ID", "left")
        .join(broadcast_if_small(products.select("item_id", "item_category_id")), "item_id")
        .join(past, ["shop_id", "item_id"], "left")
    )
    sums = compared.groupBy("item_category_id").agg(
        F.sum("item_cnt_month").alias("forecast"), F.sum("past_units").alias("past_units")
    )
    return sums.select(
        "item_category_id", F.try_divide("forecast", F.col("past_units") / len(LAST_YEAR)).alias("forecast_index")
    )


# ---------------------------------------------------------------- queries


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each month's sales after every cleaning step."""
    return audit_cleaning(RetailTables.load(spark, data_dir))


def forecast_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's expected units and revenue per outlet and category."""
    t = RetailTables.load(spark, data_dir, nan_as_null=False)
    return revenue_outlook(
        read_table(spark, data_dir, "forecast_requests"),
        blend(read_table(spark, data_dir, "blend_scores")),
        t.products,
        latest_prices(cleaned_lines(t)),
    )


def outlet_item_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's demand profile over the year beside its forecast level."""
    t = RetailTables.load(spark, data_dir)
    rollup = cut_lineage(
        cleaned_rollup(t).select("date_block_num", "shop_id", "item_id", "item_category_id", "item_cnt_month"),
        "cleaned_rollup",
    )
    levels = forecast_level(
        rollup,
        read_table(spark, data_dir, "forecast_requests"),
        blend(read_table(spark, data_dir, "blend_scores")),
        t.products,
    )
    return seasonal_profile(rollup).join(broadcast_if_small(levels), "item_category_id", "left")
