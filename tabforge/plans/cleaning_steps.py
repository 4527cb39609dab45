"""The forecasting job's cleaning as totals per outlet, item and month.

A negative price takes the mean valid price of its outlet, item and month, which
are also the keys of the monthly rollup. One aggregate of the feed therefore
finds that mean and everything that depends on it: the lines with a price of
their own are summed as they are, and the lines awaiting the mean are summed by
quantity, to be priced once the mean is known.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.cleaning import PRICE_TYPE, QUANTITY_TYPE, floor_at, line_revenue

PRICE_LIMIT = 100000.0
QUANTITY_LIMIT = 1000.0
MONTH_KEYS = ["shop_id", "item_id", "date_block_num"]
REVENUE_TYPE = "decimal(38,2)"


@dataclass(frozen=True)
class CleaningStep:
    """What has been done to the lines once the step of this name is over."""

    name: str
    repaired: bool = True
    floored: bool = True
    price_limit: float | None = None
    quantity_limit: float | None = None


JOINED = CleaningStep("joined", repaired=False, floored=False)
PRICE_REPAIRED = CleaningStep("price_repaired", floored=False)
QUANTITY_FLOORED = CleaningStep("quantity_floored")
PRICE_TRIMMED = CleaningStep("price_trimmed", price_limit=PRICE_LIMIT)
CLEANED = CleaningStep("quantity_trimmed", price_limit=PRICE_LIMIT, quantity_limit=QUANTITY_LIMIT)


def _sums(step: CleaningStep) -> list[Column]:
    price = F.col("item_price")
    quantity = floor_at("item_cnt_day", 0.0) if step.floored else F.col("item_cnt_day")
    kept = F.lit(True) if step.quantity_limit is None else quantity < step.quantity_limit
    waiting = kept & F.coalesce(price < 0, F.lit(False)) & F.lit(step.repaired)
    own = kept & ~waiting
    if step.price_limit is not None:
        own = own & (price < step.price_limit)
    return [
        F.count_if(own).alias(f"{step.name}_lines"),
        F.sum(F.when(own, quantity)).alias(f"{step.name}_units"),
        F.sum(F.when(own, line_revenue(price, quantity))).alias(f"{step.name}_revenue"),
        F.count_if(waiting).alias(f"{step.name}_waiting_lines"),
        F.sum(F.when(waiting, quantity)).alias(f"{step.name}_waiting_units"),
        F.sum(F.when(waiting, quantity.cast(QUANTITY_TYPE))).alias(f"{step.name}_waiting_quantity"),
    ]


def _total(step: CleaningStep) -> Column:
    mean = F.col("peer_mean")
    priced = F.lit(True) if step.price_limit is None else F.coalesce(mean < step.price_limit, F.lit(False))

    def both(part: str, waiting: Column) -> Column:
        return F.coalesce(F.col(f"{step.name}_{part}"), F.lit(0)) + F.coalesce(F.when(priced, waiting), F.lit(0))

    repaired_revenue = mean.cast(PRICE_TYPE) * F.col(f"{step.name}_waiting_quantity")
    return F.struct(
        both("lines", F.col(f"{step.name}_waiting_lines")).cast("bigint").alias("lines"),
        both("units", F.col(f"{step.name}_waiting_units")).cast("double").alias("units"),
        both("revenue", repaired_revenue).cast(REVENUE_TYPE).alias("revenue"),
    ).alias(step.name)


def month_item_totals(sales: DataFrame, steps: Sequence[CleaningStep], keys: Sequence[str] = MONTH_KEYS) -> DataFrame:
    """Lines, units and revenue after each step, per outlet, item and month.

    One row per group of the feed and one struct column per step, named for it;
    a group without remaining lines has zeros. A NULL price adds no revenue. Sales
    without negative prices need no peers and may be grouped by any other ``keys``.
    """
    valid_price = F.when(F.col("item_price") > 0, F.col("item_price"))
    sums = [column for step in steps for column in _sums(step)]
    grouped = sales.groupBy(*keys).agg(F.avg(valid_price).alias("peer_mean"), *sums)
    return grouped.select(*keys, *[_total(step) for step in steps])
