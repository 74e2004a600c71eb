"""Totals on several levels, and small daily summaries that answer for any range of dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.plans.reports import is_success, net6
from cartwright.sources.store import TableStore, Version

#: Size of the sketches, as a power of two. Estimates are about 0.8 % off, and hardly ever 3 %.
SKETCH_BITS = 14
#: Lengths of the date ranges that are reported.
RANGES = (1, 7, 30, 90)


def revenue_rollup(fct: DataFrame) -> DataFrame:
    """Successful orders, customers and revenue for all combinations of month, channel group and category, and all subtotals.

    Orders and customers are counted anew on each level, as an order can span categories and a customer months. Lines are
    first reduced to one row an order and combination, so that only these are repeated for the levels.
    """
    levels = {"order_month": "all_months", "channel_group": "all_channel_groups", "category": "all_categories"}
    lines = fct.where(is_success()).withColumn("order_month", F.trunc("order_date", "month"))
    orders = lines.groupBy(*levels, "order_id", "customer_id").agg(F.sum(net6()).alias("net"))
    return orders.cube(*levels).agg(
        *[(F.grouping(column) == 1).alias(flag) for column, flag in levels.items()],
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("net").cast("decimal(38,6)").alias("net_revenue"),
    )


def day_sketches(fct: DataFrame) -> DataFrame:
    """One row an order date with sketches of its customers and orders. Lines without a date are left out."""
    sketches = [F.hll_sketch_agg(column, SKETCH_BITS).alias(name) for column, name in (("customer_id", "customers"), ("order_id", "orders"))]
    return fct.where("order_date IS NOT NULL").groupBy("order_date").agg(*sketches)


def add_sketches(store: TableStore, fct: DataFrame) -> Version:
    """The stored ``daily_sketches`` with those of the dates in ``fct``; summaries of other dates stay untouched."""
    if store.current("daily_sketches") is None:
        return store.write("daily_sketches", day_sketches(fct), by="order_date")
    sketches = store.read(store.write("new_sketches", day_sketches(fct)))
    return store.merge("daily_sketches", sketches, sketches, ["order_date"])


def distinct_in_ranges(sketches: DataFrame, ranges: Sequence[int] = RANGES) -> DataFrame:
    """Estimated customers and orders of the date ranges that end with each stored date, from the summaries alone.

    Each summary is sent to the ranges it belongs to and merged there; one seen on several dates counts once.
    """
    spans = F.explode(F.array(*[F.lit(n) for n in ranges])).alias("days")
    parts = sketches.select("order_date", "customers", "orders", spans)
    parts = parts.select("days", "customers", "orders", F.explode(F.sequence("order_date", F.date_add("order_date", F.col("days") - 1))).alias("order_date"))
    parts = parts.join(sketches.select("order_date"), "order_date", "left_semi")
    estimates = [F.hll_sketch_estimate(F.hll_union_agg(c)).alias(f"approx_{c}") for c in ("customers", "orders")]
    return parts.groupBy("order_date", "days").agg(*estimates)
