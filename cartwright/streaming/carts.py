"""Checkouts matched with the orders that follow them, while deliveries stream in.

Checkouts and placed orders are two streams, joined by order id where an order is placed within a day of a
checkout. Spark keeps both sides in its state store, and releases a checkout once the watermark shows that no order can
follow it in time. Checkouts are also logged by a query of their own. So those without a match are known at any time, and none
is lost or there twice when a query is stopped and started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwright.functions.dates import instant_to_ntz
from cartwright.streaming.latest import _start
from cartwright.streaming.orders import timely_events

#: Time within which an order counts as the outcome of a checkout.
WITHIN = "24 hours"


def match_checkouts(raw_stream: DataFrame, sink_root: str, checkpoint_root: str, delay: str = "1 day") -> list[StreamingQuery]:
    """Start the queries that log checkouts, and the orders placed within a day of one."""

    def kind(event_type: str, time: str, order_id: str = "order_id") -> DataFrame:
        events = timely_events(raw_stream, delay).where((F.col("event_type") == event_type) & F.col("order_id").isNotNull())
        return events.select(F.col("order_id").alias(order_id), F.col("event_time").alias(time))

    checkouts, orders = kind("checkout", "checkout_at"), kind("order_placed", "placed_at", "_order")
    in_time = F.expr(f"order_id = _order AND placed_at >= checkout_at AND placed_at <= checkout_at + INTERVAL {WITHIN}")
    return [
        _start(checkouts, f"{sink_root}/checkouts", f"{checkpoint_root}/checkouts", "append"),
        _start(checkouts.join(orders, in_time).drop("_order"), f"{sink_root}/matches", f"{checkpoint_root}/matches", "append"),
    ]


def checkout_outcomes(spark: SparkSession, sink_root: str) -> DataFrame:
    """Every checkout so far: order_id, checkout_at, placed_at (the first order in time, if any), outcome."""
    checkouts = spark.read.parquet(f"{sink_root}/checkouts").select("order_id", "checkout_at").distinct()
    matches = spark.read.parquet(f"{sink_root}/matches").groupBy("order_id", "checkout_at").agg(F.min("placed_at").alias("placed_at"))
    outcome = F.when(F.col("placed_at").isNull(), "abandoned").otherwise("ordered")
    times = [instant_to_ntz(F.col(c)).alias(c) for c in ("checkout_at", "placed_at")]
    return checkouts.join(matches, ["order_id", "checkout_at"], "left").select("order_id", *times, outcome.alias("outcome"))
