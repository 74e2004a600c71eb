"""Core marts: enriched order lines, the fact table and the customer dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright import functions as cf
from cartwright.sources.io import broadcast_if_small
from cartwright.plans.staging import STG_ORDERS_COLUMNS

PRODUCT_ATTRIBUTES = [
    "product_name",
    "category",
    "sub_category",
    "brand",
    "margin_pct",
    "is_low_stock",
    "qty_on_hand",
    "reorder_level",
    "warehouse_code",
]

CUSTOMER_ATTRIBUTES = ["customer_id", "customer_name", "email", "phone", "customer_tier", "city", "country_code"]

FCT_COLUMNS = [
    "order_line_key",
    "event_id",
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "channel",
    "channel_label",
    "channel_group",
    "is_digital",
    "currency_code",
    "payment_method",
    "payment_status",
    "quantity",
    "unit_price",
    "discount_pct",
    "gross_amount",
    "net_amount",
    "customer_name",
    "email",
    "phone",
    "customer_tier",
    "city",
    "country_code",
    "product_name",
    "category",
    "sub_category",
    "brand",
    "margin_pct",
    "is_low_stock",
    "qty_on_hand",
    "reorder_level",
    "warehouse_code",
]

# Segment bands by distinct orders of any payment status, highest first.
SEGMENT_BANDS = [(10, "Platinum"), (5, "Gold"), (2, "Silver")]
DEFAULT_SEGMENT = "Bronze"


def is_success() -> Column:
    """A line whose payment succeeded."""
    return F.col("payment_status") == "success"


def enrich_orders(stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Placed order lines with the latest product attributes and ``is_discounted``.

    A left join: lines of unknown or NULL products keep NULL attributes.
    """
    placed = stg_orders.where(F.col("event_type") == "order_placed").select(*STG_ORDERS_COLUMNS)
    products = broadcast_if_small(stg_products.select("product_id", *PRODUCT_ATTRIBUTES))
    joined = placed.join(products, "product_id", "left")
    return joined.select(
        *STG_ORDERS_COLUMNS,
        *PRODUCT_ATTRIBUTES,
        F.coalesce(F.col("discount_pct") > 0, F.lit(False)).alias("is_discounted"),
    )


def fct_orders(enriched: DataFrame, channels: DataFrame, show_margin: bool = False) -> DataFrame:
    """The order-line fact table: line key, channel attributes, product attributes.

    With ``show_margin`` the effective margin (margin after the line discount)
    is added after ``is_low_stock``.
    """
    lookup = broadcast_if_small(channels.select("channel_code", "channel_label", "channel_group", "is_digital"))
    joined = enriched.join(lookup, enriched["channel"] == lookup["channel_code"], "left")
    keyed = joined.withColumn("order_line_key", cf.surrogate_key(F.col("order_id"), F.col("product_id")))
    cols = list(FCT_COLUMNS)
    if show_margin:
        keyed = keyed.withColumn(
            "effective_margin_pct",
            F.col("margin_pct") * (F.lit(1.0) - F.coalesce(F.col("discount_pct"), F.lit(0.0)) / 100.0),
        )
        cols.insert(cols.index("is_low_stock") + 1, "effective_margin_pct")
    return keyed.select(*cols)


def _segment(distinct_orders) -> Column:
    expr = None
    for floor, name in SEGMENT_BANDS:
        expr = F.when(distinct_orders >= floor, F.lit(name)) if expr is None else expr.when(distinct_orders >= floor, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_SEGMENT))


def customer_summary(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """Per combination of the 7 customer attributes: orders, revenue, value, recency, segment.

    Aggregates in two steps: first per (attributes, order), which spreads even
    a very large customer over many tasks, then per attributes. This avoids
    the row expansion of two distinct counts in one aggregate.
    """
    per_order = enriched.groupBy(*CUSTOMER_ATTRIBUTES, "order_id").agg(
        F.max(is_success()).alias("_has_success"),
        F.sum(F.when(is_success(), F.col("gross_amount"))).alias("_gross"),
        F.sum(F.when(is_success(), cf.money6(F.col("net_amount")))).alias("_net"),
        F.max("order_date").alias("_last_date"),
    )
    summary = per_order.groupBy(*CUSTOMER_ATTRIBUTES).agg(
        F.count(F.when(F.col("_has_success"), F.col("order_id"))).alias("total_orders"),
        F.sum("_gross").cast("decimal(38,2)").alias("total_gross_revenue"),
        F.sum("_net").cast("decimal(38,6)").alias("total_net_revenue"),
        F.max("_last_date").alias("_last_date"),
        F.count("order_id").alias("_all_orders"),
    )
    return summary.select(
        *CUSTOMER_ATTRIBUTES,
        "total_orders",
        "total_gross_revenue",
        "total_net_revenue",
        cf.rounded_ratio(F.col("total_net_revenue"), F.col("total_orders")).alias("avg_order_value"),
        F.datediff(F.lit(as_of), F.col("_last_date")).alias("days_since_last_order"),
        _segment(F.col("_all_orders")).alias("customer_segment"),
    )


def dim_customers(summary: DataFrame, countries: DataFrame) -> DataFrame:
    """Customer summary with the country's name, region, default currency and tax rate."""
    lookup = broadcast_if_small(countries.select("country_code", "country_name", "region", "currency_default", "tax_rate_pct"))
    joined = summary.join(lookup, "country_code", "left")
    return joined.select(
        *CUSTOMER_ATTRIBUTES,
        "country_name",
        "region",
        "currency_default",
        "tax_rate_pct",
        "total_orders",
        "total_gross_revenue",
        "total_net_revenue",
        cf.rounded_ratio(F.col("total_net_revenue"), F.col("total_orders")).alias("avg_order_value"),
        "customer_segment",
        "days_since_last_order",
    )


# The customer summary as SQL (DuckDB dialect) over order lines in a
# ``lines`` relation, with the reporting date as ``{as_of}`` (ISO text).
CUSTOMER_SUMMARY_SQL = """
WITH s AS (
  SELECT customer_id, customer_name, email, phone, customer_tier, city, country_code,
         count(DISTINCT CASE WHEN payment_status = 'success' THEN order_id END) AS total_orders,
         sum(CASE WHEN payment_status = 'success' THEN gross_amount END) AS g,
         sum(CASE WHEN payment_status = 'success' THEN CAST(net_amount AS DECIMAL(38,6)) END) AS n,
         max(order_date) AS last_date, count(DISTINCT order_id) AS all_orders
  FROM lines
  GROUP BY customer_id, customer_name, email, phone, customer_tier, city, country_code)
SELECT customer_id, customer_name, email, phone, customer_tier, city, country_code, total_orders, g, n,
       CASE WHEN total_orders = 0 OR n IS NULL THEN NULL ELSE CAST(
         sign(CAST(n * 1000000 AS HUGEINT)) * ((2 * abs(CAST(n * 1000000 AS HUGEINT)) + total_orders * 10000)
         // (2 * total_orders * 10000)) / 100 AS DECIMAL(38,2)) END,
       CAST(DATE '{as_of}' - last_date AS INTEGER),
       CASE WHEN all_orders >= 10 THEN 'Platinum' WHEN all_orders >= 5 THEN 'Gold'
            WHEN all_orders >= 2 THEN 'Silver' ELSE 'Bronze' END
FROM s
"""
