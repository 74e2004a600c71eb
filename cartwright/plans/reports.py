"""Daily revenue reports built from the fact table.

Money is summed as exact decimals: each line's double ``net_amount`` is first
rounded half-up to 6 places, so totals and ranks do not depend on the order
in which a cluster happens to add rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright import functions as cf
from cartwright.operators.ranking import rank_desc



def is_success() -> Column:
    """A line whose payment succeeded."""
    return F.col("payment_status") == "success"


def is_failed() -> Column:
    """A line whose payment failed (reported as a cancelled order)."""
    return F.col("payment_status") == "failed"

# Categories given their own revenue column in the customer pivot.
PIVOT_CATEGORIES = ["Electronics", "Apparel", "Home Goods"]

PRODUCT_KEY = [
    "product_id",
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


def net6() -> Column:
    return cf.money6(F.col("net_amount"))


def discount6() -> Column:
    return cf.money6(F.col("gross_amount").cast("double") - F.col("net_amount"))


def with_calendar(df: DataFrame, col: str = "order_date") -> DataFrame:
    """Add ``order_year`` and ``order_month`` of a date column."""
    return df.withColumn("order_year", F.year(col)).withColumn("order_month", F.month(col))


def top_per_group(df: DataFrame, keys: Sequence[str], label: str, measure: str) -> DataFrame:
    """The ``label`` with the largest ``measure`` per group.

    NULL measures rank last; ties go to the smaller label, a NULL label last.
    ``df`` is already aggregated to one row per (keys, label), so each window
    partition holds only the labels of one group.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc_nulls_last(), F.col(label).asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*keys, label)


def monthly_revenue_summary(fct: DataFrame) -> DataFrame:
    """Per order month: successful orders and money, mean discount, top category and channel."""
    lines = with_calendar(fct)
    keys = ["order_year", "order_month"]
    summary = lines.groupBy(*keys).agg(
        F.countDistinct(F.when(is_success(), F.col("order_id"))).alias("total_orders"),
        F.sum(F.when(is_success(), F.col("gross_amount")).otherwise(F.lit(0))).cast("decimal(38,2)").alias("total_gross_revenue"),
        F.sum(F.when(is_success(), net6()).otherwise(F.lit(0))).cast("decimal(38,6)").alias("total_net_revenue"),
        F.sum(F.when(is_success(), discount6()).otherwise(F.lit(0))).cast("decimal(38,6)").alias("total_discount_given"),
        F.avg("discount_pct").alias("avg_discount_pct"),
    )
    dated = lines.where(F.col("order_year").isNotNull())
    by_category = dated.where(is_success()).groupBy(*keys, "category").agg(F.sum(net6()).alias("_net"))
    top_category = top_per_group(by_category, keys, "category", "_net").withColumnRenamed("category", "top_category")
    by_channel = dated.groupBy(*keys, "channel").agg(F.countDistinct("order_id").alias("_orders"))
    top_channel = top_per_group(by_channel, keys, "channel", "_orders").withColumnRenamed("channel", "top_channel")
    return (
        summary.join(top_category, keys, "left")
        .join(top_channel, keys, "left")
        .select(*keys, "total_orders", "total_gross_revenue", "total_net_revenue", "total_discount_given",
                "avg_discount_pct", "top_category", "top_channel")
    )


def most_used_payment_method(fct: DataFrame) -> DataFrame:
    """Per (order_date, channel): the payment method on most lines; NULL is a method too."""
    keys = ["order_date", "channel"]
    counted = fct.where(F.col("order_date").isNotNull() & F.col("channel").isNotNull()).groupBy(
        *keys, "payment_method"
    ).agg(F.count(F.lit(1)).alias("_lines"))
    return top_per_group(counted, keys, "payment_method", "_lines").withColumnRenamed(
        "payment_method", "most_used_payment_method"
    )


def channel_performance_summary(fct: DataFrame) -> DataFrame:
    """Per (order_date, channel): order counts, success rate, revenue, order value, usual method.

    Lines are first reduced per (date, channel, order) so the three distinct
    order counts need no row expansion.
    """
    keys = ["order_date", "channel"]
    per_order = fct.groupBy(*keys, "order_id").agg(
        F.max(is_success()).alias("_ok"),
        F.max(is_failed()).alias("_failed"),
        F.sum("gross_amount").alias("_gross"),
        F.sum(net6()).alias("_net"),
    )
    summary = per_order.groupBy(*keys).agg(
        F.count("order_id").alias("total_orders"),
        F.count(F.when(F.col("_ok"), F.col("order_id"))).alias("successful_orders"),
        F.count(F.when(F.col("_failed"), F.col("order_id"))).alias("cancelled_orders"),
        F.sum("_gross").cast("decimal(38,2)").alias("total_gross_revenue"),
        F.sum("_net").cast("decimal(38,6)").alias("total_net_revenue"),
    )
    return summary.join(most_used_payment_method(fct), keys, "left").select(
        *keys,
        "total_orders",
        "successful_orders",
        "cancelled_orders",
        cf.rounded_ratio(F.col("successful_orders"), F.col("total_orders"), times=100).alias("success_rate_pct"),
        "total_gross_revenue",
        "total_net_revenue",
        cf.rounded_ratio(F.col("total_net_revenue"), F.col("total_orders")).alias("avg_order_value"),
        "most_used_payment_method",
    )


def product_performance(fct: DataFrame) -> DataFrame:
    """Per product attribute combination: successful units and revenue, mean discount, rank.

    The rank within category is exact but split into value ranges
    (:func:`~cartwright.operators.ranking.rank_desc`), so a category with a
    very large number of products is not sorted in a single task.
    """
    agg = fct.groupBy(*PRODUCT_KEY).agg(
        F.sum(F.when(is_success(), F.col("quantity")).otherwise(F.lit(0))).cast("long").alias("total_units_sold"),
        F.sum(F.when(is_success(), net6()).otherwise(F.lit(0))).cast("decimal(38,6)").alias("total_net_revenue"),
        F.avg("discount_pct").alias("avg_discount_pct"),
    )
    return rank_desc(agg, ["category"], "total_net_revenue", "revenue_rank")


def category_column(category: str) -> str:
    return category.lower().replace(" ", "_") + "_revenue"


def category_revenue_pivot(fct: DataFrame, categories: Sequence[str] = PIVOT_CATEGORIES) -> DataFrame:
    """Per customer: net revenue of each listed category as its own column (0 when none).

    One aggregate with a conditional sum per category, so categories missing
    from the data still get a column of zeros.
    """
    return fct.groupBy("customer_id").agg(
        *[
            F.sum(F.when(F.col("category") == c, net6()).otherwise(F.lit(0))).cast("decimal(38,6)").alias(category_column(c))
            for c in categories
        ]
    )


# The reports as SQL (DuckDB dialect) over a ``fct_orders`` relation.
# Ratios are rounded half-up with integer arithmetic on micro-units, so the
# SQL is exact where a floating-point division would not be.

_HALF_UP_CENTS = (
    "CASE WHEN {den} = 0 THEN NULL ELSE CAST(sign({num}) * ((2 * abs({num}) + {den} * 10000) // (2 * {den} * 10000)) / 100 AS DECIMAL(38,2)) END"
)

MONTHLY_REVENUE_SUMMARY_SQL = """
WITH l AS (
  SELECT *, CAST(year(order_date) AS INTEGER) AS y, CAST(month(order_date) AS INTEGER) AS m,
         CAST(net_amount AS DECIMAL(38,6)) AS net6,
         CAST(CAST(gross_amount AS DOUBLE) - net_amount AS DECIMAL(38,6)) AS disc6,
         payment_status = 'success' AS ok
  FROM fct_orders),
s AS (
  SELECT y, m, count(DISTINCT CASE WHEN ok THEN order_id END) AS total_orders,
         sum(CASE WHEN ok THEN gross_amount ELSE 0 END) AS g, sum(CASE WHEN ok THEN net6 ELSE 0 END) AS n,
         sum(CASE WHEN ok THEN disc6 ELSE 0 END) AS d, avg(discount_pct) AS a
  FROM l GROUP BY y, m),
c AS (SELECT y, m, category, sum(net6) AS v FROM l WHERE ok AND y IS NOT NULL GROUP BY y, m, category),
tc AS (SELECT y, m, category FROM (
  SELECT *, row_number() OVER (PARTITION BY y, m ORDER BY v DESC NULLS LAST, category ASC NULLS LAST) AS rn FROM c) WHERE rn = 1),
ch AS (SELECT y, m, channel, count(DISTINCT order_id) AS v FROM l WHERE y IS NOT NULL GROUP BY y, m, channel),
tch AS (SELECT y, m, channel FROM (
  SELECT *, row_number() OVER (PARTITION BY y, m ORDER BY v DESC NULLS LAST, channel ASC NULLS LAST) AS rn FROM ch) WHERE rn = 1)
SELECT s.y, s.m, s.total_orders, s.g, s.n, s.d, s.a, tc.category, tch.channel
FROM s LEFT JOIN tc ON s.y = tc.y AND s.m = tc.m LEFT JOIN tch ON s.y = tch.y AND s.m = tch.m
"""

CHANNEL_PERFORMANCE_SUMMARY_SQL = """
WITH l AS (SELECT *, CAST(net_amount AS DECIMAL(38,6)) AS net6 FROM fct_orders),
s AS (
  SELECT order_date, channel, count(DISTINCT order_id) AS t,
         count(DISTINCT CASE WHEN payment_status = 'success' THEN order_id END) AS so,
         count(DISTINCT CASE WHEN payment_status = 'failed' THEN order_id END) AS co,
         sum(gross_amount) AS g, sum(net6) AS n
  FROM l GROUP BY order_date, channel),
pm AS (
  SELECT order_date, channel, payment_method FROM (
    SELECT order_date, channel, payment_method,
           row_number() OVER (PARTITION BY order_date, channel ORDER BY count(*) DESC, payment_method ASC NULLS LAST) AS rn
    FROM l WHERE order_date IS NOT NULL AND channel IS NOT NULL GROUP BY order_date, channel, payment_method)
  WHERE rn = 1)
SELECT s.order_date, s.channel, t, so, co,
       {rate}, g, n, {aov}, pm.payment_method
FROM s LEFT JOIN pm ON s.order_date = pm.order_date AND s.channel = pm.channel
""".format(
    rate=_HALF_UP_CENTS.format(num="CAST(so AS HUGEINT) * 100 * 1000000", den="t"),
    aov=_HALF_UP_CENTS.format(num="CAST(n * 1000000 AS HUGEINT)", den="t"),
)

PRODUCT_PERFORMANCE_SQL = """
WITH a AS (
  SELECT product_id, product_name, category, sub_category, brand, margin_pct, is_low_stock, qty_on_hand,
         reorder_level, warehouse_code,
         CAST(sum(CASE WHEN payment_status = 'success' THEN quantity ELSE 0 END) AS BIGINT) AS units,
         sum(CASE WHEN payment_status = 'success' THEN CAST(net_amount AS DECIMAL(38,6)) ELSE 0 END) AS net,
         avg(discount_pct) AS disc
  FROM fct_orders
  GROUP BY product_id, product_name, category, sub_category, brand, margin_pct, is_low_stock, qty_on_hand,
           reorder_level, warehouse_code)
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY net DESC NULLS LAST) AS INTEGER) FROM a
"""

CATEGORY_REVENUE_PIVOT_SQL = """
SELECT customer_id,
  sum(CASE WHEN category = 'Electronics' THEN CAST(net_amount AS DECIMAL(38,6)) ELSE 0 END),
  sum(CASE WHEN category = 'Apparel' THEN CAST(net_amount AS DECIMAL(38,6)) ELSE 0 END),
  sum(CASE WHEN category = 'Home Goods' THEN CAST(net_amount AS DECIMAL(38,6)) ELSE 0 END)
FROM fct_orders GROUP BY customer_id
"""
