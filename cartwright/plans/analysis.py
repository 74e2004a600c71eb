"""Reports and audits beyond the core marts.

Monitoring of the landing feed (test events, unreadable texts, redeliveries,
payment status changes), revenue breakdowns the core reports do not give
(by currency, region, channel group, category), reconciliation, history
change lists, and approximate dashboard aggregates for very large tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright import functions as cf
from cartwright.operators.dedup import earliest_per_key
from cartwright.plans.reports import is_success, net6, with_calendar
from cartwright.plans.staging import STG_ORDERS_COLUMNS, is_live
from cartwright.sources.io import broadcast_if_small


# ---------------------------------------------------------------- landing feed


def test_event_audit(latest: DataFrame) -> DataFrame:
    """Per load day of the latest copies: kept, test-flagged and flag-less events."""
    flag = F.col("test_flag")
    return (
        latest.groupBy(F.to_date("_loaded_at").alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("latest_events"),
            F.count_if(flag == "true").alias("flagged_test"),
            F.count_if(flag.isNull()).alias("missing_flag"),
            F.count_if(is_live(flag)).alias("kept"),
        )
        .select("load_date", *[F.col(c).cast("long") for c in ["latest_events", "flagged_test", "missing_flag", "kept"]])
    )


def unparsed_dates(live: DataFrame) -> DataFrame:
    """Live events whose order date or event time text is present but unreadable."""
    placed = F.col("payload.order.placed_at")
    occurred = F.col("payload.occurred_at")
    a = live.where(placed.isNotNull() & cf.parse_flexible_date(placed).isNull()).select(
        "event_id", F.lit("placed_at").alias("field"), placed.alias("raw_text")
    )
    b = live.where(occurred.isNotNull() & cf.parse_day_first_timestamp(occurred).isNull()).select(
        "event_id", F.lit("occurred_at").alias("field"), occurred.alias("raw_text")
    )
    return a.unionByName(b)


def unparseable_amounts(items: DataFrame) -> DataFrame:
    """Per item field and raw text: items whose present text cleaned to NULL."""
    i = F.col("_item")
    checks = [
        ("qty", i["qty"], cf.clean_quantity(i["qty"])),
        ("unit_price", i["unit_price"], cf.clean_amount(i["unit_price"])),
        ("discount_pct", i["discount_pct"], cf.clean_discount(i["discount_pct"])),
    ]
    rows = items.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("field"), raw.alias("raw_text"), clean.isNull().alias("lost")) for name, raw, clean in checks])
        ).alias("c")
    ).select("c.*")
    return (
        rows.where(F.col("raw_text").isNotNull() & F.col("lost"))
        .groupBy("field", "raw_text")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )


def payment_status_changes(parsed: DataFrame) -> DataFrame:
    """Events whose delivered copies disagree on the (lower-cased) payment status."""
    rows = parsed.where(F.col("event_id").isNotNull()).select(
        "event_id", "_loaded_at", "data", F.lower(F.col("payload.order.payment.status")).alias("status")
    )
    per_event = rows.groupBy("event_id").agg(
        (F.countDistinct("status") + F.max(F.col("status").isNull()).cast("int")).alias("_statuses"),
        F.min(F.struct("_loaded_at", "data", "status")).alias("_first"),
        F.max(F.struct("_loaded_at", "data", "status")).alias("_last"),
        F.count(F.lit(1)).alias("copies"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )
    return per_event.where(F.col("_statuses") >= 2).select(
        "event_id",
        F.col("_first.status").alias("first_status"),
        F.col("_last.status").alias("last_status"),
        "copies",
        "first_loaded_at",
        "last_loaded_at",
    )


def ingest_volume_by_source(raw: DataFrame, rejects: DataFrame, valid: DataFrame) -> DataFrame:
    """Per load day and source: deliveries, rejects, exact repeats and redeliveries."""
    day = F.to_date("_loaded_at").alias("load_date")
    keys = ["load_date", "_source"]
    # Repeats are found on a digest of the payload (SHA-256 and length) rather
    # than the text itself, so the shuffle moves a fixed few bytes per row.
    digest = F.struct(F.sha2(F.col("data"), 256), F.length("data")).alias("_digest")
    distinct_rows = raw.groupBy(digest, "_loaded_at", "_source").agg(F.count(F.lit(1)).alias("_n"))
    volume = distinct_rows.groupBy(day, "_source").agg(
        F.sum("_n").alias("deliveries"), (F.sum("_n") - F.count(F.lit(1))).alias("exact_repeats")
    )
    rejected = rejects.groupBy(day, "_source").agg(F.count(F.lit(1)).alias("rejected"))
    with_event = valid.where(F.col("event_id").isNotNull()).select("event_id", "_loaded_at", "data", "_source")
    copies = with_event.groupBy(day, "_source").agg(F.count(F.lit(1)).alias("_copies"))
    firsts = earliest_per_key(with_event, ["event_id"], ["_loaded_at", "data", "_source"]).groupBy(day, "_source").agg(
        F.count(F.lit(1)).alias("_firsts")
    )
    out = (
        volume.join(rejected, [volume[k].eqNullSafe(rejected[k]) for k in keys], "left")
        .select(*[volume[k] for k in keys], "deliveries", "exact_repeats", "rejected")
    )
    red = copies.join(firsts, [copies[k].eqNullSafe(firsts[k]) for k in keys], "left").select(
        *[copies[k] for k in keys], (F.col("_copies") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("redeliveries")
    )
    out = out.join(red, [out[k].eqNullSafe(red[k]) for k in keys], "left").select(
        *[out[k] for k in keys], "deliveries", "rejected", "exact_repeats", "redeliveries"
    )
    return out.select(
        "load_date",
        "_source",
        F.col("deliveries").cast("long"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        F.col("exact_repeats").cast("long"),
        F.coalesce("redeliveries", F.lit(0)).cast("long").alias("redeliveries"),
    )


# ---------------------------------------------------------------- revenue breakdowns


def monthly_revenue_by_currency(fct: DataFrame) -> DataFrame:
    lines = with_calendar(fct.where(is_success()))
    return lines.groupBy("order_year", "order_month", "currency_code").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("gross_amount").cast("decimal(38,2)").alias("gross_revenue"),
        F.sum(net6()).cast("decimal(38,6)").alias("net_revenue"),
    )


def regional_revenue(fct: DataFrame, countries: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(countries.select("country_code", "region"))
    lines = with_calendar(fct.where(is_success())).join(lookup, "country_code", "left")
    return lines.groupBy("region", "order_year", "order_month").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("order_id").alias("orders"),
        F.sum(net6()).cast("decimal(38,6)").alias("net_revenue"),
    )


def channel_group_revenue(fct: DataFrame) -> DataFrame:
    lines = with_calendar(fct.where(is_success()))
    return lines.groupBy("order_year", "order_month", "channel_group", "is_digital").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum(net6()).cast("decimal(38,6)").alias("net_revenue"),
    )


def cancelled_events_by_month(stg: DataFrame) -> DataFrame:
    lines = with_calendar(stg.where(F.col("event_type") == "order_cancelled"))
    return lines.groupBy("order_year", "order_month", "channel").agg(
        F.countDistinct("order_id").alias("cancelled_orders"),
        F.count(F.lit(1)).alias("cancelled_lines"),
        F.sum(net6()).cast("decimal(38,6)").alias("cancelled_net"),
    )


# Funnel steps in order, with the event type that marks each.
FUNNEL_STEPS = [("viewed", "page_view"), ("carted", "add_to_cart"), ("checked_out", "checkout"), ("placed", "order_placed")]


def event_funnel_daily(stg: DataFrame) -> DataFrame:
    """Per (order_date, channel): distinct orders reaching each funnel step.

    Reduced per order first, so the four distinct counts need no row expansion.
    """
    keys = ["order_date", "channel"]
    per_order = stg.where(F.col("order_id").isNotNull()).groupBy(*keys, "order_id").agg(
        *[F.max(F.col("event_type") == t).alias(name) for name, t in FUNNEL_STEPS]
    )
    agg = per_order.groupBy(*keys).agg(*[F.count_if(F.col(name)).cast("long").alias(name) for name, _ in FUNNEL_STEPS])
    return agg.withColumn("placed_rate_pct", cf.rounded_ratio(F.col("placed"), F.col("viewed"), times=100))


def order_total_reconciliation(stg: DataFrame) -> DataFrame:
    """Per placed event: stated order total against the sum of its cleaned line amounts."""
    placed = stg.where(F.col("event_type") == "order_placed")
    agg = placed.groupBy("event_id").agg(
        F.max("order_total").alias("order_total"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("net_amount").isNull()).cast("long").alias("null_lines"),
        F.sum(net6()).cast("decimal(38,6)").alias("line_net"),
    )
    gap = (F.col("order_total").cast("decimal(38,6)") - F.col("line_net")).cast("decimal(38,6)")
    return agg.withColumn("gap", gap).withColumn(
        "matches", F.when(F.col("gap").isNotNull(), F.round(F.col("gap"), 2) == 0)
    )


def discount_usage_by_category(enriched: DataFrame) -> DataFrame:
    agg = enriched.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_discounted")).cast("long").alias("discounted_lines"),
        F.avg("discount_pct").alias("avg_discount_pct"),
        F.sum(net6()).cast("decimal(38,6)").alias("net_revenue"),
    )
    return agg.select(
        "category",
        "lines",
        "discounted_lines",
        cf.rounded_ratio(F.col("discounted_lines"), F.col("lines"), times=100).alias("discounted_share_pct"),
        "avg_discount_pct",
        "net_revenue",
    )


def customer_revenue_profile(dim: DataFrame, pivot: DataFrame) -> DataFrame:
    """One row per customer id across its attribute versions, with category revenue."""
    rows = dim.where(F.col("customer_id").isNotNull())
    # The row with most orders wins; ties go to the smaller segment, then the
    # smaller region, NULL last: the least (-orders, segment, region) tuple.
    best = F.min(
        F.struct(
            (-F.col("total_orders")).alias("o"),
            F.col("customer_segment").isNull().alias("sn"),
            F.col("customer_segment").alias("s"),
            F.col("region").isNull().alias("rn"),
            F.col("region").alias("r"),
        )
    )
    per_customer = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("attribute_versions"),
        F.sum("total_orders").cast("long").alias("total_orders"),
        F.sum("total_net_revenue").cast("decimal(38,6)").alias("total_net_revenue"),
        best.alias("_best"),
    )
    zero = F.lit(0).cast("decimal(38,6)")
    # Pivot values are copied as they are (NULL included); 0 only for customers absent from the pivot.
    found = pivot.withColumn("_in_pivot", F.lit(True))
    categories = ["electronics_revenue", "apparel_revenue", "home_goods_revenue"]
    return per_customer.join(found, "customer_id", "left").select(
        "customer_id",
        "attribute_versions",
        "total_orders",
        "total_net_revenue",
        F.col("_best.s").alias("customer_segment"),
        F.col("_best.r").alias("region"),
        *[F.when(F.col("_in_pivot"), F.col(c)).otherwise(zero).alias(c) for c in categories],
    )


def low_stock_products(products: DataFrame, fct: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Products at or below their reorder level with successful units of the last ``days``."""
    start = F.date_sub(F.lit(as_of), days)
    recent = fct.where(is_success() & (F.col("order_date") >= start) & (F.col("order_date") < F.lit(as_of)))
    demand = recent.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    low = products.where(F.col("is_low_stock"))
    return low.join(demand, "product_id", "left").select(
        "product_id", "product_name", "warehouse_code", "qty_on_hand", "reorder_level",
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("units_last_90d"),
    )


def sales_at_snapshot_price(enriched: DataFrame, history: DataFrame) -> DataFrame:
    """Each placed line's unit price against the product's list price valid at its load time.

    An equi-join on product id with a range condition on the version's
    validity; a product has few versions, so each line meets only those.
    """
    lines = enriched.where(F.col("product_id").isNotNull()).select("event_id", "order_id", "product_id", "_loaded_at", "unit_price")
    versions = broadcast_if_small(
        history.where(F.col("product_id").isNotNull()).select(
            F.col("product_id").alias("_pid"), "list_price", "valid_from", "valid_to"
        )
    )
    cond = (
        (lines["product_id"] == versions["_pid"])
        & (versions["valid_from"] <= lines["_loaded_at"])
        & (versions["valid_to"].isNull() | (versions["valid_to"] > lines["_loaded_at"]))
    )
    joined = lines.join(versions, cond, "left")
    return joined.select(
        "event_id", "order_id", "product_id", "_loaded_at", "unit_price",
        F.col("list_price").alias("snapshot_list_price"),
        (F.col("unit_price").cast("double") - F.col("list_price")).alias("price_gap"),
    )


# ---------------------------------------------------------------- history changes


def customer_tier_changes(history: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    prev = history.select(
        "customer_id", "valid_from", "customer_tier", "city",
        F.lag("customer_tier").over(w).alias("old_tier"),
        F.lag("city").over(w).alias("old_city"),
        F.row_number().over(w).alias("_n"),
    )
    changed = (F.col("_n") > 1) & (
        ~F.col("old_tier").eqNullSafe(F.col("customer_tier")) | ~F.col("old_city").eqNullSafe(F.col("city"))
    )
    return prev.where(changed).select(
        "customer_id", F.col("valid_from").alias("changed_at"), "old_tier",
        F.col("customer_tier").alias("new_tier"), "old_city", F.col("city").alias("new_city"),
    )


def product_price_changes(history: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("valid_from")
    prev = history.select(
        "product_id", "valid_from", "list_price", "is_available",
        F.lag("list_price").over(w).alias("old_list_price"),
        F.lag("is_available").over(w).alias("old_is_available"),
        F.row_number().over(w).alias("_n"),
    )
    old = F.col("old_list_price")
    new = F.col("list_price")
    change = F.round(F.try_divide(new - old, F.when(old != 0, old)) * F.lit(100.0), 2)
    return prev.where(F.col("_n") > 1).select(
        "product_id",
        F.col("valid_from").alias("changed_at"),
        "old_list_price",
        F.col("list_price").alias("new_list_price"),
        change.alias("change_pct"),
        "old_is_available",
        F.col("is_available").alias("new_is_available"),
    )


def current_product_prices(history: DataFrame) -> DataFrame:
    return history.where(F.col("valid_to").isNull()).select(
        "product_id", "list_price", "is_available", F.col("valid_from").alias("since")
    )


def staging_refresh_drift(full: DataFrame, runs: DataFrame) -> DataFrame:
    """Events whose multiset of staged rows differs between two builds of the staging table.

    Rows are compared through a fingerprint of all columns (NULL equal to
    NULL), counted per (event, fingerprint) in each build.
    """
    cols = STG_ORDERS_COLUMNS

    def counted(df: DataFrame, n: str, last: str) -> DataFrame:
        fp = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
        return df.select("event_id", "_loaded_at", fp.alias("_fp")).groupBy("event_id", "_fp").agg(
            F.count(F.lit(1)).alias(n), F.max("_loaded_at").alias(last)
        )

    a = counted(full, "_a", "_la")
    b = counted(runs, "_b", "_lb")
    both = a.join(b, a["event_id"].eqNullSafe(b["event_id"]) & (a["_fp"] == b["_fp"]), "full").select(
        F.coalesce(a["event_id"], b["event_id"]).alias("event_id"),
        F.coalesce(a["_a"], F.lit(0)).alias("_a"),
        F.coalesce(b["_b"], F.lit(0)).alias("_b"),
        a["_la"],
        b["_lb"],
    )
    per_event = both.groupBy("event_id").agg(
        F.max(F.col("_a") != F.col("_b")).alias("_differs"),
        F.sum("_a").cast("long").alias("full_rows"),
        F.sum("_b").cast("long").alias("run_rows"),
        F.max("_la").alias("full_loaded_at"),
        F.max("_lb").alias("run_loaded_at"),
    )
    return per_event.where("_differs").drop("_differs")


def late_loaded_orders(full_fct: DataFrame, run_fct: DataFrame, stg: DataFrame) -> DataFrame:
    """Fact lines of the full build that the incremental runs never loaded, with lateness."""
    keys = ["order_line_key", "event_id"]
    full = full_fct.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"), F.min("order_date").alias("order_date"))
    loaded = run_fct.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct()
    cond = full["order_line_key"].eqNullSafe(loaded["_r_order_line_key"]) & full["event_id"].eqNullSafe(loaded["_r_event_id"])
    missing = full.join(loaded, cond, "left_anti")
    first = stg.groupBy(F.col("event_id").alias("_e")).agg(F.min("_loaded_at").alias("first_loaded_at"))
    out = missing.join(first, missing["event_id"].eqNullSafe(first["_e"]), "left")
    return out.select(
        "order_line_key", "event_id", "n_lines", "order_date", "first_loaded_at",
        F.datediff(F.to_date("first_loaded_at"), F.col("order_date")).alias("days_late"),
    )


# ---------------------------------------------------------------- approximate aggregates


def approx_monthly_distinct_customers(fct: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers and orders per order month."""
    return with_calendar(fct).groupBy("order_year", "order_month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.approx_count_distinct("order_id", rsd).alias("approx_orders"),
    )


def approx_order_value_quantiles(fct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 95th percentile of successful order value per channel."""
    orders = fct.where(is_success() & F.col("order_id").isNotNull()).groupBy("channel", "order_id").agg(
        F.sum("net_amount").alias("_value")
    ).where(F.col("_value").isNotNull())
    q = F.percentile_approx(F.col("_value"), [0.25, 0.5, 0.75, 0.95], accuracy)
    agg = orders.groupBy("channel").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
    return agg.select("channel", "n_orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])])


def approx_top_products(fct: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best-selling products by successful units.

    Units per product are an exact partial-then-final sum (the hot products
    are combined on the map side); the top ``k`` is a bounded top-k, not a
    full sort.
    """
    lines = fct.where(is_success() & F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    units = lines.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("approx_units"))
    return units.orderBy(F.col("approx_units").desc(), F.col("product_id").asc()).limit(k)


def customer_cohort_retention(fct: DataFrame) -> DataFrame:
    """Monthly cohort retention of customers with successful orders.

    A customer's cohort is the month of their first successful dated order.
    One row per (cohort month, months since cohort): customers of the cohort
    with a successful order in that month, the cohort size and the share
    retained (percent, half-up to 2 places). Lines without a customer id or
    order date are left out.
    """
    lines = fct.where(is_success() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", F.trunc("order_date", "month").alias("_month")
    )
    per_customer_month = lines.distinct()
    first = per_customer_month.groupBy("customer_id").agg(F.min("_month").alias("cohort_month"))
    first = broadcast_if_small(first)
    active = per_customer_month.join(first, "customer_id").withColumn(
        "months_since_first", F.months_between("_month", "cohort_month").cast("int")
    )
    counts = active.groupBy("cohort_month", "months_since_first").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where(F.col("months_since_first") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since_first",
        "active_customers",
        "cohort_size",
        cf.rounded_ratio(F.col("active_customers"), F.col("cohort_size"), times=100).alias("retention_pct"),
    )


# Some of the breakdowns as SQL (DuckDB dialect), over ``stg_orders`` and
# ``fct_orders`` relations.

MONTHLY_REVENUE_BY_CURRENCY_SQL = """
SELECT CAST(year(order_date) AS INTEGER), CAST(month(order_date) AS INTEGER), currency_code,
       count(DISTINCT order_id), sum(gross_amount), sum(CAST(net_amount AS DECIMAL(38,6)))
FROM fct_orders WHERE payment_status = 'success' GROUP BY ALL
"""

CHANNEL_GROUP_REVENUE_SQL = """
SELECT CAST(year(order_date) AS INTEGER), CAST(month(order_date) AS INTEGER), channel_group, is_digital,
       count(DISTINCT order_id), sum(CAST(net_amount AS DECIMAL(38,6)))
FROM fct_orders WHERE payment_status = 'success' GROUP BY ALL
"""

CANCELLED_EVENTS_BY_MONTH_SQL = """
SELECT CAST(year(order_date) AS INTEGER), CAST(month(order_date) AS INTEGER), channel,
       count(DISTINCT order_id), count(*), sum(CAST(net_amount AS DECIMAL(38,6)))
FROM stg_orders WHERE event_type = 'order_cancelled' GROUP BY ALL
"""

EVENT_FUNNEL_DAILY_SQL = """
SELECT order_date, channel,
       count(DISTINCT CASE WHEN event_type = 'page_view' THEN order_id END) AS v,
       count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN order_id END),
       count(DISTINCT CASE WHEN event_type = 'checkout' THEN order_id END),
       count(DISTINCT CASE WHEN event_type = 'order_placed' THEN order_id END) AS p,
       CASE WHEN v = 0 THEN NULL ELSE CAST((2 * p * 10000 + v) // (2 * v) / 100 AS DECIMAL(38,2)) END
FROM stg_orders WHERE order_id IS NOT NULL GROUP BY ALL
"""

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH e AS (
  SELECT event_id, max(order_total) AS t, count(*) AS n, count(*) FILTER (WHERE net_amount IS NULL) AS nn,
         sum(CAST(net_amount AS DECIMAL(38,6))) AS s
  FROM stg_orders WHERE event_type = 'order_placed' GROUP BY event_id)
SELECT event_id, t, n, nn, s, CAST(t AS DECIMAL(38,6)) - s, round(CAST(t AS DECIMAL(38,6)) - s, 2) = 0 FROM e
"""
