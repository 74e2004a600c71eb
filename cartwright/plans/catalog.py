"""Named jobs over a landing folder: every table, report, check and audit.

Each function takes a SparkSession and the folder holding the landing tables
(``raw_orders``, ``raw_products``, ``channel_mapping``, ``country_config``
as Parquet) and returns the job's result as a DataFrame. Shared tables
(staging, products, fact, dimension) are built once per session and folder by
:class:`~cartwright.plans.warehouse.RetailWarehouse` and stored, so jobs run
one after another reuse them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.dates import ntz_literal
from cartwright.operators.payload import split_rejects
from cartwright.plans import analysis, checks, corrections, daily, erasure, forecast, journeys, marts, reports, rollups, runs, staging
from cartwright.plans.warehouse import RetailWarehouse, warehouse_for
from cartwright.sources.io import publish_view
from cartwright.sources.store import TableStore

# Reporting parameters of the daily build.
AS_OF = dt.date(2026, 7, 1)
FRESHNESS_NOW = dt.datetime(2026, 8, 31)
# The one-run incremental jobs start from tables holding what was loaded before this time.
INCREMENTAL_CUTOFF = dt.datetime(2026, 1, 1)
# First run of the monthly staging, fact and customer-history replays.
FIRST_ORDER_RUN = dt.datetime(2025, 2, 1)
SECOND_MARGIN_RUN = dt.datetime(2025, 4, 1)
# First run of the monthly product-price history.
FIRST_PRODUCT_RUN = dt.datetime(2025, 1, 1)
# The first of two daily builds sees what was loaded before this time.
FIRST_BUILD = dt.datetime(2025, 4, 1)
# Order dates that are loaded into the fact table once more.
BACKFILL_DATES = (dt.date(2025, 7, 1), dt.date(2025, 12, 31))
# Source and load times (the end excluded) of deliveries that are withdrawn.
BAD_LOAD = ("partner_api", dt.datetime(2025, 10, 1), dt.datetime(2025, 11, 1))
# Customers with no order line loaded since then are forgotten.
ACTIVE_SINCE = dt.datetime(2025, 7, 1)
# The last day that the demand forecast knows of.
FORECAST_FROM = dt.date(2026, 5, 31)


def _wh(spark: SparkSession, source_dir: str) -> RetailWarehouse:
    return warehouse_for(spark, source_dir)


# ---------------------------------------------------------------- lookups and landing


# The lookups in one table, as plain SQL over the two lookup tables.
SEED_LOOKUPS_SQL = """
SELECT 'channel' AS lookup, channel_code AS code, channel_label AS label, channel_group AS grp,
       is_digital, CAST(NULL AS VARCHAR) AS currency_default, CAST(NULL AS INTEGER) AS tax_rate_pct
FROM channel_mapping
UNION ALL
SELECT 'country', country_code, country_name, region, CAST(NULL AS BOOLEAN), currency_default, tax_rate_pct
FROM country_config
"""


def seed_lookups_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both lookups with declared types, in one table tagged by lookup name."""
    wh = _wh(spark, source_dir)
    ch = wh.channels().select(
        F.lit("channel").alias("lookup"),
        F.col("channel_code").alias("code"),
        F.col("channel_label").alias("label"),
        F.col("channel_group").alias("grp"),
        "is_digital",
        F.lit(None).cast("string").alias("currency_default"),
        F.lit(None).cast("int").alias("tax_rate_pct"),
    )
    co = wh.countries().select(
        F.lit("country").alias("lookup"),
        F.col("country_code").alias("code"),
        F.col("country_name").alias("label"),
        F.col("region").alias("grp"),
        F.lit(None).cast("boolean").alias("is_digital"),
        "currency_default",
        "tax_rate_pct",
    )
    return ch.unionByName(co)


def raw_order_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine table of order deliveries that are not JSON objects."""
    return _wh(spark, source_dir).order_rejects()


def raw_product_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).product_rejects()


def raw_orders_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.raw_orders_parsed(_wh(spark, source_dir).raw_orders())


def latest_raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.latest_raw_events(_wh(spark, source_dir).raw_orders())


def order_items_exploded(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.order_items_exploded(_wh(spark, source_dir).raw_orders())


def order_customer_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.order_customer_fields(_wh(spark, source_dir).raw_orders(), env="dev")


def customer_contacts_prod(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.order_customer_fields(_wh(spark, source_dir).raw_orders(), env="prod")


def order_header_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.order_header_fields(_wh(spark, source_dir).raw_orders())


def order_line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.order_line_amounts(_wh(spark, source_dir).raw_orders())


# Every raw delivery without its load metadata.
RAW_PAYLOADS_SQL = "SELECT data FROM raw_orders"


def stg_orders_start_demo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payloads without load metadata, every delivery kept (stored)."""
    wh = _wh(spark, source_dir)
    return wh._stored("stg_orders_start_demo", lambda: wh.raw_orders().drop("_loaded_at", "_source"))


# ---------------------------------------------------------------- staging and marts


def stg_orders_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).stg_orders()


def stg_products_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_view(_wh(spark, source_dir).stg_products(), "stg_products")


def int_orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).int_orders_enriched()


def int_customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).int_customer_summary()


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).published("dim_customers")


def fct_orders_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).published("fct_orders")


def fct_orders_with_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return marts.fct_orders(wh.int_orders_enriched(), wh.channels(), show_margin=True)


def order_row_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deterministic key per staged line: MD5 of event, order, product and item position."""
    from cartwright.functions.keys import row_key

    lines = staging.stage_orders(_wh(spark, source_dir).raw_orders(), with_pos=True)
    return lines.select(
        row_key(F.col("event_id"), F.col("order_id"), F.col("product_id"), F.col("pos")).alias("row_key"),
        "event_id", "order_id", "product_id", "pos",
    )


# ---------------------------------------------------------------- reports


def monthly_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Written as a report table (full refresh)."""
    wh = _wh(spark, source_dir)
    return wh._stored("monthly_revenue_summary", lambda: reports.monthly_revenue_summary(wh.fct_orders()))


def channel_performance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Written as a report table (full refresh)."""
    wh = _wh(spark, source_dir)
    return wh._stored("channel_performance_summary", lambda: reports.channel_performance_summary(wh.fct_orders()))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Written as a report table (full refresh)."""
    wh = _wh(spark, source_dir)
    return wh._stored("product_performance", lambda: reports.product_performance(wh.fct_orders()))


def category_revenue_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Written as a report table (full refresh)."""
    wh = _wh(spark, source_dir)
    return wh._stored("category_revenue_pivot", lambda: reports.category_revenue_pivot(wh.fct_orders()))


def monthly_revenue_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.monthly_revenue_by_currency(_wh(spark, source_dir).fct_orders())


def regional_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analysis.regional_revenue(wh.fct_orders(), wh.countries())


def channel_group_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.channel_group_revenue(_wh(spark, source_dir).fct_orders())


def cancelled_events_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.cancelled_events_by_month(_wh(spark, source_dir).stg_orders())


def event_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.event_funnel_daily(_wh(spark, source_dir).stg_orders())


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.order_total_reconciliation(_wh(spark, source_dir).stg_orders())


def discount_usage_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.discount_usage_by_category(_wh(spark, source_dir).int_orders_enriched())


def customer_revenue_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analysis.customer_revenue_profile(wh.dim_customers(), reports.category_revenue_pivot(wh.fct_orders()))


def low_stock_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analysis.low_stock_products(wh.stg_products(), wh.fct_orders(), AS_OF)


def approx_monthly_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.approx_monthly_distinct_customers(_wh(spark, source_dir).fct_orders())


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.approx_order_value_quantiles(_wh(spark, source_dir).fct_orders())


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.approx_top_products(_wh(spark, source_dir).fct_orders())


# ---------------------------------------------------------------- checks


def duplicate_event_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_event_ids(_wh(spark, source_dir).stg_orders())


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.not_null_violations(wh.stg_orders(), wh.stg_products())


def accepted_values_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.accepted_values_violations(_wh(spark, source_dir).stg_orders())


def orphan_order_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.orphan_order_products(wh.stg_orders(), wh.stg_products())


def range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.range_violations(wh.stg_orders(), wh.stg_products())


def invalid_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.invalid_emails(_wh(spark, source_dir).stg_orders())


def products_below_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.products_below_cost(_wh(spark, source_dir).stg_products())


def invalid_currency_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.invalid_currency_rows(_wh(spark, source_dir).stg_orders())


def discount_cap_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.discount_cap_violations(_wh(spark, source_dir).stg_orders())


def future_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.future_order_rows(_wh(spark, source_dir).stg_orders(), AS_OF)


def negative_price_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.negative_price_rows(_wh(spark, source_dir).stg_orders())


def fact_min_rows_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.fact_min_rows_check(_wh(spark, source_dir).fct_orders())


def customer_order_value_mean_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.customer_order_value_mean_check(_wh(spark, source_dir).dim_customers())


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All twenty checks, stored as a report table.

    The violation rows of every failing check are stored too, one table per
    check (see :func:`quality_violations`), for inspection.
    """
    wh = _wh(spark, source_dir)
    args = (wh.stg_orders(), wh.stg_products(), wh.fct_orders(), wh.dim_customers(), AS_OF)
    report = wh._stored("quality_report", lambda: checks.quality_report(*args))

    def keep_failures():
        rows = checks.violations(*args)
        failing = [(r["table_name"], r["check_name"]) for r in report.where("status = 'fail'").collect()]
        return {k: wh.ws.materialize(rows[k], f"violations-{k[0]}-{k[1]}") for k in failing}

    wh.cached("quality_violations", keep_failures)
    return report


def quality_violations(spark: SparkSession, source_dir: str) -> dict:
    """Stored violation rows of the failing checks, keyed by (table name, check name)."""
    quality_report(spark, source_dir)
    return _wh(spark, source_dir).cached("quality_violations", dict)


# Age of the newest order load at 2026-08-31 00:00 against the 12 and 24 hour limits.
SOURCE_FRESHNESS_SQL = """
WITH m AS (SELECT max(_loaded_at) AS max_loaded_at FROM raw_orders)
SELECT max_loaded_at,
       epoch_us(TIMESTAMP '2026-08-31 00:00:00') / 3600000000.0 - epoch_us(max_loaded_at) / 3600000000.0 AS age_hours,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-08-31 00:00:00') - epoch_us(max_loaded_at) > 24 * 3600000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-08-31 00:00:00') - epoch_us(max_loaded_at) > 12 * 3600000000 THEN 'warn'
            ELSE 'pass' END AS status
FROM m
"""


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    from cartwright.operators.quality import check_freshness

    return check_freshness(_wh(spark, source_dir).raw_orders(), FRESHNESS_NOW)


# ---------------------------------------------------------------- feed audits


def test_event_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.test_event_audit(staging.latest_raw_events(_wh(spark, source_dir).raw_orders()))


def unparsed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.unparsed_dates(staging.live_events(_wh(spark, source_dir).raw_orders()))


def unparseable_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    items = staging.explode_items(staging.live_events(_wh(spark, source_dir).raw_orders()), ["event_id"])
    return analysis.unparseable_amounts(items)


def payment_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.payment_status_changes(staging.valid_orders(_wh(spark, source_dir).raw_orders()))


def ingest_volume_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    parsed = staging.parse_orders(wh.raw_orders())
    valid, rejects = split_rejects(parsed)
    return analysis.ingest_volume_by_source(wh.raw_orders(), rejects, valid)


# ---------------------------------------------------------------- incremental runs


def _incremental_base(wh: RetailWarehouse) -> DataFrame:
    """Staging table built from what was loaded before the cutoff (stored)."""
    return wh._stored(
        "stg_orders_before_cutoff",
        lambda: staging.stage_orders(wh.raw_orders().where(F.col("_loaded_at") < ntz_literal(INCREMENTAL_CUTOFF))),
    )


def stg_orders_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """One staging run on top of the table loaded before the cutoff."""
    wh = _wh(spark, source_dir)
    return wh._stored("stg_orders_incremental", lambda: runs.staging_run(_incremental_base(wh), wh.raw_orders()))


def fct_orders_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """One fact run on top of the fact table built from staging before the cutoff."""
    wh = _wh(spark, source_dir)
    base_fct = wh._stored(
        "fct_orders_before_cutoff",
        lambda: marts.fct_orders(marts.enrich_orders(_incremental_base(wh), wh.stg_products()), wh.channels()),
    )
    stg_now = stg_orders_incremental(spark, source_dir)
    return wh._stored("fct_orders_incremental", lambda: runs.fact_run(base_fct, stg_now, wh.stg_products(), wh.channels()))


def _staging_runs(wh: RetailWarehouse) -> list[DataFrame]:
    """Stored staging tables of the monthly replay, shared by the staging and fact replays."""
    return wh.cached("staging_runs", lambda: runs.staging_run_tables(wh.raw_orders(), wh.ws, FIRST_ORDER_RUN))


def stg_orders_monthly_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staging_runs(_wh(spark, source_dir))[-1]


def fct_orders_monthly_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return wh.cached(
        "fct_orders_monthly",
        lambda: runs.fact_runs(_staging_runs(wh), wh.stg_products(), wh.channels(), wh.ws),
    )


def fct_orders_margin_switch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table after three runs between which the margin column was switched off and on again."""
    wh = _wh(spark, source_dir)
    return runs.fct_orders_margin_switch(wh.raw_orders(), wh.stg_products(), wh.channels(), wh.ws, FIRST_ORDER_RUN, SECOND_MARGIN_RUN)


def staging_refresh_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analysis.staging_refresh_drift(wh.stg_orders(), stg_orders_monthly_runs(spark, source_dir))


def late_loaded_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analysis.late_loaded_orders(wh.fct_orders(), fct_orders_monthly_runs(spark, source_dir), wh.stg_orders())


# ---------------------------------------------------------------- history


def customer_tier_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return wh.cached("customer_tier_history", lambda: runs.customer_tier_snapshot(wh.raw_orders(), wh.ws, FIRST_ORDER_RUN))


def product_price_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return wh.cached(
        "product_price_history", lambda: runs.product_price_snapshot(wh.raw_products(), wh.ws, FIRST_PRODUCT_RUN)
    )


def customer_tier_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.customer_tier_changes(customer_tier_snapshot(spark, source_dir))


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.product_price_changes(product_price_snapshot(spark, source_dir))


def current_product_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.current_product_prices(product_price_snapshot(spark, source_dir))


def sales_at_snapshot_price(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analysis.sales_at_snapshot_price(wh.int_orders_enriched(), product_price_snapshot(spark, source_dir))



# ---------------------------------------------------------------- journeys and rollups


def order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.order_lifecycle(staging.live_events(_wh(spark, source_dir).raw_orders()))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.products_bought_together(_wh(spark, source_dir).stg_orders())


def customer_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.customer_sessions(staging.live_events(_wh(spark, source_dir).raw_orders()))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.revenue_rollup(_wh(spark, source_dir).fct_orders())


def daily_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated customers and orders of the days, weeks, months and quarters up to each order date."""
    wh = _wh(spark, source_dir)
    store = _new_store(wh)
    store.publish(rollups.add_sketches(store, wh.fct_orders()))
    return rollups.distinct_in_ranges(store.table("daily_sketches"))


# ---------------------------------------------------------------- builds and corrections of stored tables


def _new_store(wh: RetailWarehouse) -> TableStore:
    return TableStore(wh.spark, wh.ws.path("store"))


def daily_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole daily build into an empty store; one row per step with its status."""
    wh = _wh(spark, source_dir)
    return daily.daily_build(wh, _new_store(wh), FRESHNESS_NOW)


def daily_build_second_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every table after a first daily build and after one on a later day. No check holds a table back."""
    wh = _wh(spark, source_dir)
    store, sizes = _new_store(wh), []
    for run_time, visible in ((FIRST_BUILD, FIRST_BUILD), (FRESHNESS_NOW, None)):
        landed = RetailWarehouse(spark, source_dir, AS_OF, workspace=wh.ws, loaded_before=visible)
        daily.daily_build(landed, store, run_time, blocking=False)
        sizes.append(daily.table_sizes(store))
    return spark.createDataFrame([(t, sizes[0][t], sizes[1][t]) for t in daily.BUILT], "table_name string, first_rows long, second_rows long")


def fct_orders_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table of the monthly runs after half a year of order dates was loaded anew from staging."""
    wh = _wh(spark, source_dir)
    store = _new_store(wh)
    store.publish(store.write("fct_orders", fct_orders_monthly_runs(spark, source_dir), by="order_date", together=["event_id"]))
    staged = stg_orders_monthly_runs(spark, source_dir)
    lines = marts.fct_orders(marts.enrich_orders(staged, wh.stg_products()), wh.channels())
    store.publish(corrections.reload_dates(store, wh.ws, lines, *BACKFILL_DATES))
    return store.table("fct_orders")


def bad_load_rollback(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table after a month's deliveries of one source were withdrawn."""
    wh = _wh(spark, source_dir)
    store = _new_store(wh)
    store.publish(*[store.write(t.__name__, t(), by="order_date", together=["event_id"]) for t in (wh.stg_orders, wh.fct_orders)])
    source, first, end = BAD_LOAD
    faulty = (F.col("_source") == source) & (F.col("_loaded_at") >= ntz_literal(first)) & (F.col("_loaded_at") < ntz_literal(end))
    store.publish(*corrections.withdraw_load(store, wh.ws, wh.raw_orders(), faulty, wh.stg_products(), wh.channels(), wh.env))
    return store.table("fct_orders")


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order lines after customers inactive for a year were erased from deliveries, lines, facts and history."""
    wh = _wh(spark, source_dir)
    store = _new_store(wh)
    store.publish(
        store.write("raw_orders", wh.raw_orders()),
        *[store.write(t.__name__, t(), by="order_date") for t in (wh.stg_orders, wh.fct_orders)],
        store.write("customer_tier_snapshot", customer_tier_snapshot(spark, source_dir)),
    )
    erasure.erase_customers(store, erasure.inactive_customers(store.table("stg_orders"), ACTIVE_SINCE))
    return store.table("stg_orders")


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected units of each product in the next four weeks. The view ``demand_forecast_error`` tells how far off they were."""
    wh = _wh(spark, source_dir)
    expected = wh.ws.materialize(forecast.demand_forecast(wh.stg_orders(), wh.ws, FORECAST_FROM), "demand_forecast")
    publish_view(wh.ws.materialize(forecast.forecast_error(expected, wh.stg_orders(), FORECAST_FROM), "demand_forecast_error"), "demand_forecast_error")
    return expected


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohort retention of customers with successful orders."""
    return analysis.customer_cohort_retention(_wh(spark, source_dir).fct_orders())
