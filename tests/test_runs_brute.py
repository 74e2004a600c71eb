"""Multi-run jobs (incremental staging replays, history snapshots) against plain-Python replays."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from cartwright.plans import runs, staging
from cartwright.sources.io import RAW_ORDERS_SCHEMA, RAW_PRODUCTS_SCHEMA, read_raw
from cartwright.sources.workspace import Workspace

from tests import brute
from tests.test_staging_brute import _norm

FIRST_ORDER_RUN = dt.datetime(2025, 2, 1)
FIRST_PRODUCT_RUN = dt.datetime(2025, 1, 1)


def _raw(spark, data_dir, folder, table="raw_orders", schema=RAW_ORDERS_SCHEMA):
    df = read_raw(spark, f"{data_dir}/{folder}/{table}.parquet", schema)
    rows = [(r[0], r[1], r[2]) for r in df.collect()]
    return df, rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_monthly_staging_runs(spark, data_dir, folder):
    df, rows = _raw(spark, data_dir, folder)
    got = runs.stg_orders_monthly_runs(df, Workspace(spark), FIRST_ORDER_RUN)
    last = max(r[1] for r in rows if r[1] is not None)
    want = brute.replay(rows, runs.month_starts(FIRST_ORDER_RUN, last))
    assert Counter(_norm(r) for r in got.collect()) == Counter(_norm(r) for r in want)


def test_month_starts():
    got = runs.month_starts(dt.datetime(2025, 11, 1), dt.datetime(2026, 1, 1))
    assert got == [dt.datetime(2025, 11, 1), dt.datetime(2025, 12, 1), dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_customer_history(spark, data_dir, folder):
    df, rows = _raw(spark, data_dir, folder)
    hist = runs.customer_tier_snapshot(df, Workspace(spark), FIRST_ORDER_RUN)
    got = Counter(
        (r["customer_id"], r["customer_tier"], r["city"], r["_loaded_at"], r["valid_from"], r["valid_to"]) for r in hist.collect()
    )
    last = max(r[1] for r in rows if r[1] is not None)
    want = Counter(
        (k, tier, city, loaded, vf, vt) for k, tier, city, loaded, vf, vt in brute.customer_history(rows, runs.month_starts(FIRST_ORDER_RUN, last))
    )
    assert got == want
    open_keys = Counter(r["customer_id"] for r in hist.collect() if r["valid_to"] is None)
    assert max(open_keys.values()) == 1


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_product_history(spark, data_dir, folder):
    df, rows = _raw(spark, data_dir, folder, "raw_products", RAW_PRODUCTS_SCHEMA)
    hist = runs.product_price_snapshot(df, Workspace(spark), FIRST_PRODUCT_RUN)
    got = Counter((r["product_id"], r["list_price"], r["is_available"], r["valid_from"], r["valid_to"]) for r in hist.collect())
    last = max(r[1] for r in rows if r[1] is not None)
    want = Counter(brute.product_history(rows, runs.month_starts(FIRST_PRODUCT_RUN, last)))
    assert got == want


def test_margin_column_follows_each_fact_run(spark, data_dir):
    channels = spark.read.parquet(f"{data_dir}/odd/channel_mapping.parquet")
    raw, _ = _raw(spark, data_dir, "odd")
    products = staging.stage_products(_raw(spark, data_dir, "odd", "raw_products", RAW_PRODUCTS_SCHEMA)[0])
    second, ws = dt.datetime(2025, 4, 1), Workspace(spark)
    got = runs.fct_orders_margin_switch(raw, products, channels, ws, FIRST_ORDER_RUN, second)
    times = [FIRST_ORDER_RUN, second, dt.datetime(2100, 1, 1)]
    tables = [t for _, t in runs.replay_runs(raw, ws, times, lambda tgt, vis, _: runs.staging_run(tgt, vis), "stg")]
    before = runs.fact_runs(tables[:2], products, channels, ws)
    plain = runs.fact_run(before, tables[2], products, channels)
    assert "effective_margin_pct" not in before.columns
    assert Counter(got.drop("effective_margin_pct").collect()) == Counter(plain.collect())
    latest = before.agg({"order_date": "max"}).first()[0]
    assert got.where(got.order_date <= latest).where("effective_margin_pct IS NOT NULL").count() == 0
    assert got.where("effective_margin_pct IS NOT NULL").count() > 0
