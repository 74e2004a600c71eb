"""Corrections of stored tables against full builds and plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from cartwright.plans import catalog, marts, staging
from cartwright.plans.warehouse import warehouse_for


def test_backfill_replaces_whole_events(spark, data_dir):
    folder, (first, last) = f"{data_dir}/odd", catalog.BACKFILL_DATES
    wh = warehouse_for(spark, folder)
    target = catalog.fct_orders_monthly_runs(spark, folder).collect()
    staged = catalog.stg_orders_monthly_runs(spark, folder)
    lines = marts.fct_orders(marts.enrich_orders(staged, wh.stg_products()), wh.channels()).collect()
    inside = {r.event_id for r in [*target, *lines] if r.order_date and first <= r.order_date <= last}
    want = Counter([r for r in target if r.event_id not in inside] + [r for r in lines if r.event_id in inside])
    assert want != Counter(target)
    assert Counter(catalog.fct_orders_backfill(spark, folder).collect()) == want


def test_withdrawn_load_never_arrived(spark, data_dir):
    folder, (source, first, end) = f"{data_dir}/odd", catalog.BAD_LOAD
    wh = warehouse_for(spark, folder)
    is_faulty = lambda r: r._source == source and r._loaded_at is not None and first <= r._loaded_at < end
    raw = wh.raw_orders()
    left = spark.createDataFrame([r for r in raw.collect() if not is_faulty(r)], raw.schema)
    want = marts.fct_orders(marts.enrich_orders(staging.stage_orders(left), wh.stg_products()), wh.channels())
    got = catalog.bad_load_rollback(spark, folder)
    assert Counter(got.collect()) == Counter(want.collect()) != Counter(wh.fct_orders().collect())
    assert got.where(F.col("order_date").isNull()).count()
