"""The Spark staging jobs against the plain-Python rules, over whole test tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import pytest

from cartwright.plans import staging
from cartwright.sources.io import RAW_ORDERS_SCHEMA, read_raw

from tests import brute


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(None if math.isnan(v) else round(v, 9))
        elif isinstance(v, Decimal):
            out.append(v.normalize())
        else:
            out.append(v)
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("env", ["dev", "prod"])
def test_stage_orders_matches_brute_force(spark, data_dir, folder, env):
    raw = read_raw(spark, f"{data_dir}/{folder}/raw_orders.parquet", RAW_ORDERS_SCHEMA)
    got = Counter(_norm(r) for r in staging.stage_orders(raw, env).collect())
    rows = [(r["data"], r["_loaded_at"], r["_source"]) for r in raw.collect()]
    want = Counter(_norm(r) for r in brute.stage(rows, env))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_reject_reasons_match_brute_force(spark, data_dir, folder):
    raw = read_raw(spark, f"{data_dir}/{folder}/raw_orders.parquet", RAW_ORDERS_SCHEMA)
    got = Counter((r["data"], r["reason"]) for r in staging.order_rejects(raw).collect())
    want = Counter((r["data"], brute.reason(r["data"])) for r in raw.collect() if brute.reason(r["data"]) is not None)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_stage_products_matches_brute_force(spark, data_dir, folder):
    from cartwright.sources.io import RAW_PRODUCTS_SCHEMA

    raw = read_raw(spark, f"{data_dir}/{folder}/raw_products.parquet", RAW_PRODUCTS_SCHEMA)
    got = Counter(_norm(r) for r in staging.stage_products(raw).collect())
    want = Counter(_norm(r) for r in brute.stage_products([(r[0], r[1], r[2]) for r in raw.collect()]))
    assert got == want, (list((want - got).items())[:2], list((got - want).items())[:2])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_latest_raw_events_matches_brute_force(spark, data_dir, folder):
    raw = read_raw(spark, f"{data_dir}/{folder}/raw_orders.parquet", RAW_ORDERS_SCHEMA)
    rows = [(r["data"], r["_loaded_at"], r["_source"]) for r in raw.collect()]
    copies = Counter()
    for data, _, _ in rows:
        if brute.reason(data) is None:
            p, _ = brute.loads(data)
            copies[brute.trim(brute.text(p, "event_id"))] += 1
    want = Counter()
    for eid, (data, loaded, source, p) in brute.latest_copies(rows).items():
        flag = brute.text(p, "metadata", "is_test_event")
        flag = None if flag is None else brute.trim(flag).lower()
        items = brute.get(p, "order", "items")
        want[(eid, data, loaded, source, flag, flag == "true", len(items) if isinstance(items, list) else None, copies[eid])] += 1
    got = Counter(tuple(r) for r in staging.latest_raw_events(raw).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["odd"])
def test_field_jobs_cover_live_events(spark, data_dir, folder):
    raw = read_raw(spark, f"{data_dir}/{folder}/raw_orders.parquet", RAW_ORDERS_SCHEMA)
    rows = [(r["data"], r["_loaded_at"], r["_source"]) for r in raw.collect()]
    live, items = set(), Counter()
    for eid, (data, loaded, source, p) in brute.latest_copies(rows).items():
        flag = brute.text(p, "metadata", "is_test_event")
        flag = None if flag is None else brute.trim(flag).lower()
        if flag is None or flag == "true":
            continue
        live.add(eid)
        its = brute.get(p, "order", "items")
        for pos, it in enumerate(its if isinstance(its, list) else []):
            it = it if isinstance(it, dict) else {}
            items[(eid, loaded, pos, *(brute.leaf(it.get(k)) for k in ("product_id", "qty", "unit_price", "discount_pct")))] += 1
    customers = staging.order_customer_fields(raw).collect()
    headers = staging.order_header_fields(raw).collect()
    assert sorted(map(repr, (r["event_id"] for r in customers))) == sorted(map(repr, live))
    assert len(headers) == len(live)
    assert Counter(tuple(r) for r in staging.order_items_exploded(raw).collect()) == items
    staged = Counter(_norm((r["event_id"], r["product_id"], r["quantity"], r["unit_price"], r["discount_pct"],
                            r["gross_amount"], r["net_amount"])) for r in staging.stage_orders(raw).collect())
    amounts = Counter(_norm((r["event_id"], r["product_id"], r["quantity"], r["unit_price"], r["discount_pct"],
                             r["gross_amount"], r["net_amount"])) for r in staging.order_line_amounts(raw).collect())
    assert staged == amounts
