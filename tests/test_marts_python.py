"""Remaining mart-level jobs recomputed in plain Python from the Spark tables they read."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cartwright.plans import analysis, reports, runs
from cartwright.plans.warehouse import RetailWarehouse
from cartwright.sources.workspace import Workspace

AS_OF = dt.date(2026, 7, 1)


def _d6(x):
    return None if x is None else Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def _sum(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals, Decimal(0)) if vals else None


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return RetailWarehouse(spark, f"{data_dir}/odd", workspace=Workspace(spark))


def test_regional_revenue(wh):
    regions = {r["country_code"]: r["region"] for r in wh.countries().collect()}
    groups = {}
    for r in wh.fct_orders().collect():
        if r["payment_status"] != "success":
            continue
        d = r["order_date"]
        k = (regions.get(r["country_code"]), d.year if d else None, d.month if d else None)
        g = groups.setdefault(k, (set(), set(), []))
        if r["customer_id"] is not None:
            g[0].add(r["customer_id"])
        if r["order_id"] is not None:
            g[1].add(r["order_id"])
        g[2].append(_d6(r["net_amount"]))
    want = {k: (len(a), len(b), _sum(c)) for k, (a, b, c) in groups.items()}
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in analysis.regional_revenue(wh.fct_orders(), wh.countries()).collect()}
    assert got == want


def test_low_stock_products(wh):
    units = Counter()
    for r in wh.fct_orders().collect():
        d = r["order_date"]
        if r["payment_status"] == "success" and d is not None and AS_OF - dt.timedelta(days=90) <= d < AS_OF and r["quantity"] is not None:
            units[r["product_id"]] += r["quantity"]
    want = {r["product_id"]: (r["product_name"], r["warehouse_code"], r["qty_on_hand"], r["reorder_level"], units.get(r["product_id"], 0))
            for r in wh.stg_products().collect() if r["is_low_stock"]}
    got = {r[0]: tuple(r[1:]) for r in analysis.low_stock_products(wh.stg_products(), wh.fct_orders(), AS_OF).collect()}
    assert got == want


def test_customer_revenue_profile(wh):
    dim = wh.dim_customers()
    pivot = reports.category_revenue_pivot(wh.fct_orders())
    cats = {r["customer_id"]: tuple(r[1:]) for r in pivot.collect()}
    rows = {}
    for r in dim.collect():
        if r["customer_id"] is not None:
            rows.setdefault(r["customer_id"], []).append(r)
    want = {}
    for cid, rs in rows.items():
        best = min(rs, key=lambda r: (-r["total_orders"], r["customer_segment"] is None, r["customer_segment"] or "",
                                      r["region"] is None, r["region"] or ""))
        zero = Decimal(0)
        want[cid] = (len(rs), sum(r["total_orders"] for r in rs), _sum([r["total_net_revenue"] for r in rs]),
                     best["customer_segment"], best["region"], *cats.get(cid, (zero, zero, zero)))
    got = {r[0]: tuple(r[1:]) for r in analysis.customer_revenue_profile(dim, pivot).collect()}
    assert got == want


def test_price_at_load_time_and_discount_usage(wh):
    history = runs.product_price_snapshot(wh.raw_products(), wh.ws, dt.datetime(2025, 1, 1)).collect()
    enriched = wh.int_orders_enriched()
    want = Counter()
    for r in enriched.collect():
        if r["product_id"] is None:
            continue
        t = r["_loaded_at"]
        match = [h for h in history if h["product_id"] == r["product_id"] and t is not None
                 and h["valid_from"] <= t and (h["valid_to"] is None or h["valid_to"] > t)]
        price = match[0]["list_price"] if match else None
        gap = None if price is None or r["unit_price"] is None else float(r["unit_price"]) - price
        want[(r["event_id"], r["order_id"], r["product_id"], t, r["unit_price"], price, gap)] += 1
    hist_df = wh.spark.createDataFrame(history)
    got = Counter(tuple(r) for r in analysis.sales_at_snapshot_price(enriched, hist_df).collect())
    assert got == want

    by_cat = {}
    for r in enriched.collect():
        g = by_cat.setdefault(r["category"], [0, 0, [], []])
        g[0] += 1
        g[1] += bool(r["is_discounted"])
        if r["discount_pct"] is not None:
            g[2].append(r["discount_pct"])
        g[3].append(_d6(r["net_amount"]))
    got_cat = {r[0]: r for r in analysis.discount_usage_by_category(enriched).collect()}
    assert set(got_cat) == set(by_cat)
    for cat, (n, disc, pcts, nets) in by_cat.items():
        r = got_cat[cat]
        assert (r["lines"], r["discounted_lines"], r["net_revenue"]) == (n, disc, _sum(nets))
        share = (Decimal(100 * disc) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r["discounted_share_pct"] == share
        assert (r["avg_discount_pct"] is None) == (not pcts)
        if pcts:
            assert r["avg_discount_pct"] == pytest.approx(sum(pcts) / len(pcts))
