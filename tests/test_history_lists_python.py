"""History change lists, current prices, row keys and effective margin, recomputed in Python."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cartwright.plans import analysis, catalog, runs
from cartwright.plans.warehouse import RetailWarehouse
from cartwright.sources.workspace import Workspace


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return RetailWarehouse(spark, f"{data_dir}/odd", workspace=Workspace(spark))


def _versions(rows, key):
    by = {}
    for r in rows:
        by.setdefault(r[key], []).append(r)
    return {k: sorted(v, key=lambda r: (r["valid_from"] is not None, r["valid_from"])) for k, v in by.items()}


def test_customer_tier_changes(wh):
    hist = runs.customer_tier_snapshot(wh.raw_orders(), wh.ws, dt.datetime(2025, 2, 1))
    want = Counter()
    for k, vs in _versions(hist.collect(), "customer_id").items():
        for prev, cur in zip(vs, vs[1:]):
            if (prev["customer_tier"], prev["city"]) != (cur["customer_tier"], cur["city"]):
                want[(k, cur["valid_from"], prev["customer_tier"], cur["customer_tier"], prev["city"], cur["city"])] += 1
    assert Counter(tuple(r) for r in analysis.customer_tier_changes(hist).collect()) == want


def test_product_price_changes_and_current_prices(wh):
    hist = runs.product_price_snapshot(wh.raw_products(), wh.ws, dt.datetime(2025, 1, 1))
    rows = hist.collect()
    want = Counter()
    for k, vs in _versions(rows, "product_id").items():
        for prev, cur in zip(vs, vs[1:]):
            old, new = prev["list_price"], cur["list_price"]
            pct = None
            if old is not None and new is not None and old != 0:
                pct = float(Decimal(repr((new - old) / old * 100)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            want[(k, cur["valid_from"], old, new, pct, prev["is_available"], cur["is_available"])] += 1
    assert Counter(tuple(r) for r in analysis.product_price_changes(hist).collect()) == want
    current = {r["product_id"]: (r["list_price"], r["is_available"], r["valid_from"]) for r in rows if r["valid_to"] is None}
    assert {r[0]: tuple(r[1:]) for r in analysis.current_product_prices(hist).collect()} == current


def test_row_keys_and_margin(spark, data_dir):
    folder = f"{data_dir}/odd"
    for r in catalog.order_row_keys(spark, folder).collect():
        parts = ["" if v is None else str(v) for v in (r["event_id"], r["order_id"], r["product_id"], r["pos"])]
        assert r["row_key"] == hashlib.md5("|".join(parts).encode("utf-8")).hexdigest()
    for r in catalog.fct_orders_with_margin(spark, folder).collect():
        if r["margin_pct"] is None:
            assert r["effective_margin_pct"] is None
        else:
            assert r["effective_margin_pct"] == pytest.approx(r["margin_pct"] * (1 - (r["discount_pct"] or 0) / 100))
