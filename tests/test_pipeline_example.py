"""A small order history worked through by hand, checked through every mart and report.

All events and products below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from cartwright.plans import marts, reports, staging
from cartwright.plans.checks import duplicate_event_ids
from cartwright.sources.io import CHANNEL_SCHEMA, COUNTRY_SCHEMA, RAW_ORDERS_SCHEMA, RAW_PRODUCTS_SCHEMA

DAY = dt.datetime(2024, 1, 15)


def _event(eid, order, etype, flag, method, status, items):
    payload = {
        "event_id": eid,
        "event_type": etype,
        "occurred_at": "15/01/2024 09:00:00",
        "customer": {"id": "C1", "name": "ann lee", "email": "a@b.com", "phone": "555", "tier": "gold",
                     "address": {"city": "x", "country": "in"}},
        "order": {"order_id": order, "channel": "Mobile App", "placed_at": "15/01/2024", "currency": "INR",
                  "total_amount": "1", "items": [dict(zip(["product_id", "qty", "unit_price", "discount_pct"], i)) for i in items],
                  "payment": {"method": method, "status": status}},
    }
    if flag != "missing":
        payload["metadata"] = {"is_test_event": flag}
    return json.dumps(payload)


@pytest.fixture(scope="module")
def tables(spark):
    orders = [
        (_event("E1", "O1", "order_placed", False, "Credit Card", "pending", [["P1", 2, "$1,000.00", 10], ["P2", 1, 50, 75]]), DAY.replace(hour=10), "api"),
        (_event("E1", "O1", "order_placed", False, "Credit Card", "success", [["P1", 2, "$1,000.00", 10], ["P2", 1, 50, 75]]), DAY.replace(hour=11), "api"),
        (_event("E2", "O2", "order_placed", False, "UPI", "failed", [["P2", 4, 50, 0]]), DAY.replace(hour=10), "api"),
        (_event("E3", "O3", "order_placed", True, "UPI", "success", [["P1", 1, 1000, 0]]), DAY.replace(hour=10), "api"),
        (_event("E4", "O4", "order_placed", "missing", "UPI", "success", [["P1", 1, 1000, 0]]), DAY.replace(hour=10), "api"),
        (_event("E5", "O5", "add_to_cart", False, "UPI", "pending", [["P2", 1, 50, 0]]), DAY.replace(hour=10), "api"),
    ]
    products = [
        (json.dumps({"product_id": "P1", "category": "ELECTRONICS", "pricing": {"cost_price": "600", "list_price": "1000"}}), DAY, "P1"),
        (json.dumps({"product_id": "P2", "category": "apparel", "pricing": {"cost_price": "20", "list_price": "50"}}), DAY, "P2"),
    ]
    channels = [("mobile_app", "Mobile", "Owned", True)]
    countries = [("IN", "India", "South Asia", "INR", 18)]
    raw = spark.createDataFrame(orders, RAW_ORDERS_SCHEMA)
    stg = staging.stage_orders(raw)
    prod = staging.stage_products(spark.createDataFrame(products, RAW_PRODUCTS_SCHEMA))
    enriched = marts.enrich_orders(stg, prod)
    fct = marts.fct_orders(enriched, spark.createDataFrame(channels, CHANNEL_SCHEMA))
    summary = marts.customer_summary(enriched, dt.date(2024, 2, 1))
    dim = marts.dim_customers(summary, spark.createDataFrame(countries, COUNTRY_SCHEMA))
    return {"stg": stg, "fct": fct, "dim": dim}


def test_staging_keeps_latest_live_copies(tables):
    rows = tables["stg"].collect()
    assert sorted(r["event_id"] for r in rows) == ["E1", "E1", "E2", "E5"]
    e1 = [r for r in rows if r["event_id"] == "E1"]
    assert {r["payment_status"] for r in e1} == {"success"}
    assert [r["event_id"] for r in duplicate_event_ids(tables["stg"]).collect()] == ["E1"]


def test_fact_lines(tables):
    rows = {(r["order_id"], r["product_id"]): r for r in tables["fct"].collect()}
    assert len(rows) == 3
    assert rows[("O1", "P1")]["gross_amount"] == Decimal("2000.00")
    assert rows[("O1", "P1")]["net_amount"] == pytest.approx(1800.0)
    assert rows[("O1", "P2")]["discount_pct"] is None and rows[("O1", "P2")]["net_amount"] == pytest.approx(50.0)
    assert rows[("O2", "P2")]["gross_amount"] == Decimal("200.00")
    assert rows[("O1", "P1")]["channel_group"] == "Owned"


def test_monthly_summary(tables):
    (r,) = reports.monthly_revenue_summary(tables["fct"]).collect()
    assert (r["order_year"], r["order_month"], r["total_orders"]) == (2024, 1, 1)
    assert r["total_gross_revenue"] == Decimal("2050.00")
    assert r["total_net_revenue"] == Decimal("1850.000000")
    assert r["total_discount_given"] == Decimal("200.000000")
    assert r["avg_discount_pct"] == pytest.approx(5.0)
    assert (r["top_category"], r["top_channel"]) == ("Electronics", "mobile_app")


def test_channel_summary(tables):
    (r,) = reports.channel_performance_summary(tables["fct"]).collect()
    assert (r["total_orders"], r["successful_orders"], r["cancelled_orders"]) == (2, 1, 1)
    assert r["success_rate_pct"] == Decimal("50.00")
    assert r["total_gross_revenue"] == Decimal("2250.00")
    assert r["total_net_revenue"] == Decimal("2050.000000")
    assert r["avg_order_value"] == Decimal("1025.00")
    assert r["most_used_payment_method"] == "credit_card"


def test_product_performance(tables):
    rows = {r["product_id"]: r for r in reports.product_performance(tables["fct"]).collect()}
    assert (rows["P1"]["total_units_sold"], rows["P1"]["total_net_revenue"], rows["P1"]["revenue_rank"]) == (2, Decimal("1800.000000"), 1)
    assert rows["P1"]["avg_discount_pct"] == pytest.approx(10.0)
    assert (rows["P2"]["total_units_sold"], rows["P2"]["total_net_revenue"], rows["P2"]["revenue_rank"]) == (1, Decimal("50.000000"), 1)
    assert rows["P2"]["avg_discount_pct"] == pytest.approx(0.0)


def test_category_pivot(tables):
    (r,) = reports.category_revenue_pivot(tables["fct"]).collect()
    assert r["customer_id"] == "C1"
    assert (r["electronics_revenue"], r["apparel_revenue"], r["home_goods_revenue"]) == (
        Decimal("1800.000000"), Decimal("250.000000"), Decimal("0E-6"))


def test_customer_dimension(tables):
    (r,) = tables["dim"].collect()
    assert (r["total_orders"], r["total_gross_revenue"], r["total_net_revenue"]) == (1, Decimal("2050.00"), Decimal("1850.000000"))
    assert r["avg_order_value"] == Decimal("1850.00")
    assert (r["customer_segment"], r["days_since_last_order"]) == ("Silver", 17)
    assert (r["country_name"], r["tax_rate_pct"]) == ("India", 18)
