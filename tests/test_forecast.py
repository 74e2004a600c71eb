"""Demand forecasts: which lines count, what they may know, and how far off they are."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from cartwright.plans import catalog
from cartwright.plans.warehouse import warehouse_for


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_recent_units(spark, data_dir, tables):
    folder, last = f"{data_dir}/{tables}", catalog.FORECAST_FROM
    recent, sold = defaultdict(int), defaultdict(int)
    for r in warehouse_for(spark, folder).stg_orders().collect():
        if r.event_type == "order_placed" and r.payment_status == "success" and None not in (r.product_id, r.quantity, r.order_date):
            days = (r.order_date - last).days
            if days <= 0:
                recent[r.product_id] += r.quantity if days > -28 else 0
            elif days <= 28:
                sold[r.product_id] += r.quantity
    got = catalog.demand_forecast(spark, folder).collect()
    assert {r.product_id: r.recent_units for r in got} == recent and len(got) == len(recent)
    assert all(math.isfinite(r.forecast_units) and r.forecast_units >= 0 for r in got)
    error = sum((r.forecast_units - sold[r.product_id]) ** 2 for r in got)
    naive = sum((r.recent_units - sold[r.product_id]) ** 2 for r in got)
    assert error < naive
    measured = spark.table("demand_forecast_error").first()
    assert measured.products == len(got) and measured.recent_error == naive and measured.forecast_error == pytest.approx(error)
