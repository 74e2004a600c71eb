"""Totals on all levels, estimates from daily sketches and customer identities against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from cartwright.plans import catalog, identities
from cartwright.plans.warehouse import warehouse_for
from cartwright.sources.workspace import Workspace


def test_revenue_rollup(spark, data_dir):
    folder = f"{data_dir}/odd"
    lines = [r for r in warehouse_for(spark, folder).fct_orders().collect() if r.payment_status == "success"]
    levels = defaultdict(list)
    for r in lines:
        values = (r.order_date and r.order_date.replace(day=1), r.channel_group, r.category)
        for hidden in itertools.product((False, True), repeat=3):
            levels[(*(None if h else v for v, h in zip(values, hidden)), *hidden)].append(r)
    want = set()
    for key, rows in levels.items():
        nets = [Decimal(repr(r.net_amount)).quantize(Decimal("0.000001"), ROUND_HALF_UP) for r in rows if r.net_amount is not None]
        want.add((*key, *(len({r[c] for r in rows} - {None}) for c in ("order_id", "customer_id")), sum(nets) if nets else None))
    got = [tuple(r) for r in catalog.revenue_rollup(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_identities_through_others(spark):
    """Made up: customers with contacts that are broken, shared by many, or link them in a long chain."""
    chain = [(f"k{i:03}", f"a{i // 2}@x.io", f"{(i + 1) // 2:010}") for i in range(120)]
    crowd = [(f"s{i:03}", "shop@x.io", None) for i in range(300)]
    alone = [("n1", None, None), ("n2", "n/a", "123"), ("n3", "n/a", "123"), ("n4", "b@x.io\n", ""), ("n5", "b@x.io", ""), (None, "shop@x.io", "0000000001")]
    customers = spark.createDataFrame([*chain, *crowd, *alone, ("s007", None, "9999999999"), ("r", None, "9999999999")], "customer_id string, email string, phone string")
    got = {tuple(r) for r in identities.customer_identities(identities.contacts(customers), Workspace(spark)).collect()}
    want = {(c, "k000", 120) for c, *_ in chain} | {(c, "r", 301) for c, *_ in [*crowd, ("r",)]} | {(f"n{i}", f"n{i}", 1) for i in range(1, 6)}
    assert got == want
