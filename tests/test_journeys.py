"""Order lifecycles, visits and product pairs against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cartwright.plans import catalog
from cartwright.plans.warehouse import warehouse_for

from tests import brute


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def live(spark, folder):
    """Live events as (loaded, data, type, time, order, channel, status, customer, net amount)."""
    rows = [tuple(r) for r in warehouse_for(spark, folder).raw_orders().collect()]
    nets = defaultdict(list)
    for line in brute.stage(rows):
        if line[-1] is not None:
            nets[line[1]].append(Decimal(repr(line[-1])).quantize(Decimal("0.000001"), ROUND_HALF_UP))
    out = []
    for event_id, (data, loaded, _, p) in brute.latest_copies(rows).items():
        flag = brute.text(p, "metadata", "is_test_event")
        if flag is None or brute.trim(flag).lower() == "true":
            continue
        kind, channel, status = (brute.text(p, *path) for path in (("event_type",), ("order", "channel"), ("order", "payment", "status")))
        out.append((
            loaded, data, kind and brute.trim(kind).lower(), brute.occurred(brute.text(p, "occurred_at")), brute.trim(brute.text(p, "order", "order_id")),
            channel if channel is None else brute.snake(brute.trim(channel)), status and status.lower(), brute.trim(brute.text(p, "customer", "id")),
            sum(nets[event_id]) if nets[event_id] else None,
        ))
    return out


def test_order_lifecycle(spark, folder, live):
    orders = defaultdict(list)
    for event in live:
        if event[4] is not None:
            orders[event[4]].append(event)
    want = set()
    for order_id, events in orders.items():
        events.sort(key=lambda e: (e[0] is not None, e[0] or dt.datetime.min, e[1].encode()))
        times = {k: [e[3] for e in events if e[3] and k in (e[2], None)] for k in (None, "order_placed", "order_cancelled")}
        kinds = {e[2] for e in events}
        state = "cancelled" if "order_cancelled" in kinds else "placed" if "order_placed" in kinds else "open"
        placements = [e for e in events if e[2] == "order_placed"]
        last = events[-1]
        want.add((order_id, last[7], last[5], state, len(events), *(min(t, default=None) for t in times.values()), last[6], placements[-1][8] if placements else None))
    got = [tuple(r) for r in catalog.order_lifecycle(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_sessions(spark, folder, live):
    customers = defaultdict(list)
    for event in live:
        if event[3] is not None and event[7] is not None:
            customers[event[7]].append(event)
    want = []
    for customer, events in customers.items():
        events.sort(key=lambda e: e[3])
        visits = [[events[0]]]
        for before, event in itertools.pairwise(events):
            if event[3] - before[3] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(event)
        for v in visits:
            orders = [{e[4] for e in v if e[4] is not None and (e[2] == "order_placed" or every)} for every in (True, False)]
            want.append((customer, v[0][3], v[-1][3], len(v), *map(len, orders)))
    assert Counter(map(tuple, catalog.customer_sessions(spark, folder).collect())) == Counter(want)
