"""Deliveries are sorted and shuffled as text; what is parsed from them takes more room and isn't."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwright.plans import staging
from cartwright.sources.io import RAW_ORDERS_SCHEMA
from cartwright.sources.workspace import Workspace


def aggregated(df) -> list[str]:
    """Columns of the rows that a plan sorts or shuffles to aggregate them."""
    todo, found = [df._jdf.queryExecution().sparkPlan()], []
    while todo:
        node = todo.pop()
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
        if "Aggregate" in node.nodeName():
            found.append(children.apply(0).schema().simpleString())
    return found


@pytest.mark.parametrize("build", [staging.stage_orders, staging.latest_raw_events])
def test_payloads_are_not_shuffled(spark, build):
    rows = aggregated(build(spark.createDataFrame([], RAW_ORDERS_SCHEMA)))
    assert rows and not [r for r in rows if "payload" in r or "test_flag" in r]


def test_events_delivered_once_are_not_shuffled(spark):
    # Deliveries made up for the test: one event with one copy, one with two of the same time, two without an id, and broken text.
    t = dt.datetime(2025, 3, 1)
    flag = '"metadata": {"is_test_event": false}'
    texts = ['{"event_id": "once", %s}', '{"event_id": "twice", %s}', '{"event_id": " twice ", "a": 1, %s}', '{%s}', '{"b": 2, %s}', "{broken"]
    raw = spark.createDataFrame([(x.replace("%s", flag), t, "web") for x in texts], RAW_ORDERS_SCHEMA)
    repeated = staging.repeated_events(raw, Workspace(spark))
    assert repeated.count() == 2
    parsed = staging.identify_orders(raw)
    got = staging.latest_events(parsed, with_payload=False, repeated=repeated)
    assert Counter(got.collect()) == Counter(staging.latest_events(parsed, with_payload=False).collect())
    # What is known of all deliveries serves a part of them.
    alone = staging.latest_events(parsed.where("event_id = 'once'"), repeated=repeated)
    assert [(r.event_id, r.copies) for r in alone.collect()] == [("once", 1)]
    shuffled = parsed.join(repeated, F.xxhash64("event_id") == F.col("_event"), "left_semi")
    assert "once" not in {r.event_id for r in shuffled.collect()}
