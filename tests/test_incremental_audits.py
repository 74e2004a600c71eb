"""Fact incremental run, staging drift and late-line audits, recomputed in plain Python from their inputs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwright.functions.dates import ntz_literal
from cartwright.plans import analysis, marts, runs, staging
from cartwright.plans.warehouse import RetailWarehouse
from cartwright.sources.workspace import Workspace

from tests.test_staging_brute import _norm

CUTOFF = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return RetailWarehouse(spark, f"{data_dir}/odd", workspace=Workspace(spark))


def test_fact_run_upserts_lines_after_the_mark(wh):
    raw = wh.raw_orders()
    base_stg = wh.ws.materialize(staging.stage_orders(raw.where(F.col("_loaded_at") < ntz_literal(CUTOFF))), "base")
    base = wh.ws.materialize(marts.fct_orders(marts.enrich_orders(base_stg, wh.stg_products()), wh.channels()), "base_fct")
    stg_now = wh.ws.materialize(runs.staging_run(base_stg, raw), "stg_now")
    got = Counter(_norm(tuple(r)) for r in runs.fact_run(base, stg_now, wh.stg_products(), wh.channels()).collect())

    target = [tuple(r) for r in base.collect()]
    dates = [r[5] for r in target if r[5] is not None]
    mark = max(dates) if dates else dt.date(1900, 1, 1)
    cand = marts.fct_orders(marts.enrich_orders(stg_now, wh.stg_products()), wh.channels())
    new = [tuple(r) for r in cand.collect() if r["order_date"] is not None and r["order_date"] > mark]
    keys = {r[0] for r in new}
    want = Counter(_norm(r) for r in [r for r in target if r[0] not in keys] + new)
    assert got == want


def test_drift_and_late_lines(wh):
    full = wh.stg_orders()
    monthly = runs.stg_orders_monthly_runs(wh.raw_orders(), wh.ws, dt.datetime(2025, 2, 1))
    got = {r["event_id"]: tuple(r)[1:] for r in analysis.staging_refresh_drift(full, monthly).collect()}
    a, b = {}, {}
    for rows, d in [(full.collect(), a), (monthly.collect(), b)]:
        for r in rows:
            d.setdefault(r["event_id"], Counter())[_norm(tuple(r))] += 1
    want = {}
    for e in set(a) | set(b):
        ca, cb = a.get(e, Counter()), b.get(e, Counter())
        if ca != cb:
            la = max((x[0] for x in ca), default=None)
            lb = max((x[0] for x in cb), default=None)
            want[e] = (sum(ca.values()), sum(cb.values()), la, lb)
    assert got == want

    fct_full = wh.fct_orders()
    fct_runs = runs.fct_orders_monthly_runs(wh.raw_orders(), wh.stg_products(), wh.channels(), wh.ws, dt.datetime(2025, 2, 1))
    got_late = {(r[0], r[1]): tuple(r)[2:] for r in analysis.late_loaded_orders(fct_full, fct_runs, full).collect()}
    loaded = {(r["order_line_key"], r["event_id"]) for r in fct_runs.collect()}
    first = {}
    for r in full.collect():
        if r["_loaded_at"] is not None:
            first[r["event_id"]] = min(first.get(r["event_id"], r["_loaded_at"]), r["_loaded_at"])
    groups = {}
    for r in fct_full.collect():
        k = (r["order_line_key"], r["event_id"])
        if k in loaded:
            continue
        n, d = groups.get(k, (0, None))
        od = r["order_date"]
        groups[k] = (n + 1, od if d is None else (d if od is None else min(d, od)))
    want_late = {}
    for (key, eid), (n, d) in groups.items():
        fl = first.get(eid)
        want_late[(key, eid)] = (n, d, fl, None if d is None or fl is None else (fl.date() - d).days)
    assert got_late == want_late
