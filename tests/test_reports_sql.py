"""Reports over the stored fact table against their SQL statements run by DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from cartwright.plans import reports
from cartwright.plans.warehouse import RetailWarehouse
from cartwright.sources.workspace import Workspace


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


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def fct(request, spark, data_dir):
    wh = RetailWarehouse(spark, f"{data_dir}/{request.param}", workspace=Workspace(spark))
    fct = wh.fct_orders()
    path = fct.inputFiles()[0].rsplit("/", 1)[0]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW fct_orders AS SELECT * FROM read_parquet('{path.removeprefix('file:')}/*.parquet')")
    return fct, con


@pytest.mark.parametrize(
    "report,sql",
    [
        (reports.monthly_revenue_summary, reports.MONTHLY_REVENUE_SUMMARY_SQL),
        (reports.channel_performance_summary, reports.CHANNEL_PERFORMANCE_SUMMARY_SQL),
        (reports.product_performance, reports.PRODUCT_PERFORMANCE_SQL),
        (reports.category_revenue_pivot, reports.CATEGORY_REVENUE_PIVOT_SQL),
    ],
)
def test_report_matches_sql(fct, report, sql):
    df, con = fct
    got = Counter(_norm(tuple(r)) for r in report(df).collect())
    want = Counter(_norm(r) for r in con.execute(sql).fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])


def test_customer_summary_matches_sql(fct):
    import datetime as dt

    from cartwright.plans import marts

    df, con = fct
    con.execute("CREATE OR REPLACE VIEW lines AS SELECT * FROM fct_orders")
    as_of = dt.date(2026, 7, 1)
    got = Counter(_norm(tuple(r)) for r in marts.customer_summary(df, as_of).collect())
    want = Counter(_norm(r) for r in con.execute(marts.CUSTOMER_SUMMARY_SQL.format(as_of=as_of.isoformat())).fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])


def test_cohort_retention_brute_force(fct):
    import datetime as dt

    from cartwright.plans import analysis

    df, _ = fct
    rows = [r for r in df.select("customer_id", "order_date", "payment_status").collect()
            if r[2] == "success" and r[0] is not None and r[1] is not None]
    months = {}
    for cid, d, _ in rows:
        months.setdefault(cid, set()).add(dt.date(d.year, d.month, 1))
    want = Counter()
    for cid, ms in months.items():
        first = min(ms)
        for m in ms:
            want[(first, (m.year - first.year) * 12 + m.month - first.month)] += 1
    got = {(r["cohort_month"], r["months_since_first"]): r for r in analysis.customer_cohort_retention(df).collect()}
    assert {k: r["active_customers"] for k, r in got.items()} == dict(want)
    for (c, k), r in got.items():
        assert r["cohort_size"] == want[(c, 0)]


def test_approximate_aggregates_within_bounds(fct):
    import math as m

    from cartwright.plans import analysis

    df, con = fct
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in con.execute(
            "SELECT year(order_date), month(order_date), count(DISTINCT customer_id), count(DISTINCT order_id) "
            "FROM fct_orders GROUP BY ALL").fetchall()
    }
    for r in analysis.approx_monthly_distinct_customers(df).collect():
        for got, want in zip((r["approx_customers"], r["approx_orders"]), exact[(r["order_year"], r["order_month"])]):
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want)
    values = {}
    for ch, v in con.execute(
        "SELECT channel, sum(net_amount) FROM fct_orders WHERE payment_status = 'success' AND order_id IS NOT NULL "
        "GROUP BY channel, order_id HAVING sum(net_amount) IS NOT NULL").fetchall():
        values.setdefault(ch, []).append(v)
    for r in analysis.approx_order_value_quantiles(df).collect():
        vs = sorted(values[r["channel"]])
        n = len(vs)
        assert r["n_orders"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            target = m.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if abs(v - r[col]) <= 1e-6 * max(1.0, abs(v))]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
