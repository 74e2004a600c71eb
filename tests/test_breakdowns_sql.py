"""Revenue breakdowns and reconciliation against their SQL statements run by DuckDB."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from cartwright.plans import analysis
from cartwright.plans.warehouse import RetailWarehouse
from cartwright.sources.workspace import Workspace

from tests.test_reports_sql import _norm


def _folder(df):
    return df.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file:")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    wh = RetailWarehouse(spark, f"{data_dir}/{request.param}", workspace=Workspace(spark))
    stg, fct = wh.stg_orders(), wh.fct_orders()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW stg_orders AS SELECT * FROM read_parquet('{_folder(stg)}/*.parquet')")
    con.execute(f"CREATE VIEW fct_orders AS SELECT * FROM read_parquet('{_folder(fct)}/*.parquet')")
    return stg, fct, con


@pytest.mark.parametrize(
    "job,table,sql",
    [
        (analysis.monthly_revenue_by_currency, "fct", analysis.MONTHLY_REVENUE_BY_CURRENCY_SQL),
        (analysis.channel_group_revenue, "fct", analysis.CHANNEL_GROUP_REVENUE_SQL),
        (analysis.cancelled_events_by_month, "stg", analysis.CANCELLED_EVENTS_BY_MONTH_SQL),
        (analysis.event_funnel_daily, "stg", analysis.EVENT_FUNNEL_DAILY_SQL),
        (analysis.order_total_reconciliation, "stg", analysis.ORDER_TOTAL_RECONCILIATION_SQL),
    ],
)
def test_breakdown_matches_sql(tables, job, table, sql):
    stg, fct, con = tables
    got = Counter(_norm(tuple(r)) for r in job(fct if table == "fct" else stg).collect())
    want = Counter(_norm(r) for r in con.execute(sql).fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
