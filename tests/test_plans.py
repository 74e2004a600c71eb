"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import datetime as dt

import pytest
from cartwright.plans import marts, reports, staging
from cartwright.plans.warehouse import RetailWarehouse
from cartwright.sources.workspace import Workspace


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return RetailWarehouse(spark, f"{data_dir}/sf0.001", workspace=Workspace(spark))


def test_no_python_evaluation_in_the_jobs(wh):
    for df in [
        staging.stage_orders(wh.raw_orders()),
        staging.stage_products(wh.raw_products()),
        marts.fct_orders(wh.int_orders_enriched(), wh.channels()),
        reports.monthly_revenue_summary(wh.fct_orders()),
        reports.channel_performance_summary(wh.fct_orders()),
    ]:
        p = _plan(df)
        assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p


def test_lookups_are_broadcast(wh):
    p = _plan(marts.fct_orders(wh.int_orders_enriched(), wh.channels()))
    assert p.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in p


def test_reports_read_only_needed_columns(wh):
    p = _plan(reports.category_revenue_pivot(wh.fct_orders()))
    schema = p[p.index("ReadSchema: "):].split("\n")[0]
    assert "customer_id" in schema and "category" in schema and "net_amount" in schema
    assert "email" not in schema and "product_name" not in schema


def test_staging_parses_each_payload_once(wh):
    p = _plan(staging.stage_orders(wh.raw_orders()))
    # Copies are compared as text by their event id alone; all fields are parsed once, from the latest copies.
    assert p.count("from_json(StructField(event_id,StringType,true), StructField(event_type") == 1
    assert p.count("from_json(StructField(event_id") == 2
