"""The quality report keeps the violation rows of its failing checks, one stored table per check."""

from __future__ import annotations

from cartwright.plans import catalog


def test_failing_checks_keep_their_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    report = {(r["table_name"], r["check_name"]): r for r in catalog.quality_report(spark, folder).collect()}
    assert len(report) == 20
    kept = catalog.quality_violations(spark, folder)
    failing = {k for k, r in report.items() if r["status"] == "fail"}
    assert set(kept) == failing
    for (table, check), rows in kept.items():
        if table == "stg_orders" and check not in ("unique_event_id",):
            assert rows.count() == report[(table, check)]["failures"]


def test_report_counts_equal_violation_lists(spark, data_dir):
    folder = f"{data_dir}/odd"
    report = {r["check_name"]: r["failures"] for r in catalog.quality_report(spark, folder).collect()}
    nn = catalog.not_null_violations(spark, folder).groupBy("check_name").count().collect()
    for r in nn:
        assert report[r["check_name"]] == r["count"]
    av = {r["column_name"]: r["s"] for r in catalog.accepted_values_violations(spark, folder)
          .groupBy("column_name").agg({"n_rows": "sum"}).withColumnRenamed("sum(n_rows)", "s").collect()}
    assert report["accepted_event_type"] == av.get("event_type", 0)
    assert report["accepted_payment_status"] == av.get("payment_status", 0)
    assert report["accepted_currency_code"] == av.get("currency_code", 0)
    assert report["unique_event_id"] == catalog.duplicate_event_ids(spark, folder).count()
    assert report["relationship_product_id"] == catalog.orphan_order_products(spark, folder).count()
    rv = {r["check_name"]: r["count"] for r in catalog.range_violations(spark, folder).groupBy("check_name").count().collect()}
    assert report["between_net_amount"] == rv.get("between_net_amount", 0)
    assert report["between_margin_pct"] == rv.get("between_margin_pct", 0)
    assert report["regex_email"] == catalog.invalid_emails(spark, folder).count()
    assert report["valid_currency"] == catalog.invalid_currency_rows(spark, folder).count()
    assert report["discount_capped"] == catalog.discount_cap_violations(spark, folder).count() == 0
    assert report["no_future_order"] == catalog.future_order_rows(spark, folder).count()
    assert report["no_negative_prices"] == catalog.negative_price_rows(spark, folder).count()
    assert report["expression_list_ge_cost"] == catalog.products_below_cost(spark, folder).count()
    fact = catalog.fact_min_rows_check(spark, folder).first()
    assert report["min_rows"] == (0 if fact["passed"] else 1)
    mean = catalog.customer_order_value_mean_check(spark, folder).first()
    assert report["mean_avg_order_value"] == (0 if mean["passed"] else 1)
