"""The twenty data checks of the staging and core tables, and the quality report.

Each ``*_violations`` function returns the violating rows of one or more
checks. :func:`quality_report` runs them all and reports one row per check
with its failure count and ``pass``/``fail`` status. Row-level checks on the
same table are counted in one aggregate, so the report scans each table once
for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators import quality as q

# Check thresholds of the staging and core tables.
NET_AMOUNT_RANGE = (0, 1_000_000)
MARGIN_RANGE = (0, 100)
MIN_FACT_ROWS = 1000
ORDER_VALUE_MEAN_RANGE = (0, 100_000)


def duplicate_event_ids(stg: DataFrame) -> DataFrame:
    return q.check_unique(stg, "event_id").select("event_id", "n_rows")


def not_null_violations(stg: DataFrame, products: DataFrame) -> DataFrame:
    parts = []
    for col, name in [("event_id", "not_null_event_id"), ("quantity", "not_null_quantity"), ("customer_id", "not_null_customer_id")]:
        parts.append(
            q.check_not_null(stg, col).select(
                F.lit("stg_orders").alias("table_name"), F.lit(name).alias("check_name"), "event_id", "order_id", "product_id"
            )
        )
    parts.append(
        q.check_not_null(products, "product_id").select(
            F.lit("stg_products").alias("table_name"),
            F.lit("not_null_product_id").alias("check_name"),
            F.lit(None).cast("string").alias("event_id"),
            F.lit(None).cast("string").alias("order_id"),
            "product_id",
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_values_violations(stg: DataFrame) -> DataFrame:
    return (
        q.check_accepted_values(stg, "event_type", q.ACCEPTED_EVENT_TYPES)
        .unionByName(q.check_accepted_values(stg, "payment_status", q.ACCEPTED_PAYMENT_STATUSES))
        .unionByName(q.check_accepted_values(stg, "currency_code", q.ACCEPTED_CURRENCIES))
    )


def orphan_order_products(stg: DataFrame, products: DataFrame) -> DataFrame:
    return q.check_relationship(stg, "product_id", products, "product_id").select("event_id", "order_id", "product_id")


def range_violations(stg: DataFrame, products: DataFrame) -> DataFrame:
    lines = q.check_between(stg, "net_amount", *NET_AMOUNT_RANGE).select(
        F.lit("between_net_amount").alias("check_name"), F.col("event_id").alias("row_id"), F.col("net_amount").alias("value")
    )
    prods = q.check_between(products, "margin_pct", *MARGIN_RANGE).select(
        F.lit("between_margin_pct").alias("check_name"), F.col("product_id").alias("row_id"), F.col("margin_pct").alias("value")
    )
    return lines.unionByName(prods)


def invalid_emails(stg: DataFrame) -> DataFrame:
    return q.check_regex(stg, "email", q.EMAIL_PATTERN).select("event_id", "email")


def products_below_cost(products: DataFrame) -> DataFrame:
    return q.check_expression(products, "list_price >= cost_price").select("product_id", "cost_price", "list_price")


def invalid_currency_rows(stg: DataFrame) -> DataFrame:
    return q.check_valid_currency(stg, "currency_code")


def discount_cap_violations(stg: DataFrame) -> DataFrame:
    return q.check_discount_capped(stg).select("event_id", "product_id", "discount_pct")


def future_order_rows(stg: DataFrame, as_of: dt.date) -> DataFrame:
    return q.check_no_future_orders(stg, as_of).select("event_id", "order_id", "order_date")


def negative_price_rows(stg: DataFrame) -> DataFrame:
    return q.check_no_negative_prices(stg).select("event_id", "product_id", "unit_price")


def fact_min_rows_check(fct: DataFrame) -> DataFrame:
    return q.check_row_count(fct, MIN_FACT_ROWS)


def customer_order_value_mean_check(dim: DataFrame) -> DataFrame:
    return q.check_mean(dim, "avg_order_value", *ORDER_VALUE_MEAN_RANGE)


def staged_line_failures(stg: DataFrame, as_of: dt.date) -> list[tuple[str, F.Column]]:
    """Row-level checks of the staged lines as (check name, violation predicate)."""
    c = F.col
    email_bad = c("email").isNotNull() & ~c("email").rlike(q.EMAIL_PATTERN)
    lo, hi = NET_AMOUNT_RANGE
    return [
        ("not_null_event_id", c("event_id").isNull()),
        ("not_null_quantity", c("quantity").isNull()),
        ("not_null_customer_id", c("customer_id").isNull()),
        ("accepted_event_type", c("event_type").isNotNull() & ~c("event_type").isin(*q.ACCEPTED_EVENT_TYPES)),
        ("accepted_payment_status", c("payment_status").isNotNull() & ~c("payment_status").isin(*q.ACCEPTED_PAYMENT_STATUSES)),
        ("accepted_currency_code", c("currency_code").isNotNull() & ~c("currency_code").isin(*q.ACCEPTED_CURRENCIES)),
        ("between_net_amount", c("net_amount").isNotNull() & ((c("net_amount") < lo) | (c("net_amount") > hi))),
        ("regex_email", email_bad),
        ("valid_currency", c("currency_code").isNotNull() & ~c("currency_code").isin(*q.ACCEPTED_CURRENCIES)),
        ("discount_capped", c("discount_pct") > 60),
        ("no_future_order", c("order_date") > F.lit(as_of)),
        ("no_negative_prices", c("unit_price") < 0),
    ]


def count_failures(df: DataFrame, table: str, checks: list[tuple[str, F.Column]]) -> DataFrame:
    """One aggregate over ``df`` counting the rows failing each predicate."""
    agg = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in checks])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
    return agg.selectExpr(f"stack({len(checks)}, {stack}) as (check_name, failures)").select(
        F.lit(table).alias("table_name"), "check_name", F.col("failures").cast("long")
    )


def _count_rows(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "failures"
    )


def _failed_flag(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.when(F.col("passed"), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("failures"),
    )


def _with_status(df: DataFrame) -> DataFrame:
    return df.select(
        "table_name", "check_name", F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def staging_checks(stg: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """The fourteen checks of the staged order lines, one row each."""
    return _with_status(
        _count_rows(duplicate_event_ids(stg), "stg_orders", "unique_event_id")
        .unionByName(count_failures(stg, "stg_orders", staged_line_failures(stg, as_of)))
        .unionByName(_count_rows(orphan_order_products(stg, products), "stg_orders", "relationship_product_id"))
    )


def product_checks(products: DataFrame) -> DataFrame:
    """The four checks of the product table, one row each."""
    lo, hi = MARGIN_RANGE
    row_checks = [
        ("not_null_product_id", F.col("product_id").isNull()),
        ("expression_list_ge_cost", (F.col("list_price") >= F.col("cost_price")) == F.lit(False)),
        ("between_margin_pct", F.col("margin_pct").isNotNull() & ((F.col("margin_pct") < lo) | (F.col("margin_pct") > hi))),
    ]
    return _with_status(
        _count_rows(q.check_unique(products, "product_id"), "stg_products", "unique_product_id").unionByName(
            count_failures(products, "stg_products", row_checks)
        )
    )


def fact_checks(fct: DataFrame) -> DataFrame:
    return _with_status(_failed_flag(fact_min_rows_check(fct), "fct_orders", "min_rows"))


def dimension_checks(dim: DataFrame) -> DataFrame:
    return _with_status(_failed_flag(customer_order_value_mean_check(dim), "dim_customers", "mean_avg_order_value"))


def quality_report(stg: DataFrame, products: DataFrame, fct: DataFrame, dim: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per check: ``table_name``, ``check_name``, ``failures`` and ``status``."""
    return (
        staging_checks(stg, products, as_of)
        .unionByName(product_checks(products))
        .unionByName(fact_checks(fct))
        .unionByName(dimension_checks(dim))
    )


def violations(stg: DataFrame, products: DataFrame, fct: DataFrame, dim: DataFrame, as_of: dt.date) -> dict:
    """The violation rows of every check, keyed by (table name, check name)."""
    c = F.col
    by_line = dict(staged_line_failures(stg, as_of))
    lo, hi = MARGIN_RANGE
    out = {("stg_orders", "unique_event_id"): duplicate_event_ids(stg),
           ("stg_orders", "relationship_product_id"): orphan_order_products(stg, products)}
    for name, pred in by_line.items():
        out[("stg_orders", name)] = stg.where(F.coalesce(pred, F.lit(False)))
    out[("stg_products", "unique_product_id")] = q.check_unique(products, "product_id")
    out[("stg_products", "not_null_product_id")] = q.check_not_null(products, "product_id")
    out[("stg_products", "expression_list_ge_cost")] = products_below_cost(products)
    out[("stg_products", "between_margin_pct")] = products.where(
        c("margin_pct").isNotNull() & ((c("margin_pct") < lo) | (c("margin_pct") > hi))
    )
    out[("fct_orders", "min_rows")] = fact_min_rows_check(fct)
    out[("dim_customers", "mean_avg_order_value")] = customer_order_value_mean_check(dim)
    return out
