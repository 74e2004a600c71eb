"""Data-quality checks.

A check is a query whose rows are its violations; it passes when it returns
none. Row-level checks are plain filters, so each one is a single scan that
Spark can fuse with others; aggregate checks return one row with the
measured value and a ``passed`` flag.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.dates import ntz_literal
from cartwright.sources.io import broadcast_if_small

# Accepted values of the staged order lines.
ACCEPTED_EVENT_TYPES = ["order_placed", "order_cancelled", "add_to_cart", "checkout", "page_view"]
ACCEPTED_PAYMENT_STATUSES = ["success", "failed", "pending"]
ACCEPTED_CURRENCIES = ["INR", "USD", "GBP", "AED", "EUR"]

# Email address pattern; \z (not $) so a trailing newline fails.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}\z"


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring on more than one row, with ``n_rows``.

    Counted with a partial aggregate, so a very frequent value is combined on
    the map side.
    """
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values of ``col`` outside ``values`` (exact, case-sensitive), with counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(col).alias("column_name"), "value", "n_rows")
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``field`` of the parent."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    keys = broadcast_if_small(keys)
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_between(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside ``[lo, hi]`` (inclusive bounds)."""
    c = F.col(col)
    return df.where(c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi))))


def check_regex(df: DataFrame, col: str, pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Rows whose non-NULL ``col`` does not match ``pattern`` as a whole."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.rlike(pattern))


def check_expression(df: DataFrame, expr: str) -> DataFrame:
    """Rows where the boolean SQL ``expr`` is false (NULL is not a violation)."""
    return df.where(F.expr(expr) == F.lit(False))


def check_valid_currency(df: DataFrame, col: str = "currency_code", values: Sequence[str] = ACCEPTED_CURRENCIES) -> DataFrame:
    """Whole rows whose non-NULL currency is not one of the accepted codes."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.isin(*values))


def check_discount_capped(df: DataFrame, col: str = "discount_pct", limit: float = 60.0) -> DataFrame:
    return df.where(F.col(col) > F.lit(limit))


def check_no_future_orders(df: DataFrame, as_of: dt.date, col: str = "order_date") -> DataFrame:
    return df.where(F.col(col) > F.lit(as_of))


def check_no_negative_prices(df: DataFrame, col: str = "unit_price") -> DataFrame:
    return df.where(F.col(col) < 0)


def check_row_count(df: DataFrame, lo: int, hi: int | None = None) -> DataFrame:
    """One row: ``row_count`` and whether it lies within the bounds."""
    n = F.count(F.lit(1))
    ok = n >= F.lit(lo) if hi is None else (n >= F.lit(lo)) & (n <= F.lit(hi))
    return df.agg(n.alias("row_count"), ok.alias("passed"))


def check_mean(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """One row: mean of the non-NULL ``col`` as a double and whether it lies in ``[lo, hi]``.

    With no values the mean is NULL and the check passes.
    """
    mean = F.avg(F.col(col).cast("double"))
    return df.agg(mean.alias("mean_value")).select(
        "mean_value", F.coalesce(F.col("mean_value").between(lo, hi), F.lit(True)).alias("passed")
    )


def check_freshness(df: DataFrame, now: dt.datetime, col: str = "_loaded_at", warn_hours: float = 12,
                    error_hours: float = 24) -> DataFrame:
    """One row: newest load, its age in hours and ``pass``/``warn``/``error``.

    An age above ``error_hours`` is an error, above ``warn_hours`` a warning;
    a table with no load time is an error.
    """
    newest = df.agg(F.max(col).alias("max_loaded_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), ntz_literal(now)) / F.lit(3_600_000_000.0)
    return newest.select(
        "max_loaded_at",
        age.alias("age_hours"),
    ).select(
        "max_loaded_at",
        "age_hours",
        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error_hours), F.lit("error"))
        .when(F.col("age_hours") > warn_hours, F.lit("warn"))
        .otherwise(F.lit("pass"))
        .alias("status"),
    )
