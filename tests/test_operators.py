"""Edge cases of the cleaning expressions and of the incremental, history and check operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwright import functions as cf
from cartwright.operators import quality as q
from cartwright.operators.dedup import latest_per_key
from cartwright.operators.payload import ORDER_PAYLOAD_SCHEMA, parse_payload


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_clean_amount(spark):
    got = _one(spark, [" $1,299.50 ", "-5", "1.005", "1.299,50", "₹500", "", "12345678901", None], cf.clean_amount)
    assert got == [Decimal("1299.50"), Decimal("-5.00"), Decimal("1.01"), Decimal("1.30"), None, None, None, None]


def test_flexible_date(spark):
    got = _one(spark, ["05/03/2024", "2024-03-05", "2024-3-5", "31/02/2024", "5/3/2024", "n/a", None], cf.parse_flexible_date)
    d = dt.date(2024, 3, 5)
    assert got == [d, d, d, None, None, None, None]


def test_day_first_timestamp(spark):
    got = _one(spark, ["05/03/2024 14:30:00", "5/3/2024 4:5:6", "2024-03-05T14:30:00", "05/03/24 14:30:00"], cf.parse_day_first_timestamp)
    assert got == [dt.datetime(2024, 3, 5, 14, 30), dt.datetime(2024, 3, 5, 4, 5, 6), None, None]


def test_only_plain_ascii_numbers_and_dates(spark):
    odd = ["\t12", "12\n", "\u0661\u0662", "12d"]
    for fn in (cf.clean_amount, cf.parse_whole_number, cf.parse_double, cf.clean_quantity, cf.clean_discount):
        assert _one(spark, odd, fn) == [None] * 4
    assert _one(spark, ["2024-001-05", "2024-1-5\n", "02024-01-05"], cf.parse_flexible_date) == [None] * 3
    assert _one(spark, ["005/3/2024 1:2:3", "5/3/2024 1:2:003"], cf.parse_day_first_timestamp) == [None] * 2


def test_rounded_ratio_of_large_amounts(spark):
    got = _one(spark, [Decimal(10**18), Decimal(1), None], lambda c: cf.rounded_ratio(c, F.lit(3)), "decimal(38,6)")
    assert got == [Decimal("333333333333333333.33"), Decimal("0.33"), None]


def test_payloads_with_text_behind_the_object_are_rejected(spark):
    broken = ['{"event_id":"a"} garbage', '{"event_id":"a"}}', '{"event_id":"a"}{"event_id":"b"}', '{"event_id":"a"},{"event_id":"b"}', '{"event_id":"a"}]', '{"event_id":"a"},1]', '{"event_id":"a"},1] {}', '1,"b":2', "{", ""]
    rows = broken + [' {"event_id":"a"} ', '{"order":"text"}', "[1]", "null", None]
    parsed = parse_payload(spark.createDataFrame([(x,) for x in rows], "data string"), ORDER_PAYLOAD_SCHEMA)
    got = [r[0] for r in parsed.select("_reject_reason").collect()]
    assert got == ["invalid_json"] * len(broken) + [None, None, "not_object", "not_object", "null"]


def test_flags(spark):
    got = _one(spark, [" YES ", "1", "true", "y", "no", None, "0"], cf.flag_from_text)
    assert got == [True, True, True, True, False, False, False]
    strict = _one(spark, ["y", "yes"], lambda c: cf.flag_from_text(c, ("1", "yes", "true")))
    assert strict == [False, True]


def test_title_case(spark):
    got = _one(spark, ["HOME goods", "stoke-on-trent", "o'neil", " new  delhi", "a=b`c", "", None], cf.title_case)
    assert got == ["Home Goods", "Stoke-On-Trent", "O'neil", " New  Delhi", "A=b`c", "", None]
    assert _one(spark, ["  ann lee "], lambda c: cf.title_case(c, trim=True)) == ["Ann Lee"]


def test_codes_and_phone(spark):
    assert _one(spark, [" Mobile App "], lambda c: cf.snake_code(c, trim=True)) == ["mobile_app"]
    assert _one(spark, [" Credit Card"], lambda c: cf.snake_code(c, trim=False)) == ["_credit_card"]
    assert _one(spark, ["+91 (555) 010-0123", "123", "n/a", None], cf.digits_tail) == ["5550100123", "123", "", None]


def test_quantity_and_discount(spark):
    assert _one(spark, ["2", "2.5", "-1", "0", "0.4", "two", " 3 ", None], cf.clean_quantity) == [2, 3, -1, None, None, None, 3, None]
    assert _one(spark, ["60", "-5", "60.01", "10%", "NaN", "1e1", None], cf.clean_discount) == [60.0, -5.0, None, None, None, 10.0, None]


def test_margin_and_ratio(spark):
    df = spark.createDataFrame([(1000.0, 600.0), (50.0, 60.0), (0.0, 5.0), (None, 5.0)], "l double, c double")
    assert [r[0] for r in df.select(cf.margin_pct(F.col("l"), F.col("c"))).collect()] == [40.0, -20.0, None, None]
    r = spark.createDataFrame([(Decimal("1.005"), 1), (Decimal("2"), 3), (Decimal("5"), 0)], "n decimal(38,6), d long")
    assert [x[0] for x in r.select(cf.rounded_ratio(F.col("n"), F.col("d"))).collect()] == [Decimal("1.01"), Decimal("0.67"), None]


def test_keys(spark):
    df = spark.createDataFrame([("O1", "P1"), ("O1", None)], "o string, p string")
    keys = [r[0] for r in df.select(cf.surrogate_key(F.col("o"), F.col("p"))).collect()]
    import hashlib

    assert keys == [hashlib.md5(b"O1-P1").hexdigest(), hashlib.md5(b"O1-_dbt_utils_surrogate_key_null_").hexdigest()]
    rk = df.select(cf.row_key(F.col("o"), F.col("p"), F.lit(0))).collect()
    assert rk[1][0] == hashlib.md5(b"O1||0").hexdigest()


def test_latest_per_key_null_group_and_ties(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    df = spark.createDataFrame(
        [("a", t1, "x"), ("a", t2, "a"), ("a", t2, "b"), (None, t1, "n1"), (None, None, "n2"), ("b", None, "z"), ("b", t1, "y")],
        "k string, ts timestamp_ntz, data string",
    )
    got = {r["k"]: (r["ts"], r["data"], r["n"]) for r in latest_per_key(df, ["k"], ["ts", "data"], count_as="n").collect()}
    assert got == {"a": (t2, "b", 3), None: (t1, "n1", 2), "b": (t1, "y", 2)}


def test_checks(spark):
    df = spark.createDataFrame(
        [("a", "x@y.com", 10.0, 5.0), ("a", "X@y.com", -1.0, None), (None, "x@y.com\n", 2e6, 1.0), ("b", None, None, 2.0)],
        "id string, email string, net double, cost double",
    )
    assert [tuple(r) for r in q.check_unique(df, "id").collect()] == [("a", 2)]
    assert q.check_regex(df, "email").count() == 2
    assert q.check_between(df, "net", 0, 1_000_000).count() == 2
    assert q.check_not_null(df, "id").count() == 1
    assert q.check_expression(df, "net >= cost").count() == 0
    assert q.check_row_count(df, 1000).collect()[0] == (4, False)


@pytest.mark.parametrize("hours,status", [(11, "pass"), (12, "pass"), (13, "warn"), (24, "warn"), (25, "error")])
def test_freshness(spark, hours, status):
    now = dt.datetime(2026, 8, 31)
    df = spark.createDataFrame([(now - dt.timedelta(hours=hours),)], "_loaded_at timestamp_ntz")
    r = q.check_freshness(df, now).collect()[0]
    assert r["status"] == status and r["age_hours"] == pytest.approx(hours)
