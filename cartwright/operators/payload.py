"""Parsing JSON payloads and quarantining the ones that are not JSON objects.

Every payload leaf is declared as text, so ``"2"`` and ``2`` both load and
the cleaning rules decide what a value means. A repeated key keeps its last
value. ``order.items`` is read as an array of element texts and each element
is parsed on its own, because one non-object element would otherwise void the
whole array.

A payload is parsed once. Only the rows the parser flags (invalid JSON, or
valid JSON with a wrong-typed field) are parsed a second time to tell the two
apart, so clean data pays for one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

_S = T.StringType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


ITEM_SCHEMA = _struct(product_id=_S, qty=_S, unit_price=_S, discount_pct=_S)

ORDER_PAYLOAD_SCHEMA = _struct(
    event_id=_S,
    event_type=_S,
    occurred_at=_S,
    customer=_struct(id=_S, name=_S, email=_S, phone=_S, tier=_S, address=_struct(city=_S, country=_S)),
    order=_struct(
        order_id=_S,
        channel=_S,
        placed_at=_S,
        currency=_S,
        total_amount=_S,
        items=T.ArrayType(_S),
        payment=_struct(method=_S, status=_S),
    ),
    metadata=_struct(is_test_event=_S),
)

# The fields of an order event that say what happened when.
EVENT_HEADER_SCHEMA = _struct(
    event_id=_S, event_type=_S, occurred_at=_S, order=_struct(order_id=_S), metadata=_struct(is_test_event=_S)
)

PRODUCT_PAYLOAD_SCHEMA = _struct(
    product_id=_S,
    name=_S,
    category=_S,
    sub_category=_S,
    brand=_S,
    is_available=_S,
    tags=T.ArrayType(_S),
    specs=_struct(weight_kg=_S, warranty_yr=_S),
    pricing=_struct(cost_price=_S, list_price=_S),
    stock=_struct(qty_on_hand=_S, reorder_lvl=_S, warehouse=_S),
)

# Enough to tell objects from other payloads.
ANY_OBJECT = _struct(event_id=_S)

# Strict JSON: no single quotes, no NaN or Infinity literals.
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

_CORRUPT_ONLY = _struct(**{CORRUPT: _S})
_WRAPPED = _struct(v=_S, **{CORRUPT: _S})


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, _S)])


def is_single_value(data: Column) -> Column:
    """Whether the text is one JSON value with nothing behind it.

    The object parser stops at the closing brace. So the text is put into an array with its own hash behind it. If
    the text holds more than one value, or closes the array itself, the second element is another.
    """
    mark = F.xxhash64(data).cast("string")
    second = F.get_json_object(F.concat(F.lit("["), data, F.lit(","), mark, F.lit("]")), "$[1]")
    return F.coalesce(second == mark, F.lit(False))


def reject_reason(data: Column, flagged: Column) -> Column:
    """Why a payload is rejected: ``null``, ``not_object``, ``invalid_json``; NULL when valid.

    ``flagged`` is true when the full parse could not read the text as an
    object of the expected shape. Those rows alone are checked again: a
    corrupt-only parse tells a valid object of unexpected shape from broken
    text, and a parse of the text wrapped in an object tells a valid
    non-object value (array, string, number, ``null``) from broken text.
    """
    as_object = F.from_json(data, _CORRUPT_ONLY, JSON_OPTIONS)
    single = is_single_value(data)
    object_ok = as_object.isNotNull() & as_object[CORRUPT].isNull() & single
    wrapped = F.from_json(F.concat(F.lit('{"v":'), data, F.lit("}")), _WRAPPED, JSON_OPTIONS)
    value_ok = wrapped.isNotNull() & wrapped[CORRUPT].isNull() & single
    starts_object = F.ltrim(data).startswith("{")
    return (
        F.when(data.isNull(), F.lit("null"))
        .when(~flagged, F.lit(None).cast("string"))
        .when(object_ok, F.lit(None).cast("string"))
        .when(~starts_object & value_ok, F.lit("not_object"))
        .otherwise(F.lit("invalid_json"))
    )


def parse_payload(df: DataFrame, schema: T.StructType, col: str = "data", out: str = "payload") -> DataFrame:
    """Add the parsed payload struct ``out`` and its ``_reject_reason`` (NULL when valid)."""
    parsed = F.from_json(F.col(col), _with_corrupt(schema), JSON_OPTIONS)
    tmp = df.withColumn("_parsed", parsed)
    flagged = F.col("_parsed").isNull() | F.col(f"_parsed.{CORRUPT}").isNotNull() | ~is_single_value(F.col(col))
    fields = [F.col(f"_parsed.{f.name}").alias(f.name) for f in schema.fields]
    return tmp.withColumn("_reject_reason", reject_reason(F.col(col), flagged)).withColumn(
        out, F.when(F.col(col).isNotNull(), F.struct(*fields))
    ).drop("_parsed")


def parse_fields(data: Column, schema: T.StructType) -> Column:
    """The payload struct of a text that is known to be valid, as :func:`parse_payload` gives it."""
    return F.from_json(data, schema, JSON_OPTIONS)


def keep_rows(df: DataFrame, cond: Column, cols: list[str]) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, selected through a generator.

    A plain filter would be pushed below the projection that parses the
    payload and inline the parse into the filter, parsing every payload
    twice; a generator is not pushed through, so the parse runs once.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in cols])))))


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a :func:`parse_payload` result into (valid rows, rejected rows with ``reason``)."""
    reason = F.col("_reject_reason")
    keep = [c for c in parsed.columns if c != "_reject_reason"]
    valid = keep_rows(parsed, reason.isNull(), keep)
    renamed = parsed.withColumnRenamed("_reject_reason", "reason")
    rejects = keep_rows(renamed, F.col("reason").isNotNull(), keep + ["reason"])
    return valid, rejects


def parse_item(text: Column) -> Column:
    """One item element's fields; an element that is not an object gives NULL fields."""
    return F.from_json(text, ITEM_SCHEMA, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
