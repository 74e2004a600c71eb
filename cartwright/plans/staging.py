"""Staging: raw JSON deliveries to clean order lines and current products.

The order path is parse -> quarantine -> latest copy per event -> drop test
events -> one row per item -> clean. Deduplication comes before the test
filter on purpose: when the latest copy of an event is a test event, older
copies must not come back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright import functions as cf
from cartwright.operators.dedup import latest_per_key
from cartwright.operators.payload import (
    ANY_OBJECT,
    EVENT_HEADER_SCHEMA,
    ORDER_PAYLOAD_SCHEMA,
    PRODUCT_PAYLOAD_SCHEMA,
    keep_rows,
    parse_fields,
    parse_item,
    parse_payload,
    split_rejects,
)
from cartwright.sources.io import is_small
from cartwright.sources.workspace import Workspace

STG_ORDERS_COLUMNS = [
    "_loaded_at",
    "event_id",
    "event_type",
    "occurred_at",
    "customer_id",
    "customer_name",
    "email",
    "phone",
    "customer_tier",
    "city",
    "country_code",
    "order_id",
    "channel",
    "order_date",
    "currency_code",
    "order_total",
    "product_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "payment_method",
    "payment_status",
    "gross_amount",
    "net_amount",
]

STG_PRODUCTS_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "sub_category",
    "brand",
    "is_available",
    "tags",
    "weight_kg",
    "warranty_years",
    "cost_price",
    "list_price",
    "qty_on_hand",
    "reorder_level",
    "warehouse_code",
    "margin_pct",
    "is_low_stock",
]

# Latest-copy ordering: load time, then payload text (binary order), then source.
LATEST_ORDER = ["_loaded_at", "data"]


# ---------------------------------------------------------------- orders: parse


def parse_orders(raw: DataFrame) -> DataFrame:
    """Raw order deliveries with the parsed ``payload``, ``_reject_reason`` and event keys.

    ``event_id`` is the payload id trimmed of spaces; ``test_flag`` is the
    trimmed, lower-cased test marker; ``item_count`` is the length of
    ``order.items`` when it is an array.
    """
    return _flagged(_with_event_id(parse_payload(raw, ORDER_PAYLOAD_SCHEMA)))


def _with_event_id(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("event_id", cf.trim_spaces(F.col("payload.event_id")))


def identify_orders(raw: DataFrame) -> DataFrame:
    """Raw order deliveries with ``event_id`` and ``_reject_reason`` only; the rest of the payload stays text."""
    return _with_event_id(parse_payload(raw, ANY_OBJECT)).drop("payload")


def event_headers(raw: DataFrame) -> DataFrame:
    """What happened when: event keys, type, time, order and test flag of raw deliveries, without parsing the rest."""
    parsed = _with_event_id(parse_payload(raw, EVENT_HEADER_SCHEMA))
    return parsed.select(
        "event_id",
        "_loaded_at",
        "_reject_reason",
        cf.lower_trim(F.col("payload.metadata.is_test_event")).alias("test_flag"),
        cf.lower_trim(F.col("payload.event_type")).alias("event_type"),
        cf.parse_day_first_timestamp(F.col("payload.occurred_at")).alias("occurred_at"),
        cf.trim_spaces(F.col("payload.order.order_id")).alias("order_id"),
    )


def _flagged(parsed: DataFrame) -> DataFrame:
    return (
        parsed.withColumn("test_flag", cf.lower_trim(F.col("payload.metadata.is_test_event")))
        .withColumn("is_test_event", F.coalesce(F.col("test_flag") == "true", F.lit(False)))
        .withColumn("item_count", F.size(F.col("payload.order.items")))
        .withColumn("item_count", F.when(F.col("item_count") >= 0, F.col("item_count")))
    )


def order_rejects(raw: DataFrame) -> DataFrame:
    """Deliveries whose payload is NULL, not JSON, or JSON that is not an object."""
    _, rejects = split_rejects(parse_payload(raw, ANY_OBJECT))
    return rejects.select("data", "_loaded_at", "_source", "reason")


def valid_orders(raw: DataFrame) -> DataFrame:
    """Parsed deliveries minus the quarantined ones, repeats kept."""
    valid, _ = split_rejects(parse_orders(raw))
    return valid


def raw_orders_parsed(raw: DataFrame) -> DataFrame:
    return valid_orders(raw).select(
        "data", "_loaded_at", "_source", "event_id", "test_flag", "is_test_event", "item_count"
    )


def repeated_events(raw: DataFrame, ws: Workspace) -> DataFrame:
    """Hashes of the event ids that more than one delivery has, stored.

    They serve any part of ``raw`` too: an event delivered once has no second copy there either.
    """
    ids = identify_orders(raw).select(F.xxhash64("event_id").alias("_event"))
    return ws.materialize(ids.groupBy("_event").count().where("count > 1").select("_event"), "repeated-events")


def latest_events(parsed: DataFrame, with_payload: bool = True, repeated: DataFrame | None = None) -> DataFrame:
    """The latest valid copy of each event (all NULL ids form one group), with ``copies``.

    ``parsed`` is the output of :func:`identify_orders` or :func:`parse_orders`. Copies are sorted and shuffled as
    text alone; the parsed fields, which take more room than the text, are read from the latest copies afterwards.
    With ``repeated`` (see :func:`repeated_events`), events delivered once are neither sorted nor shuffled.
    """
    valid = F.col("_reject_reason").isNull()
    copies, single = parsed.select("event_id", "data", "_loaded_at", "_source", "_reject_reason"), None
    if repeated is not None and is_small(repeated):
        several, same = F.broadcast(repeated), F.xxhash64("event_id") == F.col("_event")
        single = copies.join(several, same, "left_anti").withColumn("copies", F.lit(1).cast("long"))
        single = keep_rows(single, valid, single.columns)
        copies = copies.join(several, same, "left_semi")
    latest = latest_per_key(copies, ["event_id"], LATEST_ORDER + ["_source"], count_as="copies", only=valid)
    latest = latest if single is None else latest.unionByName(single)
    cols = ["event_id", "data", "_loaded_at", "_source", "test_flag", "is_test_event", "item_count"]
    return with_payload_fields(latest).select(*cols, *(["payload"] if with_payload else []), "copies")


def with_payload_fields(valid: DataFrame) -> DataFrame:
    """Valid deliveries with their ``payload`` and the columns that :func:`parse_orders` takes from it."""
    return _flagged(valid.withColumn("payload", parse_fields(F.col("data"), ORDER_PAYLOAD_SCHEMA)))


def latest_raw_events(raw: DataFrame) -> DataFrame:
    return latest_events(identify_orders(raw), with_payload=False)


def is_live(test_flag: Column) -> Column:
    """A latest copy is live when its test flag is present and not ``true``."""
    return test_flag.isNotNull() & (test_flag != "true")


def live_events(raw: DataFrame) -> DataFrame:
    return only_live(latest_events(identify_orders(raw)))


def only_live(latest: DataFrame) -> DataFrame:
    return keep_rows(latest, is_live(F.col("test_flag")), latest.columns)


# ---------------------------------------------------------------- orders: clean


def customer_fields(env: str = "dev") -> list[Column]:
    """Customer columns of an event; names are masked outside ``prod``."""
    c = F.col("payload.customer")
    customer_id = cf.trim_spaces(c["id"])
    if env == "prod":
        name = cf.title_case(c["name"], trim=True)
    else:
        name = cf.mask_name(customer_id)
    return [
        customer_id.alias("customer_id"),
        name.alias("customer_name"),
        cf.lower_trim(c["email"]).alias("email"),
        cf.digits_tail(c["phone"], 10).alias("phone"),
        F.coalesce(cf.title_case(c["tier"]), F.lit("Standard")).alias("customer_tier"),
        cf.title_case(c["address"]["city"]).alias("city"),
        cf.upper_trim(c["address"]["country"]).alias("country_code"),
    ]


def header_fields() -> list[Column]:
    """Event and order header columns of an event."""
    o = F.col("payload.order")
    return [
        cf.lower_trim(F.col("payload.event_type")).alias("event_type"),
        cf.parse_day_first_timestamp(F.col("payload.occurred_at")).alias("occurred_at"),
        cf.trim_spaces(o["order_id"]).alias("order_id"),
        cf.snake_code(o["channel"], trim=True).alias("channel"),
        cf.parse_flexible_date(o["placed_at"]).alias("order_date"),
        cf.upper_trim(o["currency"]).alias("currency_code"),
        cf.clean_amount(o["total_amount"]).alias("order_total"),
        cf.snake_code(o["payment"]["method"], trim=False).alias("payment_method"),
        F.lower(o["payment"]["status"]).alias("payment_status"),
    ]


def explode_items(events: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``payload.order.items`` with its 0-based ``pos``.

    Not an outer explode: events with missing, empty or non-array items give
    no rows. An element that is not an object gives a row with NULL fields.
    """
    exploded = events.select(*keep, F.posexplode(F.col("payload.order.items")).alias("pos", "_item_text"))
    return exploded.withColumn("_item", parse_item(F.col("_item_text"))).drop("_item_text")


def line_fields() -> list[Column]:
    """Cleaned item columns and the line amounts, from the parsed ``_item``."""
    i = F.col("_item")
    quantity = cf.clean_quantity(i["qty"])
    price = cf.clean_amount(i["unit_price"])
    discount = cf.clean_discount(i["discount_pct"])
    gross = cf.gross_amount(quantity, price)
    return [
        cf.trim_spaces(i["product_id"]).alias("product_id"),
        quantity.alias("quantity"),
        price.alias("unit_price"),
        discount.alias("discount_pct"),
        gross.alias("gross_amount"),
        cf.safe_net_amount(gross, discount).alias("net_amount"),
    ]


def stage_events(latest: DataFrame, env: str = "dev", with_pos: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Stage latest copies: keep live events, one cleaned row per item.

    Header and customer fields are computed once per event, before the items
    are exploded. ``carry`` columns of ``latest`` are passed through.
    """
    per_event = only_live(latest).select(
        "_loaded_at",
        "event_id",
        *header_fields(),
        *customer_fields(env),
        *carry,
        F.col("payload"),
    )
    keep = [c for c in per_event.columns if c != "payload"]
    lines = explode_items(per_event, keep).select(*keep, "pos", *line_fields())
    cols = STG_ORDERS_COLUMNS + (["pos"] if with_pos else []) + list(carry)
    return lines.select(*cols)


def is_stageable(test_flag: Column, items: Column) -> Column:
    """A latest copy yields staged lines when it is live and lists at least one item."""
    return is_live(test_flag) & (F.size(items) > 0)


def stage_orders(raw: DataFrame, env: str = "dev", with_pos: bool = False, repeated: DataFrame | None = None) -> DataFrame:
    """The staged order-line table built from raw deliveries (full build)."""
    return stage_events(latest_events(identify_orders(raw), repeated=repeated), env, with_pos)


def order_items_exploded(raw: DataFrame) -> DataFrame:
    live = live_events(raw)
    items = explode_items(live, ["event_id", "_loaded_at"])
    i = F.col("_item")
    return items.select(
        "event_id",
        "_loaded_at",
        "pos",
        i["product_id"].alias("product_id"),
        i["qty"].alias("qty"),
        i["unit_price"].alias("unit_price"),
        i["discount_pct"].alias("discount_pct"),
    )


def order_customer_fields(raw: DataFrame, env: str = "dev") -> DataFrame:
    return live_events(raw).select("event_id", *customer_fields(env))


def order_header_fields(raw: DataFrame) -> DataFrame:
    return live_events(raw).select("event_id", *header_fields())


def order_line_amounts(raw: DataFrame) -> DataFrame:
    items = explode_items(live_events(raw), ["event_id"])
    return items.select("event_id", "pos", *line_fields())


# ---------------------------------------------------------------- products


def parse_products(raw: DataFrame) -> DataFrame:
    p = parse_payload(raw, PRODUCT_PAYLOAD_SCHEMA).withColumnRenamed("product_id", "_outer_product_id")
    return p.withColumn("product_id", cf.trim_spaces(F.col("payload.product_id")))


def product_rejects(raw: DataFrame) -> DataFrame:
    _, rejects = split_rejects(parse_payload(raw, ANY_OBJECT))
    return rejects.select("data", "_loaded_at", "product_id", "reason")


def clean_products(latest: DataFrame) -> DataFrame:
    """Cleaned product columns from a parsed ``payload`` (one row per input row)."""
    p = F.col("payload")
    qty = cf.parse_whole_number(p["stock"]["qty_on_hand"])
    reorder = cf.parse_whole_number(p["stock"]["reorder_lvl"])
    cost = cf.parse_double(p["pricing"]["cost_price"])
    list_price = cf.parse_double(p["pricing"]["list_price"])
    return latest.select(
        "product_id",
        cf.trim_spaces(p["name"]).alias("product_name"),
        cf.title_case(p["category"], trim=True).alias("category"),
        cf.lower_trim(p["sub_category"]).alias("sub_category"),
        cf.title_case(p["brand"], trim=True).alias("brand"),
        cf.flag_from_text(p["is_available"]).alias("is_available"),
        F.array_join(p["tags"], ", ", "").alias("tags"),
        cf.parse_double(p["specs"]["weight_kg"]).alias("weight_kg"),
        cf.parse_whole_number(p["specs"]["warranty_yr"]).alias("warranty_years"),
        cost.alias("cost_price"),
        list_price.alias("list_price"),
        qty.alias("qty_on_hand"),
        reorder.alias("reorder_level"),
        cf.upper_trim(p["stock"]["warehouse"]).alias("warehouse_code"),
        cf.margin_pct(list_price, cost).alias("margin_pct"),
        F.coalesce(qty <= reorder, F.lit(False)).alias("is_low_stock"),
    )


def latest_products(raw: DataFrame) -> DataFrame:
    parsed = parse_products(raw).select("product_id", "_loaded_at", "data", "payload", "_reject_reason")
    latest = latest_per_key(parsed, ["product_id"], LATEST_ORDER, only=F.col("_reject_reason").isNull())
    return latest.drop("_reject_reason")


def stage_products(raw: DataFrame) -> DataFrame:
    """Latest cleaned record per product, with margin and low-stock flag."""
    return clean_products(latest_products(raw))
