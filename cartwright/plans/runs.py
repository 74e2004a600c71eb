"""Incremental runs of the staging and fact tables, and the history snapshots.

Each run reads its high-water mark from the stored target first, loads only
newer source rows (the mark reaches the Parquet scan as a literal filter),
merges them by key and writes them to a new path in the
workspace, so a run never overwrites the files it reads. A single run writes the merged
table; replays of many runs write each run's rows as a layer of the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright import functions as cf
from cartwright.functions.dates import ntz_literal
from cartwright.operators.dedup import latest_per_key
from cartwright.operators.incremental import high_water_mark, newer_than, upsert
from cartwright.plans import marts, staging
from cartwright.sources.layers import LayeredTable
from cartwright.sources.workspace import Workspace

# Fact loads with no stored date start after this day.
FACT_FLOOR_DATE = dt.date(1900, 1, 1)
# Truthy texts of product availability in the price history (no "y" here).
SNAPSHOT_TRUTHY = ("1", "yes", "true")


def month_starts(first: dt.datetime, last_loaded: dt.datetime | None) -> list[dt.datetime]:
    """Midnights of month starts from ``first`` through the first one after ``last_loaded``."""
    runs = [first]
    if last_loaded is None:
        return runs
    while runs[-1] <= last_loaded:
        t = runs[-1]
        runs.append(dt.datetime(t.year + (t.month == 12), t.month % 12 + 1, 1))
    return runs


def day_starts(first: dt.datetime, last_loaded: dt.datetime | None) -> list[dt.datetime]:
    """Midnights from ``first`` through the first one after ``last_loaded``."""
    runs = [first]
    if last_loaded is None:
        return runs
    while runs[-1] <= last_loaded:
        runs.append(runs[-1] + dt.timedelta(days=1))
    return runs


def visible_before(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Raw rows a run at ``run_ts`` can see: loaded before it, or with no load time."""
    c = F.col("_loaded_at")
    return raw.where((c < ntz_literal(run_ts)) | c.isNull())


# ---------------------------------------------------------------- staging


def staging_run(target: DataFrame | None, raw: DataFrame, env: str = "dev") -> DataFrame:
    """One incremental staging run: mark, batch of newer deliveries, upsert by event.

    The batch is staged alone, exactly as a full build stages a table; each
    staged event replaces all target lines of that event (NULL matching NULL).
    """
    mark = high_water_mark(target, "_loaded_at")
    batch = newer_than(raw, "_loaded_at", mark)
    staged = staging.stage_orders(batch, env)
    return upsert(target, staged, ["event_id"])


def fact_run(target: DataFrame | None, stg: DataFrame, products: DataFrame, channels: DataFrame, show_margin: bool = False) -> DataFrame:
    """One incremental fact run: lines dated after the stored latest date, upserted by line key.

    The result has the columns of this run. When ``show_margin`` is switched on, the effective margin is NULL on rows
    stored before; when it is switched off, the column goes.
    """
    mark = high_water_mark(target, "order_date")
    candidates = marts.fct_orders(marts.enrich_orders(stg, products), channels, show_margin)
    new_rows = newer_than(candidates, "order_date", mark, floor=FACT_FLOOR_DATE)
    return upsert(target, new_rows, ["order_line_key"])


def replay_runs(
    raw: DataFrame,
    ws: Workspace,
    run_times: list[dt.datetime],
    step: Callable[[DataFrame | None, DataFrame, dt.datetime], DataFrame],
    name: str,
) -> Iterator[tuple[dt.datetime, DataFrame]]:
    """Apply ``step`` once per run time, each run seeing only what was loaded before it.

    The table is written after every run and the next run reads it back.
    """
    target = None
    for t in run_times:
        merged = step(target, visible_before(raw, t), t)
        target = ws.materialize(merged, name)
        yield t, target


def last_loaded(raw: DataFrame):
    return raw.agg(F.max("_loaded_at")).first()[0]


def _later(mark, layer: DataFrame, col: str):
    """The high-water mark after ``layer`` was added. All its rows are above the old mark, so older layers needn't be read."""
    newest = high_water_mark(layer, col)
    return mark if newest is None else newest


def staging_run_tables(raw: DataFrame, ws: Workspace, first: dt.datetime, env: str = "dev") -> list[DataFrame]:
    """The staging table after each monthly run, oldest first.

    Each is what :func:`staging_run` on the one before gives; what a run changes is stored after it.
    """
    runs, mark = month_starts(first, last_loaded(raw)), None
    target, repeated = LayeredTable(ws, "stg_orders_runs", ["event_id"]), staging.repeated_events(raw, ws)
    for t in runs:
        batch = newer_than(visible_before(raw, t), "_loaded_at", mark)
        mark = _later(mark, target.upsert(staging.stage_orders(batch, env, repeated=repeated)), "_loaded_at")
    return [target.table(n) for n in range(1, len(runs) + 1)]


def stg_orders_monthly_runs(raw: DataFrame, ws: Workspace, first: dt.datetime, env: str = "dev") -> DataFrame:
    return staging_run_tables(raw, ws, first, env)[-1]


def fact_runs(staging_tables: list[DataFrame], products: DataFrame, channels: DataFrame, ws: Workspace,
              margins: list[bool] | None = None) -> DataFrame:
    """One fact run after each staging run, each reading that run's whole staging table.

    ``margins`` says for each run whether it has the effective margin (default: none has). As the columns may then change,
    the table is written whole after each run; otherwise only what a run adds is.
    """
    if margins is None:
        target, mark = LayeredTable(ws, "fct_orders_runs", ["order_line_key"]), None
        for stg in staging_tables:
            lines = marts.fct_orders(marts.enrich_orders(stg, products), channels)
            mark = _later(mark, target.upsert(newer_than(lines, "order_date", mark, floor=FACT_FLOOR_DATE)), "order_date")
        return target.table()
    fct = None
    for stg, show_margin in zip(staging_tables, margins, strict=True):
        fct = ws.materialize(fact_run(fct, stg, products, channels, show_margin), "fct_orders_run")
    return fct


def fct_orders_margin_switch(raw: DataFrame, products: DataFrame, channels: DataFrame, ws: Workspace,
                             first: dt.datetime, second: dt.datetime) -> DataFrame:
    """Staging and fact runs at two times and over all rows, with the margin column on, off and on again."""
    end = max(second, last_loaded(raw) or second) + dt.timedelta(days=1)
    tables = [t for _, t in replay_runs(raw, ws, [first, second, end], lambda tgt, vis, _: staging_run(tgt, vis), "stg_orders_run")]
    return fact_runs(tables, products, channels, ws, [True, False, True])


def fct_orders_monthly_runs(raw: DataFrame, products: DataFrame, channels: DataFrame, ws: Workspace,
                            first: dt.datetime, env: str = "dev") -> DataFrame:
    """Staging then fact incremental runs at every month start; returns the final fact table."""
    return fact_runs(staging_run_tables(raw, ws, first, env), products, channels, ws)


# ---------------------------------------------------------------- history


def _valid_latest(keyed: DataFrame, keys: list[str]) -> DataFrame:
    valid = F.col("_reject_reason").isNull()
    return latest_per_key(keyed, keys, ["_loaded_at", "data"], only=valid).drop("_reject_reason")


def customer_state(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Latest valid delivery per trimmed customer id (test events and every type included)."""
    keyed = rows.select(
        cf.trim_spaces(F.col("payload.customer.id")).alias("customer_id"),
        *by,
        "_loaded_at",
        "data",
        cf.title_case(F.col("payload.customer.tier"), trim=True).alias("customer_tier"),
        cf.title_case(F.col("payload.customer.address.city"), trim=True).alias("city"),
        "_reject_reason",
    )
    return _valid_latest(keyed, ["customer_id", *by])


def product_state(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Latest valid record per trimmed product id, with list price and availability."""
    keyed = rows.select(
        "product_id",
        *by,
        "_loaded_at",
        "data",
        cf.parse_double(F.col("payload.pricing.list_price")).alias("list_price"),
        cf.flag_from_text(F.col("payload.is_available"), SNAPSHOT_TRUTHY).alias("is_available"),
        "_reject_reason",
    )
    return _valid_latest(keyed, ["product_id", *by])


def first_visible_run(run_times: list[dt.datetime]) -> Column:
    """Index of the first run that sees a row: runs see rows loaded before them, and
    rows with no load time from the first run on."""
    loaded = F.col("_loaded_at")
    later = F.filter(F.array(*[ntz_literal(t) for t in run_times]), lambda t: t <= loaded)
    return F.when(loaded.isNull(), F.lit(0)).otherwise(F.size(later))


def _states(parsed: DataFrame, run_times: list[dt.datetime], state_of: Callable) -> DataFrame:
    """The latest row of each key among those that each run is the first to see.

    Runs see ever later loads, so this row is also the key's state at that run; at other runs the state hasn't changed.
    """
    tagged = parsed.withColumn("_run", first_visible_run(run_times)).where(F.col("_run") < len(run_times))
    return state_of(tagged, by=("_run",))


def customer_tier_snapshot(raw: DataFrame, ws: Workspace, first: dt.datetime) -> DataFrame:
    """Tier and city history by timestamp, as monthly runs over the raw deliveries would leave it.

    The runs aren't replayed: every new state opens a version, which lasts until the key's next one. A key has as many
    rows as runs at most, so no task holds a month or a large customer.
    """
    parsed = staging.parse_orders(raw).select("_loaded_at", "data", "payload", "_reject_reason")
    states = _states(parsed, month_starts(first, last_loaded(raw)), customer_state)
    following = F.lead("_loaded_at").over(Window.partitionBy("customer_id").orderBy("_run"))
    loaded = F.col("_loaded_at")
    history = states.select(
        "customer_id", "customer_tier", "city", "_loaded_at", cf.surrogate_key(F.col("customer_id"), loaded).alias("scd_id"),
        loaded.alias("updated_at"), loaded.alias("valid_from"), following.alias("valid_to"),
    )
    return ws.materialize(history, "customer_tier_snapshot")


def product_price_snapshot(raw_products: DataFrame, ws: Workspace, first: dt.datetime) -> DataFrame:
    """List price and availability history, as monthly runs would leave it. A version opens only when a value changes."""
    parsed = staging.parse_products(raw_products).select("product_id", "_loaded_at", "data", "payload", "_reject_reason")
    run_times = month_starts(first, last_loaded(raw_products))
    by_run = Window.partitionBy("product_id").orderBy("_run")
    values = F.struct("list_price", "is_available")
    states = _states(parsed, run_times, product_state).withColumn("_before", F.lag(values).over(by_run))
    opened = states.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values))
    opened = opened.withColumn("_at", F.element_at(F.array(*[ntz_literal(t) for t in run_times]), F.col("_run") + 1))
    history = opened.select(
        "product_id", "list_price", "is_available", cf.surrogate_key(F.col("product_id"), F.col("_at")).alias("scd_id"),
        F.col("_at").alias("updated_at"), F.col("_at").alias("valid_from"), F.lead("_at").over(by_run).alias("valid_to"),
    )
    return ws.materialize(history, "product_price_snapshot")
