"""The retail warehouse: raw landing tables in, staged tables and marts out.

A :class:`RetailWarehouse` reads the four landing tables of one source
folder and builds each shared table once, writing it under the session's
shared workspace and reading it back. Reports then scan the stored fact
table instead of re-running staging, and a lost executor never forces a
recomputation from raw JSON.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.plans import checks, marts, runs, staging
from cartwright.sources.io import (
    CHANNEL_SCHEMA,
    COUNTRY_SCHEMA,
    RAW_ORDERS_SCHEMA,
    RAW_PRODUCTS_SCHEMA,
    load_seed,
    publish_view,
    read_raw,
)
from cartwright.sources.workspace import Workspace

# Reporting date for recency, future-order and demand windows.
DEFAULT_AS_OF = dt.date(2026, 7, 1)

LANDING_TABLES = ("raw_orders", "raw_products", "channel_mapping", "country_config")


class RetailWarehouse:
    """Tables of one landing folder, each computed once and stored."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, env: str = "dev",
                 workspace: Workspace | None = None, loaded_before: dt.datetime | None = None):
        """With ``loaded_before``, later deliveries of orders and products aren't there yet."""
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.as_of = as_of
        self.env = env
        self.loaded_before = loaded_before
        self.ws = workspace or Workspace(spark)
        self._tables: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    # ------------------------------------------------------------ landing tables

    def source_path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def raw_orders(self) -> DataFrame:
        return self._visible(read_raw(self.spark, self.source_path("raw_orders"), RAW_ORDERS_SCHEMA))

    def raw_products(self) -> DataFrame:
        return self._visible(read_raw(self.spark, self.source_path("raw_products"), RAW_PRODUCTS_SCHEMA))

    def _visible(self, raw: DataFrame) -> DataFrame:
        return runs.visible_before(raw, self.loaded_before) if self.loaded_before else raw

    def channels(self) -> DataFrame:
        return load_seed(self.spark, self.source_path("channel_mapping"), CHANNEL_SCHEMA)

    def countries(self) -> DataFrame:
        return load_seed(self.spark, self.source_path("country_config"), COUNTRY_SCHEMA)

    # ------------------------------------------------------------ stored tables

    def _stored(self, name: str, build, cluster_by: list[str] | None = None) -> DataFrame:
        with self._lock:
            if name not in self._tables:
                self._tables[name] = self.ws.materialize(build(), name, cluster_by)
            return self._tables[name]

    def cached(self, name: str, build):
        """Any value built once per warehouse (for example a list of stored run tables)."""
        with self._lock:
            key = f"value:{name}"
            if key not in self._tables:
                self._tables[key] = build()
            return self._tables[key]

    def order_rejects(self) -> DataFrame:
        return self._stored("raw_order_rejects", lambda: staging.order_rejects(self.raw_orders()))

    def product_rejects(self) -> DataFrame:
        return self._stored("raw_product_rejects", lambda: staging.product_rejects(self.raw_products()))

    def stg_orders(self) -> DataFrame:
        """The staged order lines. Deliveries that can't be staged are written to quarantine first."""
        self.order_rejects()
        raw = self.raw_orders()
        return self._stored("stg_orders", lambda: staging.stage_orders(raw, self.env, repeated=staging.repeated_events(raw, self.ws)))

    def stg_products(self) -> DataFrame:
        """The staged products; unreadable records go to quarantine first."""
        self.product_rejects()
        return self._stored("stg_products", lambda: staging.stage_products(self.raw_products()))

    def int_orders_enriched(self) -> DataFrame:
        return marts.enrich_orders(self.stg_orders(), self.stg_products())

    def fct_orders(self) -> DataFrame:
        return self._stored(
            "fct_orders",
            lambda: marts.fct_orders(self.int_orders_enriched(), self.channels()),
            # The line key splits a single date (or the NULL date) over several files.
            cluster_by=["order_date", "order_line_key"],
        )

    def int_customer_summary(self) -> DataFrame:
        return marts.customer_summary(self.int_orders_enriched(), self.as_of)

    def dim_customers(self) -> DataFrame:
        return self._stored("dim_customers", lambda: marts.dim_customers(self.int_customer_summary(), self.countries()))

    def published(self, name: str) -> DataFrame:
        """The fact table (``fct_orders``) or the customers (``dim_customers``), as a view for SQL if their checks pass.

        A table that fails a check is returned, but its view isn't replaced.
        """
        table, check = {"fct_orders": (self.fct_orders, checks.fact_checks), "dim_customers": (self.dim_customers, checks.dimension_checks)}[name]
        rows = table()
        if self.cached(f"{name} passes", lambda: not check(rows).where("status = 'fail'").count()):
            publish_view(rows, name)
        return rows


_WAREHOUSES: dict[tuple[str, str], tuple[tuple, RetailWarehouse]] = {}
_GUARD = threading.Lock()


def warehouse_for(spark: SparkSession, source_dir: str) -> RetailWarehouse:
    """The session's warehouse for ``source_dir``, so queries share stored tables.

    When landing files were added, replaced or removed, all tables are built anew.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    state = landing_state(spark, source_dir)
    with _GUARD:
        if key not in _WAREHOUSES or _WAREHOUSES[key][0] != state:
            _WAREHOUSES[key] = state, RetailWarehouse(spark, source_dir)
        return _WAREHOUSES[key][1]


def landing_state(spark: SparkSession, source_dir: str) -> tuple:
    """Number, size, latest change and a hash of the landing files; their content is not read."""
    paths = [f"{source_dir.rstrip('/')}/{name}.parquet" for name in LANDING_TABLES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("path"), F.sum("length"), F.max("modificationTime"), F.sum(mark)).first())
