"""Reading the landing tables and lookups, and writing tables back."""

from cartwright.sources.io import (
    CHANNEL_SCHEMA,
    COUNTRY_SCHEMA,
    RAW_ORDERS_SCHEMA,
    RAW_PRODUCTS_SCHEMA,
    broadcast_if_small,
    load_seed,
    publish_view,
    read_raw,
    read_table,
    write_clustered,
    write_table,
)
from cartwright.sources.workspace import Workspace, workspace_root

__all__ = [
    "CHANNEL_SCHEMA",
    "COUNTRY_SCHEMA",
    "RAW_ORDERS_SCHEMA",
    "RAW_PRODUCTS_SCHEMA",
    "Workspace",
    "broadcast_if_small",
    "load_seed",
    "publish_view",
    "read_raw",
    "read_table",
    "workspace_root",
    "write_clustered",
    "write_table",
]
