"""Jobs with a plain-SQL statement of their result, compared with DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from cartwright.plans import catalog

TABLES = ["raw_orders", "raw_products", "channel_mapping", "country_config"]


def _duck(data_dir, folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (catalog.seed_lookups_load, catalog.SEED_LOOKUPS_SQL),
        (catalog.stg_orders_start_demo, catalog.RAW_PAYLOADS_SQL),
        (catalog.source_freshness, catalog.SOURCE_FRESHNESS_SQL),
    ],
)
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    got = Counter(_norm(tuple(r)) for r in job(spark, f"{data_dir}/{folder}").collect())
    want = Counter(_norm(r) for r in _duck(data_dir, folder, sql))
    assert got == want
