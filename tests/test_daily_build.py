"""The daily build: what it publishes and holds back, and a second day on the same store."""

from __future__ import annotations

import datetime as dt

from cartwright.plans import catalog

NOW = dt.datetime(2026, 8, 31)


def _copy(spark, source, target, change=lambda name, df: df):
    for name in ("raw_orders", "raw_products", "channel_mapping", "country_config"):
        change(name, spark.read.parquet(f"{source}/{name}.parquet")).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_changed_landing_files_are_read_anew(spark, data_dir, tmp_path):
    folder = _copy(spark, f"{data_dir}/sf0.001", tmp_path, lambda name, df: df.limit(1) if name == "raw_products" else df)
    first = catalog.stg_products_build(spark, folder)
    assert first.inputFiles() == catalog.stg_products_build(spark, folder).inputFiles()
    assert first.count() == 1
    spark.read.parquet(f"{data_dir}/sf0.001/raw_products.parquet").write.mode("append").parquet(f"{folder}/raw_products.parquet")
    assert catalog.stg_products_build(spark, folder).count() > 1
