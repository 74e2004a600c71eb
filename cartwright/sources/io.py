"""Scans, lookups and sinks.

Raw landing tables are read with a declared envelope schema (the JSON payload
stays text until :mod:`cartwright.operators.payload` parses it). Lookups are
read with declared types and broadcast only after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("data", T.StringType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
        T.StructField("_source", T.StringType()),
    ]
)

RAW_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("data", T.StringType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
        T.StructField("product_id", T.StringType()),
    ]
)

CHANNEL_SCHEMA = T.StructType(
    [
        T.StructField("channel_code", T.StringType()),
        T.StructField("channel_label", T.StringType()),
        T.StructField("channel_group", T.StringType()),
        T.StructField("is_digital", T.BooleanType()),
    ]
)

COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("currency_default", T.StringType()),
        T.StructField("tax_rate_pct", T.IntegerType()),
    ]
)

# Sides of joins that take more than this as Parquet are joined with a shuffle instead of a broadcast.
BROADCAST_MAX_MB = 32


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, conformed to ``schema`` when one is given."""
    df = spark.read.parquet(path)
    return _conform(df, schema) if schema is not None else df


def read_raw(spark: SparkSession, path: str, schema: T.StructType = RAW_ORDERS_SCHEMA) -> DataFrame:
    """Scan a landing table of JSON payloads with its load metadata."""
    return read_table(spark, path, schema)


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a lookup table with declared column types.

    Parquet and CSV (with a header row) are accepted; CSV is never type-inferred.
    """
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, schema=schema)
    return read_table(spark, path, schema)


def is_small(df: DataFrame, max_mb: int = BROADCAST_MAX_MB) -> bool:
    """Whether the files that ``df`` is read from bound it to ``max_mb`` MB.

    The size is the optimizer's, taken from file sizes and the columns read, so nothing runs for it.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= max_mb << 20


def broadcast_if_small(df: DataFrame, max_mb: int = BROADCAST_MAX_MB) -> DataFrame:
    """Mark ``df`` for broadcast only when it :func:`is_small`.

    A larger side is returned unmarked, and the join falls back to a shuffle join that AQE can split.
    """
    return F.broadcast(df) if is_small(df, max_mb) else df


def write_table(df: DataFrame, path: str) -> None:
    """Full refresh: overwrite the table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_clustered(df: DataFrame, path: str, cols: list[str], partitions: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``cols``.

    Each output file then covers a narrow range of ``cols``, so Parquet
    min/max statistics let date filters skip whole files and row groups. Without
    ``partitions`` Spark sizes the files by the data.
    """
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ranged.sortWithinPartitions(*cols).write.mode("overwrite").parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation to SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df
