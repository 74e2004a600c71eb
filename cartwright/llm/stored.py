"""Checkpoints and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.sources.workspace import Workspace


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to the cluster's shared checkpoint folder and read back.

    A written table, unlike a checkpointed RDD, also tells Spark its size, which later joins are planned by.
    """
    return Workspace(df.sparkSession).materialize(df, "corpus")


def small_side(df: DataFrame, max_mb: int = 32) -> DataFrame:
    """A stored table, marked for broadcast if its rows as text take at most ``max_mb`` MB.

    Beyond that the join it takes part in shuffles. ``df`` should be checkpointed, as it is read for the check.
    """
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in df.columns]
    size = df.agg(F.sum(sum(sizes, F.lit(0)))).first()[0] or 0
    return F.broadcast(df) if size <= max_mb << 20 else df


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")
