"""Corpus preparation: from raw documents to tokenised training text.

``STAGES`` are applied in order, each to all that the one before kept. A stage takes
(spark, docs, folder) and returns a DataFrame; all but the last return the columns
of documents: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import alike, bpe, mixing, passages, quality
from cartwright.llm.stored import documents
from cartwright.sources.workspace import Workspace


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality.score(docs, quality.document_voters(docs, folder), name="_score")
    return scored.where(F.col("_score") >= quality.THRESHOLD).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    last = F.lit((1 << 63) - 1)
    kept = alike.near_duplicates(docs).where("first").select(F.coalesce("doc_id", last).alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    keyed = docs.withColumns({"_id": F.coalesce("doc_id", last), "_hash": F.xxhash64("text")})
    # A row that is there twice is one document.
    return keyed.join(kept, ["_id", "_hash"]).dropDuplicates(["_id", "_hash"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that are also in an earlier document, and documents of which nothing is left."""
    left = passages.remove_repeats(docs)
    left = left.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or cut the sources to their target weights."""
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each stage's result is written and read again."""
    docs, workspace = documents(spark, folder), Workspace(spark)
    for name, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
