"""Quality scores by votes of the nearest labelled documents in a latent space.

A text is described by how it is written, not by its topic: short runs of letter
cases, digits, signs and spaces, and words that repeat the one before. Counts are weighted by
rarity and projected on the main directions of a labelled sample (latent semantic analysis). The
sample's vectors are broadcast; every document is compared with all of them, and the most
similar ones vote with their labels, each weighted by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.llm.stored import documents
from cartwright.llm.words import blocks, mix, word_hashes, words

#: Labelled documents of each class that the votes come from, at most.
SAMPLE = 3000
#: Hashed features, and latent dimensions.
FEATURES = 1024
DIMENSIONS = 48
NEIGHBOURS = 25
THRESHOLD = 0.3
#: Texts described at a time.
ROWS = 1000

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[128:] = ord("a")  # parts of letters beyond ASCII


def describe(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of each feature; a text without words has none."""
    found = words(texts)
    n = len(texts)
    ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)))
    shape = _SHAPE[found.data]
    at = np.flatnonzero(np.r_[True, shape[1:] != shape[:-1]]) if len(shape) else np.zeros(0, int)
    runs = shape[at].astype(np.uint64)
    text = np.searchsorted(ends, at, "right")
    index = []
    for length in (1, 2, 3):
        key = np.full(max(0, len(runs) - length + 1), length, np.uint64)
        for i in range(length):
            key = key * np.uint64(256) + runs[i : i + len(key)]
        same = text[: len(key)] == text[length - 1 : length - 1 + len(key)]
        index.append(text[: len(key)][same] * FEATURES + (mix(key[same]) % np.uint64(FEATURES - 1)).astype(np.int64))
    hashes = word_hashes(found)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (found.text[1:] == found.text[:-1]))
    # A repeated word counts as much as the runs of a word, in the last feature.
    index.append(np.repeat(found.text[again] * FEATURES + FEATURES - 1, 4))
    counts = np.bincount(np.concatenate(index), minlength=n * FEATURES).reshape(n, FEATURES)
    return np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True))).astype(np.float32)


class Voters(NamedTuple):
    """A labelled sample in latent space. ``prior`` is the score of texts that are like none."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(features), self.prior)
        likeness = np.maximum(0, _unit(features @ self.projection) @ self.vectors.T)
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(likeness, near, 1).astype(np.float64)
        total = weight.sum(1)
        return np.where(total > 0, (weight * self.labels[near]).sum(1) / np.maximum(total, 1e-9), self.prior)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Voters:
    """Voters from at most ``sample`` documents of either label, drawn by a hash of the id.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1); of conflicting labels the lower one holds,
    and NULLs are left out. Without labels every text scores 0.5.
    """
    labels = labels.dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
    drawn = [labels.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for y in (0, 1)]
    chosen = drawn[0].unionAll(drawn[1])  # at most 2 * sample rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            values = describe(batch.column("text"))
            rows = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, FEATURES, np.int32)), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), rows], ["label", "v"])

    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").mapInArrow(run, "label int, v array<float>").toArrow()
    y = table["label"].to_numpy().astype(np.float64)
    if not len(y):
        return Voters(np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1), np.float32), y, 0.5)
    x = table["v"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    rarity = np.log((1 + len(x)) / (1 + (x > 0).sum(0))) + 0.1
    _, directions = np.linalg.eigh((x * rarity).T @ (x * rarity))
    projection = (rarity[:, None] * directions[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    return Voters(projection, _unit(x @ projection), y, float(y.mean()))


def score(docs: DataFrame, voters: Voters, text: str = "text", name: str = "score") -> DataFrame:
    """Adds the score of each text, 0 to 1. NULL, empty and blank texts get the sample's share of good ones."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)
    schema = T.StructType([f for f in docs.schema if f.name != name] + [T.StructField(name, T.DoubleType())])
    kept = [f"`{f.name}`" for f in schema[:-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text"):
            for low in range(0, block.num_rows, ROWS):
                batch = block.slice(low, ROWS)
                value = shared.value.score(describe(batch.column("_text")))
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(value)], schema.names)

    return docs.withColumn("_text", F.col(text)).select(*kept, "_text").mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_voters(docs: DataFrame, folder: str) -> Voters:
    """Voters from the quality labels of the documents that aren't held out."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return fit(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = documents(spark, folder).select("doc_id", "text")
    scored = score(docs, document_voters(docs, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
