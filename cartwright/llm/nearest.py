"""Exact top-k search by inner product over impact-ordered posting segments.

Vectors are dealt into blocks, and every query is sent to each block. In a
block, every dimension has its vectors ordered by value and cut into segments. A
query reads segments score at a time: those with the greatest possible impact first,
over all dimensions. What a vector can still gain is bounded by the next unread segment of each dimension,
so reading stops once few vectors can reach the best scores found; these are scored exactly. If that
is never proven, all segments are read. Results are always exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.stored import checkpointed

BLOCK_VECTORS = 8192
#: Queries whose results are held at once.
BLOCK_QUERIES = 512
SEGMENTS = 8


class Postings:
    """Posting segments of a block of vectors."""

    def __init__(self, vectors: np.ndarray, segments: int = SEGMENTS):
        self.vectors = vectors
        self.columns = np.ascontiguousarray(vectors.T)
        order = np.argsort(-self.columns, axis=1, kind="stable")
        self.cuts = np.unique(np.linspace(0, len(vectors), segments + 1).astype(int))
        self.order = order
        self.sorted = np.take_along_axis(self.columns, order, 1)
        self.high = self.sorted[:, self.cuts[:-1]]
        self.low = self.sorted[:, self.cuts[1:] - 1]

    def search(self, query: np.ndarray, k: int, skip: np.ndarray) -> np.ndarray:
        """Rows that may be among the ``k`` best; ``skip`` marks rows that are no candidates."""
        n, dims = self.vectors.shape
        parts = self.high.shape[1]
        # Greatest impact of each segment; for a negative weight the least values come first.
        impact = np.where(query[:, None] >= 0, query[:, None] * self.high, query[:, None] * self.low)
        rank = np.argsort(-impact, axis=None, kind="stable")
        score, seen = np.where(skip, np.iinfo(np.int64).min // 4, 0), np.zeros((n, dims), np.float32)
        unread = np.where(query >= 0, 0, parts - 1)
        done = 0
        for share in (0.5, 0.75):
            until = int(len(rank) * share)
            for segment in rank[done:until].tolist():
                d, s = divmod(segment, parts)
                low, high = self.cuts[s], self.cuts[s + 1]
                rows = self.order[d, low:high]
                score[rows] += query[d] * self.sorted[d, low:high]
                seen[rows, d] = 1
                unread[d] = s + 1 if query[d] >= 0 else s - 1
            done = until
            at = np.clip(unread, 0, parts - 1)
            more = np.where((unread < 0) | (unread >= parts), 0, impact[np.arange(dims), at]).astype(np.float64)
            # Rounded up, since the sum below is in floating point.
            best = score + np.ceil(more.sum() - seen @ more.astype(np.float32) + 1 + 1e-5 * np.abs(more).sum())
            lead = np.argpartition(-best, min(4 * k, n - 1))[: 4 * k]
            lead = lead[~skip[lead]]
            if len(lead) >= k:
                least = np.partition(self.vectors[lead] @ query, len(lead) - k)[len(lead) - k]
                rows = np.flatnonzero((best >= least) & ~skip)
                if len(rows) <= n // 8:
                    return rows
        return np.flatnonzero(~skip)


def _matrix(lists: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), dims), np.int64)
    out[np.repeat(np.arange(len(lists)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = lists.flatten().to_numpy()
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query: query_id, rank, id, score.

    Both tables have id (long) and v (array of long, whose products fit 64 bits). A query doesn't find vectors with its own
    id; equal scores go to the smaller id. Rows with a NULL id or vector take no part, and a query that is there
    twice is asked once. Vectors of different length count as filled up with zeros.
    """
    usable = F.col("id").isNotNull() & F.col("v").isNotNull()
    vectors = vectors.where(usable).select("id", F.lit(0).cast("long").alias("row"), "v")
    queries = queries.where(usable).select("id", F.xxhash64("v").alias("row"), "v").dropDuplicates(["id", "row"])
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    dealt = vectors.select(F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "row", "v")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "id", "row", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, postings = None, [], None
        for batch in batches:
            at, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((at[1:] != at[:-1]) | (asks[1:] != asks[:-1])) + 1).tolist(), len(at)]
            for low, high in zip(cuts, cuts[1:], strict=False):
                if low == high:
                    continue
                part = batch.slice(low, high - low)
                if at[low] != block:
                    block, held, postings = at[low], [], None
                if not asks[low]:
                    held.append(part)
                elif held:
                    if postings is None:
                        rows = pa.Table.from_batches(held).combine_chunks()
                        v = rows["v"].combine_chunks()
                        ids, postings = rows["id"].to_numpy(), Postings(_matrix(v, max(1, _longest(v))))
                    for first in range(0, part.num_rows, BLOCK_QUERIES):
                        yield _answers(postings, ids, part.slice(first, BLOCK_QUERIES), k)

    # The vectors of a block come before its queries, so a task holds one block, however many queries meet it.
    met = dealt.unionAll(asked).repartition("block").sortWithinPartitions("block", "asks")
    found = met.mapInArrow(search, "query_id long, row long, id long, score long")
    order = Window.partitionBy("query_id", "row").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _answers(postings: Postings, ids: np.ndarray, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The ``k`` best vectors of a block, whose ids are ``ids``, for each query."""
    lists, dims, out = queries.column("v"), postings.vectors.shape[1], []
    # What a query has beyond the longest vector would meet zeros.
    q = _matrix(lists, max(dims, _longest(lists)))[:, :dims]
    for j, (query_id, row) in enumerate(zip(queries.column("id").to_pylist(), queries.column("row").to_pylist(), strict=True)):
        found = postings.search(q[j], k, ids == query_id)
        score = postings.vectors[found] @ q[j]
        best = np.lexsort((ids[found], -score))[:k]
        out += [(query_id, row, x, s) for x, s in zip(ids[found][best].tolist(), score[best].tolist(), strict=True)]
    columns = list(zip(*out, strict=True)) or [[], [], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "row", "id", "score"])


def _longest(lists: pa.Array) -> int:
    """Length of the longest list."""
    return int(np.diff(lists.offsets.to_numpy()).max(initial=0))


def scaled(vector: Column, scale: int = 1024) -> Column:
    """Components as whole numbers, floor(scale * x); NULL if the vector, or any component, is NULL or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = checkpointed(table.select(F.col("vec_id").alias("id"), scaled(F.col("embedding")).alias("v")))
    found = top_k(vectors, vectors.where(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
