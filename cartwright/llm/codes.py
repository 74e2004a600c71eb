"""Vectors as short codes: each part of a vector is replaced by the nearest entry of that part's codebook.

Codebooks are fitted to all vectors by Lloyd's method. The parts of the vectors are members of their nearest entry
and are stored with the entry's other members, a large entry's in several shares. A round sums each share where it lies, so that
only sums travel, and moves each entry to its members' mean. Members then look for their nearest entry again.
Most keep theirs and stay; only those that change are shuffled to their new entry's members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.nearest import scaled
from cartwright.llm.stored import checkpointed

MEMBER = "row long, position int, part array<long>, was int, entry int, error long"
#: Members of an entry that are stored together, about.
SHARE = 1 << 16


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each part, of equally near ones the first, and the squared distance. All are whole numbers."""
    bound = max(1, int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # Doubles are faster, and exact as long as no sum needs more than 53 bits.
    kind = np.float64 if 4 * parts.shape[1] * bound * bound < 1 << 53 else np.int64
    a, b = parts.astype(kind), entries.astype(kind)
    far = (b * b).sum(1) - 2 * (a @ b.T)
    best = far.argmin(1)
    return best, (far[np.arange(len(best)), best] + (a * a).sum(1)).astype(np.int64)


def assign(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The members with their nearest entries; ``was`` is the entry they had before."""
    books = members.sparkSession.sparkContext.broadcast(codebooks)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            position = batch.column("position").to_numpy()
            parts = batch.column("part").flatten().to_numpy().reshape(len(position), -1)
            entry, error = np.empty(len(position), np.int32), np.empty(len(position), np.int64)
            for p in np.unique(position).tolist():
                here = np.flatnonzero(position == p)
                entry[here], error[here] = nearest_entries(parts[here], books.value[p])
            columns = [batch.column(c) for c in ("row", "position", "part", "entry")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(entry), pa.array(error)], ["row", "position", "part", "was", "entry", "error"])

    return members.select("row", "position", "part", "entry").mapInArrow(look, MEMBER)


def moved(codebooks: np.ndarray, members: DataFrame) -> np.ndarray:
    """Each entry at the mean of its members, rounded down; entries without members stay."""
    sums = [F.sum(F.get("part", F.lit(i))).alias(f"s{i}") for i in range(codebooks.shape[2])]
    codebooks = codebooks.copy()
    # One row an entry, whatever the number of vectors.
    for position, entry, n, *total in members.groupBy("position", "entry").agg(F.count("*"), *sums).collect():
        codebooks[position, entry] = [s // n for s in total]
    return codebooks


def compress(vectors: DataFrame, vector: str, first: list[str], parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors of whole numbers, and the codebooks (parts x entries x length of a part).

    Returns the other columns of ``vectors`` with ``code`` (array of int, an entry for each part) and ``error`` (long, the squared distance
    between the vector and its entries), which replace columns of these names. The first vectors by the columns ``first``,
    then by content, are the codebooks' first entries. Fewer vectors than entries give smaller codebooks. NULL vectors are left
    out; repeated rows are coded each. Vectors of different length, or whose length is no multiple of ``parts``, count as filled
    up with zeros. Squared distances must fit 64 bits.
    """
    others = [c for c in vectors.columns if c not in (vector, "code", "error")]
    rows = vectors.where(F.col(vector).isNotNull())
    rows = checkpointed(rows.select(F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("rest"), F.col(vector).alias("v")))
    n, longest = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(1, -(-(longest or 0) // parts))
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), width * parts - F.size("v")))
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice(filled, p * width + 1, width))
    start = rows.orderBy(*[F.col(f"rest.{c}").asc_nulls_last() for c in first], "v").limit(entries).select(filled.alias("v")).collect()
    codebooks = np.array([r.v for r in start], np.int64).reshape(len(start), parts, width).transpose(1, 0, 2)

    shares = 8 + n // SHARE
    owner = ["position", "entry", F.pmod(F.xxhash64("row"), F.lit(shares))]
    members = rows.select("row", F.posexplode(cut).alias("position", "part"), F.lit(-1).alias("entry"))
    members = assign(members, codebooks)
    if rounds:
        members = members.repartition(*owner)
    members = checkpointed(members)
    for left in reversed(range(rounds)):
        codebooks = moved(codebooks, members)
        members = checkpointed(assign(members, codebooks))
        if left:
            members = members.where("entry = was").unionAll(checkpointed(members.where("entry != was").repartition(*owner)))
    coded = members.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("position", "entry"))).alias("code"), F.sum("error").alias("error"))
    return rows.select("row", "rest").join(coded, "row").select("rest.*", F.col("code.entry").alias("code"), "error"), codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with the error of all of its label."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    coded, codebooks = compress(table.select("vec_id", "label", scaled(F.col("embedding"), 256).alias("v")), "v", ["vec_id"])
    coded = checkpointed(coded)
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
