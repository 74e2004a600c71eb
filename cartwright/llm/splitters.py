"""Range partitioning by sampled splitters, and shards of near equal size.

Records are ordered by a key and cut into many ranges of about equal size. The
cuts are quantiles of a sample in which a record's chance grows with its size.
A key that alone fills more than one range is subdivided by record id, so a group
of copies may hold any share of the data. Sizes are then summed exactly per range,
and the running size decides the shard.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.stored import checkpointed, documents

#: A splitter is (key, id): the last record of a range; with id None, the key's last record.
Splitter = tuple[int, int | None]


def search(n: int, at_most: Callable[[int], Column]) -> Column:
    """Number of the range that a row belongs to, by binary search over ``n`` ordered splitters.

    ``at_most(i)`` tells whether the row lies at or before splitter i.
    """

    def between(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(at_most(middle), between(low, middle)).otherwise(between(middle + 1, high))

    return between(0, n)


def sample_splitters(df: DataFrame, key: str, row: str, size: str, total: int, ranges: int, per_range: int = 64) -> list[Splitter]:
    """Cuts of ``df`` into about ``ranges`` ranges of equal size.

    About ``ranges * per_range`` rows are sampled, each with a chance in proportion
    to its size, by a hash, so that reruns agree; only their keys and ids reach the driver.
    """
    step = total / (ranges * per_range)
    chance = F.col(size) / F.lit(step)
    draw = F.pmod(F.xxhash64(F.lit("sample"), key, row), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = df.where(draw < chance).select(key, row, F.greatest(F.lit(1.0), chance).alias("weight"))
    sample = sorted((k, r if r is not None else -(1 << 63), w) for k, r, w in drawn.collect())
    whole, passed, cuts = sum(w for *_, w in sample), 0.0, []
    for k, r, w in sample:
        before = int(passed * ranges / whole)
        passed += w
        if before < int(passed * ranges / whole) < ranges:
            cuts.append((k, r))
    out: list[Splitter] = []
    for k, same in groupby(cuts, key=lambda cut: cut[0]):
        rows = sorted({r for _, r in same})
        out += [(k, None)] if len(rows) == 1 else [(k, r) for r in rows]
    return out


def range_of(splitters: list[Splitter], key: Column, row: Column) -> Column:
    """Range of a record among sampled splitters, from 0."""
    first = F.coalesce(row, F.lit(-(1 << 63)))

    def at_most(i: int) -> Column:
        k, r = splitters[i]
        return key <= F.lit(k) if r is None else (key < F.lit(k)) | ((key == F.lit(k)) & (first <= F.lit(r)))

    return search(len(splitters), at_most)


def shard(df: DataFrame, key: str, row: str, size: str, shards: int, ranges_per_shard: int = 32, slack: float = 0.005) -> DataFrame:
    """Deal records into ``shards`` shards of near equal total size.

    Adds ``shard`` (from 0) and ``slot`` (position in the shard, gapless from 0).
    Records are ordered by ``key`` (a long without NULLs) and ``row`` (a long id; NULL comes
    first). Records of one key stay in one shard unless together they exceed
    ``slack`` of a shard. ``size`` is a positive number of bytes. Rows that repeat an id
    are placed one after the other. An empty table stays empty. ``df`` is read several times,
    so it should be a narrow, checkpointed table; other columns are kept.
    """
    total = df.agg(F.sum(size)).first()[0] or 0
    splitters = sample_splitters(df, key, row, size, total, shards * ranges_per_shard) if total else []
    ranged = df.withColumn("_range", range_of(splitters, F.col(key), F.col(row)))
    sums = {r: (s, n) for r, s, n in ranged.groupBy("_range").agg(F.sum(size), F.count("*")).collect()}
    bytes_before, rows_before, b, n = [], [], 0, 0
    for i in range(len(splitters) + 1):
        bytes_before.append(b)
        rows_before.append(n)
        b, n = b + sums.get(i, (0, 0))[0], n + sums.get(i, (0, 0))[1]

    def before(values: list[int]) -> Column:
        return F.array(*[F.lit(v).cast("long") for v in values])[F.col("_range")]

    ordered = Window.partitionBy("_range").orderBy(key, row)
    group = Window.partitionBy("_range", key)
    # A record, or a group that stays together, goes where its middle lies.
    middle = F.when(F.col("_group") <= slack * total / shards, F.col("_start") + F.col("_group") / 2).otherwise(F.col("_before") + F.col(size) / 2)
    placed = (
        ranged.withColumn("_rank", before(rows_before) + F.row_number().over(ordered) - 1)
        .withColumn("_before", before(bytes_before) + F.sum(size).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size))
        .withColumn("_group", F.sum(size).over(group))
        .withColumn("_start", F.min("_before").over(group))
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(max(1, total)))).cast("int"))
        .drop("_range", "_before", "_group", "_start")
    )
    placed = checkpointed(placed)
    firsts = placed.groupBy("shard").agg(F.min("_rank").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("_rank") - F.col("_first")).drop("_rank", "_first")


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents in eight shards of near equal bytes, copies of a text together where they fit."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return shard(checkpointed(sized), "text_hash", "doc_id", "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
