"""Near duplicates by SimHash fingerprints that differ in few bits.

Fingerprints are put into seven tables by some of their bits. The bits a table leaves out follow from a
structure: each of the 64 bits has a number from 1 to 7, and table v looks at those whose number has an odd number of
bits in common with v. Whatever two bits differ, their numbers leave a v that has an even number in common with both, so every pair
within two bits meets in a table; and as each table looks at 36 or more bits, hardly any others do.

Many fingerprints can meet in one place of a table, if a text was copied often with small changes. They aren't
paired with each other. Two of them differ in two bits or fewer exactly if some value is within one bit of both, and
that bit is one the table leaves out. So each lists these values, and all that list the same one are linked with the least of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.components import components
from cartwright.llm.stored import checkpointed, documents
from cartwright.llm.words import blocks, words

SHINGLE = 3
SEED = 42
BITS = 64
#: Bits in which linked fingerprints differ at most. The tables and the values between two fingerprints are made for it.
RADIUS = 2

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_hashes(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each text's shingles, repeats included, and the text of each.

    A shingle is so many words with one space between them, A-Z as a-z; a text with fewer words has one of all its words.
    """
    found = words(texts)
    size, n = found.end - found.start, len(found.start)
    begin = np.cumsum(size + 1) - size - 1
    line = np.full(int(size.sum()) + n, 32, np.uint8)
    word = np.repeat(np.arange(n), size)
    at = np.arange(len(word))
    line[at + word] = _LOWER[found.data[at - np.repeat(np.cumsum(size) - size - found.start, size)]]
    counts = np.diff(found.first)
    inside = np.flatnonzero(found.text[: n - length + 1] == found.text[length - 1 :]) if n >= length else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < length))
    first = np.r_[inside, found.first[short]]
    last = np.r_[inside + length - 1, found.first[short + 1] - 1]
    view, digest = memoryview(line), xxhash.xxh64_intdigest
    spans = zip(begin[first].tolist(), (begin + size)[last].tolist(), strict=True)
    hashes = np.fromiter((digest(view[a:b], SEED) for a, b in spans), np.uint64, len(first))
    order = np.argsort(found.text[first], kind="stable")
    return hashes[order], found.text[first][order]


def fingerprints(texts: pa.Array, length: int = SHINGLE) -> np.ndarray:
    """One 64-bit number a text: bit i is set if it is in more than half of the text's hashes. 0 for texts without words."""
    hashes, text = shingle_hashes(texts, length)
    out = np.zeros(len(texts), np.uint64)
    if len(hashes):
        starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        half = np.diff(np.r_[starts, len(text)]).astype(np.uint64) // np.uint64(2)
        prints = np.zeros(len(starts), np.uint64)
        # Two bits are counted at a time, in the lower and the upper half of a number.
        for i in range(BITS // 2):
            sums = np.add.reduceat(hashes >> np.uint64(i) & np.uint64(0x100000001), starts)
            for bit, count in ((i, sums & np.uint64(0xFFFFFFFF)), (i + BITS // 2, sums >> np.uint64(32))):
                prints |= (count > half).astype(np.uint64) << np.uint64(bit)
        out[text[starts]] = prints
    return out


def signed(value: int) -> int:
    """An unsigned 64-bit number as a long with the same bits."""
    return value - (1 << 64) if value >> 63 else value


def tables(radius: int = RADIUS) -> list[list[int]]:
    """The bits that each table looks at: for any ``radius`` bits there is a table that looks at none of them."""
    kinds = (1 << radius + 1) - 1
    return [[bit for bit in range(BITS) if (bit % kinds + 1 & v).bit_count() % 2] for v in range(1, kinds + 1)]


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all of the distinct ``print`` (long) that can be reached over steps of two bits or fewer."""
    keys, between = [], []
    for seen in tables():
        free = [bit for bit in range(BITS) if bit not in seen]
        keys.append(F.col("print").bitwiseAND(F.lit(signed(sum(1 << bit for bit in seen)))))
        between.append(F.array(F.lit(0).cast("long"), *[F.lit(signed(1 << bit)) for bit in free]))
    placed = prints.select("print", F.posexplode(F.array(*keys)).alias("table", "key"))
    met = placed.groupBy("table", "key").agg(F.min("print").alias("least"), F.max("print").alias("most")).where("least < most")
    placed = placed.join(met.select("table", "key"), ["table", "key"])
    flips = F.element_at(F.array(*between), F.col("table") + 1)
    near = placed.select("print", F.explode(flips).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
    # No more than 65 fingerprints are within one bit of a value, each from seven tables at most.
    near = near.withColumn("least", F.min("print").over(Window.partitionBy("value")))
    return near.where("least < print").select(F.col("least").alias("a"), F.col("print").alias("b")).distinct()


def near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = SHINGLE) -> DataFrame:
    """Groups of documents with like fingerprints: doc_id, fingerprint (long), component_id.

    The component is the smallest id that can be reached over fingerprints that differ in two bits or fewer. NULL texts, empty
    ones and those without words have fingerprint 0, which is linked like any other. A repeated id gives a row each
    time; documents without an id take part, but only name a group (by NULL) if none in it has one. Other columns aren't read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            prints = fingerprints(batch.column("text"), length)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = checkpointed(rows.mapInArrow(read, "id long, print long"))
    prints = checkpointed(rows.groupBy("print").agg(F.min("id").alias("id")))
    groups = components(checkpointed(links(prints))).withColumnRenamed("node", "print")
    placed = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    heads = placed.select("print", "component").join(least, "component").select("print", "component_id")
    return rows.join(heads, "print").select(F.col("id").alias("doc_id"), F.col("print").alias("fingerprint"), "component_id")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_copies(documents(spark, folder)).select("doc_id", digits.alias("fingerprint"), "component_id")
