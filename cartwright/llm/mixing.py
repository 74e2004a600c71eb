"""Mixing the sources of a corpus to target weights.

Every document gets a random key, a hash, so reruns agree. Within its source the
documents are taken in the order of their keys until the source's budget of words is
used up; budgets beyond a source's size repeat it, epoch by epoch. The running sums come
from ranges of keys: summed per range, then over the ranges, so no task holds a
whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.stored import checkpointed, documents, small_side

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
#: Documents in a range of keys, about.
RANGE_ROWS = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def order_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    """Random place of a document in its source; copies of a row share it."""
    return F.xxhash64(F.lit("mix"), doc_id, text)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: (source, source_size) gains ``target``.

    Sources share the words of all by weight, but none gives more than ``MAX_EPOCHS`` times
    its size; what it cannot give is shared by the others. That is a water level: with the sources
    ordered by the level at which they are full, the level is the greatest of
    (words not held by fuller sources) / (weights of the rest).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full = Window.orderBy("_full", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.array(*map(F.lit, WEIGHTS))[(F.row_number().over(by_name) - 1) % len(WEIGHTS)]
    before = F.coalesce(F.sum("_most").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("_weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_most", MAX_EPOCHS * F.col("source_size"))
        .withColumn("_full", F.col("_most") / F.col("_weight"))
        .withColumn("_level", (F.sum("source_size").over(everything) - before) / rest)
        .withColumn("target", F.least(F.col("_most").cast("double"), F.max("_level").over(everything) * F.col("_weight")))
        .select("source", "source_size", "target")
    )


def source_cuts(sized: DataFrame) -> DataFrame:
    """Where each source is cut: one row a source.

    ``sized`` has source, key and size (words). Returns source, source_size, target,
    ``epochs`` (whole passes over the source), ``cut_key`` and ``cut_words``: in one more pass
    documents with smaller keys are taken whole, and ``cut_words`` words of the one with this
    key. A source whose budget ends with an epoch has no cut key.
    """
    rows = sized.count()
    # At least one bit: keys of one range then have the same order as signed and as unsigned numbers.
    bits = max(1, (rows // RANGE_ROWS).bit_length())
    ranged = sized.withColumn("_range", F.shiftrightunsigned("key", 64 - bits))
    sums = ranged.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("_size").alias("source_size")))
    budget = F.round("target").cast("long")
    targets = (
        targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("_rest", budget - F.col("epochs") * F.col("source_size"))
    )
    targets = checkpointed(targets)
    to_range = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    sums = sums.withColumn("_before", F.sum("_size").over(to_range) - F.col("_size"))
    small = small_side(targets.select(F.col("source").alias("_source"), "_rest"))
    # Only one range of a source holds its cut.
    hit = sums.join(small, F.col("source").eqNullSafe(F.col("_source"))).where(
        (F.col("_before") < F.col("_rest")) & (F.col("_rest") <= F.col("_before") + F.col("_size"))
    )
    hit = hit.select("_source", F.col("_range").alias("_cut_range"), "_before", "_rest")
    in_range = Window.partitionBy("source", "_range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        ranged.join(small_side(checkpointed(hit)), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_cut_range")))
        .groupBy("source", "_range", "key", "_before", "_rest")
        .agg(F.sum("size").alias("_size"), F.count("*").alias("_same"))
        .withColumn("_passed", F.col("_before") + F.sum("_size").over(in_range) - F.col("_size"))
        .where((F.col("_passed") < F.col("_rest")) & (F.col("_rest") <= F.col("_passed") + F.col("_size")))
        .select(F.col("source").alias("_source"), F.col("key").alias("cut_key"), F.floor((F.col("_rest") - F.col("_passed")) / F.col("_same")).alias("cut_words"))
    )
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "epochs", "cut_key", F.coalesce("cut_words", F.lit(0)).alias("cut_words")
    )


def _with_cuts(df: DataFrame, cuts: DataFrame, key: Column) -> DataFrame:
    """``df`` with its source's cut, and ``_part``: 1 taken whole in the last pass, 0 cut within, -1 not taken.

    Ranges of keys are ordered as unsigned numbers, and so are the keys here.
    """
    cuts = small_side(checkpointed(cuts.withColumnsRenamed({c: f"_{c}" for c in cuts.columns})))
    flip = F.lit(-(1 << 63))
    mine, cut = key.bitwiseXOR(flip), F.col("_cut_key").bitwiseXOR(flip)
    part = F.when(mine < cut, 1).when(mine == cut, 0).otherwise(-1)
    return df.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_part", part)


def taken_words(sized: DataFrame) -> DataFrame:
    """Adds source_size, target and ``taken``, the words that the mix takes of each document, repeats counted."""
    joined = _with_cuts(sized, source_cuts(sized), F.col("key"))
    last = F.when(F.col("_part") == 1, F.col("size")).when(F.col("_part") == 0, F.least("size", "_cut_words")).otherwise(0)
    return joined.select(
        *sized.columns, F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_epochs") * F.col("size") + last).alias("taken"),
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", order_key().alias("key"), word_count(F.col("text")).alias("size"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: documents repeated, or left out, so that each source gives its target.

    Documents without words have no size and come once for each pass that reaches them. The one at the cut
    keeps its first words, joined by single spaces. NULL is a source of its own. Columns
    stay as they are; n_chars, if there, follows the text.
    """
    joined = _with_cuts(docs, source_cuts(checkpointed(sized_documents(docs))), order_key())
    head = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({WORD})"), 1), 1, F.col("_cut_words").cast("int")), " ")
    copies = F.col("_epochs") + F.when((F.col("_part") == 1) | ((F.col("_part") == 0) & (F.col("_cut_words") > 0)), 1).otherwise(0)
    text = F.when((F.col("_part") == 0) & (F.col("_copy") > F.col("_epochs")), head).otherwise(F.col("text"))
    mixed = (
        joined.withColumn("_copies", copies.cast("int"))
        .where("_copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
        .withColumn("text", text)
    )
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast("long"))
    return mixed.select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return taken_words(checkpointed(sized_documents(documents(spark, folder)))).select("doc_id", "size", "source_size", "target", "taken")
