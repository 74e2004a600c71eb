"""Language-model scores from logistic mixing of bit predictors.

Frequent words are predicted from the words before them (:mod:`cartwright.llm.context`). Other words
are spelled bit by bit. Each bit is predicted from several contexts: all that
came before in the word, looked up among the words of the training texts, and the last one to four bytes,
hashed to counters. The predictions are mixed in the logistic domain with weights that are gated by how often
the word's beginning was seen, and learned online; a last table refines the result by how such
predictions turned out. These contexts end with the word, so every distinct word is spelled once. A text's score
is the sum over its words.

All training texts are counted. While learning, a word's own occurrence is taken out of the counts, so that
the weights fit words that were never seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.context import (
    Mix,
    code_scores,
    frequent_words,
    learn_bits,
    learn_context,
    log_odds,
    mean_mix,
    new_mix,
    packed,
    score_bits,
    tokens,
)
from cartwright.llm.stored import checkpointed, documents
from cartwright.llm.words import blocks, gather, mix, word_hashes, words

ORDERS = (1, 2, 3, 4)
#: Counters of each order: 2**18.
SLOT_BITS = 18
#: Longer words are spelled in pieces of so many bytes. A full piece says that another follows, which may be empty.
PIECE = 64
#: Distinct words whose scores are broadcast; the others are joined.
COMMON = 1 << 20
GATES = 12

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def training(doc_id: Column) -> Column:
    """Texts that the model learns from: all but a seventh, chosen by id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 != 2, F.lit(True))


def count_words(docs: DataFrame) -> DataFrame:
    """Lower-cased words of all texts: word (binary), trained and total occurrences. The empty word ends a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 16 << 20):
            found = words(batch.column("text"))
            _, first, which = np.unique(word_hashes(found, lower=True), return_index=True, return_inverse=True)
            learned = batch.column("learn").to_numpy(zero_copy_only=False)
            n = np.bincount(which, minlength=len(first))
            c = np.bincount(which, learned[found.text], minlength=len(first)).astype(np.int64)
            starts = np.stack((found.start, found.end), 1).ravel()
            data, offsets = gather(_LOWER[found.data], starts, first * 2)
            column = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([column, pa.array([b""])]), pa.array(np.r_[c, learned.sum()]), pa.array(np.r_[n, len(learned)])], ["word", "c", "n"]
            )

    return docs.select("text", "learn").mapInArrow(count, "word binary, c long, n long").groupBy("word").agg(F.sum("c").alias("c"), F.sum("n").alias("n"))


class Model(NamedTuple):
    """``heads``: running training counts by the first two bytes. ``slots``: zeros and ones seen in each hashed context."""

    heads: np.ndarray
    slots: np.ndarray
    mix: Mix


def _bits(found: pa.Array) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """Bits of all words, one place at a time: the words still going on, the place, the bit, and each one's context slots."""
    offsets = np.frombuffer(found.buffers()[1], np.int32)[found.offset : found.offset + len(found) + 1].astype(np.int64)
    data = np.frombuffer(found.buffers()[2] or b"\0", np.uint8)
    size = np.diff(offsets)
    alive = np.arange(len(size))
    history = np.zeros(len(size), np.uint64)
    for place in range(PIECE):
        inside = place < size[alive]
        byte = np.where(inside, data[np.minimum(offsets[alive] + place, len(data) - 1)], 0)
        node = np.ones(len(alive), np.uint64)
        for k in range(7, -1, -1):
            bit = byte >> k & 1
            slots = [(mix((history[alive] & np.uint64((1 << 8 * o) - 1)) * np.uint64(5) + np.uint64(o) + (node << np.uint64(40))) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) + (i << SLOT_BITS) for i, o in enumerate(ORDERS)]
            yield alive, place * 8 + 7 - k, bit, np.stack(slots)
            node = node << np.uint64(1) | bit.astype(np.uint64)
        history[alive] = history[alive] << np.uint64(8) | byte.astype(np.uint64)
        # Two bytes at least, as in the table of heads.
        alive = alive[inside | (place < 1)]
        if not len(alive):
            return


def count_contexts(column: pa.Array, c: np.ndarray) -> np.ndarray:
    """Zeros and ones in each slot, over the occurrences of the words."""
    out = np.zeros((2, len(ORDERS) << SLOT_BITS))
    c = c.astype(np.float64)
    for alive, _, bit, slots in _bits(column):
        place, weight = bit.astype(np.int64) * out.shape[1], c[alive]
        for own in slots:
            np.add.at(out.reshape(-1), own + place, weight)
    return out


def spell(column: pa.Array, c: np.ndarray, model: Model, learn: bool) -> np.ndarray:
    """log10 probability of each word; ``column`` is sorted and holds all words that share their first two bytes with one in it.

    With ``learn``, weights and refinement of the model are updated in place, by the words' occurrences.
    """
    score, head = np.zeros(len(column)), np.zeros(len(column), np.int64)
    before, new = np.arange(len(column)), np.zeros(len(column), bool)
    own = 1.0 if learn else 0.0
    for alive, depth, bit, slots in _bits(column):
        if len(alive) < len(before):
            # A group begins where one began at any word since the last that goes on.
            begun = np.cumsum(new)[np.searchsorted(before, alive)]
            new = np.r_[True, begun[1:] != begun[:-1]]
            before = alive
        if depth < 16:
            low, span = head[alive] << 16 - depth, 1 << 16 - depth
            seen = (model.heads[low + span] - model.heads[low]).astype(np.float64)
            ones = (model.heads[low + span] - model.heads[low + span // 2]).astype(np.float64)
            head[alive] = head[alive] << 1 | bit
            if depth == 15:
                new = np.r_[True, head[1:] != head[:-1]]
        else:
            starts = np.flatnonzero(new)
            sizes = np.diff(np.r_[starts, len(alive)])
            seen = np.repeat(np.add.reduceat(c[alive], starts), sizes).astype(np.float64)
            ones = np.repeat(np.add.reduceat(c[alive] * bit, starts), sizes).astype(np.float64)
            new[1:] |= bit[1:] != bit[:-1]
        seen, ones = np.maximum(0, seen - own), np.maximum(0, ones - own * bit)
        inputs = [log_odds(seen - ones + 0.02, ones + 0.02)]
        y = bit.astype(np.float32)
        for slot in slots:
            one, zero = model.slots[1][slot], model.slots[0][slot]
            if learn:
                one, zero = np.maximum(0, one - y), np.maximum(0, zero - (1 - y))
            inputs.append(log_odds(zero + np.float32(0.2), one + np.float32(0.2)))
        inputs = np.stack(inputs)
        gate = np.minimum(GATES - 1, np.ceil(np.log2(seen + 1)).astype(np.int64))
        if learn:
            learn_bits(inputs, gate, bit, c[alive].astype(np.float64), model.mix)
        else:
            score[alive] += score_bits(inputs, gate, bit, model.mix)
    return score


def spellings(counted: DataFrame) -> DataFrame:
    """What is spelled for each word: itself, or its pieces, which carry the word's hash as ``whole``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, c, n, whole in zip(*map(pa.Array.to_pylist, batch.columns), _hashes(batch.column("word")).view(np.int64).tolist(), strict=True):
                pieces = [word[at : at + PIECE] for at in range(0, len(word) + 1, PIECE)]
                yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary()), *(pa.array([x] * len(pieces), pa.int64()) for x in (c, n, whole))], ["word", "c", "n", "whole"])

    counted, size = counted.select("word", "c", "n"), F.octet_length("word")
    long = counted.where(size >= PIECE).mapInArrow(cut, "word binary, c long, n long, whole long")
    return counted.where(size < PIECE).withColumn("whole", F.lit(None).cast("long")).unionAll(long)


def _all_words(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]:
    """All words and pieces of a partition with their counts and ``whole``."""
    kinds = {"word": pa.binary(), "c": pa.int64(), "n": pa.int64(), "whole": pa.int64()}
    table = pa.Table.from_batches(list(batches) or [pa.record_batch({name: pa.array([], kind) for name, kind in kinds.items()})])
    return table["word"].combine_chunks(), table["c"].to_numpy(), table["n"].to_numpy(), table["whole"].combine_chunks()


def learn(vocabulary: DataFrame) -> Model:
    """Count contexts, then learn weights and refinement; ``vocabulary`` is partitioned by the first two bytes and sorted by word.

    Every partition learns on its own, and the mean of the weights holds.
    """
    padded = F.rpad(F.substring(F.hex("word"), 1, 4), 4, "0")
    heads = np.zeros(65537, np.int64)
    for row in vocabulary.groupBy(F.conv(padded, 16, 10).cast("int").alias("head")).agg(F.sum("c").alias("c")).collect():  # 65,536 at most
        heads[row.head + 1] = row.c
    heads = np.cumsum(heads)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column, c, *_ = _all_words(batches)
        zero, one = count_contexts(column.filter(pa.array(c > 0)), c[c > 0])
        at = np.flatnonzero(zero + one)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(zero[at]), pa.array(one[at])], ["slot", "zero", "one"])

    counted = vocabulary.mapInArrow(count, "slot long, zero double, one double").groupBy("slot").agg(F.sum("zero").alias("zero"), F.sum("one").alias("one")).toArrow()
    slots = np.zeros((2, len(ORDERS) << SLOT_BITS), np.float32)  # no more rows than that
    slots[:, counted["slot"].to_numpy()] = counted["zero"].to_numpy(), counted["one"].to_numpy()
    # At first, the more often a beginning was seen, the more its own continuations count.
    trust = np.minimum(1, np.arange(GATES) / 4)
    start = Model(heads, slots, new_mix([trust, *[(1 - trust) * 0.35] * len(ORDERS)], GATES))
    shared = vocabulary.sparkSession.sparkContext.broadcast(start)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column, c, *_ = _all_words(batches)
        own = Mix(*(x.copy() for x in shared.value.mix))
        column, c = column.filter(pa.array(c > 0)), c[c > 0]
        if len(c):
            spell(column, c, shared.value._replace(mix=own), learn=True)
            yield packed(own, len(c))

    parts = vocabulary.mapInArrow(fit, "weights binary, refined binary, n long").collect()  # a few KB a partition
    return start._replace(mix=mean_mix(parts, start.mix))


def _hashes(column: pa.Array) -> np.ndarray:
    """Hashes of words that are given one by one; 0 for the empty word."""
    hashes = np.zeros(len(column), np.uint64)
    found = words(column.cast(pa.large_binary()).cast(pa.large_string()))
    hashes[found.text] = word_hashes(found)
    return hashes


def score_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Score every text with a model of the training texts; one row a document.

    A text is its words, A-Z in lower case, and one end. Returns doc_id, held_out, n_tokens (words and end),
    n_known (of them seen in training), train_tokens, base_score (log10 probability from word counts alone, with one added to each),
    score (log10 probability of the model) and bits_per_byte. NULL and empty texts are an end only.
    """
    keys = [F.col(doc_id).alias("id"), F.xxhash64(text).alias("tie")]
    docs = docs.select(*keys, F.col(text).alias("text"), training(F.col(doc_id)).alias("learn"))
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = checkpointed(count_words(docs))
    n, v = counted.agg(F.sum("c"), F.count_if(F.col("c") > 0)).first()
    n, v = n or 0, v or 0
    frequent = checkpointed(frequent_words(counted))
    listed = frequent.toArrow().combine_chunks()  # bounded by frequent_words
    codes, uses = _hashes(pa.chunked_array(listed["word"]).combine_chunks()), listed["c"].to_numpy()
    context = spark.sparkContext.broadcast(learn_context(docs.where("learn"), codes, uses, n - int(uses.sum())))
    others = counted.join(F.broadcast(frequent.select("word")), "word", "left_anti")
    vocabulary = spellings(others).repartition(parts, F.substring("word", 1, 2)).sortWithinPartitions("word")
    model = spark.sparkContext.broadcast(learn(vocabulary))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column, c, total, whole = _all_words(batches)
        if len(c):
            score = spell(column, c, model.value, learn=False)
            word = pc.coalesce(whole, pa.array(_hashes(column).view(np.int64)))
            yield pa.RecordBatch.from_arrays([word, *map(pa.array, (c, total, score)), whole.is_valid()], ["word", "c", "n", "score", "piece"])

    scores = checkpointed(vocabulary.mapInArrow(spelled, "word long, c long, n long, score double, piece boolean"))
    long = scores.where("piece").groupBy("word").agg(F.max("c").alias("c"), F.max("n").alias("n"), F.sum("score").alias("score"))
    scores = scores.where("NOT piece").drop("piece").unionAll(long)
    common = scores.orderBy(F.col("n").desc(), "word").limit(COMMON).toArrow()
    # Nothing is left to spell of words with a code.
    known, c, score = np.r_[common["word"].to_numpy(), codes.view(np.int64)], np.r_[common["c"].to_numpy(), uses], np.r_[common["score"].to_numpy(), np.zeros(len(codes))]
    order = np.argsort(known)
    looked_up = spark.sparkContext.broadcast((known[order], c[order], score[order].astype(np.float32)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, c, score = looked_up.value
        for batch in blocks(batches, "text", 1 << 20):
            found = tokens(words(batch.column("text")), context.value.known, context.value.place)
            value, text = found.value.view(np.int64), found.text
            # Each distinct word is looked up once.
            distinct, which = np.unique(value, return_inverse=True)
            at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
            hit, at = (known[at] == distinct)[which], at[which]
            t, at = text[hit], at[hit]
            rows = batch.num_rows
            sums = [np.bincount(text, minlength=rows), np.bincount(t[c[at] > 0], minlength=rows), np.bincount(t, np.log10((c[at] + 1) / (n + v + 1)), rows), np.bincount(t, score[at].astype(np.float64), rows) + np.bincount(text, code_scores(found, context.value), rows)]
            size = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            rare, times = np.unique(np.stack((text[~hit], which[~hit])), axis=1, return_counts=True)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare[0], np.arange(rows + 1)).astype(np.int32)), pa.StructArray.from_arrays([pa.array(distinct[rare[1]]), pa.array(times)], ["word", "times"]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("tie"), batch.column("learn"), pa.array(size), *map(pa.array, sums), lists], ["id", "tie", "learn", "bytes", "tokens", "known", "base", "score", "rare"])

    summed = checkpointed(docs.mapInArrow(add, "id long, tie long, learn boolean, bytes long, tokens long, known long, base double, score double, rare array<struct<word:long,times:long>>"))
    rare = summed.where(F.size("rare") > 0).select("id", "tie", F.explode("rare").alias("r")).select("id", "tie", "r.word", "r.times").distinct()
    rare = rare.join(scores.select("word", "c", F.col("score").alias("s")), "word").groupBy(F.col("id").alias("_id"), F.col("tie").alias("_tie")).agg(
        F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("_known"),
        F.sum(F.col("times") * F.log10((F.col("c") + 1) / F.lit(float(n + v + 1)))).alias("_base"),
        F.sum(F.col("times") * F.col("s")).alias("_score"),
    )
    both = summed.join(rare, F.col("id").eqNullSafe(F.col("_id")) & (F.col("tie") == F.col("_tie")), "left")
    whole = {x: F.col(x) + F.coalesce(f"_{x}", F.lit(0)) for x in ("known", "base", "score")}
    return both.select(
        F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), F.col("tokens").alias("n_tokens"), whole["known"].alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), whole["base"].alias("base_score"), whole["score"].alias("score"),
        (-whole["score"] * float(np.log2(10)) / F.greatest(F.lit(1), "bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document."""
    return score_texts(documents(spark, folder))
