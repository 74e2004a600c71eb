"""Frequent words, predicted bit by bit from the words before them.

Each frequent word has a Huffman code; one more code says that another word follows, which is then spelled.
A bit of a code is predicted from several contexts, hashed to counters: the place in the code
alone, the last frequent word, the word before, and the two words before. The predictions are mixed in the
logistic domain with weights that are gated by how often the contexts were seen.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.words import Words, blocks, mix, word_hashes, words

#: Words with codes, at most, and how often each occurs in the training texts, at least.
LISTED = (1 << 16) - 1
LEAST = 8
CONTEXTS = 4
#: Counters of each context: 2**20.
SLOT_BITS = 20
#: Counters that travel together as one row of 16 KB.
PART = 1 << 12
GATES = 16
BUCKETS = 24
RATE = 0.05


class Mix(NamedTuple):
    """``weights`` of each input by gate; ``refined``: zeros and ones that followed each gate and range of mixed predictions.

    ``curve``: how strongly the loss bends with each weight, which sets the size of its steps.
    """

    weights: np.ndarray
    refined: np.ndarray
    curve: np.ndarray


def new_mix(weights: list[np.ndarray | float], gates: int) -> Mix:
    start = np.stack([np.broadcast_to(w, gates) for w in weights]).astype(np.float64)
    return Mix(start, np.zeros((2, gates * BUCKETS)), np.ones_like(start))


def log_odds(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    """In single precision, which is much faster."""
    return np.log((one / zero).astype(np.float32, copy=False))


def _mixed(inputs: np.ndarray, gate: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixed prediction that a bit is one, and its place in the table of refinements."""
    mixed = np.clip((inputs * weights.astype(np.float32)[:, gate]).sum(0), -12, 12)
    return 1 / (1 + np.exp(-mixed)), gate * BUCKETS + ((mixed + 12) * (BUCKETS - 1) / 24 + 0.5).astype(np.int64)


def learn_bits(inputs: np.ndarray, gate: np.ndarray, bit: np.ndarray, weight: np.ndarray, model: Mix) -> None:
    """Move the weights towards the bits that came, and count these for the refinement."""
    p, bucket = _mixed(inputs, gate, model.weights)
    gates = model.weights.shape[1]
    error, bend = (bit - p) * weight, p * (1 - p) * weight
    for i, x in enumerate(inputs):
        curve = np.bincount(gate, bend * x * x, gates)
        model.curve[i] = np.maximum(curve, model.curve[i] + RATE * (curve - model.curve[i]))
        model.weights[i] += RATE * np.bincount(gate, error * x, gates) / (model.curve[i] + 1)
    for y in (0, 1):
        model.refined[y] += np.bincount(bucket[bit == y], weight[bit == y], gates * BUCKETS)


def score_bits(inputs: np.ndarray, gate: np.ndarray, bit: np.ndarray, model: Mix) -> np.ndarray:
    """log10 probability of each bit."""
    p, bucket = _mixed(inputs, gate, model.weights)
    zero, one = model.refined[0][bucket], model.refined[1][bucket]
    p = (p + (one + 8 * p) / (zero + one + 8)) / 2
    return np.log10(np.maximum(1e-9, np.where(bit == 1, p, 1 - p)))


def mean_mix(parts: list, start: Mix) -> Mix:
    """One mix from those of all partitions (weights, refined, n)."""
    total = sum(r.n for r in parts)
    if not total:
        return start
    weights = sum(np.frombuffer(r.weights).reshape(start.weights.shape) * (r.n / total) for r in parts)
    return start._replace(weights=weights, refined=sum(np.frombuffer(r.refined).reshape(2, -1) for r in parts))


def packed(model: Mix, n: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.refined.tobytes()]), pa.array([n])], ["weights", "refined", "n"])


def huffman(counts: list[int]) -> np.ndarray:
    """The code of each symbol: 2 * node + bit from the root on, then -1."""
    size = len(counts)
    heap = [(c, i) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    up = [-1] * (2 * size - 1)
    for node in range(size - 1):
        (a, i), (b, j) = heapq.heappop(heap), heapq.heappop(heap)
        up[i], up[j] = 2 * node, 2 * node + 1
        heapq.heappush(heap, (a + b, size + node))
    codes = []
    for at in range(size):
        code = []
        while up[at] >= 0:
            code.append(up[at])
            at = size + up[at] // 2
        codes.append(code[::-1])
    out = np.full((size, max(map(len, codes)) + 1), -1, np.int32)
    for row, code in zip(out, codes, strict=True):
        row[: len(code)] = code
    return out


class Context(NamedTuple):
    """``known``: sorted hashes of the words with codes, ``place`` of each in ``codes``, whose last row stands for other words."""

    known: np.ndarray
    place: np.ndarray
    codes: np.ndarray
    slots: np.ndarray
    mix: Mix


class Tokens(NamedTuple):
    """Words and ends of texts in order: hash (0: end), text, place of the code, and hashes of what came before."""

    value: np.ndarray
    text: np.ndarray
    place: np.ndarray
    before: np.ndarray


def tokens(found: Words, known: np.ndarray, place: np.ndarray) -> Tokens:
    rows, n = len(found.first) - 1, len(found.text)
    value, text = np.zeros(n + rows, np.uint64), np.zeros(n + rows, np.int64)
    at, end = np.arange(n) + found.text, found.first[1:] + np.arange(rows)
    value[at], text[at], text[end] = word_hashes(found, lower=True), found.text, np.arange(rows)
    start = found.first[:-1] + np.arange(rows)

    other = len(known)
    code = np.full(len(value), other, np.int64)
    if other:
        near = np.minimum(np.searchsorted(known, value), other - 1)
        code = np.where(known[near] == value, place[near], other)
    last = np.maximum.accumulate(np.where(code < other, np.arange(len(value)), -1))
    last = np.r_[-1, last[:-1]][: len(value)]
    inside = last >= start[text]
    frequent = np.where(inside, code[last] + 1, 0).astype(np.uint64)
    one = np.r_[np.uint64(1), value[:-1]][: len(value)]
    one[start] = 1
    two = np.r_[np.uint64(1), one[:-1]][: len(value)]
    two[start] = 1
    before = np.stack([frequent, mix(one) + np.uint64(3), mix(one * np.uint64(3) + mix(two)) + np.uint64(4)])
    return Tokens(value, text, code, mix(before))


def code_bits(found: Tokens, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bits of all codes, one place at a time: the tokens whose codes go on, the bit, and the slots of each context."""
    alive = np.arange(len(found.place))
    for step in range(codes.shape[1]):
        branch = codes[found.place[alive], step]
        alive, branch = alive[branch >= 0], branch[branch >= 0]
        if not len(alive):
            return
        node = (branch >> 1).astype(np.uint64)
        hashed = mix(found.before[:, alive] + node * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)
        slots = np.concatenate([node[None], hashed]).astype(np.int64) + (np.arange(CONTEXTS) << SLOT_BITS)[:, None]
        yield alive, branch & 1, slots


def predictions(slots: np.ndarray, counts: np.ndarray, bit: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of the mix and its gate. With ``bit``, each token's own occurrence is taken out of the counts.

    A context that was seldom seen says little else than the place in the code does.
    """
    zero, one = counts[0][slots], counts[1][slots]
    if bit is not None:
        bit = bit.astype(np.float32)
        zero, one = np.maximum(0, zero - (1 - bit)), np.maximum(0, one - bit)
    plain = (one[0] + np.float32(0.4)) / (zero[0] + one[0] + np.float32(0.8))
    base, seen = log_odds(1 - plain, plain), zero[1:] + one[1:]
    inputs = log_odds(zero[1:] + 2 * (1 - plain), one[1:] + 2 * plain) - base
    level = np.minimum(3, np.log2(seen[1:] + 1) / 2).astype(np.int64)
    return np.concatenate([base[None], inputs]), level[0] * 4 + level[1]


def frequent_words(counted: DataFrame) -> DataFrame:
    """Words that get a code, from a table of word and c; no more than ``LISTED``, of 64 bytes at most."""
    return counted.where((F.col("c") >= LEAST) & (F.octet_length("word") <= 64)).orderBy(F.col("c").desc(), "word").limit(LISTED).select("word", "c")


def learn_context(docs: DataFrame, hashes: np.ndarray, counts: np.ndarray, rest: int) -> Context:
    """Learn from all texts of ``docs`` (text). ``hashes`` and ``counts``: the frequent words; ``rest``: occurrences of others."""
    order = np.argsort(hashes)
    known, codes = hashes[order], huffman([*counts.tolist(), max(1, rest)])
    spark = docs.sparkSession
    coded = spark.sparkContext.broadcast((known, order, codes))
    size = CONTEXTS << SLOT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place, codes = coded.value
        seen = np.zeros(2 * size, np.int32)
        for batch in blocks(batches, "text", 1 << 20):
            for _, bit, slots in code_bits(tokens(words(batch.column("text")), known, place), codes):
                once = np.ones(len(bit), np.int32)
                for own in slots:
                    np.add.at(seen, own + bit * size, once)
        parts = seen.reshape(-1, PART)
        at = np.flatnonzero(parts.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array([parts[i].tobytes() for i in at], pa.binary())], ["part", "seen"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, seen in zip(batch.column("part").to_pylist(), batch.column("seen"), strict=True):
                sums.setdefault(part, np.zeros(PART, np.int64))
                sums[part] += np.frombuffer(seen.as_buffer(), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([x.astype(np.float32).tobytes() for x in sums.values()], pa.binary())], ["part", "seen"])

    kinds = "part long, seen binary"
    summed = docs.select("text").mapInArrow(count, kinds).repartition("part").mapInArrow(total, kinds).toArrow()  # no more than all counters
    slots = np.zeros((2, size), np.float32)
    for part, seen in zip(summed["part"].to_pylist(), summed["seen"], strict=True):
        slots.reshape(-1, PART)[part] = np.frombuffer(seen.as_buffer(), np.float32)
    start = Context(known, order, codes, slots, new_mix([1.0, 0.5, 0.3, 0.3], GATES))
    shared = spark.sparkContext.broadcast(start)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n = shared.value, 0
        own = Mix(*(x.copy() for x in model.mix))
        for batch in blocks(batches, "text", 1 << 20):
            found = tokens(words(batch.column("text")), model.known, model.place)
            n += len(found.value)
            for _, bit, slots in code_bits(found, model.codes):
                learn_bits(*predictions(slots, model.slots, bit), bit, np.ones(len(bit), np.float32), own)
        if n:
            yield packed(own, n)

    parts = docs.select("text").mapInArrow(fit, "weights binary, refined binary, n long").collect()  # a few KB a partition
    return start._replace(mix=mean_mix(parts, start.mix))


def code_scores(found: Tokens, model: Context) -> np.ndarray:
    """log10 probability of each token's code."""
    score = np.zeros(len(found.value))
    for alive, bit, slots in code_bits(found, model.codes):
        score[alive] += score_bits(*predictions(slots, model.slots, None), bit, model.mix)
    return score
