"""Byte-pair encoding and decoding with an index of pair occurrences.

Texts are split into pieces as the tokenizer's pattern says. The distinct new pieces of
a block of texts are encoded together: an index maps each pair of neighbouring tokens to all
places where it occurs, and the merges are applied in ascending rank. A merge changes its places at once and
adds the pairs that it makes to the index; these can only have higher ranks, so one pass is enough.
"""

from __future__ import annotations

import heapq
import json
import os
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.llm.stored import documents
from cartwright.llm.words import blocks, gather

#: Pieces of a byte-level tokenizer: contractions, words, numbers, other signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded pieces that a Python worker remembers between blocks.
REMEMBERED = 200_000
BLOCK_BYTES = 8 << 20


class Vocabulary:
    """Merges and token bytes of a byte-level BPE file (JSON), small enough to send to every task."""

    def __init__(self, path: str):
        self.key = uuid.uuid4().hex
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        # Printable bytes stand for themselves in the file, the others for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.tokens[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in byte_of.items():
            self.byte_ids[b] = ids[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.left, self.right = keys >> 32, keys & 0xFFFFFFFF

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 if it never merges."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (a >= 0) & (b >= 0), self.ranks[at], -1)


def encode_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces, one after the other, and where each piece starts among them."""
    # A place that holds no token separates the pieces.
    data = np.frombuffer(b"\0".join([b"", *pieces, b""]), np.uint8)
    gaps = np.cumsum([0, *(len(p) + 1 for p in pieces)])
    token = vocabulary.byte_ids[data]
    token[gaps] = -1
    after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
    after[-1], before[0] = len(data) - 1, 0
    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def add(places: np.ndarray) -> None:
        rank = vocabulary.rank(token[places], token[after[places]])
        places, rank = places[rank >= 0], rank[rank >= 0]
        if not len(places):
            return
        order = np.argsort(rank, kind="stable")
        places, rank = places[order], rank[order]
        cuts = np.flatnonzero(np.diff(rank)) + 1
        starts = [0, *cuts.tolist()]
        for r, low, high in zip(rank[starts].tolist(), starts, [*starts[1:], len(rank)], strict=True):
            if r not in index:
                index[r] = []
                heapq.heappush(active, r)
            index[r].append(places[low:high])

    add(np.arange(len(data)))
    while active:
        r = heapq.heappop(active)
        found = index.pop(r)
        places = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
        a, b = vocabulary.left[r], vocabulary.right[r]
        places = places[(token[places] == a) & (token[after[places]] == b)]
        if a == b and len(places) > 1:
            # Of a run of equal tokens, every other place merges, from the left.
            new_run = np.r_[True, after[places[:-1]] != places[1:]]
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - run_start) % 2 == 0]
        if not len(places):
            continue
        gone = after[places]
        beyond = after[gone]
        token[places], token[gone] = vocabulary.merged[r], -2
        after[places] = beyond
        before[beyond] = places
        add(np.unique(np.concatenate((before[places], places))))
    kept = token >= 0
    starts = np.concatenate(([0], np.cumsum(kept)))[gaps]
    return token[kept].astype(np.int32), starts


class _Index(dict):
    """Numbers pieces in the order of their first sight."""

    def __missing__(self, piece: str) -> int:
        self[piece] = n = len(self)
        return n


class Encoder:
    """Encodes texts and remembers the pieces it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(PIECES)
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._forget()

    def _forget(self) -> None:
        self.index = _Index()
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _pieces(self, text: str) -> Iterator[str]:
        if self.special is None or not self.special.search(text):
            return self.pattern.findall(text)
        parts = self.special.split(text)
        return (p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.pattern.findall(part)))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and the offset of each text among them."""
        if len(self.index) > REMEMBERED:
            self._forget()
        known = len(self.index)
        pieces, offsets = array("q"), [0]
        for text in texts:
            pieces.extend(map(self.index.__getitem__, self._pieces(text or "")))
            offsets.append(len(pieces))
        new = [*self.index][known:] if len(self.index) > known else []
        if new:
            ids, starts = encode_pieces(self.vocabulary, [b"" if p in self.vocabulary.special else p.encode() for p in new])
            for piece in self.vocabulary.special.keys() & set(new):
                at = new.index(piece)
                ids = np.insert(ids, starts[at], self.vocabulary.special[piece])
                starts[at + 1 :] += 1
            self.starts = np.concatenate((self.starts, starts[1:] + len(self.ids)))
            self.ids = np.concatenate((self.ids, ids))
        which = np.frombuffer(pieces, np.int64) if len(pieces) else np.zeros(0, np.int64)
        ids, ends = gather(self.ids, self.starts, which)
        return ids, ends[np.array(offsets)]


class Decoder:
    """Joins the bytes of tokens; bytes that aren't valid UTF-8 become U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self.data = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self.starts = np.cumsum([0, *map(len, vocabulary.tokens)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        data, ends = gather(self.data, self.starts, ids)
        data, ends = data.tobytes(), ends[offsets].tolist()
        return [data[a:b].decode(errors="replace") for a, b in zip(ends, ends[1:], strict=False)]


#: The encoder of the vocabulary in use; Python workers keep it from task to task.
_ENCODERS: dict[str, tuple[Encoder, Decoder]] = {}


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Adds the token ids of ``text`` (array of int), and with ``decoded`` the text that these ids decode to.

    NULL and empty texts have no tokens. Special tokens are recognised in the text. ``path`` is read on the driver only.
    Other columns are kept; new ones replace any of the same name.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(Vocabulary(path))
    added = [T.StructField(ids, T.ArrayType(T.IntegerType()))]
    if decoded:
        added.append(T.StructField(decoded, T.StringType()))
    kept = [f for f in docs.schema if f.name not in (ids, decoded)]
    # The text travels under a name of its own, so that it may also be replaced.
    docs = docs.withColumn("_text", F.col(text)).select("_text", *[f"`{f.name}`" for f in kept])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = vocabulary.value.key
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = Encoder(vocabulary.value), Decoder(vocabulary.value)
        encoder, decoder = _ENCODERS[key]
        for batch in blocks(batches, "_text", BLOCK_BYTES):
            tokens, offsets = encoder.encode(batch.column("_text").to_pylist())
            columns = batch.columns[1:] + [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens))]
            if decoded:
                columns.append(pa.array(decoder.decode(tokens, offsets), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + [f.name for f in added])

    return docs.mapInArrow(run, T.StructType(kept + added))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode(documents(spark, folder).select("doc_id", "text"), path, decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
