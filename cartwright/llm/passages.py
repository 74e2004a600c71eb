"""Removal of repeated passages, with windows of words sent in super-k-mers.

A window is a fixed number of consecutive words. Its minimiser is the least hash of the
short word runs in it; neighbouring windows mostly share one, and travel together
as one piece of text to the bucket of their minimiser. There the windows are
sorted, and every window but the first of its kind marks its words as repeated.

Two measures keep most of the corpus from travelling. A first pass counts minimisers, and only
windows whose minimiser occurs twice are sent; what occurs twice is kept as a bit
map of fixed size, which may let through more than needed but never less. And of equal
pieces in one block of texts only the first is sent, so a passage that a third of
all documents share does not flood its bucket.

A short line that many documents hold between different words gives as many different
pieces with one minimiser. The windows of such a common minimiser travel one by one,
each as its hash and to the bucket of that hash, so that equal windows still meet but
no bucket gets more than one row of each block.

A text that is there under several ids is searched once. All windows of its later copies start
earlier, so nothing of them has to travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.llm.stored import checkpointed, documents, small_side
from cartwright.llm.words import Words, blocks, mix, runs, word_hashes, words

WINDOW = 20
#: Words in the runs from which minimisers are chosen: long enough to be rare.
RUN = 6
#: 2**28 bits: 32 MB. Some ten million repeated minimisers fill few of them, so little else is sent.
MAP_BITS = 28
#: Windows of a minimiser with more pieces than this travel one by one. So many pieces take a few MB.
COMMON = 20_000

_LAST = np.iinfo(np.int64).max


class Pieces(NamedTuple):
    """Super-k-mers of a block: windows ``first`` to ``first + count`` (by first word) with one minimiser."""

    first: np.ndarray
    count: np.ndarray
    minimiser: np.ndarray


def _pieces(found: Words, hashes: np.ndarray, window: int, run: int) -> Pieces:
    least = runs(hashes, run)
    width, have = window - run + 1, 1
    while have < width:  # the least of 2, 4, 8 ... neighbours
        step = min(have, width - have)
        least = np.minimum(least[: len(least) - step], least[step:])
        have += step
    # Windows must not run into the next text.
    inside = found.text[: len(least)] == found.text[window - 1 : window - 1 + len(least)]
    at = np.flatnonzero(inside)
    if not len(at):
        return Pieces(at, at, least[:0])
    value = least[at]
    new = np.r_[True, (value[1:] != value[:-1]) | (at[1:] != at[:-1] + 1) | (found.text[at[1:]] != found.text[at[:-1]])]
    cuts = np.flatnonzero(new)
    return Pieces(at[cuts], np.diff(np.r_[cuts, len(at)]), value[cuts])


def _repeats_itself(pieces: Pieces, hashes: np.ndarray, window: int, run: int) -> np.ndarray:
    """Which pieces may hold the same window twice: two of their windows begin with the same run."""
    width = window - run + 1
    out = pieces.count > width
    least = runs(hashes, run)
    for step in range(1, width):
        equal = np.flatnonzero(least[step:] == least[:-step])
        at = np.searchsorted(pieces.first, equal, "right") - 1
        equal, at = equal[at >= 0], at[at >= 0]
        out[at[equal + step < pieces.first[at] + pieces.count[at]]] = True
    return out


def _bit(minimiser: np.ndarray, bits: int) -> np.ndarray:
    return (minimiser >> np.uint64(64 - bits)).astype(np.int64)


def _marked(bitmap: np.ndarray, minimiser: np.ndarray, bits: int) -> np.ndarray:
    bit = _bit(minimiser, bits)
    return (bitmap[bit >> 6] >> (bit & 63)) & 1 > 0


def repeated_minimisers(docs: DataFrame, text: str, window: int, run: int, bits: int, common: int) -> np.ndarray:
    """Two bit maps: minimisers that occur more than once in the corpus, and more than ``common`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            found = words(batch.column(text))
            hashes = word_hashes(found)
            pieces = _pieces(found, hashes, window, run)
            value = np.r_[pieces.minimiser, pieces.minimiser[_repeats_itself(pieces, hashes, window, run)]]
            value, n = np.unique(value, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(n.astype(np.int32))], ["m", "n"])

    counted = docs.select(text).mapInArrow(count, "m long, n int")
    repeated = counted.groupBy("m").agg(F.sum("n").alias("n")).where("n > 1")
    bit = F.shiftrightunsigned("m", 64 - bits)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    often = F.when(F.col("n") > common, one).otherwise(F.lit(0).cast("long"))
    sets = repeated.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(one).alias("twice"), F.bit_or(often).alias("often"))
    table = sets.toArrow()  # at most 2**bits / 64 rows
    out = np.zeros((2, 1 << bits - 6), np.int64)
    out[:, table["at"].to_numpy()] = table["twice"].to_numpy(), table["often"].to_numpy()
    return out


#: Without words and with a count of 0: one window, whose hash is the bucket. Without words and with a count: repeated windows.
_PIECE = "bucket long, id long, tie long, first int, count int, words string"
_SPAN = "id long, tie long, first int, last int"


def _order(*keys: np.ndarray) -> np.ndarray:
    """Sort by the first key, then the second and so on."""
    return np.lexsort(keys[::-1])


def _compare(value: np.ndarray, ids: np.ndarray, ties: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are the first of their value, and which repeat it.

    Rows equal to the first in id, text and place are copies of it: they are neither.
    """
    if not len(value):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = _order(value, ids, ties, place)
    new = np.r_[True, value[order][1:] != value[order][:-1]]
    start = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    first, again = np.zeros(len(value), bool), np.zeros(len(value), bool)
    first[order] = new
    again[order] = (ids[order] != ids[start]) | (ties[order] != ties[start]) | (place[order] != place[start])
    return first, again


def repeated_spans(docs: DataFrame, text: str, window: int = WINDOW, run: int = RUN, bits: int = MAP_BITS, common: int = COMMON) -> DataFrame:
    """Spans of words covered by windows that also start earlier: id, tie, first, last (exclusive).

    ``docs`` has id and tie (both long), which order the documents, and ``text``. Spans of one document may overlap.
    """
    context = docs.sparkSession.sparkContext
    seen = context.broadcast(repeated_minimisers(docs, text, window, run, bits, common))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            found = words(batch.column(text))
            hashes = word_hashes(found)
            p = _pieces(found, hashes, window, run)
            twice, often = (_marked(bitmap, p.minimiser, bits) for bitmap in seen.value)
            ids, ties = (batch.column(c).fill_null(_LAST).to_numpy() for c in ("id", "tie"))
            whole = runs(hashes, window)
            data = found.data.tobytes()

            def rows(first: np.ndarray, count: np.ndarray, same: np.ndarray, bucket: np.ndarray, single: bool) -> pa.RecordBatch:
                doc = found.text[first]
                place = first - found.first[doc]
                sent, again = _compare(same, ids[doc], ties[doc], place)
                # Copies of a document that is sent get their spans from it.
                first, count, doc, place, bucket, sent = (x[sent | again] for x in (first, count, doc, place, bucket, sent))
                if single:
                    # Repeated windows that follow each other become one span.
                    new = np.r_[True, sent[1:] | sent[:-1] | (first[1:] != first[:-1] + 1) | (doc[1:] != doc[:-1])][: len(first)]
                    cuts = np.flatnonzero(new)
                    length = np.diff(np.r_[cuts, len(first)])
                    first, doc, place, bucket, sent = (x[cuts] for x in (first, doc, place, bucket, sent))
                    count, packed = np.where(sent, 0, length), pa.nulls(len(first), pa.string())
                else:
                    low, high = found.start[first], found.end[first + count + window - 2]
                    packed = pa.array([data[a:b].decode() if s else None for a, b, s in zip(low.tolist(), high.tolist(), sent.tolist(), strict=True)], pa.string())
                bucket = np.where(sent, bucket, mix(first.astype(np.uint64))).view(np.int64)
                columns = [pa.array(x) for x in (bucket, ids[doc], ties[doc], place.astype(np.int32), count.astype(np.int32))]
                return pa.RecordBatch.from_arrays([*columns, packed], ["bucket", "id", "tie", "first", "count", "words"])

            first, count, minimiser = (x[twice & ~often] for x in p)
            if len(first):
                # Up to a window's length of windows, the first and the last hold all words.
                same = mix(whole[first] ^ mix(whole[first + count - 1] + count.astype(np.uint64)))
                same = np.where(count <= window, same, mix(np.arange(len(first), dtype=np.uint64)))
                yield rows(first, count, same, minimiser, False)
            first, count, _ = (x[often] for x in p)
            if len(first):
                first = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield rows(first, np.ones_like(first), whole[first], whole[first], True)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last bucket may go on in the next batch.
            bucket = batch.column("bucket").to_numpy()
            cut = int(np.searchsorted(bucket, bucket[-1]))
            if cut or (held and held[-1].column("bucket")[-1].as_py() != bucket[0]):
                yield later(held + [batch.slice(0, cut)] if cut else held, window)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield later(held, window)

    pieces = docs.select("id", "tie", text).mapInArrow(send, _PIECE)
    return pieces.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(sort, _SPAN)


def later(batches: list[pa.RecordBatch], window: int) -> pa.RecordBatch:
    """Spans of the windows that are not the first of their kind in these buckets."""
    table = pa.Table.from_batches(batches).combine_chunks()
    ids, ties, first, count = (table[c].to_numpy() for c in ("id", "tie", "first", "count"))
    packed = table["words"].combine_chunks()
    single = count == 0
    known = packed.is_null().to_numpy(zero_copy_only=False) & ~single
    found = words(packed)
    whole = runs(word_hashes(found), window)
    windows = np.where(known, 0, np.maximum(count, 1))
    row = np.repeat(np.arange(len(ids)), windows)
    step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    value = table["bucket"].to_numpy().view(np.uint64)[row]
    spelled = ~single[row]
    value[spelled] = whole[found.first[row[spelled]] + step[spelled]]
    at = first[row] + step
    _, again = _compare(value, ids[row], ties[row], at)
    row, at = row[again], at[again]
    new = np.r_[True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)] if len(row) else np.zeros(0, bool)
    cuts = np.flatnonzero(new)
    last = at[np.r_[cuts[1:], len(at)] - 1] + window if len(row) else at
    columns = [
        np.r_[ids[row[cuts]], ids[known]],
        np.r_[ties[row[cuts]], ties[known]],
        np.r_[at[cuts], first[known]].astype(np.int32),
        np.r_[last, (first + count + window - 1)[known]].astype(np.int32),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "tie", "first", "last"])


def _cut(data: bytes, start: np.ndarray, end: np.ndarray, gone: np.ndarray) -> str:
    """The text without the words marked as gone; white space before a removed span stays."""
    kept = np.flatnonzero(~gone)
    if not len(kept):
        return ""
    cuts = np.flatnonzero(np.r_[True, kept[1:] != kept[:-1] + 1])
    groups = np.r_[cuts, len(kept)]
    parts = []
    for a, b in zip(kept[groups[:-1]].tolist(), kept[groups[1:] - 1].tolist(), strict=True):
        low = 0 if a == 0 else start[a]
        parts.append(data[low : len(data) if b == len(start) - 1 else start[b + 1]])
    return b"".join(parts).decode()


def _mark_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (with _id and _tie, a hash of the text) with ``_copy``: whether a smaller id has the same text."""
    same = docs.groupBy(F.col("_tie").alias("_same")).agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"))
    same = small_side(checkpointed(same.where("_first < _last").select("_same", "_first")))
    marked = docs.join(same, F.col("_tie") == F.col("_same"), "left")
    return marked.select(*[f"`{c}`" for c in docs.columns], F.coalesce(F.col("_id") > F.col("_first"), F.lit(False)).alias("_copy"))


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Remove each word covered by a window of words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id (a long; NULL is the greatest), or before in the same one;
    documents of one id are ordered by a hash of their texts, and rows equal in id and text count
    as one document. Windows are judged on the input, not on what is left. Adds ``n_words`` and ``n_removed``; other columns
    are kept, and texts without a repeat stay as they are. NULL and texts shorter than a window have no repeats.
    """
    marked = _mark_copies(docs.withColumns({"_id": F.coalesce(doc_id, F.lit(_LAST)).cast("long"), "_tie": F.xxhash64(text)}))
    searched = marked.where("NOT _copy").select(F.col("_id").alias("id"), F.col("_tie").alias("tie"), F.col(text).alias("text"))
    spans = repeated_spans(searched, "text", window)
    spans = spans.groupBy(F.col("id").alias("_doc"), F.col("tie").alias("_text")).agg(F.collect_set(F.struct("first", "last")).alias("_spans"))
    schema = T.StructType([f for f in docs.schema if f.name not in ("n_words", "n_removed")] + [T.StructField(c, T.LongType()) for c in ("n_words", "n_removed")])
    kept = [f"`{f.name}`" for f in schema[:-2]]
    joined = marked.join(spans, (F.col("_id") == F.col("_doc")) & (F.col("_tie") == F.col("_text")), "left")
    where = [f.name for f in schema].index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            found = words(batch.column(text))
            spans, column = batch.column("_spans"), batch.column(text)
            n_words = np.diff(found.first)
            whole = batch.column("_copy").to_numpy(zero_copy_only=False) & (n_words >= window)
            removed, changed = np.where(whole, n_words, 0), dict.fromkeys(np.flatnonzero(whole).tolist(), "")
            for i in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)).tolist():
                low, high = found.first[i], found.first[i + 1]
                gone = np.zeros(high - low + 1, np.int32)
                part = spans[i].values
                np.add.at(gone, part.field("first").to_numpy(), 1)
                np.add.at(gone, part.field("last").to_numpy(), -1)
                gone = np.cumsum(gone[:-1]) > 0
                removed[i] = gone.sum()
                data = column[i].as_py().encode()
                base = found.start[low] - (len(data) - len(data.lstrip(b" \t\n\v\f\r")))
                changed[i] = _cut(data, found.start[low:high] - base, found.end[low:high] - base, gone)
            if changed:
                mask = np.zeros(batch.num_rows, bool)
                mask[list(changed)] = True
                column = pc.replace_with_mask(column, pa.array(mask), pa.array([changed[i] for i in sorted(changed)], column.type))
            columns = batch.columns[: len(kept)]
            columns[where] = column
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_words), pa.array(removed)], schema.names)

    return joined.select(*kept, "_spans", "_copy").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many repeat an earlier passage, and a digest of the rest."""
    left = remove_repeats(documents(spark, folder).select("doc_id", "text"))
    rest = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(rest, 256).alias("kept_sha256"))
