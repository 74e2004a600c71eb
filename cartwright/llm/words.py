"""Words of Arrow text columns, found and hashed with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of these are ASCII, so words can be found in
the UTF-8 bytes of a whole column at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
#: Bytes whose running hash is held at a time.
STEP = 1 << 20

_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False


def _powers(base: int) -> np.ndarray:
    powers = np.full(STEP + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME))
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_POWERS: list[np.ndarray] = []


class Words(NamedTuple):
    """Words of a block of texts, in order.

    ``data`` holds the UTF-8 bytes of all texts; word i is ``data[start[i]:end[i]]``
    and belongs to text ``text[i]``; the words of text t are ``first[t]`` to
    ``first[t + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray


def words(texts: pa.Array) -> Words:
    """Words of each text; NULL has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    base = int(offsets[0]) if len(offsets) else 0
    size = int(offsets[-1]) - base if len(offsets) else 0
    data = np.frombuffer(texts.buffers()[2], np.uint8)[base : base + size] if size else np.zeros(0, np.uint8)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, np.zeros(len(texts) + 1, np.int64))
    bounds = offsets - base
    inside = _IS_WORD[data]
    edge = np.empty(size + 1, bool)
    edge[0], edge[-1] = True, True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[bounds] = True
    at = np.flatnonzero(edge)
    start, end = at[:-1], at[1:]
    real = inside[start]
    start, end = start[real], end[real]
    first = np.searchsorted(start, bounds)
    return Words(data, start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def word_hashes(found: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
    if not _POWERS:
        _POWERS.extend((_powers(_PRIME), _powers(_INVERSE)))
    power, inverse = _POWERS
    values = _FOLDED if lower else _VALUES
    before, after = np.zeros(len(found.start), np.uint64), np.zeros(len(found.start), np.uint64)
    unshift = np.empty(len(found.start), np.uint64)
    carry, scale, unscale = np.uint64(0), 1, 1
    for low in range(0, len(found.data), STEP):
        block = found.data[low : low + STEP]
        total = np.empty(len(block) + 1, np.uint64)
        total[0] = 0
        np.cumsum(values[block] * power[: len(block)], out=total[1:])
        total = total * np.uint64(scale) + carry
        i, j = np.searchsorted(found.start, (low, low + len(block)))
        before[i:j] = total[found.start[i:j] - low]
        unshift[i:j] = inverse[found.start[i:j] - low] * np.uint64(unscale)
        i, j = np.searchsorted(found.end, (low + 1, low + len(block) + 1))
        after[i:j] = total[found.end[i:j] - low]
        carry = total[-1]
        scale = scale * pow(_PRIME, STEP, 1 << 64) % (1 << 64)
        unscale = unscale * pow(_INVERSE, STEP, 1 << 64) % (1 << 64)
    return mix((after - before) * unshift + (found.end - found.start).astype(np.uint64))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive hashes, by its first."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out = out * np.uint64(_PRIME) + hashes[i : i + count]
    return mix(out)


def gather(values: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``values[starts[i]:starts[i + 1]]`` for each i in ``which``, joined, and their offsets."""
    first = starts[which]
    offsets = np.concatenate(([0], np.cumsum(starts[which + 1] - first)))
    return values[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], np.diff(offsets))], offsets


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that memory stays bounded."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:], strict=False):
            if high > low:
                yield batch.slice(low, high - low)
