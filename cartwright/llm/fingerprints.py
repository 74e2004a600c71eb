"""Document fingerprints as homomorphic multiset hashes.

A text is cut into paragraphs, and these after each sentence. Pieces that are still long
are cut after words chosen by their hash, so that an edit changes only the pieces near it. Every
piece is hashed to a wide vector of zeros and ones; the fingerprint is the sum of
these vectors, each lane modulo 2**20, and the number of pieces. So the order of the
pieces does not matter, texts with the same pieces have the same fingerprint, and
pieces can be added to or taken from a document without reading the rest of it.

Lanes count hash bits, so two fingerprints also tell how many pieces two texts
share: the cosine of the centred lanes estimates it, with an error of about 0.13
(one over the square root of the number of lanes).

NULL and empty texts have no pieces and the all-zero fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Zero-width cuts, so that the pieces together are the whole text.
PIECE_ENDS = r"(?<=\n)|(?<=[.!?|] )"
#: Pieces of more characters are cut after one word in ``EVERY``, on average.
LONG = 200
EVERY = 8
#: Scripts without spaces are taken by character.
WORD_ENDS = r"(?<=\s)|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"

LANE_BITS = 20
_SLOT = LANE_BITS + 1  # a spare bit, so that a sum never runs into the next lane
_COUNTS = 21  # numbers of three lanes each: 63 lanes
_ONES = 1 | 1 << _SLOT | 1 << 2 * _SLOT
_LANE = (1 << LANE_BITS) - 1
_LANES = _LANE * _ONES


def _shorter(piece: Column) -> Column:
    """Parts of a long piece. A line feed marks the cuts, as a piece has none but at its end."""
    marked = F.transform(F.split(piece, WORD_ENDS), lambda word: F.when(F.pmod(F.xxhash64(word), F.lit(EVERY)) == 0, F.concat(word, F.lit("\n"))).otherwise(word))
    return F.split(F.array_join(marked, ""), r"(?<=\n)(?=[^\n])")


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: 21 numbers of three lanes each, then the number of pieces."""
    pieces = F.split(F.coalesce(text, F.lit("")), PIECE_ENDS)
    pieces = F.flatten(F.transform(pieces, lambda piece: F.when(F.length(piece) > LONG, _shorter(piece)).otherwise(F.array(piece))))
    pieces = F.filter(pieces, lambda piece: piece != "")
    zero = F.struct(*[F.lit(0).cast("long").alias(f"v{i}") for i in range(_COUNTS)])

    def add(total: Column, piece: Column) -> Column:
        return F.struct(
            *[
                (total[f"v{i}"] + F.shiftrightunsigned(piece, i).bitwiseAND(F.lit(_ONES)))
                .bitwiseAND(F.lit(_LANES))
                .alias(f"v{i}")
                for i in range(_COUNTS)
            ]
        )

    hashes = F.transform(pieces, lambda piece: F.xxhash64(piece))
    return F.aggregate(
        hashes,
        F.struct(zero.alias("sum"), F.lit(0).cast("long").alias("n")),
        lambda total, piece: F.struct(add(total["sum"], piece).alias("sum"), (total["n"] + 1).alias("n")),
        lambda total: F.array(*[total["sum"][f"v{i}"] for i in range(_COUNTS)], total["n"]),
    )


def insert(document: Column, pieces: Column) -> Column:
    """Fingerprint of a document after the pieces of another fingerprint were added to it."""
    return F.zip_with(document, pieces, lambda a, b: (a + b).bitwiseAND(F.lit(_LANES)))


def remove(document: Column, pieces: Column) -> Column:
    """Fingerprint of a document after the pieces of another fingerprint were taken from it."""
    full = F.lit(_LANES + _ONES)
    return F.zip_with(document, pieces, lambda a, b: (a + (full - b)).bitwiseAND(F.lit(_LANES)))


def _dot(a: list[Column], b: list[Column]) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common pieces, 0 to 1; 1 for equal fingerprints."""

    def centred(number: Column, pieces: Column, lane: int) -> Column:
        return (2 * F.shiftright(number, lane * _SLOT).bitwiseAND(F.lit(_LANE)) - pieces).cast("double")

    def products(a: Column, b: Column) -> Column:
        na, nb = F.element_at(one, -1), F.element_at(other, -1)
        x, y = ([centred(v, n, lane) for lane in range(3)] for v, n in ((a, na), (b, nb)))
        return F.struct(_dot(x, y).alias("xy"), _dot(x, x).alias("xx"), _dot(y, y).alias("yy"))

    zero = F.lit(0.0)
    cosine = F.aggregate(
        F.zip_with(F.slice(one, 1, _COUNTS), F.slice(other, 1, _COUNTS), products),
        F.struct(zero.alias("xy"), zero.alias("xx"), zero.alias("yy")),
        lambda s, p: F.struct(*[(s[k] + p[k]).alias(k) for k in ("xy", "xx", "yy")]),
        lambda s: F.try_divide(s["xy"], F.sqrt(s["xx"] * s["yy"])),
    )
    return F.when(one == other, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(zero, F.coalesce(cosine, zero))))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lowercase hex, 16 digits a number."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda n: F.lpad(F.hex(n), 16, "0")), ""))
