"""Fill-in-the-middle training texts: a text is cut in three and its middle put last.

Words are found in the UTF-8 bytes of a whole column at once, but cuts are reported, and may be made, in
characters. No map of all characters is kept for that: an index lists the multibyte ones alone, and
between them a character's number and its place in the bytes differ by a constant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.stored import documents
from cartwright.llm.words import blocks, words

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Characters:
    """Numbers and places of the characters in UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        #: Bytes beyond one a character, up to each multibyte one and after the last.
        self.excess = np.r_[0, np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))]

    def before(self, place: np.ndarray) -> np.ndarray:
        """How many characters begin before each place, which must lie between characters."""
        return place - self.excess[np.searchsorted(self.at, place)]

    def place(self, number: np.ndarray) -> np.ndarray:
        """Where the characters of these numbers begin."""
        return number + self.excess[np.searchsorted(self.at - self.excess[:-1], number)]


class Cuts:
    """The units of each text, and where they end. A unit is a character, or a word with the white space before it."""

    def __init__(self, texts: pa.Array, unit: str):
        found = words(texts)
        lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
        self.data, self.ends, self.first = found.data, found.end, found.first[:-1]
        self.bounds = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
        self.characters = Characters(self.data)
        self.words = np.diff(found.first) if unit == "word" else None
        if self.words is None:
            self.n = np.diff(self.characters.before(self.bounds))
        else:
            # White space behind the last word is a unit of its own.
            last = np.r_[0, self.ends][np.where(self.words > 0, found.first[1:], 0)]
            self.n = self.words + (np.where(self.words > 0, last, self.bounds[:-1]) < self.bounds[1:])

    def after(self, units: np.ndarray) -> np.ndarray:
        """The place behind so many units of each text."""
        if self.words is None:
            return self.characters.place(self.characters.before(self.bounds[:-1]) + units)
        place = np.where(units > self.words, self.bounds[1:], self.bounds[:-1])
        inside = (units > 0) & (units <= self.words)
        place[inside] = self.ends[self.first[inside] + units[inside] - 1]
        return place


def move_middles(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", seed: int = 42, rate: int = 50, suffix_first: int = 80, unit: str = "word"
) -> DataFrame:
    """Training texts: doc_id, n, form, prefix_chars, middle_chars, output.

    ``n`` is the number of units of the text. ``rate`` per cent of the texts are cut behind two random units and put
    together anew, ``suffix_first`` per cent of these with the suffix before the prefix (form ``spm``, else ``psm``). The
    others keep their text (``plain``), as do empty texts and those that contain a marker. What happens to a text depends
    on the seed and its id alone. A NULL text counts as empty; documents without an id share their random numbers. Other
    columns aren't read.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            h1, h2, h3, h4 = (batch.column(f"h{i}").to_numpy() for i in range(1, 5))
            cuts = Cuts(texts, unit)
            low, high = (cuts.after(f(h1 % (cuts.n + 1), h2 % (cuts.n + 1))) for f in (np.minimum, np.maximum))
            marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE))).to_numpy(zero_copy_only=False)
            plain = (cuts.n == 0) | marked | (h3 % 100 >= rate)
            form = np.where(plain, "plain", np.where(h4 % 100 < suffix_first, "spm", "psm"))
            data, (p, s, m), outputs = cuts.data.tobytes(), markers, []
            for kind, start, a, b, end in zip(form.tolist(), cuts.bounds[:-1].tolist(), low.tolist(), high.tolist(), cuts.bounds[1:].tolist(), strict=True):
                if kind == "plain":
                    outputs.append(data[start:end])
                elif kind == "psm":
                    outputs.append(b"".join((p, data[start:a], s, data[b:end], m, data[a:b])))
                else:
                    outputs.append(b"".join((s, data[b:end], p, data[start:a], m, data[a:b])))
            begin, low, high = (cuts.characters.before(x) for x in (cuts.bounds[:-1], low, high))
            columns = [batch.column("id"), pa.array(cuts.n), pa.array(form.tolist(), pa.string())]
            columns += [pa.array(x, pa.int64(), mask=plain) for x in (low - begin, high - low)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(outputs, pa.binary()).cast(pa.string())], names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), *numbers)
    return rows.mapInArrow(build, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output of :func:`move_middles` was made from. The parts hold no markers, so these tell them apart."""
    part = lambda marker, following: F.substring_index(F.substring_index(output, following, 1) if following else output, marker, -1)
    psm = F.concat(part(PREFIX, SUFFIX), part(MIDDLE, ""), part(SUFFIX, MIDDLE))
    spm = F.concat(part(PREFIX, MIDDLE), part(MIDDLE, ""), part(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was cut, with digests of the training text and of the text restored from it."""
    moved = move_middles(documents(spark, folder))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
