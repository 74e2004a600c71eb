from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwright.llm import middles

UNITS = {"word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "character": r"(?s)."}
# Made up for the test: multibyte characters next to cuts, white space of all kinds, and markers.
TEXTS = [None, "", " ", "one", " one", "one ", "é", "日本 語 text\t\n𝒳 end", "a<P>b c", "almost <P <S> done", "< P> <M < S>", "x<", " no break \r\n", "Ünï " * 50]


def expected(doc_id, text, unit):
    text = text or ""
    tokens = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    low, high = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return doc_id, len(tokens), "plain", None, None, text, text
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(tokens), form, len(prefix), len(middle), output, text


@pytest.mark.parametrize("unit", UNITS)
def test_equals_cutting_by_pattern(spark, unit):
    rng = random.Random(5)
    texts = TEXTS * 12 + ["".join(rng.choices("ab é日𝒳 \n\t<", k=rng.randrange(90))) for _ in range(400)] + ["long word é " * 30_000]
    rows = [(i, text, "taken") for i, text in enumerate(texts)] + [(None, "no id", ""), (None, "no id", ""), (3, "again", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = middles.move_middles(docs, unit=unit).withColumn("restored", middles.restored(F.col("output"), F.col("form")))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored"]
    want = [expected(doc_id, text, unit) for doc_id, text, _ in rows]
    assert {r[2] for r in want} == {"plain", "psm", "spm"}
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert middles.move_middles(docs.limit(0)).count() == 0


def test_character_index():
    text = "aé日𝒳b" * 3
    index = middles.Characters(np.frombuffer(text.encode(), np.uint8))
    places = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert index.before(places).tolist() == list(range(len(text) + 1))
    assert index.place(np.arange(len(text) + 1)).tolist() == places.tolist()
