from __future__ import annotations

from pyspark.sql import functions as F

from cartwright.llm.fingerprints import as_text, fingerprint, insert, likeness, remove


def test_order_edits_and_likeness(spark):
    one, two = "the first paragraph here", "a second one follows"
    df = spark.createDataFrame([(f"{one}\n{two}\n", f"{two}\n{one}\n", "something else entirely", "")], "a string, b string, c string, e string")
    a, b, c, e = (fingerprint(F.col(x)) for x in "abce")
    row = df.select(
        as_text(a).alias("a"), as_text(b).alias("turned"), as_text(c).alias("c"), as_text(remove(insert(a, c), c)).alias("back"),
        likeness(a, a).alias("same"), likeness(a, insert(a, c)).alias("longer"), likeness(a, c).alias("other"), likeness(e, e).alias("empty"),
    ).first()
    assert row.a == row.turned == row.back != row.c
    assert row.same == row.empty == 1
    assert 0 <= row.other < row.longer < 1


def test_edits_of_texts_without_sentences(spark):
    # Made-up texts of one line without a full stop; the last third is replaced.
    plain = [" ".join(f"{c}{i * i % 997}" for i in range(300)) for c in "ab"]
    han = ["".join(chr(0x4E00 + i * i * k % 5003) for i in range(900)) for k in (7, 11)]
    rows = [(a, a[: len(a) * 2 // 3] + b[: len(b) // 3], b) for a, b in (plain, han)]
    df = spark.createDataFrame(rows, "a string, edited string, b string")
    a, edited, b = (fingerprint(F.col(c)) for c in ("a", "edited", "b"))
    for row in df.select(likeness(a, edited).alias("near"), likeness(a, b).alias("other")).collect():
        assert row.near > 0.4 > row.other
