from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cartwright.llm import passages
from cartwright.llm.passages import remove_repeats


def brute(rows, window):
    """Kept words and number of removed ones, from a dictionary of all windows."""
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    seen, out = set(), {}
    for i in sorted(split):
        w, gone = split[i], set()
        for at in range(len(w) - window + 1):
            key = tuple(w[at : at + window])
            if key in seen:
                gone.update(range(at, at + window))
            seen.add(key)
        out[i] = ([x for k, x in enumerate(w) if k not in gone], len(gone))
    return out


def corpus(seed):
    """Random words, with passages that several texts share."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "é", "of", "the", "x1"]) + str(rng.randrange(40))
    shared = [[word() for _ in range(rng.randrange(18, 70))] for _ in range(6)]
    texts = [None, "", "  ", "one two", "go " * 90, " \n".join(shared[0])]
    for _ in range(120):
        parts = [[word() for _ in range(rng.randrange(0, 60))] for _ in range(3)]
        for _ in range(rng.randrange(0, 3)):
            parts.insert(rng.randrange(3), rng.choice(shared))
        texts.append(rng.choice([" ", "\n", "\t "]).join(w for p in parts for w in p))
    texts += texts[10:20]
    return list(enumerate(texts))


def test_equals_dictionary_of_windows(spark):
    rows = corpus(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    expected = brute(rows, 20)
    assert sum(n for _, n in expected.values()) > 500
    for r in remove_repeats(docs).collect():
        kept, removed = expected[r.doc_id]
        assert (re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), r.n_removed) == (kept, removed), r.doc_id
        assert r.n_words == len(kept) + removed
        if not removed:
            assert r.text == dict(rows)[r.doc_id]


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(None, passage, 1, 2), (None, None, 1, 2), (3, passage, 1, 2), (3, passage, 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, n_words int")
    got = remove_repeats(docs).collect()
    # The same row twice is one document; a document without an id comes last.
    assert sorted((r.doc_id or 0, r.id, r.n_removed) for r in got) == [(0, 1, 0), (0, 1, 30), (3, 1, 0), (3, 1, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_copies_of_a_row_in_one_partition_are_one_document(spark):
    passage, other = (" ".join(f"{c}{i}" for i in range(30)) for c in "wv")
    rows = [(3, passage), (3, passage), (None, other), (None, other), (5, passage)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.text) for r in got) == [(0, 0, other), (0, 0, other), (3, 0, passage), (3, 0, passage), (5, 30, "")]


def test_windows_of_a_common_line_spread_over_buckets(spark, monkeypatch):
    # A line of eight words between words that differ in every text.
    line = " ".join(f"line{i}" for i in range(8))
    rows = [(i, " ".join([*(f"a{i}x{k}" for k in range(15)), line, *(f"b{i}x{k}" for k in range(15))])) for i in range(300)]
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("tie", F.xxhash64("text")).repartition(4)
    sizes = spark.sparkContext.accumulator(0)
    later = passages.later

    def counted(batches, window):
        sizes.add(max(Counter(x for b in batches for x in b.column("bucket").to_pylist()).values()) > 100)
        return later(batches, window)

    monkeypatch.setattr(passages, "later", counted)
    assert passages.repeated_spans(docs, "text", common=50).count() == 0
    assert sizes.value == 0
    # As one group, they all meet in one bucket.
    assert passages.repeated_spans(docs, "text", common=1000).count() == 0
    assert sizes.value > 0


def test_common_minimisers_equal_dictionary_of_windows(spark):
    rows = corpus(2)
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("tie", F.xxhash64("text")).repartition(3)
    found = {}
    for r in passages.repeated_spans(docs, "text", common=3).collect():
        found.setdefault(r.id, set()).update(range(r.first, r.last))
    assert {i: len(gone) for i, gone in found.items()} == {i: n for i, (_, n) in brute(rows, 20).items() if n}


def test_copies_of_a_text_are_searched_once(spark, monkeypatch):
    texts = [" ".join(f"{kind}{i}" for i in range(30)) for kind in "ab"]
    rows = [(i, texts[i % 2]) for i in range(40)] + [(i, "short text") for i in range(40, 50)]
    searched, search = [], passages.repeated_spans

    def count(docs, *args):
        searched.append(docs.count())
        return search(docs, *args)

    monkeypatch.setattr(passages, "repeated_spans", count)
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert searched == [3]
    assert got == {i: ("", 30) if 1 < i < 40 else (text, 0) for i, text in rows}
