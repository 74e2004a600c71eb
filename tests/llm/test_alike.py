from __future__ import annotations

import random
import re

import pytest

from cartwright.llm import alike


def brute(rows):
    """Shingle counts and components from all pairs."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


def corpus(seed):
    """Random texts with copies that differ in up to a fifth of their words, and passages that many share."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(60))
    passages = [[word() for _ in range(40)] for _ in range(3)]
    texts = [None, "", " \n", "one", "One", "one two three four", "é É"]
    for _ in range(60):
        base = [word() for _ in range(rng.choice([4, 6, 15, 40, 120]))]
        if rng.random() < 0.6:
            base += rng.choice(passages)
        for _ in range(rng.choice([1, 1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(passages[i % 3] + passages[(i + 1) % 3][: i % 7]) for i in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def crowd(seed):
    """Texts made from one by few or many changes, so that many pairs are just similar enough, or just not."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randrange(0, 12)):
            copy[rng.randrange(120)] = rng.choice(["same", f"new{i}"])
        texts.append(" ".join(copy))
    return list(enumerate(texts))


@pytest.mark.parametrize("rows, shared, size", [(corpus(1), 4, 32), (corpus(2), 1, 2), (crowd(3), 4, 32), (crowd(4), 4, 2)])
def test_equals_all_pairs(spark, monkeypatch, rows, shared, size):
    monkeypatch.setattr(alike, "SHARED", shared)
    monkeypatch.setattr(alike, "CROWD", size)
    got = alike.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute(rows)
    assert all(r.first == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(spark):
    rows = [(None, "a b", 1), (5, "A  b", 1), (5, "A  b", 1), (7, None, 1), (6, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.first) for r in alike.near_duplicates(docs).collect())
    assert [g[:3] for g in got] == [(0, 1, 5), (5, 1, 5), (5, 1, 5), (6, 0, 6), (7, 0, 7)]
    assert [g[3] for g in got] == [False, True, True, True, True]
    assert alike.near_duplicates(docs.limit(0)).count() == 0
