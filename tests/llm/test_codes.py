from __future__ import annotations

import random

from cartwright.llm import codes


def brute(vectors, parts, entries, rounds):
    """Codes and errors in order, and the codebooks, with plain loops."""
    width = len(vectors[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in vectors]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for left in range(rounds, -1, -1):
        best = [[min(range(len(books[p])), key=lambda e: (far(v[p], books[p][e]), e)) for p in range(parts)] for v in cut]
        errors = [sum(far(v[p], books[p][b[p]]) for p in range(parts)) for v, b in zip(cut, best)]
        for p in range(parts if left else 0):
            for e in range(len(books[p])):
                if members := [v[p] for v, b in zip(cut, best) if b[p] == e]:
                    books[p][e] = [sum(x) // len(members) for x in zip(*members)]
    return best, errors, books


def test_equals_plain_loops(spark):
    rng = random.Random(6)
    vectors = [[int(rng.gauss(0, 40)) for _ in range(12)] for _ in range(400)]
    vectors[50:60] = [vectors[3]] * 10
    # A third of all vectors is the same.
    vectors += [vectors[7]] * 200
    rows = [(i, v, f"x{i % 3}", None) for i, v in enumerate(vectors)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (-1, None, "", None)], "id long, v array<long>, code string, row int").repartition(5)
    for rounds in (0, 1, 3):
        got, books = codes.compress(table, "v", ["id"], parts=4, entries=9, rounds=rounds)
        best, errors, want = brute(vectors, 4, 9, rounds)
        assert got.columns == ["id", "row", "code", "error"]
        assert [(r.id, r.code, r.error) for r in got.orderBy("id").collect()] == [(i, best[i], errors[i]) for i in range(len(vectors))]
        assert books.tolist() == want


def test_few_long_and_uneven_vectors(spark):
    big = 1 << 28
    rows = [(2, [1, 2, 3]), (1, [big, 0, -big, 5, 7]), (1, [big, 0, -big, 5, 7]), (None, []), (3, None)]
    got, books = codes.compress(spark.createDataFrame(rows, "id long, v array<long>"), "v", ["id"], parts=2, rounds=1)
    assert books.shape == (2, 4, 3)
    # Each is an entry of its own; equal ones go to the first.
    assert sorted((str(r.id), r.code, r.error) for r in got.collect()) == [("1", [0, 0], 0), ("1", [0, 0], 0), ("2", [2, 2], 0), ("None", [3, 2], 0)]
    none, books = codes.compress(spark.createDataFrame([], "id long, v array<long>"), "v", ["id"])
    assert none.count() == 0 and books.shape == (16, 0, 1)
