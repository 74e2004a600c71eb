from __future__ import annotations

import random

from pyspark.sql import functions as F

from cartwright.llm import nearest


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 7)
    rng = random.Random(3)
    rows = [(i, [int(rng.gauss(0, 9)) for _ in range(12)]) for i in range(900)]
    rows += [(i, rows[5][1]) for i in range(900, 950)] + [(951, []), (952, [3])]
    found = nearest.top_k(
        spark.createDataFrame([*rows, (None, [1]), (953, None)], "id long, v array<long>"),
        spark.createDataFrame([r for r in rows if r[0] % 50 == 0] + rows[:1], "id long, v array<long>"),
    )
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    for i, q in rows:
        if i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in rows if j != i)
            assert got.pop(i) == [(j, -s) for s, j in scores[:10]]
    assert not got


def test_few_and_unusable_vectors(spark):
    df = spark.createDataFrame([(0, [0.5, -0.001]), (1, [1.0, 2.0]), (2, [float("nan"), 1.0]), (3, None), (4, [None, 1.0])], "id long, e array<float>")
    df = df.select("id", nearest.scaled(F.col("e")).alias("v"))
    assert [r.v for r in df.orderBy("id").collect()] == [[512, -2], [1024, 2048], None, None, None]
    assert [tuple(r) for r in nearest.top_k(df, df.where("id = 0")).collect()] == [(0, 1, 1, 512 * 1024 - 4096)]
    assert nearest.top_k(df.limit(0), df).count() == 0


def test_queries_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 4)
    df = spark.range(60).select("id", F.array("id", -F.col("id")).alias("v"))
    found = nearest.top_k(df, df.where("id % 20 = 0"), 2)
    # A small table of queries grows by the number of blocks, so it must not pass through one process.
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.query_id, r.id) for r in found.collect() if r.query_id == 40} == {(40, 59), (40, 58)}
