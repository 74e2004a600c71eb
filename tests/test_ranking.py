"""Two-level exact rank against Spark's single-window rank, including a skewed group."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwright.operators.ranking import rank_desc


def test_rank_desc_equals_window_rank(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", None])
        v = None if i % 97 == 0 else float(rnd.randint(0, 200))
        rows.append((g, i, v))
    df = spark.createDataFrame(rows, "g string, id int, v double")
    got = Counter(tuple(r) for r in rank_desc(df, ["g"], "v", "r", buckets=16).collect())
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = Counter(tuple(r) for r in df.withColumn("r", F.rank().over(w)).collect())
    assert got == want


def test_rank_desc_small_groups(spark):
    df = spark.createDataFrame([("x", 100.0), ("x", 100.0), ("x", 50.0), ("x", None), ("y", None)], "g string, v double")
    got = sorted((r["g"], r["v"], r["r"]) for r in rank_desc(df, ["g"], "v", "r").collect() if r["v"] is not None)
    assert got == [("x", 50.0, 3), ("x", 100.0, 1), ("x", 100.0, 1)]
    nulls = {r["g"]: r["r"] for r in rank_desc(df, ["g"], "v", "r").collect() if r["v"] is None}
    assert nulls == {"x": 4, "y": 1}
