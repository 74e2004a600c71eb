"""Exact ranks within groups that may hold far more rows than one task can sort.

``rank() over (partition by g order by m desc)`` sorts each group in a single
task. :func:`rank_desc` gives the same ranks (ties share a rank, gaps
follow, NULL measures rank last) by splitting every group into value ranges:

1. approximate quantiles of the measure per group give range boundaries;
2. a row's bucket is the number of boundaries strictly above its value, so
   equal values always share a bucket and every row of a lower bucket has a
   strictly larger value than every row of a higher one;
3. rows are ranked within (group, bucket), a window whose partitions hold
   about 1/``buckets`` of a group;
4. the rows of the group's lower buckets are added, from a small table of
   counts per (group, bucket).

The boundaries only balance the work; exactness does not depend on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, groups: Sequence[str], measure: str, out: str = "rank", buckets: int = 64) -> DataFrame:
    """Add ``out``: 1 + the number of rows of the same group with a strictly larger ``measure``.

    NULL measures rank after all others (and share their rank); NULL group
    values form one group.
    """
    groups = list(groups)
    keys = [f"_g{i}" for i in range(len(groups))]
    m = F.col(measure)
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = df.where(m.isNotNull()).groupBy(*[F.col(g).alias(k) for g, k in zip(groups, keys)]).agg(
        F.percentile_approx(m, fractions, 1000).alias("_bounds")
    )
    keyed = df.join(bounds, [df[g].eqNullSafe(bounds[k]) for g, k in zip(groups, keys)], "left").select(
        *[df[c] for c in df.columns], bounds["_bounds"]
    )
    bucket = F.when(m.isNull(), F.lit(buckets)).otherwise(
        F.coalesce(F.size(F.filter(F.col("_bounds"), lambda b: b > m)), F.lit(0))
    )
    keyed = keyed.withColumn("_bucket", bucket).drop("_bounds")
    local = Window.partitionBy(*groups, "_bucket").orderBy(m.desc_nulls_last())
    ranked = keyed.withColumn("_local", F.rank().over(local))
    sizes = ranked.groupBy(*[F.col(g).alias(k) for g, k in zip(groups, keys)], F.col("_bucket").alias("_b")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = ranked.join(
        offsets,
        [ranked[g].eqNullSafe(offsets[k]) for g, k in zip(groups, keys)] + [ranked["_bucket"] == offsets["_b"]],
        "left",
    )
    return joined.select(
        *[ranked[c] for c in df.columns],
        (F.col("_offset") + F.col("_local")).cast("int").alias(out),
    )
