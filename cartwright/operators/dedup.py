"""Keeping the latest delivered copy per key.

Implemented as a grouped ``max`` over a struct whose leading fields are the
ordering (load time, then payload text, ...). Unlike a ``row_number`` window
this aggregates partially before the shuffle, so a key holding a large share
of all rows (for example every delivery with a NULL id, which form one group)
is reduced on each map task instead of piling into one reducer.

Struct ordering puts NULL below any value, so a NULL load time counts as
older than every real time, and strings compare as binary UTF-8.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
    only: Column | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (NULL is one key): the row greatest by ``order_by``.

    Remaining columns break any tie left, so the result is deterministic.
    With ``count_as``, the number of rows of each key is added under that name.
    With ``only``, rows where it is not true are ignored; keys with no such
    row disappear. Folding the condition into the aggregate (instead of a
    filter before it) keeps an expensive expression it depends on, such as a
    JSON parse, from being evaluated twice when the optimizer pushes the
    filter below the projection that computes it.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in list(order_by) + rest])
    one = F.lit(1)
    if only is not None:
        packed = F.when(only, packed)
        one = F.when(only, one)
    aggs = [F.max(packed).alias("_best")] + ([F.count(one).alias(count_as)] if count_as else [])
    out = df.groupBy(*keys).agg(*aggs)
    if only is not None:
        out = out.where(F.col("_best").isNotNull())
    cols = [F.col(k) for k in keys] + [F.col(f"_best.{c}").alias(c) for c in list(order_by) + rest]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols).select(*df.columns, *([count_as] if count_as else []))


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the row least by ``order_by`` (NULL sorts first)."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.min(F.struct(*[F.col(c) for c in list(order_by) + rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in list(order_by) + rest]).select(
        *df.columns
    )
