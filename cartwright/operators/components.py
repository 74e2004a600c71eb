"""Groups of rows that belong together through shared values, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.sources.workspace import Workspace


def connected(members: DataFrame, ws: Workspace) -> DataFrame:
    """The group of each id: id, group (its smallest id).

    ``members`` has id and value (NULL values link nothing). Ids are never paired with each other: in each round every value takes
    the smallest group among its ids, and every id the smallest among its values. A group then also takes over
    the group that its own smallest id has moved to, so that long chains need few rounds. A value that very many ids share is
    reduced before the shuffle. The state of each round is stored.
    """
    links = ws.materialize(members.where("id IS NOT NULL AND value IS NOT NULL").select("id", "value").distinct(), "links")
    groups = ws.materialize(members.where("id IS NOT NULL").select("id", F.col("id").alias("group")).distinct(), "groups")
    while True:
        least = links.join(groups, "id").groupBy("value").agg(F.min("group").alias("least"))
        near = links.join(least, "value").groupBy("id").agg(F.min("least").alias("near"))
        near = groups.join(near, "id", "left").select("id", F.col("group").alias("before"), F.least("group", "near").alias("near"))
        # What the group's own head has found in this round leads further.
        heads = near.select(F.col("id").alias("head"), F.col("near").alias("further"))
        moved = near.join(heads, F.col("near") == F.col("head")).select("id", "before", F.least("near", "further").alias("group"))
        moved = ws.materialize(moved, "groups")
        groups = moved.select("id", "group")
        if moved.where("before != group").isEmpty():
            return groups
