"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.stored import checkpointed


def components(links: DataFrame) -> DataFrame:
    """Component of each linked node: node, component (its smallest node).

    ``links`` has a and b (long). Each round hangs every node under its smallest neighbour and
    then under that one's own label, so long chains take few rounds. Rounds are checkpointed.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = checkpointed(both)
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).select("node", F.least("node", "component").alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearest = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        up = labels.select(F.col("node").alias("new"), F.col("component").alias("up"))
        stepped = checkpointed(nearest.join(up, "new").select("node", "old", F.least("new", "up").alias("component")))
        labels = stepped.select("node", "component")
        if not stepped.where(F.col("old") != F.col("component")).limit(1).count():
            return labels
