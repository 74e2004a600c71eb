"""Where intermediate and published tables are written.

Tables go under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), so they survive the loss of any executor and cut
long lineages. Every run writes into a fresh sub-folder and every write gets a
new path, so a plan never overwrites the files it is reading.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, as the session names it.

    Falls back to the SparkContext's checkpoint folder. Only a local session
    without either setting gets a fresh temporary folder; a cluster session
    without one is an error, since a machine-local folder would lose data.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="cartwright-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder in whatever file system holds it. Callers pass only folders that they wrote themselves."""
    jvm = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm)


class Workspace:
    """A run folder under the shared root, handing out fresh table paths."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        base = root.rstrip("/") if root else workspace_root(spark)
        self.root = f"{base}/cartwright-run-{uuid.uuid4().hex[:12]}"
        self._n = 0

    def path(self, name: str) -> str:
        """A new, unused path for a table called ``name``."""
        self._n += 1
        return f"{self.root}/{self._n:04d}-{name}"

    def materialize(self, df: DataFrame, name: str, cluster_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` to a new path and return the table read back.

        The returned DataFrame has a short lineage (a Parquet scan), so later
        plans neither recompute ``df`` nor depend on executors that held it.
        """
        p = self.path(name)
        if cluster_by:
            # Without a number of its own, Spark sizes the files by the data.
            df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by).write.parquet(p)
        else:
            df.write.parquet(p)
        # The schema is known, so reading back needs no pass over the file footers.
        return self.spark.read.schema(df.schema).parquet(p)

    def checkpoint_path(self, name: str) -> str:
        """A new folder for a streaming query's checkpoint."""
        return self.path(f"{name}-checkpoint")
