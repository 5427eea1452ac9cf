"""Shared scratch space for checkpoints and intermediate tables.

Iterative jobs cut their lineage by checkpointing, and the (spark, folder)
entry points write their outputs somewhere before reading them back.  Both
use the folder the cluster names in ``spark.checkpoint.dir``, which must be
visible to every executor.  Only a local-mode session without that setting
gets a fresh temporary folder of its own, since there the driver's disk is
the only disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up on the SparkContext.

    Raises ``RuntimeError`` on a cluster that names none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="stovetop-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


class Scratch:
    """Intermediate tables of one computation, written to the shared checkpoint folder.

    Writing a table cuts its lineage, so a lost executor costs no more than the
    step under way.  ``drop`` frees the disk of tables that nothing reads any more.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._saved: list[tuple[DataFrame, str]] = []

    def save(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` to a new folder and return it as read from there."""
        path = scratch_path(self.spark, name)
        frame.write.parquet(path)
        table = self.spark.read.schema(frame.schema).parquet(path)
        self._saved.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the folders of tables that this object saved; others are left alone."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for table, text in self._saved:
            if any(table is x for x in tables):
                path = jvm.org.apache.hadoop.fs.Path(text)
                path.getFileSystem(conf).delete(path, True)
        self._saved = [x for x in self._saved if not any(x[0] is t for t in tables)]


def observation(name: str) -> Observation:
    """A metrics observation with a unique name, so concurrent queries never share one."""
    return Observation(f"{name}-{uuid.uuid4().hex}")
