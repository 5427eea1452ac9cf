"""A Parquet table kept as numbered versions under one folder.

Spark cannot overwrite a folder it is reading from, so a merge writes the
new state as the next version (``v00000001``, ``v00000002``, ...) and readers
take the highest complete one.  A version counts as complete once Spark's
``_SUCCESS`` marker is in it, so a write stopped half way is ignored and the
next merge simply writes that number again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), jvm

    def versions(self) -> list[int]:
        """Numbers of the complete versions, ascending."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    found.append(int(name[1:]))
        return sorted(found)

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def read(self) -> DataFrame:
        """The latest complete version, or an empty table."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(versions[-1]))

    def read_before(self, version: int) -> DataFrame:
        """The latest complete version numbered below ``version``, or an empty table."""
        earlier = [v for v in self.versions() if v < version]
        if not earlier:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(earlier[-1]))

    def write_version(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as version ``version``, replacing an earlier attempt at it."""
        df.write.mode("overwrite").parquet(self._path(version))

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        versions = self.versions()
        version = (versions[-1] + 1) if versions else 1
        df.write.mode("overwrite").parquet(self._path(version))
        return version
