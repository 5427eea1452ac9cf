"""A Parquet table in parts, of which a merge rewrites only those it touches.

Rows are dealt to a fixed number of parts by a hash of their key.  A merge
reads the parts that hold keys of the batch and writes them as a new version;
a reader takes each part from the latest complete version that has it.  So the
files of untouched parts stay as they are, a merge that stops half way leaves
no trace, and merging the same batch again is always safe.

A table object that merges again and again deletes the folders that it wrote
itself and has replaced since, one merge later, so that readers under way can
finish.  What other runs wrote stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stovetop.sources.versioned import VersionedTable

PARTS = 64
FILES = 4


class PartedTable(VersionedTable):
    """``parts`` must stay the same for the lifetime of the table at ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, parts: int = PARTS) -> None:
        super().__init__(spark, root, schema)
        self.key, self.parts = key, parts
        self._own: set[str] = set()
        self._replaced: list[str] = []

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def part_paths(self) -> dict[int, str]:
        """The folder that holds the current rows of each part."""
        fs, jvm = self._fs()
        found = {}
        for version in self.versions():
            for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(self._path(version))):
                name = status.getPath().getName()
                if name.startswith("part="):
                    found[int(name.removeprefix("part="))] = f"{self._path(version)}/{name}"
        return found

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of the given parts, or of all."""
        paths = self.part_paths()
        wanted = [path for part, path in sorted(paths.items()) if parts is None or part in parts]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*wanted)

    def merge(self, batch: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the touched parts by ``merged(their rows, batch)``, which must keep every key they hold."""
        touched = {r[0] for r in batch.where(F.col(self.key).isNotNull()).select(self._part()).distinct().collect()}
        if not touched:
            return
        rows = merged(self.read(touched), batch).select(*self.schema.fieldNames()).withColumn("part", self._part())
        # A part's rows go to a few tasks, so it consists of a few files.
        dealt = rows.repartition("part", F.pmod(F.hash(*self.schema.fieldNames()[:3]), F.lit(FILES)))
        version, before = max(self.versions(), default=0) + 1, self.part_paths()
        dealt.write.mode("overwrite").partitionBy("part").parquet(self._path(version))
        fs, jvm = self._fs()
        for path in self._replaced:
            fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)
        self._replaced = [before[part] for part in touched if before.get(part) in self._own]
        self._own = (self._own | {f"{self._path(version)}/part={part}" for part in touched}) - set(self._replaced)
