"""The landing feed as a stream, and idempotent per-batch outputs.

The crawler lands its JSON lines as Parquet files with the feed's schema
(``file_name``, ``line_no``, ``arrived_at``, ``fetched_at``, ``line``) in one
landing folder.  A stream reads new files in arrival order and parses each line
in the JVM.  A line may land again at any time: :func:`unseen_lines` keeps the
keys of processed lines by arrival day and drops those that are known.  Copies
of a line share their arrival time, so only the days of a batch are looked up,
and no line is lost however late its file lands.

Streaming outputs are written by ``foreachBatch`` into one sub-folder per
micro-batch id, replaced on every attempt.  Spark replays a failed batch with
the same id and the same rows, so a rerun overwrites its own earlier attempt
and nothing is lost or written twice; together with the checkpoint this gives
exactly-once outputs across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stovetop.operators.reports import utc_date
from stovetop.sources.json_lines import with_json_fields
from stovetop.sources.tables import JSON_LINES_SCHEMA

LINE_KEY = ["file_name", "line_no"]
TASKS_PER_DAY = 8
SEEN_SCHEMA = "file_name string, line_no bigint, batch bigint, arrival_day date"


def read_feed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed feed files, oldest first."""
    reader = spark.readStream.schema(JSON_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def classified_lines(feed: DataFrame) -> DataFrame:
    """Every landed line with ``line_kind`` and the nine fields."""
    return with_json_fields(feed)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:010d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as ``root/batch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All micro-batch folders under ``root`` as one table (without the batch column)."""
    names = [f.name for f in schema.fields]
    try:
        return spark.read.schema(schema).parquet(root).select(*names)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":  # no batch has written here yet
            return spark.createDataFrame([], schema)
        raise


def unseen_lines(batch: DataFrame, seen_root: str, batch_id: int) -> DataFrame:
    """Each line of a micro-batch once, without those that earlier batches have processed.

    Keys of this batch and later ones don't count, so a replayed batch gives the same lines.
    """
    dated = batch.withColumn("arrival_day", utc_date("arrived_at"))
    days = [r["arrival_day"] for r in dated.select("arrival_day").distinct().collect()]
    once = dated.dropDuplicates(LINE_KEY)
    try:
        seen = batch.sparkSession.read.schema(SEEN_SCHEMA).parquet(seen_root)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":  # the first batch
            return once
        raise
    earlier = seen.where((F.col("batch") < batch_id) & F.col("arrival_day").isin(days))
    return once.join(earlier.select(*LINE_KEY), LINE_KEY, "left_anti")


def remember_lines(lines: DataFrame, seen_root: str, batch_id: int) -> None:
    """Keep the keys of a batch's lines by arrival day, replacing an earlier attempt.

    A day's keys go to a few tasks, so a busy day needs no large one and a quiet day few files.
    """
    share = F.pmod(F.hash(*LINE_KEY), F.lit(TASKS_PER_DAY))
    keys = lines.select(*LINE_KEY, "arrival_day").repartition("arrival_day", share)
    keys.write.mode("overwrite").partitionBy("arrival_day").parquet(batch_path(seen_root, batch_id))


def run_to_end(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None
) -> StreamingQuery:
    """Process everything available now, in as many batches as the source allows, then stop.

    A later call with the same checkpoint resumes after the last committed
    batch.  Returns the finished query (its ``recentProgress`` holds metrics).
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def only_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.where(F.col("line_kind") == kind)
