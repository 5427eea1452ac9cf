"""Continuous versions of the recipe jobs over the landing feed.

Every job is a stream of classified lines (parsed in the JVM, repeated
landings dropped) handled by ``foreachBatch``.  Per batch it writes row
outputs (enriched recipes, quarantined lines, exports) and small partial sums
for its reports into ``batch=<id>`` folders.  A report is the sum of its
partials, so no aggregate state has to be kept by the stream, and a replayed
batch replaces its own earlier output.  Every job resumes from its checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stovetop.functions.bands import rounded_mean
from stovetop.functions.text import any_line_contains
from stovetop.operators.dedupe import latest_by_key
from stovetop.operators.enrich import enrich, with_difficulty
from stovetop.operators.reports import utc_date
from stovetop.sources.parted import PartedTable
from stovetop.sources.tables import RECIPE_FIELDS_SORTED
from stovetop.streaming.feed import (
    classified_lines,
    only_kind,
    read_batches,
    read_feed,
    remember_lines,
    run_to_end,
    unseen_lines,
    write_batch,
)

_STATUS = T.StructType([T.StructField("transform_status", T.StringType()), T.StructField("value", T.IntegerType())])
_LINE_COLUMNS = ["file_name", "line_no", "arrived_at", "fetched_at"]

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + [T.StructField(f, T.StringType()) for f in RECIPE_FIELDS_SORTED]
    + [
        T.StructField("ingredientsProcessed", T.ArrayType(T.StringType())),
        T.StructField("cookTimeProcessed", _STATUS),
        T.StructField("prepTimeProcessed", _STATUS),
        T.StructField("total_cook_time", T.IntegerType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("fetch_date", T.DateType()),
        T.StructField("difficulty", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("s", T.LongType()),
    ]
)

LATE_SCHEMA = T.StructType([T.StructField("late_lines", T.LongType())])

EXPORT_SCHEMA = T.StructType([f for f in ENRICHED_SCHEMA.fields if f.name not in ("arrived_at", "fetched_at")])

UPSERT_ORDER = ["fetched_at", "arrived_at", "file_name", "line_no"]
UPSERT_SCHEMA = T.StructType(
    [T.StructField("url", T.StringType())]
    + [f for f in ENRICHED_SCHEMA.fields if f.name in ("file_name", "line_no", "fetched_at")]
    + [T.StructField(f, T.StringType()) for f in RECIPE_FIELDS_SORTED if f != "url"]
    + [T.StructField("arrived_at", T.TimestampType())]
)


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its checkpoint and outputs, under one root folder."""

    root: str

    def _sub(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self._sub("checkpoint")

    @property
    def enriched(self) -> str:
        return self._sub("enriched")

    @property
    def quarantine(self) -> str:
        return self._sub("quarantine")

    @property
    def export(self) -> str:
        return self._sub("export")

    @property
    def partials(self) -> str:
        return self._sub("partials")

    @property
    def late(self) -> str:
        return self._sub("late")

    @property
    def seen(self) -> str:
        return self._sub("seen")

    @property
    def table(self) -> str:
        return self._sub("table")


def _recipes(batch: DataFrame) -> DataFrame:
    return enrich(only_kind(batch, "parsed").select(*_LINE_COLUMNS, *RECIPE_FIELDS_SORTED))


def _partials(recipes: DataFrame, report: str, by_day: bool = False) -> DataFrame:
    banded = with_difficulty(recipes).withColumn(
        "fetch_date", utc_date("fetched_at") if by_day else F.lit(None).cast("date")
    )
    sums = banded.groupBy("fetch_date", "difficulty").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_cook_time").cast("bigint").alias("s")
    )
    return sums.select(F.lit(report).alias("report"), "fetch_date", "difficulty", "n", "s")


def report_from_partials(partials: DataFrame, by_day: bool = False) -> DataFrame:
    """Roll partial sums up into ``report``, [``fetch_date``,] ``difficulty``, ``recipes``, ``avg_total_cooking_time``."""
    keys = ["report", "fetch_date", "difficulty"] if by_day else ["report", "difficulty"]
    totals = partials.groupBy(*keys).agg(F.sum("n").alias("recipes"), F.sum("s").alias("s"))
    return totals.select(*keys, "recipes", rounded_mean(F.col("s"), F.col("recipes")).alias("avg_total_cooking_time"))


def _for_each(batch: DataFrame, batch_id: int, out: StreamFolders, work) -> None:
    """Run ``work`` on the lines of a micro-batch that no earlier batch has processed.

    They are persisted, so the outputs read them without parsing again.
    """
    kept = unseen_lines(batch, out.seen, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if kept.count() > 0:
            work(kept)
            remember_lines(kept, out.seen, batch_id)
    finally:
        kept.unpersist()


# --- enriched ingest --------------------------------------------------------------


def run_enriched_ingest(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None):
    """Turn the feed into an enriched recipe table and a quarantine of malformed lines."""
    out = StreamFolders(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(kept: DataFrame) -> None:
            write_batch(_recipes(kept).select(*ENRICHED_SCHEMA.fieldNames()), out.enriched, batch_id)
            write_batch(only_kind(kept, "malformed").select(*QUARANTINE_SCHEMA.fieldNames()), out.quarantine, batch_id)

        _for_each(batch, batch_id, out, work)

    stream = classified_lines(read_feed(spark, landing_dir, max_files_per_trigger))
    return run_to_end(stream, handle, out.checkpoint)


def enriched_table(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, StreamFolders(root).enriched, ENRICHED_SCHEMA)


# --- running difficulty report ------------------------------------------------------------


def run_difficulty_report(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None):
    """Keep the all-recipes difficulty report current as lines arrive."""
    out = StreamFolders(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _for_each(batch, batch_id, out, lambda kept: write_batch(_partials(_recipes(kept), "all"), out.partials, batch_id))

    stream = classified_lines(read_feed(spark, landing_dir, max_files_per_trigger))
    return run_to_end(stream, handle, out.checkpoint)


def difficulty_report_now(spark: SparkSession, root: str) -> DataFrame:
    """``difficulty``, ``recipes``, ``avg_total_cooking_time`` over everything processed so far."""
    partials = read_batches(spark, StreamFolders(root).partials, PARTIALS_SCHEMA)
    return report_from_partials(partials).select("difficulty", "recipes", "avg_total_cooking_time")


# --- daily report with a lateness cut ---------------------------------------------------


def run_daily_report_late(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    allowed_lateness_hours: int = 48,
    max_files_per_trigger: int | None = None,
):
    """Daily counts by fetch day, dropping lines that arrive too long after their fetch.

    A line is late when ``arrived_at > fetched_at + allowed lateness``; late
    lines are counted per batch and left out of the report.  The rule looks
    only at the line itself, so the result does not depend on batching.
    """
    out = StreamFolders(root)
    lateness = F.expr(f"INTERVAL {int(allowed_lateness_hours)} HOURS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(kept: DataFrame) -> None:
            recipes = _recipes(kept)
            late = F.col("arrived_at") > F.col("fetched_at") + lateness
            write_batch(recipes.agg(F.count(F.when(late, 1)).alias("late_lines")), out.late, batch_id)
            write_batch(_partials(recipes.where(~late), "daily", by_day=True), out.partials, batch_id)

        _for_each(batch, batch_id, out, work)

    stream = classified_lines(read_feed(spark, landing_dir, max_files_per_trigger))
    return run_to_end(stream, handle, out.checkpoint)


def daily_report_now(spark: SparkSession, root: str) -> DataFrame:
    partials = read_batches(spark, StreamFolders(root).partials, PARTIALS_SCHEMA)
    return report_from_partials(partials, by_day=True).select(
        "fetch_date", "difficulty", "recipes", "avg_total_cooking_time"
    )


def late_lines_so_far(spark: SparkSession, root: str) -> int:
    counts = read_batches(spark, StreamFolders(root).late, LATE_SCHEMA)
    return counts.agg(F.coalesce(F.sum("late_lines"), F.lit(0))).first()[0]


# --- latest version per url ------------------------------------------------------------------


def url_table(spark: SparkSession, root: str) -> PartedTable:
    return PartedTable(spark, StreamFolders(root).table, UPSERT_SCHEMA, "url")


def latest_versions(current: DataFrame, rows: DataFrame) -> DataFrame:
    return latest_by_key(current.unionByName(rows), "url", UPSERT_ORDER)


def run_upsert_by_url(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None):
    """Merge each batch into a url-keyed table; a late, older version never replaces a newer one.

    A merge is one partially aggregated ``max`` per url over the batch and those parts of the
    table that hold its urls; other parts stay as they are.  A replayed batch merges again what
    is there already, which changes nothing.
    """
    out, table = StreamFolders(root), url_table(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(kept: DataFrame) -> None:
            rows = only_kind(kept, "parsed").where(F.col("url").isNotNull()).select(*UPSERT_SCHEMA.fieldNames())
            table.merge(rows, latest_versions)

        _for_each(batch, batch_id, out, work)

    stream = classified_lines(read_feed(spark, landing_dir, max_files_per_trigger))
    return run_to_end(stream, handle, out.checkpoint)


def url_table_now(spark: SparkSession, root: str) -> DataFrame:
    return url_table(spark, root).read().drop("arrived_at")


# --- the main job, continuously ----------------------------------------------------------------


def run_recipe_etl(
    spark: SparkSession, landing_dir: str, root: str, keyword: str, max_files_per_trigger: int | None = None
):
    """Parse, quarantine, enrich, export keyword matches and keep both reports current."""
    out = StreamFolders(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(kept: DataFrame) -> None:
            write_batch(only_kind(kept, "malformed").select(*QUARANTINE_SCHEMA.fieldNames()), out.quarantine, batch_id)
            recipes = _recipes(kept)
            matching = recipes.where(any_line_contains(F.col("ingredients"), keyword))
            write_batch(matching.select(*EXPORT_SCHEMA.fieldNames()), out.export, batch_id)
            both = _partials(recipes, "all").unionByName(_partials(matching, "filtered"))
            write_batch(both, out.partials, batch_id)

        _for_each(batch, batch_id, out, work)

    stream = classified_lines(read_feed(spark, landing_dir, max_files_per_trigger))
    return run_to_end(stream, handle, out.checkpoint)


def etl_reports_now(spark: SparkSession, root: str) -> DataFrame:
    partials = read_batches(spark, StreamFolders(root).partials, PARTIALS_SCHEMA)
    return report_from_partials(partials).select("report", "difficulty", "avg_total_cooking_time")


def etl_export_now(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, StreamFolders(root).export, EXPORT_SCHEMA)
