"""The end-to-end batch jobs.

Two run over the landed JSON-lines feed.  The main job reads the filter keyword from a config, parses and quarantines
the landed lines, enriches the recipes, logs bad cook times, exports the
matching recipes as Parquet and writes the all-recipes and matching-recipes
difficulty reports as single CSV files.  The ad hoc job takes the keyword
directly, prints the matching count and writes no Parquet.  The catalogue job
turns landed records into a clean table of recipes and a quarantine, the shopping
job adds up what test kitchens needed, and the search job answers saved keywords
from a word index.

Parsed recipes are deduplicated once (one shuffle) and persisted for the
job's few actions; both reports come from one aggregation that computes the
all-recipes and matching-recipes figures side by side.  Every output folder
is replaced, so a rerun after a stop never appends.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stovetop.functions.bands import rounded_mean
from stovetop.functions.text import any_line_contains, is_blank
from stovetop.operators.catalog import judged, merged_recipes
from stovetop.operators.dedupe import latest_by_url
from stovetop.operators.enrich import enrich, with_difficulty
from stovetop.operators.search import best_matches, searchable, word_index
from stovetop.operators.shopping import measured_lines, monthly_needs
from stovetop.session import observation
from stovetop.sources.filter_configs import DEFAULT_KEYWORD, resolve_keyword, valid_keywords
from stovetop.sources.json_lines import read_json_files, with_json_fields
from stovetop.sources.sinks import write_parquet, write_report_csv
from stovetop.sources.tables import RECIPE_FIELDS_SORTED, read_filters, read_json_lines, read_kitchen_recipes, read_records

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutputs:
    """Output folders of a job run."""

    root: str

    @property
    def report_all(self) -> str:
        return f"{self.root}/report.csv"

    @property
    def report_filtered(self) -> str:
        return f"{self.root}/reportFiltered.csv"

    @property
    def filtered_parquet(self) -> str:
        return f"{self.root}/ingredientsFiltered"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each distinct (file_name, line_no) once, with ``line_kind`` and the nine fields.

    Only malformed lines keep their raw text (for the quarantine); parsed
    lines carry their fields instead, so the dedupe shuffle moves each line's
    content once.
    """
    return _classified(lines).dropDuplicates(["file_name", "line_no"])


def _classified(lines: DataFrame) -> DataFrame:
    classified = with_json_fields(lines.select("file_name", "line_no", "line"))
    return classified.withColumn("line", F.when(F.col("line_kind") == "malformed", F.col("line")))


def _job_lines(spark: SparkSession, tables_dir: str | None, input_path: str | None) -> DataFrame:
    """The classified lines of the landed feed, or of the text files at ``input_path``."""
    if input_path is None:
        return classify_lines(read_json_lines(spark, tables_dir))
    return _classified(read_json_files(spark, input_path))


def quarantine_lines(classified: DataFrame, path: str) -> int:
    """Write malformed lines to ``path`` (replacing it) and return how many there were."""
    bad = classified.where(F.col("line_kind") == "malformed").select("file_name", "line_no", "line")
    seen = observation("quarantine")
    write_parquet(bad.observe(seen, F.count(F.lit(1)).alias("malformed")), path)
    count = seen.get["malformed"]
    log.warning("quarantined %d malformed lines to %s", count, path)
    return count


def both_reports(recipes: DataFrame, keyword: str) -> DataFrame:
    """``report`` ('all' or 'filtered'), ``difficulty``, ``recipes``, ``avg_total_cooking_time``.

    One aggregation computes both reports: each band's totals over all
    recipes and over the keyword matches.
    """
    banded = with_difficulty(recipes).withColumn("match", F.coalesce(any_line_contains(F.col("ingredients"), keyword), F.lit(False)))
    t = F.col("total_cook_time")
    sums = banded.groupBy("difficulty").agg(
        F.count(F.lit(1)).alias("all_n"),
        F.sum(t).alias("all_sum"),
        F.count(F.when(F.col("match"), 1)).alias("match_n"),
        F.sum(F.when(F.col("match"), t)).alias("match_sum"),
    )
    reports = F.array(
        F.struct(F.lit("all").alias("report"), F.col("all_n").alias("n"), F.col("all_sum").alias("s")),
        F.struct(F.lit("filtered").alias("report"), F.col("match_n").alias("n"), F.col("match_sum").alias("s")),
    )
    flat = sums.select("difficulty", F.inline(reports)).where(F.col("n") > 0)
    return flat.select(
        "report", "difficulty", F.col("n").alias("recipes"), rounded_mean(F.col("s"), F.col("n")).alias("avg_total_cooking_time")
    )


def _log_cook_time_errors(recipes: DataFrame, n: int) -> None:
    """Log up to ``n`` recipes whose cookTime could not be read, in feed order."""
    errors = recipes.where(F.col("cookTimeProcessed.transform_status") == "ERROR")
    for row in errors.orderBy("file_name", "line_no").select("name", "cookTime").limit(n).collect():
        log.error("bad cookTime %r in %r", row["cookTime"], row["name"])


def _show_cook_time_errors(recipes: DataFrame, n: int) -> None:
    """Print up to ``n`` recipes whose cookTime could not be read, as a table, in feed order."""
    errors = recipes.where(F.col("cookTimeProcessed.transform_status") == "ERROR").orderBy("file_name", "line_no")
    errors.select("name", "cookTime", "cookTimeProcessed").show(n, truncate=False)


REPORT_ROWS_SCHEMA = "report string, difficulty string, avg_total_cooking_time double, recipes bigint"


def _write_reports(spark: SparkSession, reports: DataFrame, outputs: JobOutputs) -> DataFrame:
    """Write the 'all' and 'filtered' reports as one CSV file each and return their rows.

    A report has at most one row per band, so the six rows are gathered once
    and both files are written from them.
    """
    rows = [(r["report"], r["difficulty"], r["avg_total_cooking_time"], r["recipes"]) for r in reports.collect()]
    written = spark.createDataFrame(rows, REPORT_ROWS_SCHEMA)
    for name, path in (("all", outputs.report_all), ("filtered", outputs.report_filtered)):
        write_report_csv(written.where(F.col("report") == name).select("difficulty", "avg_total_cooking_time"), path)
    return written


def run_recipe_etl_job(
    spark: SparkSession, tables_dir: str | None, output_root: str, filter_id: int | None = None,
    input_path: str | None = None, keyword: str | None = None,
) -> DataFrame:
    """The main job; returns the rows of the two written reports.

    Columns ``report``, ``difficulty``, ``avg_total_cooking_time``.  An
    invalid config raises before anything is written.  ``input_path`` names a
    JSON-lines text file, or a folder of them, to read instead of the landed
    feed, and ``keyword`` replaces the config; with both, ``tables_dir`` is not
    read and may be None.
    """
    if keyword is None:
        keyword = resolve_keyword(spark, tables_dir, filter_id)
    outputs = JobOutputs(output_root)
    classified = _job_lines(spark, tables_dir, input_path).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine_lines(classified, outputs.quarantine)
        recipes = enrich(classified.where(F.col("line_kind") == "parsed").select("file_name", "line_no", *RECIPE_FIELDS_SORTED))
        _log_cook_time_errors(recipes, 100)
        export = recipes.where(any_line_contains(F.col("ingredients"), keyword)).drop("file_name", "line_no")
        write_parquet(export, outputs.filtered_parquet)
        reports = _write_reports(spark, both_reports(recipes, keyword), outputs)
    finally:
        classified.unpersist()
    return reports.select("report", "difficulty", "avg_total_cooking_time")


def run_recipe_analysis_job(
    spark: SparkSession, tables_dir: str | None, output_root: str, keyword: str = DEFAULT_KEYWORD, input_path: str | None = None
) -> DataFrame:
    """The ad hoc job; returns the written reports plus a 'count' row.

    Columns ``report``, ``difficulty``, ``avg_total_cooking_time``,
    ``recipes``.  The 'count' row holds the number of matching recipes.
    ``input_path`` is as in :func:`run_recipe_etl_job`.
    """
    outputs = JobOutputs(output_root)
    classified = _job_lines(spark, tables_dir, input_path).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        recipes = enrich(classified.where(F.col("line_kind") == "parsed").select("file_name", "line_no", *RECIPE_FIELDS_SORTED))
        _show_cook_time_errors(recipes, 20)
        reports = _write_reports(spark, both_reports(recipes, keyword), outputs)
    finally:
        classified.unpersist()
    matched = sum(r["recipes"] for r in reports.where(F.col("report") == "filtered").select("recipes").collect())
    print(f"recipes matching {keyword!r}: {matched}")
    count_row = spark.createDataFrame([("count", None, None, matched)], REPORT_ROWS_SCHEMA)
    return reports.unionByName(count_row)


def run_recipe_catalog_job(spark: SparkSession, tables_dir: str, output_root: str) -> DataFrame:
    """Write the recipe catalogue and the candidates set aside, and return the catalogue.

    Candidates are the current versions of all pages.  ``output_root`` gets two tables, ``catalog``
    and ``setAside`` (candidates with their ``reasons``); each run replaces both.
    """
    candidates = judged(latest_by_url(read_records(spark, tables_dir))).persist(StorageLevel.MEMORY_AND_DISK)
    aside = candidates.where(F.size("reasons") > 0).select("record_id", "site", "url", "fetched_at", "name", "ingredients", "cookTime", "prepTime", "reasons")
    seen = observation("aside")
    try:
        write_parquet(aside.observe(seen, F.count(F.lit(1)).alias("n")), f"{output_root}/setAside")
        log.warning("set %d recipes aside in %s/setAside", seen.get["n"], output_root)
        write_parquet(merged_recipes(candidates.where(F.size("reasons") == 0)), f"{output_root}/catalog")
    finally:
        candidates.unpersist()
    return spark.read.parquet(f"{output_root}/catalog")


def run_kitchen_shopping_job(spark: SparkSession, tables_dir: str, output_root: str) -> DataFrame:
    """Write what the test kitchens needed of each ingredient per month, and return it.

    ``output_root`` gets two tables, ``needs`` and ``setAside`` (lines without an amount or an
    ingredient, blank ones left out); each run replaces both.
    """
    lines = measured_lines(read_kitchen_recipes(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    able = F.col("quantity").isNotNull() & (F.col("ingredient") != "")
    seen = observation("lines")
    try:
        aside = lines.where(~able & ~is_blank(F.col("line"))).select("recipe_id", "line")
        write_parquet(aside.observe(seen, F.count(F.lit(1)).alias("n")), f"{output_root}/setAside")
        log.warning("set %d ingredient lines aside in %s/setAside", seen.get["n"], output_root)
        write_parquet(monthly_needs(lines.where(able)), f"{output_root}/needs")
    finally:
        lines.unpersist()
    return spark.read.parquet(f"{output_root}/needs")


def run_recipe_search_job(spark: SparkSession, tables_dir: str, output_root: str, k: int = 10) -> DataFrame:
    """Index the words of all current recipes, and return the ``k`` best for every saved keyword.

    ``output_root`` gets two tables, ``documents`` and ``wordIndex``; each run replaces both, and
    keywords are answered from them.
    """
    recipes = read_records(spark, tables_dir).select("url", "fetched_at", "record_id", "name", "ingredients")
    write_parquet(searchable(latest_by_url(recipes)), f"{output_root}/documents")
    documents = spark.read.parquet(f"{output_root}/documents")
    write_parquet(word_index(documents), f"{output_root}/wordIndex")
    return best_matches(spark.read.parquet(f"{output_root}/wordIndex"), documents, valid_keywords(read_filters(spark, tables_dir)), k)
