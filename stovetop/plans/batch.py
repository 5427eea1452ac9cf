"""Named batch queries over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding the tables as
Parquet, and returns a DataFrame; nothing is collected.  Queries that write
(exports, reports, quarantines, merges) write under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stovetop.operators import catalog, dedupe, estimates, filters, groups, history, keywords, kitchen, lines, quality, repair, reports, similar, sketches
from stovetop.operators.enrich import enrich, with_difficulty
from stovetop.plans.jobs import run_kitchen_shopping_job, run_recipe_analysis_job, run_recipe_catalog_job, run_recipe_etl_job, run_recipe_search_job
from stovetop.session import observation, scratch_path
from stovetop.sources import json_lines
from stovetop.sources.filter_configs import DEFAULT_KEYWORD, valid_keywords, validate_configs
from stovetop.sources.parted import PartedTable
from stovetop.sources.sinks import read_report_csv, write_parquet, write_report_csv
from stovetop.sources.tables import RECORDS_SCHEMA, read_filters, read_json_lines, read_kitchen_recipes, read_records
from stovetop.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich(read_records(spark, tables_dir))


# --- the raw feed -----------------------------------------------------------


def json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_lines.json_scan(read_json_lines(spark, tables_dir))


def json_files_scan(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """The recipes of a JSON-lines text file, or of a folder of them; malformed lines go to ``quarantine``."""
    lines = json_lines.read_json_files(spark, path)
    _set_aside(spark, lines, quarantine)
    return json_lines.file_recipes(lines)


def json_quarantine(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Malformed lines of the landed feed, written to ``path``."""
    return _set_aside(spark, read_json_lines(spark, tables_dir), path)


def _set_aside(spark: SparkSession, lines: DataFrame, path: str | None) -> DataFrame:
    """Write the malformed ones of ``lines`` to ``path`` (default: a new scratch folder); the count is logged from the write itself."""
    bad = json_lines.json_quarantine(lines)
    seen = observation("malformed")
    path = path or scratch_path(spark, "quarantine")
    write_parquet(bad.observe(seen, F.count(F.lit(1)).alias("malformed")), path)
    log.warning("quarantined %d malformed lines to %s", seen.get["malformed"], path)
    return spark.read.parquet(path)


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_lines.ingest_audit(read_json_lines(spark, tables_dir))


def unknown_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_lines.unknown_field_report(read_json_lines(spark, tables_dir))


def filter_config_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_configs(read_filters(spark, tables_dir))


# --- enrichment and per-record columns -------------------------------------


def enrich_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _enriched(spark, tables_dir)


def duration_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duration_minutes_long(read_records(spark, tables_dir), wrap_days=True)


def duration_minutes_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duration_minutes_long(read_records(spark, tables_dir), wrap_days=False)


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.ingredient_lines(read_records(spark, tables_dir))


def difficulty_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_difficulty(_enriched(spark, tables_dir)).select("record_id", "total_cook_time", "difficulty")


def total_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _enriched(spark, tables_dir).select(
        "record_id",
        F.col("cookTimeProcessed.value").alias("cook_minutes"),
        F.col("prepTimeProcessed.value").alias("prep_minutes"),
        "total_cook_time",
    )


# --- filters ----------------------------------------------------------------


def ingredient_filter(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return enrich(filters.ingredient_filter(read_records(spark, tables_dir), keyword))


def ingredient_count(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    matched = filters.ingredient_filter(read_records(spark, tables_dir), keyword)
    return matched.agg(F.count(F.lit(1)).alias("matched")).select(F.lit(keyword).alias("keyword"), "matched")


def ingredient_match_lines(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return filters.ingredient_match_lines(read_records(spark, tables_dir), keyword)


def ingredient_line_words(spark: SparkSession, tables_dir: str, phrase: str = "ground beef") -> DataFrame:
    """Recipes where one single ingredient line holds all words of ``phrase``, with those lines."""
    found = filters.records_with_line(read_records(spark, tables_dir), filters.holds_words(phrase))
    return found.select("record_id", "name", "ingredients", "lines")


def threshold_filter(spark: SparkSession, tables_dir: str, value: int = 20) -> DataFrame:
    return filters.threshold_filter(_enriched(spark, tables_dir), "total_cook_time", value).select(
        "record_id", "total_cook_time"
    )


# --- bad records --------------------------------------------------------------


def error_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.error_records(_enriched(spark, tables_dir), "cookTime")


def error_records_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.error_records_all_columns(read_records(spark, tables_dir))


def error_sample(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return quality.error_sample(_enriched(spark, tables_dir), n)


def bad_duration_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bad_duration_values(read_records(spark, tables_dir))


def error_rate_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.error_rate_by_site(_enriched(spark, tables_dir))


def recrawl_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.recrawl_change_report(read_records(spark, tables_dir))


def site_error_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.site_error_trend(_enriched(spark, tables_dir))


def field_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.field_validation_report(read_records(spark, tables_dir))


def day_wrap_affected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.day_wrap_affected(read_records(spark, tables_dir))


def duration_quarantine(
    spark: SparkSession, tables_dir: str, clean_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Writes accepted rows to a clean table and rejected rows to a quarantine table, by default in
    new scratch folders whose paths are logged; returns the quarantine."""
    accepted, rejected = quality.duration_split(_enriched(spark, tables_dir))
    clean_path = clean_path or scratch_path(spark, "clean")
    quarantine_path = quarantine_path or scratch_path(spark, "duration-quarantine")
    log.info("clean recipes go to %s, the others to %s", clean_path, quarantine_path)
    write_parquet(accepted, clean_path)
    write_parquet(rejected, quarantine_path)
    return spark.read.parquet(quarantine_path)


def duration_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.repaired_durations(read_records(spark, tables_dir))


def cook_time_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cooking minutes for records whose own can't be read, learned from timed recipes."""
    estimator = estimates.fit_minutes(read_kitchen_recipes(spark, tables_dir))
    return estimates.estimated_cook_times(dedupe.dedupe_records(read_records(spark, tables_dir)), estimator)


def difficulty_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest band of records with an unreadable time, learned from timed recipes."""
    estimator = estimates.fit_bands(read_kitchen_recipes(spark, tables_dir))
    return estimates.estimated_bands(dedupe.dedupe_records(read_records(spark, tables_dir)), estimator)


# --- amounts and ingredients ----------------------------------------------------


def rescale_servings(spark: SparkSession, tables_dir: str, servings: int = 4) -> DataFrame:
    return kitchen.rescaled_lines(read_records(spark, tables_dir), servings)


def keyword_companions(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return kitchen.keyword_companions(read_kitchen_recipes(spark, tables_dir), keyword)


def similar_recipes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return similar.similar_recipes(read_kitchen_recipes(spark, tables_dir), k)


def published_time_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ("url", "fetched_at", "record_id", "site", "name", "cookTime", "prepTime")
    published = dedupe.latest_by_url(read_records(spark, tables_dir).select(*columns))
    return kitchen.published_time_check(published, read_kitchen_recipes(spark, tables_dir))


# --- reports ------------------------------------------------------------------


def difficulty_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.difficulty_report(read_records(spark, tables_dir))


def ingredient_difficulty_report(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return reports.difficulty_report(filters.ingredient_filter(read_records(spark, tables_dir), keyword))


def difficulty_report_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.difficulty_report_elapsed(read_records(spark, tables_dir))


def difficulty_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.difficulty_distribution(read_records(spark, tables_dir))


def daily_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_fetch_report(read_records(spark, tables_dir))


def site_difficulty_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.site_difficulty_report(read_records(spark, tables_dir))


def publish_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.publish_month_report(read_records(spark, tables_dir))


def top_ingredient_lines(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return lines.top_ingredient_lines(read_records(spark, tables_dir), k)


def report_csv_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the all-recipes report as one CSV file and reads it back."""
    path = scratch_path(spark, "report.csv")
    write_report_csv(reports.difficulty_report(read_records(spark, tables_dir)), path)
    return read_report_csv(spark, path)


def filtered_parquet_export(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Writes the enriched keyword matches as Parquet and reads them back."""
    path = scratch_path(spark, "ingredientsFiltered")
    write_parquet(ingredient_filter(spark, tables_dir, keyword), path)
    return spark.read.parquet(path)


# --- keyword configs ------------------------------------------------------------


def keyword_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.keyword_match_counts(read_records(spark, tables_dir), valid_keywords(read_filters(spark, tables_dir)))


def keyword_site_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.keyword_site_matrix(read_records(spark, tables_dir), valid_keywords(read_filters(spark, tables_dir)))


def multi_keyword_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keywords.multi_keyword_report(_enriched(spark, tables_dir), valid_keywords(read_filters(spark, tables_dir)))


# --- repeats and versions ------------------------------------------------------


def dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.dedupe_records(read_records(spark, tables_dir))


URL_TABLE_SCHEMA = T.StructType(
    [f for f in RECORDS_SCHEMA.fields if f.name == "url"] + [f for f in RECORDS_SCHEMA.fields if f.name != "url"]
)


def merge_records_by_url(spark: SparkSession, table_root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of records into the url-keyed table at ``table_root``; returns the new version.

    A url's row is replaced only by a later fetch (ties: larger record id),
    so merging a batch again, or batches in any split and order, changes
    nothing further.
    """
    table = VersionedTable(spark, table_root, URL_TABLE_SCHEMA)
    merged = dedupe.merge_latest(table.read(), batch.select(*URL_TABLE_SCHEMA.fieldNames()), "url", ["fetched_at", "record_id"])
    table.write(merged)
    return table.read()


def recipe_upsert_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the landed records into a new url-keyed table and returns it."""
    return merge_records_by_url(spark, scratch_path(spark, "recipes-by-url"), read_records(spark, tables_dir))


HISTORY_SCHEMA = T.StructType(
    [RECORDS_SCHEMA["url"], RECORDS_SCHEMA["fetched_at"], RECORDS_SCHEMA["record_id"], T.StructField("digest", T.BinaryType())]
    + [T.StructField("version", T.IntegerType()), T.StructField("valid_to", T.TimestampType()), T.StructField("fetches", T.LongType())]
    + [RECORDS_SCHEMA[c] for c in history.CONTENT]
)


def history_table(spark: SparkSession, table_root: str) -> PartedTable:
    return PartedTable(spark, table_root, HISTORY_SCHEMA, "url")


def merge_history(spark: SparkSession, table_root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of records, late ones included, into the page history at ``table_root``.

    Only the parts of the table that hold urls of the batch are rewritten.  Any split of
    records into batches, in any order and with repeats, gives the same history.
    """
    table = history_table(spark, table_root)
    table.merge(batch, history.history_rows)
    return table.read()


def recipe_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each recipe page: writes a new history table from one half of the landed
    records, merges the other half into it and returns its versions."""
    records, root = read_records(spark, tables_dir), scratch_path(spark, "recipe-history")
    for half in (0, 1):
        merge_history(spark, root, records.where(F.pmod("record_id", F.lit(2)) == half))
    return history.versions(history_table(spark, root).read())


def latest_difficulty_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Only these columns travel with each url's latest version.
    records = read_records(spark, tables_dir).select("url", "fetched_at", "record_id", "cookTime", "prepTime")
    return reports.difficulty_report_with_counts(dedupe.latest_by_url(records))


# --- jobs ---------------------------------------------------------------------------


def recipe_etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_recipe_etl_job(spark, tables_dir, scratch_path(spark, "etl-job"))


def recipe_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_recipe_analysis_job(spark, tables_dir, scratch_path(spark, "analysis-job"))


def recipe_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_recipe_catalog_job(spark, tables_dir, scratch_path(spark, "catalog-job"))


def kitchen_shopping_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_kitchen_shopping_job(spark, tables_dir, scratch_path(spark, "shopping-job"))


def recipe_search_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return run_recipe_search_job(spark, tables_dir, scratch_path(spark, "search-job"), k)


# --- duplicate groups and sketches ---------------------------------------------------


def duplicate_recipe_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.duplicate_recipe_groups(read_records(spark, tables_dir), spark)


def site_duplicate_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.site_duplicate_share(read_records(spark, tables_dir), spark)


def approx_distinct_ingredient_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_ingredient_lines(read_records(spark, tables_dir))


def approx_distinct_urls_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_urls_by_site(read_records(spark, tables_dir))


def approx_total_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_total_time_quantiles(_enriched(spark, tables_dir))


def approx_top_ingredient_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.frequent_ingredient_lines(read_records(spark, tables_dir))
