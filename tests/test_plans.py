"""Physical plans keep the properties the library relies on at scale."""

from __future__ import annotations

import pytest

from stovetop.plans import batch
from tests.conftest import tables_dir

PLAN_QUERIES = [
    "difficulty_report",
    "ingredient_difficulty_report",
    "site_difficulty_report",
    "enrich_records",
    "error_records",
    "bad_duration_values",
    "field_validation_report",
    "keyword_match_counts",
    "top_ingredient_lines",
    "json_scan",
    "dedupe_records",
    "latest_difficulty_report",
    "approx_distinct_ingredient_lines",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_worker(spark, name):
    plan = _plan(getattr(batch, name)(spark, tables_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_report_reads_two_columns_and_shuffles_only_grouped_rows(spark):
    df = batch.difficulty_report(spark, tables_dir("sf0.001"))
    text = _plan(df)
    assert "ReadSchema: struct<cookTime:string,prepTime:string>" in _formatted(spark, df)
    # One shuffle of distinct duration pairs and one of bands, each behind a partial aggregate.
    assert text.count("Exchange hashpartitioning") == 2 and "Exchange SinglePartition" not in text, text
    assert text.count("partial_count(1)") == 1 and "Join" not in text


def test_building_a_report_runs_no_job_and_scans_once(spark):
    spark.sparkContext.setJobGroup("building", "plans only")
    df = batch.ingredient_difficulty_report(spark, tables_dir("sf0.001"))
    text = _plan(df)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert text.count("FileScan") == 1


def test_keyword_filter_runs_before_enrichment(spark):
    text = batch.ingredient_filter(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert text.find("Filter") > text.find("Generate") >= 0  # on the scan's side of the parse


@pytest.mark.parametrize("name", ["json_scan", "unknown_field_report", "ingest_audit"])
def test_each_line_is_parsed_once(spark, name):
    df = getattr(batch, name)(spark, tables_dir("sf0.001"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_samples_are_per_task_top_k(spark):
    for df in (batch.error_sample(spark, tables_dir("sf0.001")), batch.top_ingredient_lines(spark, tables_dir("sf0.001"))):
        text = _plan(df)
        assert "TakeOrderedAndProject" in text, text


def test_feed_scan_shuffles_once_for_its_dedupe(spark):
    text = _plan(batch.json_scan(spark, tables_dir("sf0.001")))
    assert text.count("Exchange hashpartitioning") == 1, text
