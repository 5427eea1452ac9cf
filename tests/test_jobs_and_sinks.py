"""The batch jobs, the sinks and the filter configs, on made-up rows and the test tables."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from stovetop.operators.filters import ingredient_filter, ingredient_match_lines
from stovetop.operators.keywords import keyword_match_counts
from stovetop.operators.reports import difficulty_report
from stovetop.operators.enrich import enrich
from stovetop.plans.jobs import JobOutputs, run_recipe_analysis_job, run_recipe_etl_job
from stovetop.sources.filter_configs import InvalidConfigError, resolve_keyword, validate_configs
from stovetop.sources.sinks import read_report_csv, write_report_csv
from stovetop.sources.tables import RECIPE_FIELDS_SORTED
from tests.conftest import tables_dir


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _records(spark, rows):
    return spark.createDataFrame(rows, "record_id bigint, name string, ingredients string, cookTime string, prepTime string")


def test_ingredient_filter_edges(spark):
    # Made-up recipes covering the matching rules.
    rows = [
        (1, "a", "1 pound Ground Beef\n salt", "PT5M", "PT5M"),
        (2, "b", "2 cups BEEF Broth", "PT5M", "PT5M"),
        (3, "c", "2 Beefsteak Tomatoes", "PT5M", "PT5M"),
        (4, "Beef Stew", "1 tsp bee\nf", "PT5M", "PT5M"),  # title only, and split across lines
        (5, "e", None, "PT5M", "PT5M"),
        (6, "f", "1 cup 50% cream", "PT5M", "PT5M"),
        (7, "g", "", "PT5M", "PT5M"),
    ]
    df = _records(spark, rows)

    def ids(keyword):
        return sorted(r.record_id for r in ingredient_filter(df, keyword).collect())

    assert ids("beef") == [1, 2, 3]
    assert ids("BEEF") == [1, 2, 3]
    assert ids("%") == [6]
    assert ids(".") == []
    assert ids("") == [1, 2, 3, 4, 6, 7]
    assert ids("bee\nf") == []
    lines = sorted((r.record_id, r.line_no) for r in ingredient_match_lines(df, "beef").collect())
    assert lines == [(1, 1), (2, 1), (3, 1)]


def test_report_rounding_and_bands(spark):
    # Made-up totals on the band edges, and a mean of exactly 19.625.
    rows = [(i, "r", "x", f"PT{m}M", "PT") for i, m in enumerate([0, 29, 30, 60, 61, 19, 20, 20, 19, 20, 20, 19, 20])]
    report = {r.difficulty: r.avg_total_cooking_time for r in difficulty_report(enrich(_records(spark, rows))).collect()}
    assert report["medium"] == 45.0 and report["hard"] == 61.0
    assert report["easy"] == round((0 + 29 + 19 + 20 + 20 + 19 + 20 + 20 + 19 + 20) / 10, 2)
    odd = [(i, "r", "x", f"PT{m}M", "PT") for i, m in enumerate([19, 20, 20, 19, 20, 20, 19, 20])]
    assert difficulty_report(enrich(_records(spark, odd))).first().avg_total_cooking_time == 19.63


def test_report_csv_is_one_ordered_file(spark, scratch_dir):
    rows = [(1, "r", "x", "PT90M", "PT"), (2, "r", "x", "PT5M", "PT"), (3, "r", "x", "PT45M", "PT")]
    path = os.path.join(scratch_dir, "report.csv")
    report = difficulty_report(enrich(_records(spark, rows)))
    for _ in range(2):
        write_report_csv(report, path)
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1
    assert open(files[0]).read().splitlines() == ["difficulty,avg_total_cooking_time", "easy,5.0", "medium,45.0", "hard,90.0"]
    empty = os.path.join(scratch_dir, "empty.csv")
    write_report_csv(report.where(F.lit(False)), empty)
    assert read_report_csv(spark, empty).count() == 0
    assert [open(f).read() for f in glob.glob(f"{empty}/part-*.csv")] == ["difficulty,avg_total_cooking_time\n"]


def test_filter_configs(spark):
    configs = validate_configs(
        spark.read.parquet(os.path.join(tables_dir("sf0.01"), "ingredient_filters.parquet"))
    ).collect()
    by_name = {r.config_name: r for r in configs}
    assert by_name["default"].keyword == "beef" and by_name["default"].valid
    assert by_name["cfg-003"].keyword == "  beef "
    assert by_name["cfg-014"].keyword == "pork\nchops"
    assert by_name["cfg-015"].keyword == "" and by_name["cfg-015"].valid
    for bad in ("cfg-032", "cfg-033", "cfg-034", "cfg-035", "cfg-036", "cfg-037", "cfg-038", "cfg-039"):
        assert not by_name[bad].valid and by_name[bad].keyword is None
    assert resolve_keyword(spark, tables_dir("sf0.01")) == "beef"
    with pytest.raises(InvalidConfigError):
        resolve_keyword(spark, tables_dir("sf0.01"), filter_id=1266)


def test_keyword_counts_match_single_filters(spark):
    tables = tables_dir("sf0.01")
    records = spark.read.parquet(os.path.join(tables, "recipe_records.parquet"))
    words = spark.createDataFrame(
        [(1, "a", "beef"), (2, "b", "BEEF"), (3, "c", ""), (4, "d", "pork\nchops"), (5, "e", "zzz-none")],
        "filter_id bigint, config_name string, keyword string",
    )
    got = {r.filter_id: r.matched for r in keyword_match_counts(records, words).collect()}
    for fid, kw in [(1, "beef"), (3, ""), (4, "pork\nchops"), (5, "zzz-none")]:
        assert got[fid] == ingredient_filter(records, kw).count()
    assert got[1] == got[2]
    assert got[3] == records.where(F.col("ingredients").isNotNull()).count()


def test_etl_job_outputs(spark, scratch_dir):
    tables = tables_dir("sf0.01")
    root = os.path.join(scratch_dir, "etl")
    first = sorted(run_recipe_etl_job(spark, tables, root).collect())
    second = sorted(run_recipe_etl_job(spark, tables, root).collect())
    assert first == second and {r.report for r in first} == {"all", "filtered"}
    out = JobOutputs(root)
    exported = spark.read.parquet(out.filtered_parquet)
    assert "difficulty" not in exported.columns and "total_cook_time" in exported.columns
    assert len(glob.glob(f"{_local(out.report_all)}/part-*.csv")) == 1
    assert spark.read.parquet(out.quarantine).count() > 0
    analysis = {(r.report, r.difficulty): r for r in run_recipe_analysis_job(spark, tables, os.path.join(scratch_dir, "adhoc")).collect()}
    filtered = sum(r.recipes for (rep, _), r in analysis.items() if rep == "filtered")
    assert analysis[("count", None)].recipes == filtered == exported.count()


def test_url_merge_is_idempotent_and_order_free(spark, scratch_dir):
    from stovetop.plans.batch import merge_records_by_url
    from stovetop.sources.tables import read_records

    records = read_records(spark, tables_dir("odd"))
    whole = os.path.join(scratch_dir, "whole")
    once = sorted(merge_records_by_url(spark, whole, records).collect())
    again = sorted(merge_records_by_url(spark, whole, records).collect())
    assert once == again
    split = os.path.join(scratch_dir, "split")
    late_first = records.where(F.col("fetched_at") >= "2025-01-01")
    early_after = records.where(F.col("fetched_at") < "2025-01-01")
    merge_records_by_url(spark, split, late_first)
    assert sorted(merge_records_by_url(spark, split, early_after).collect()) == once


def test_command_line_runs_both_jobs(spark, scratch_dir, capsys):
    from stovetop.__main__ import main

    tables = tables_dir("sf0.001")
    main(["adhoc", "--tables", tables, "--output", os.path.join(scratch_dir, "adhoc"), "--keyword", "beef"])
    main(["etl", "--tables", tables, "--output", os.path.join(scratch_dir, "etl")])
    printed = capsys.readouterr().out
    assert "'report': 'count'" in printed and "'report': 'filtered'" in printed
    assert len(glob.glob(f"{scratch_dir}/etl/report.csv/part-*.csv")) == 1


def test_parquet_export_round_trips_the_filter(spark):
    from stovetop.plans import batch

    tables = tables_dir("odd")

    def rows(df):
        return sorted(
            (tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()),
            key=lambda t: (t[0], repr(t)),
        )

    exported = batch.filtered_parquet_export(spark, tables)
    filtered = batch.ingredient_filter(spark, tables)
    assert exported.columns == filtered.columns
    assert rows(exported) == rows(filtered)


def test_etl_job_reports_against_python(spark, scratch_dir):
    from collections import defaultdict
    from decimal import ROUND_HALF_UP, Decimal

    from stovetop.sources.tables import read_json_lines
    from tests.duration_oracle import parse
    from tests.test_json_scan_bruteforce import _classify

    tables = tables_dir("odd")
    fields = {}
    for r in read_json_lines(spark, tables).select("file_name", "line_no", "line").collect():
        kind, values = _classify(r.line)
        if kind == "parsed":
            fields[(r.file_name, r.line_no)] = values
    sums = defaultdict(lambda: [0, 0])
    for values in fields.values():
        record = dict(zip(RECIPE_FIELDS_SORTED, values))
        total = parse(record["cookTime"])[1] + parse(record["prepTime"])[1]
        band = "easy" if total < 30 else "medium" if total <= 60 else "hard"
        reports = ["all"]
        if record["ingredients"] is not None and any("beef" in line.lower() for line in record["ingredients"].split("\n")):
            reports.append("filtered")
        for report in reports:
            sums[(report, band)][0] += total
            sums[(report, band)][1] += 1
    want = {
        key: float((Decimal(s) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for key, (s, n) in sums.items()
    }
    got = {(r.report, r.difficulty): r.avg_total_cooking_time for r in run_recipe_etl_job(spark, tables, os.path.join(scratch_dir, "etl")).collect()}
    assert got == want
