"""Line frequencies and multi-keyword reports against direct computations."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stovetop.functions.text import WHITE_SPACE
from stovetop.plans import batch
from stovetop.sources.filter_configs import valid_keywords
from stovetop.sources.tables import read_filters, read_json_lines, read_records
from tests.conftest import tables_dir


def test_top_lines_match_python(spark):
    tables = tables_dir("odd")
    counts = Counter()
    for r in read_records(spark, tables).select("ingredients").collect():
        for line in (r.ingredients or "").split("\n") if r.ingredients is not None else []:
            norm = line.strip(WHITE_SPACE).lower()
            if norm:
                counts[norm] += 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r.rank, r.line, r.occurrences) for r in batch.top_ingredient_lines(spark, tables).collect()]
    assert got == [(i + 1, line, n) for i, (line, n) in enumerate(ranked)]


def test_unknown_fields_match_python(spark):
    tables = tables_dir("sf0.01")
    scanned = {(r.file_name, r.line_no) for r in batch.json_scan(spark, tables).collect()}
    lines = {(r.file_name, r.line_no): r.line for r in read_json_lines(spark, tables).collect()}
    want = Counter()
    for key in scanned:
        want.update(set(json.loads(lines[key]).keys()))
    got = {r.field: (r.lines, r.known) for r in batch.unknown_field_report(spark, tables).collect()}
    assert {f: n for f, (n, _) in got.items()} == dict(want)
    assert got["cookTime"][1] and not got["keywords"][1]


def test_keyword_reports_agree_with_single_keyword_queries(spark):
    tables = tables_dir("sf0.01")
    configs = {r.filter_id: r.keyword for r in valid_keywords(read_filters(spark, tables)).collect()}
    counts = {r.filter_id: r.matched for r in batch.keyword_match_counts(spark, tables).collect()}
    assert set(counts) == set(configs)
    per_site = defaultdict(int)
    for r in batch.keyword_site_matrix(spark, tables).collect():
        per_site[r.filter_id] += r.matched
    assert {k: v for k, v in counts.items() if v} == dict(per_site)

    multi = defaultdict(dict)
    for r in batch.multi_keyword_report(spark, tables).collect():
        multi[r.filter_id][r.difficulty] = (r.recipes, r.avg_total_cooking_time)
    for filter_id, keyword in list(configs.items())[:8]:
        single = {r.difficulty: r.avg_total_cooking_time for r in batch.ingredient_difficulty_report(spark, tables, keyword).collect()}
        assert {band: avg for band, (_, avg) in multi.get(filter_id, {}).items()} == single
        assert sum(n for n, _ in multi.get(filter_id, {}).values()) == counts[filter_id]


def test_ingredient_count_keeps_keyword_as_given(spark):
    row = batch.ingredient_count(spark, tables_dir("sf0.01"), "  Beef ").first()
    assert row.keyword == "  Beef "
    records = read_records(spark, tables_dir("sf0.01"))
    assert row.matched == records.where(F.lower("ingredients").contains("  beef ")).count()
