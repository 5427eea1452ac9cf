"""The JSON-lines scan against Python's own strict JSON parser, line by line."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from stovetop.plans import batch
from stovetop.sources.tables import RECIPE_FIELDS_SORTED, read_json_lines
from tests.conftest import tables_dir


def _reject_constant(name):
    raise ValueError(name)


def _text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _classify(line):
    if re.fullmatch(r"\s*", line):
        return "blank", None
    try:
        value = json.loads(line, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(value, dict) or not line.lstrip(" \t\r\n").startswith("{"):
        return "malformed", None
    return "parsed", tuple(_text(value.get(f)) for f in RECIPE_FIELDS_SORTED)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_quarantine_and_audit_match_python(spark, folder):
    tables = tables_dir(folder)
    lines = {}
    copies = Counter()
    for r in read_json_lines(spark, tables).select("file_name", "line_no", "line").collect():
        lines[(r.file_name, r.line_no)] = r.line
        copies[(r.file_name, r.line_no)] += 1
    kinds = {key: _classify(line) for key, line in lines.items()}

    want_scan = {key: fields for key, (kind, fields) in kinds.items() if kind == "parsed"}
    got_scan = {(r.file_name, r.line_no): tuple(r[f] for f in RECIPE_FIELDS_SORTED) for r in batch.json_scan(spark, tables).collect()}
    assert got_scan == want_scan

    want_bad = {key for key, (kind, _) in kinds.items() if kind == "malformed"}
    got_bad = {(r.file_name, r.line_no) for r in batch.json_quarantine(spark, tables).collect()}
    assert got_bad == want_bad

    audit = {r.file_name: r for r in batch.ingest_audit(spark, tables).collect()}
    for file_name, row in audit.items():
        mine = [key for key in lines if key[0] == file_name]
        assert row.lines == len(mine)
        assert row.parsed == sum(kinds[k][0] == "parsed" for k in mine)
        assert row.blank == sum(kinds[k][0] == "blank" for k in mine)
        assert row.malformed == sum(kinds[k][0] == "malformed" for k in mine)
        assert row.repeated_rows == sum(copies[k] - 1 for k in mine)
        assert row.max_line_no == max(k[1] for k in mine)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filter_configs_match_python(spark, folder):
    from stovetop.sources.tables import read_filters

    got = {r.filter_id: (r.keyword, r.valid) for r in batch.filter_config_validation(spark, tables_dir(folder)).collect()}
    want = {}
    for r in read_filters(spark, tables_dir(folder)).collect():
        keyword = None
        if r.config_json is not None:
            try:
                value = json.loads(r.config_json, parse_constant=_reject_constant)
            except ValueError:
                value = None
            if isinstance(value, dict) and isinstance(value.get("filter_ingredients"), str):
                keyword = value["filter_ingredients"]
        want[r.filter_id] = (keyword, keyword is not None)
    assert got == want
