"""Strict JSON-lines scanning, quarantine and audit on small made-up lines."""

from __future__ import annotations

import datetime as dt

from stovetop.sources.json_lines import ingest_audit, json_quarantine, json_scan, unknown_field_report

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)

# Made-up feed lines covering each well-formed and malformed shape.
LINES = [
    ("f1", 1, '{"name": "Stew", "cookTime": "PT1H", "recipeYield": 4}'),
    ("f1", 2, '{"name": "Stew", "cookTime": "PT1H"}}'),  # extra brace
    ("f1", 3, "{'name': 'Stew'}"),  # single quotes
    ("f1", 4, '{"name": "Stew",}'),  # trailing comma
    ("f1", 5, "null"),
    ("f1", 6, '["Ground Beef", "PT15M"]'),
    ("f1", 7, '{"name": "Soup", "cookTime": PT15M}'),  # unquoted value
    ("f1", 8, "<html><body>503</body></html>"),
    ("f1", 9, "   "),
    ("f1", 10, ""),
    ("f1", 11, '  {"name": "Pie", "ingredients": "1 cup Flour\\n2 Eggs", "Name": "x", "extra": {"a": [1, 2]}}  '),
    ("f1", 11, '  {"name": "Pie", "ingredients": "1 cup Flour\\n2 Eggs", "Name": "x", "extra": {"a": [1, 2]}}  '),
    ("f1", 12, '{"name": "Half", "ingredients": "1 cup Water\\n'),  # truncated
    ("f1", 13, '{"a": 1},{"_end": "0"}],[{'),  # tries to end the wrapping array early
    ("f2", 1, '{"name": "Cr\\u00e8me", "cookTime": null}'),
    ("f2", 2, '{"name": "x"} trailing'),
]


def _lines(spark):
    rows = [(f, n, T0, T0, text) for f, n, text in LINES]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp, fetched_at timestamp, line string")


def test_scan_keeps_exactly_the_objects(spark):
    rows = {(r.file_name, r.line_no): r for r in json_scan(_lines(spark)).collect()}
    assert sorted(rows) == [("f1", 1), ("f1", 11), ("f2", 1)]
    assert rows[("f1", 1)].recipeYield == "4"
    assert rows[("f1", 11)].ingredients == "1 cup Flour\n2 Eggs"
    assert rows[("f1", 11)].name == "Pie"  # field names match exactly, not "Name"
    assert rows[("f2", 1)].name == "Crème" and rows[("f2", 1)].cookTime is None


def test_quarantine_holds_every_other_non_blank_line(spark):
    bad = sorted((r.file_name, r.line_no) for r in json_quarantine(_lines(spark)).collect())
    assert bad == [("f1", n) for n in (2, 3, 4, 5, 6, 7, 8, 12, 13)] + [("f2", 2)]


def test_audit_counts(spark):
    audit = {r.file_name: r for r in ingest_audit(_lines(spark)).collect()}
    f1 = audit["f1"]
    assert (f1.lines, f1.parsed, f1.blank, f1.malformed, f1.repeated_rows, f1.max_line_no) == (13, 2, 2, 9, 1, 13)
    assert f1.lines == f1.parsed + f1.blank + f1.malformed


def test_unknown_fields(spark):
    fields = {r.field: (r.lines, r.known) for r in unknown_field_report(_lines(spark)).collect()}
    assert fields["name"] == (3, True)
    assert fields["Name"] == (1, False) and fields["extra"] == (1, False)
    assert "a" not in fields  # nested names are not listed
