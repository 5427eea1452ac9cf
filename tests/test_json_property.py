"""Generated JSON lines, well-formed and deliberately corrupted, against Python's strict parser.

Every line here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from stovetop.sources.json_lines import json_quarantine, json_scan
from stovetop.sources.tables import RECIPE_FIELDS_SORTED
from tests.test_json_scan_bruteforce import _classify

_KEYS = st.sampled_from(list(RECIPE_FIELDS_SORTED) + ["Name", "keywords", "nutrition", "_end", "cook time"])
_SCALARS = st.one_of(
    st.none(), st.booleans(), st.integers(-10**20, 10**20), st.text(st.characters(blacklist_categories=("Cs",)), max_size=12)
)
_VALUES = st.one_of(_SCALARS, st.lists(_SCALARS, max_size=3), st.dictionaries(st.text(max_size=3), _SCALARS, max_size=2))
_OBJECTS = st.dictionaries(_KEYS, _VALUES, max_size=6)
_STYLES = st.sampled_from([{}, {"separators": (",", ":")}, {"indent": 1}, {"ensure_ascii": False}])
_DAMAGE = st.sampled_from(["", "trailing comma", "extra brace", "truncate", "single quotes", "tail text", "as array", "pad"])


def _render(obj, style, damage):
    text = json.dumps(obj, **style)
    if damage == "trailing comma" and obj:
        return text[:-1] + ",}"
    if damage == "extra brace":
        return text + "}"
    if damage == "truncate":
        return text[: max(1, len(text) // 2)]
    if damage == "single quotes":
        return text.replace('"', "'")
    if damage == "tail text":
        return text + " x"
    if damage == "as array":
        return f"[{text}]"
    if damage == "pad":
        return " \t" + text + " \r"
    return text


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(_OBJECTS, _STYLES, _DAMAGE), min_size=30, max_size=80))
def test_generated_lines(spark, items):
    t0 = dt.datetime(2025, 1, 1)
    lines = [("f", i, t0, t0, _render(*item)) for i, item in enumerate(items)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, arrived_at timestamp, fetched_at timestamp, line string")
    kinds = {(f, n): _classify(text) for f, n, _, _, text in lines}
    got = {(r.file_name, r.line_no): tuple(r[c] for c in RECIPE_FIELDS_SORTED) for r in json_scan(df).collect()}
    want = {k: fields for k, (kind, fields) in kinds.items() if kind == "parsed"}
    assert set(got) == set(want)
    for key, fields in want.items():
        for mine, theirs in zip(got[key], fields):
            if theirs is not None and theirs[:1] in "[{" and mine != theirs:
                # A nested value: the same JSON value, whatever its escapes.
                assert json.loads(mine) == json.loads(theirs)
            else:
                assert mine == theirs
    bad = {(r.file_name, r.line_no) for r in json_quarantine(df).collect()}
    assert bad == {k for k, (kind, _) in kinds.items() if kind == "malformed"}
