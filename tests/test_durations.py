"""The duration parse: the project's golden values, edge cases, and a property
test against a brute-force exact parser."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stovetop.functions.durations import parse_durations
from tests.duration_oracle import parse

CASES = [
    ("PT6M", ("SUCCESS", 6), ("SUCCESS", 6)),
    ("PT1H15M", ("SUCCESS", 75), ("SUCCESS", 75)),
    ("PT", ("SUCCESS", 0), ("SUCCESS", 0)),
    ("bla bla", ("ERROR", 0), ("ERROR", 0)),
    ("", ("ERROR", 0), ("ERROR", 0)),
    ("    ", ("ERROR", 0), ("ERROR", 0)),
    (None, ("ERROR", 0), ("ERROR", 0)),
    ("PT90S", ("SUCCESS", 1), ("SUCCESS", 1)),
    ("PT59S", ("SUCCESS", 0), ("SUCCESS", 0)),
    ("PT1,5H", ("SUCCESS", 90), ("SUCCESS", 90)),
    ("PT24H", ("SUCCESS", 0), ("SUCCESS", 1440)),
    ("PT25H", ("SUCCESS", 60), ("SUCCESS", 1500)),
    ("P1DT2H", ("SUCCESS", 120), ("SUCCESS", 1560)),
    ("P1.5D", ("SUCCESS", 720), ("SUCCESS", 2160)),
    ("P1W", ("SUCCESS", 0), ("SUCCESS", 10080)),
    ("P1M", ("SUCCESS", 0), ("ERROR", 0)),
    ("P0Y", ("SUCCESS", 0), ("SUCCESS", 0)),
    ("-PT5M", ("SUCCESS", 1435), ("SUCCESS", -5)),
    ("-PT30S", ("SUCCESS", 1439), ("SUCCESS", -1)),
    ("-PT0.0000000000000000001S", ("SUCCESS", 1439), ("SUCCESS", -1)),
    ("-PT0.0000000000000000001M", ("SUCCESS", 1439), ("SUCCESS", -1)),
    ("PT0.0000000000000000005M59.999999999999999999S", ("SUCCESS", 1), ("SUCCESS", 1)),
    ("P0.9999999999999999999999999999999WT0.0000000000000000000000000000001H", ("SUCCESS", 1439), ("SUCCESS", 10079)),
    ("-P0.9999999999999999999999999999999W", ("SUCCESS", 0), ("SUCCESS", -10080)),
    ("-P0.0000000000000000001M", ("SUCCESS", 0), ("ERROR", 0)),
    ("P", ("ERROR", 0), ("ERROR", 0)),
    ("pt5m", ("ERROR", 0), ("ERROR", 0)),
    ("PT5M1H", ("ERROR", 0), ("ERROR", 0)),
    (" PT5M", ("ERROR", 0), ("ERROR", 0)),
    ("PT10M\n", ("ERROR", 0), ("ERROR", 0)),
    ("PT２０M", ("ERROR", 0), ("ERROR", 0)),  # full-width digits
    ("PT99999999999H", ("ERROR", 0), ("ERROR", 0)),
    ("P999999999DT23H59M59.999S", ("SUCCESS", 1439), ("SUCCESS", 1439999999999)),
    ("P1000000000D", ("ERROR", 0), ("ERROR", 0)),
]


def _run(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    out = parse_durations(df, ["raw"], wrap_days=True, suffix="W")
    out = parse_durations(out, ["raw"], wrap_days=False, suffix="E")
    return [((r.rawW.transform_status, r.rawW.value), (r.rawE.transform_status, r.rawE.value)) for r in out.collect()]


def test_edge_cases(spark):
    got = _run(spark, [c[0] for c in CASES])
    assert got == [(c[1], c[2]) for c in CASES]


def test_golden_totals(spark):
    """The project's four sample recipes give totals 15, 6, 30 and 85."""
    from stovetop.operators.enrich import enrich

    from stovetop.operators.reports import difficulty_report

    rows = [("PT", "PT15M"), ("bla bla", "PT6M"), ("PT15M", "PT15M"), ("PT1H15M", "PT10M")]
    df = spark.createDataFrame(rows, "cookTime string, prepTime string").withColumn("ingredients", F.lit("x"))
    assert [r.total_cook_time for r in enrich(df).collect()] == [15, 6, 30, 85]
    report = {r.difficulty: r.avg_total_cooking_time for r in difficulty_report(enrich(df)).collect()}
    assert report == {"easy": 10.5, "medium": 30.0, "hard": 85.0}


_number = st.one_of(
    st.integers(0, 10**6).map(str),
    st.tuples(st.integers(0, 999), st.sampled_from(".,"), st.integers(0, 10**6)).map(lambda t: f"{t[0]}{t[1]}{t[2]}"),
    st.text("0123456789", min_size=1, max_size=20),
)


@st.composite
def _durations(draw):
    parts = [draw(st.sampled_from(["", "+", "-"])), "P"]
    for unit in "YMWD":
        if draw(st.booleans()):
            parts.append(draw(_number) + unit)
    if draw(st.booleans()):
        parts.append("T")
        for unit in "HMS":
            if draw(st.booleans()):
                parts.append(draw(_number) + unit)
    return "".join(parts)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(_durations(), st.text(max_size=12)), min_size=50, max_size=200))
def test_matches_exact_parser(spark, values):
    """Generated durations and arbitrary text, checked in one batch per example."""
    got = _run(spark, values)
    want = [(parse(v, True), parse(v, False)) for v in values]
    assert got == want


def test_duration_quarantine_against_exact_parser(spark):
    from collections import Counter

    from stovetop.operators.enrich import enrich
    from stovetop.operators.quality import duration_split
    from stovetop.plans import batch
    from stovetop.sources.tables import read_records
    from tests.conftest import tables_dir

    tables = tables_dir("odd")
    rows = read_records(spark, tables).select("record_id", "name", "cookTime", "prepTime").collect()
    want = Counter()
    for r in rows:
        bad = tuple(c for c in ("cookTime", "prepTime") if parse(r[c])[0] == "ERROR")
        if bad:
            want[(r.record_id, r.name, bad)] += 1
    got = Counter((r.record_id, r.name, tuple(r.bad_columns)) for r in batch.duration_quarantine(spark, tables).collect())
    assert got == want
    accepted, rejected = duration_split(enrich(read_records(spark, tables)))
    assert accepted.count() + rejected.count() == len(rows)


def test_enrich_against_python(spark):
    from collections import Counter

    from stovetop.plans import batch
    from stovetop.sources.tables import RECORDS_SCHEMA, read_records
    from tests.conftest import tables_dir

    tables = tables_dir("odd")
    got_df = batch.enrich_records(spark, tables)
    assert got_df.columns == RECORDS_SCHEMA.fieldNames() + [
        "ingredientsProcessed", "cookTimeProcessed", "prepTimeProcessed", "total_cook_time"
    ]
    want = Counter()
    for r in read_records(spark, tables).collect():
        lines = None if r.ingredients is None else tuple(r.ingredients.split("\n"))
        cook, prep = parse(r.cookTime), parse(r.prepTime)
        want[(r.record_id, lines, cook, prep, cook[1] + prep[1])] += 1
    got = Counter(
        (
            r.record_id,
            None if r.ingredientsProcessed is None else tuple(r.ingredientsProcessed),
            tuple(r.cookTimeProcessed),
            tuple(r.prepTimeProcessed),
            r.total_cook_time,
        )
        for r in got_df.collect()
    )
    assert got == want
