"""The recipe catalogue against plain Python."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from stovetop.functions.text import WHITE_SPACE
from stovetop.operators.dedupe import latest_by_url
from stovetop.operators.enrich import enrich, with_difficulty
from stovetop.plans.jobs import run_recipe_catalog_job
from stovetop.sources.tables import read_records
from tests.conftest import tables_dir


def reasons(r):
    found = [c for c in ("name", "ingredients") if not (r[c] or "").strip(WHITE_SPACE)]
    return found + [c for c in ("cookTime", "prepTime") if r[c + "Processed"].transform_status == "ERROR"]


def test_catalog_and_set_aside(spark, scratch_dir):
    candidates = with_difficulty(enrich(latest_by_url(read_records(spark, tables_dir("odd"))))).collect()
    groups, aside = defaultdict(list), {}
    for r in candidates:
        if reasons(r):
            aside[r.record_id] = reasons(r)
        else:
            groups[tuple(r[c].strip(WHITE_SPACE).lower() for c in ("name", "ingredients"))].append(r)
    want = {}
    for own in groups.values():
        r = max(own, key=lambda r: (r.fetched_at, r.record_id))
        want[r.record_id] = (r.site, r.url, r.name, r.ingredientsProcessed, r.total_cook_time, r.difficulty, len(own), len({x.site for x in own}))
    for _ in range(2):  # a rerun replaces both tables
        catalog = run_recipe_catalog_job(spark, tables_dir("odd"), scratch_dir)
    assert {r.record_id: tuple(r)[1:] for r in catalog.collect()} == want
    written = spark.read.parquet(f"{scratch_dir}/setAside")
    assert {r.record_id: r.reasons for r in written.collect()} == aside and written.count() == len(aside)
    assert catalog.agg(F.sum("urls")).first()[0] == len(candidates) - len(aside)
