"""Page histories against plain Python, for any split of the records into batches."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stovetop.operators import history
from stovetop.plans import batch
from stovetop.sources.tables import RECORDS_SCHEMA, read_records
from tests.conftest import tables_dir


def expected(records):
    rows = sorted((r for r in set(records) if r["url"] is not None), key=lambda r: (r["url"], r["fetched_at"], r["record_id"]))
    found = []
    for url, own in itertools.groupby(rows, key=lambda r: r["url"]):
        runs = [list(x) for _, x in itertools.groupby(own, key=lambda r: tuple(r[c] for c in history.CONTENT))]
        ends = [run[0]["fetched_at"] for run in runs[1:]] + [None]
        for version, (run, end) in enumerate(zip(runs, ends, strict=True), 1):
            first = run[0]
            found.append((url, version, first["fetched_at"], end, first["record_id"], len(run), *(first[c] for c in history.CONTENT)))
    return sorted(found, key=lambda r: r[:2])


def ordered(frame):
    return sorted(map(tuple, frame.collect()), key=lambda r: r[:2])


def made_up(spark, n=400):
    """Fetches of a few pages whose titles change back and forth; one page holds most of them."""
    rng, start = random.Random(7), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        url = rng.choice(["hot", "hot", "hot", "a", "b", None])
        row = dict.fromkeys(RECORDS_SCHEMA.fieldNames()) | {"record_id": i, "site": "s", "url": url, "name": rng.choice(["One", "One", "Two", None])}
        rows.append(row | {"fetched_at": start + dt.timedelta(hours=rng.randrange(n // 2))})
    rows += rows[:20]
    return spark.createDataFrame([tuple(r[c] for c in RECORDS_SCHEMA.fieldNames()) for r in rows], RECORDS_SCHEMA)


def test_landed_records(spark):
    assert ordered(batch.recipe_history(spark, tables_dir("odd"))) == expected(read_records(spark, tables_dir("odd")).collect())


@pytest.mark.parametrize("splits", [[0, 1], [2, 0, 1, 0]])
def test_late_records_split_and_join_versions(spark, scratch_dir, splits):
    records = made_up(spark)
    for part in splits:
        own = F.pmod(F.xxhash64("record_id"), F.lit(max(splits) + 1)) == part
        table = batch.merge_history(spark, scratch_dir, records.where(own))
    assert ordered(history.versions(table)) == expected(records.collect())


def test_hot_page_crosses_ranges(spark):
    """Small ranges make one page span many of them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        records = made_up(spark)
        found = history.versions(history.history_rows(spark.createDataFrame([], batch.HISTORY_SCHEMA), records))
        assert ordered(found) == expected(records.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_fetches_are_written_once_on_the_way(spark, monkeypatch):
    """Versions are counted from one intermediate table of fetches, besides the batch itself."""
    saved = []
    monkeypatch.setattr(history.Scratch, "save", lambda self, frame, name, save=history.Scratch.save: saved.append(name) or save(self, frame, name))
    history.history_rows(spark.createDataFrame([], batch.HISTORY_SCHEMA), made_up(spark))
    assert len(saved) == 2 and set(saved) == {"batch", "fetches"}


def test_what_a_page_said(spark):
    records = made_up(spark)
    table = history.history_rows(spark.createDataFrame([], batch.HISTORY_SCHEMA), records)
    moment = dt.datetime(2024, 1, 5)
    want = {r[0]: r[6] for r in expected(records.collect()) if r[2] <= moment and (r[3] is None or r[3] > moment)}
    assert {r.url: r.name for r in history.valid_on(table, str(moment)).collect()} == want and want


def test_untouched_parts_keep_their_files(spark, scratch_dir):
    records = made_up(spark)
    batch.merge_history(spark, scratch_dir, records)
    table = batch.history_table(spark, scratch_dir)
    before = table.part_paths()
    batch.merge_history(spark, scratch_dir, records.where("url = 'a'"))
    after = table.part_paths()
    assert before.keys() == after.keys() and sum(before[k] != after[k] for k in before) == 1
    batch.merge_history(spark, scratch_dir, records.limit(0))
    assert table.part_paths() == after


def test_replaced_parts_go_one_merge_later(spark, scratch_dir):
    records = made_up(spark)
    other = batch.history_table(spark, scratch_dir)
    table = batch.history_table(spark, scratch_dir)
    rows = history.history_rows(spark.createDataFrame([], batch.HISTORY_SCHEMA), records.where("url = 'a'"))
    seen = []
    for writer in (other, table, table, table, table):
        writer.merge(rows, lambda current, new: new)
        seen.append(*writer.part_paths().values())
    assert [Path(x.removeprefix("file:")).exists() for x in seen] == [True, False, False, True, True]
    assert table.read().count() == rows.count() > 0
