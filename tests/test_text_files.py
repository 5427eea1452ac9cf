"""JSON-lines text files as input, and conditions on single ingredient lines."""

from __future__ import annotations

import json
import os

from stovetop.__main__ import main
from stovetop.operators.filters import holds_words, ingredient_filter, records_with_line
from stovetop.plans import batch
from stovetop.sources.tables import read_records
from tests.conftest import tables_dir

# Made-up recipes; the second line is malformed, the third blank.
LINES = [
    json.dumps({"name": "Stew", "ingredients": "1 lb Beef\nsalt", "cookTime": "PT1H", "prepTime": "PT5M"}),
    '{"name": "cut off',
    " ",
    json.dumps({"name": "Salad", "ingredients": "lettuce", "cookTime": "PT", "prepTime": "PT5M"}),
]


def test_reads_a_file_or_a_folder(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "recipes")
    os.makedirs(folder)
    for name, end in (("a.json", "\n"), ("b.json", "\r\n")):
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write(end.join(LINES))
    assert sorted(r.name for r in batch.json_files_scan(spark, os.path.join(folder, "a.json")).collect()) == ["Salad", "Stew"]
    assert sorted(r.name for r in batch.json_files_scan(spark, folder).collect()) == ["Salad", "Salad", "Stew", "Stew"]


def test_both_jobs_run_on_a_text_file(spark, scratch_dir, capsys):
    path = os.path.join(scratch_dir, "recipes.json")
    with open(path, "w") as file:
        file.write("\n".join(LINES))
    for job in ("etl", "adhoc"):
        main([job, "--input", path, "--output", os.path.join(scratch_dir, job)])
        printed = capsys.readouterr().out
        assert "'report': 'filtered', 'difficulty': 'hard', 'avg_total_cooking_time': 65.0" in printed
    assert spark.read.parquet(os.path.join(scratch_dir, "etl", "quarantine")).count() == 1


def test_words_must_share_a_line(spark):
    # Made-up recipes.
    rows = [(1, "1 lb Beef\nGround Cumin"), (2, "salt\nBeef, freshly ground\nGROUND beef"), (3, None), (4, "")]
    df = spark.createDataFrame(rows, "record_id bigint, ingredients string")
    found = {r.record_id: r.lines for r in records_with_line(df, holds_words("ground  Beef")).collect()}
    assert found == {2: ["Beef, freshly ground", "GROUND beef"]}
    assert {r.record_id for r in records_with_line(df, holds_words(" ")).collect()} == {1, 2, 4}
    assert {r.record_id for r in records_with_line(df, lambda line: line.startswith("1")).collect()} == {1}
    records = read_records(spark, tables_dir("odd"))
    assert records_with_line(records, holds_words("BEEF")).count() == ingredient_filter(records, "beef").count()
