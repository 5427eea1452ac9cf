"""Amounts, repaired times and ingredient companions against plain Python."""

from __future__ import annotations

import pytest
import regex
from pyspark.sql import functions as F

from stovetop.functions.amounts import FRACTIONS, amount, servings
from stovetop.operators.kitchen import keyword_companions, rescaled_lines
from stovetop.operators.repair import repaired_durations
from stovetop.plans import batch
from stovetop.sources.tables import read_kitchen_recipes, read_records
from tests.conftest import tables_dir

AMOUNTS = {
    "2 cups rice": (2, 2), "0.5 tsp salt": (0.5, 0.5), "½ onion": (0.5, 0.5), "1 ½ cups": (1.5, 1.5), "1 1/2 cups": (1.5, 1.5),
    "2-3 eggs": (2, 3), "1 to 2 pinch": (1, 2), "1 1/2-2 ⅓ lb": (1.5, 2 + 1 / 3), "  4": (4, 4), "1/3 g": (1 / 3, 1 / 3),
    "salt": (None, None), "": (None, None), "2cups": (None, None), "1½ cups": (None, None), "1/0 cup": (None, None), "3.": (None, None),
    "1 /2": (1, 1), "1 to 2cups": (1, 1), "1-2-3 x": (None, None), "1 1/0": (1, 1), "-2 x": (None, None), "1 - 2 x": (1, 1), "٣ x": (None, None),
}
MINUTES = {
    "PT10M ": 10, "1 hour": 60, "about 20 minutes": 20, "00:45:00": 45, "15": None, " pt20m": 20, "15min": 15, "ABOUT 3 Hours": 180,
    "25 hours": 60, "99:59:59": (99 * 60 + 59) % 1440, "1:60:00": None, "1:5:00": None, "about20 min": None, "1234567 min": None, "1.5 hours": None,
    "20 mins\n": 20, "": None, "PT5M1H": None, "２0 min": None, "-pt5m": 1435,
}


def test_amounts(spark):
    rows = spark.createDataFrame([(line,) for line in AMOUNTS], "line string")
    found = {r.line: (r.a.low, r.a.high) for r in rows.select("line", amount(F.col("line")).alias("a")).collect()}
    assert found == {line: (pytest.approx(a) if a else a, pytest.approx(b) if b else b) for line, (a, b) in AMOUNTS.items()}


def test_servings(spark):
    cases = {"4": 4, " 6 servings\n": 6, "4  servings": None, "0": None, "a few": None, "4-6": None, None: None, "12 Servings": None}
    rows = spark.createDataFrame([(x,) for x in cases], "y string")
    assert {r.y: r.s for r in rows.select("y", servings(F.col("y")).alias("s")).collect()} == cases


def test_rescaled_lines(spark):
    rows = [(1, "2", "1 cup\nsalt\n"), (2, "x", "3-4 g"), (3, "3", None)]
    found = rescaled_lines(spark.createDataFrame(rows, "record_id long, recipeYield string, ingredients string"), 6).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == [
        (1, 1, "1 cup", 1, 1, 3, 3), (1, 2, "salt", None, None, None, None), (1, 3, "", None, None, None, None), (2, 1, "3-4 g", 3, 4, None, None)
    ]
    assert batch.rescale_servings(spark, tables_dir("odd")).count() == batch.split_lines(spark, tables_dir("odd")).count()


def test_repaired_durations(spark):
    rows = [(i, text, "PT5M") for i, text in enumerate(MINUTES)]
    found = repaired_durations(spark.createDataFrame([*rows, (99, None, "PT5M")], "record_id long, cookTime string, prepTime string"))
    assert {r.raw: r.minutes for r in found.collect()} == {t: m for t, m in MINUTES.items() if t != "-PT5M"}


def test_repair_lists_every_unreadable_time(spark):
    records = read_records(spark, tables_dir("odd"))
    bad = batch.error_records_all_columns(spark, tables_dir("odd")).where("raw IS NOT NULL").select("record_id", "column", "raw")
    found = repaired_durations(records).select("record_id", "column", "raw")
    assert not bad.exceptAll(found).count() and not found.exceptAll(bad).count()


@pytest.mark.parametrize("keyword", ["beef", "BEEF", "é", "", "no such food", "a\nb"])
def test_companions(spark, keyword):
    recipes = read_kitchen_recipes(spark, tables_dir("odd"))
    texts = [r.ingredients for r in recipes.collect() if r.ingredients is not None]
    holds, key, counts, matching = lambda t: key in t.lower() and "\n" not in key, keyword.lower(), {}, 0
    for text in texts:
        matching += holds(text)
        rest = "\n".join(line for line in text.split("\n") if key not in line.lower()).lower()
        for word in set(regex.findall(r"[\p{L}\p{M}]+", rest)):
            counts.setdefault(word, [0, 0])[1] += 1
            counts[word][0] += holds(text)
    want = {w: (m, n, pytest.approx(m / matching / (n / len(texts)))) for w, (m, n) in counts.items() if m}
    assert {r.word: tuple(r)[1:] for r in keyword_companions(recipes, keyword).collect()} == want


def test_fraction_signs():
    assert all(0 < worth < 1 for worth in FRACTIONS.values())
