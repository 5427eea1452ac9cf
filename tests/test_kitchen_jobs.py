"""Shopping needs, keyword search and published times against plain Python."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from stovetop.functions.text import WHITE_SPACE
from stovetop.operators import search
from stovetop.operators.dedupe import latest_by_url
from stovetop.operators.enrich import with_total_time
from stovetop.operators.shopping import measured_lines, monthly_needs
from stovetop.plans import batch
from stovetop.plans.jobs import run_kitchen_shopping_job, run_recipe_search_job
from stovetop.sources.filter_configs import valid_keywords
from stovetop.sources.tables import read_filters, read_kitchen_recipes, read_records
from tests.conftest import tables_dir

LINES = {
    "1 to 2 cups Butter, Melted": ("butter", "ml", 480), "2 (8 ounce) packages  Cream Cheese": ("packages cream cheese", "piece", 2),
    "3 ounces, weight dark chocolate, chopped": ("dark chocolate", "g", 85.05), "½ lb\tbeef": ("beef", "g", 226.8), "10 g": ("", "g", 10),
    "2 garlic cloves": ("garlic cloves", "piece", 2), "1 (a (b) c) egg": ("c) egg", "piece", 1), "4 tsp (heaped) salt": ("salt", "ml", 20),
    "salt": ("salt", "piece", None), "": ("", "piece", None), "3": ("", "piece", 3), "1 cup, sifted": ("cup", "piece", 1), "5 ml vanilla": ("vanilla", "ml", 5),
}


def test_measured_lines(spark):
    rows = spark.createDataFrame([(1, "\n".join(LINES)), (2, None)], "recipe_id long, ingredients string")
    found = measured_lines(rows.withColumn("tested_at", F.timestamp_seconds(F.lit(1706745599)))).collect()
    assert {r.line: (r.ingredient, r.measure, r.quantity and pytest.approx(r.quantity)) for r in found} == LINES
    assert {str(r.month) for r in found} == {"2024-01-01"}


def test_shopping_job(spark, scratch_dir):
    tables = f"{scratch_dir}/tables"
    recipes = read_kitchen_recipes(spark, tables_dir("odd"))
    odd = recipes.limit(1).withColumns({"recipe_id": F.lit(-1).cast("long"), "ingredients": F.lit("\n".join([*LINES, " \t", "salt"]))})
    recipes.unionByName(odd).unionByName(odd).write.parquet(f"{tables}/kitchen_recipes.parquet")
    lines = measured_lines(read_kitchen_recipes(spark, tables)).collect()
    want, aside = defaultdict(list), Counter()
    for r in lines:
        if r.quantity is not None and r.ingredient:
            want[r.month, r.ingredient, r.measure].append(r.quantity)
        elif r.line.strip(WHITE_SPACE):
            aside[r.recipe_id, r.line] += 1
    for _ in range(2):  # a rerun replaces both tables
        needs = run_kitchen_shopping_job(spark, tables, scratch_dir)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in needs.collect()} == {k: (pytest.approx(sum(x)), len(x)) for k, x in want.items()}
    assert Counter(map(tuple, spark.read.parquet(f"{scratch_dir}/setAside").collect())) == aside
    assert want and aside and monthly_needs(measured_lines(recipes.limit(0))).count() == 0


def test_search_job(spark, scratch_dir):
    def words(text):
        return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())

    docs = {r.record_id: (r, Counter(words(r.name) + words(r.ingredients))) for r in latest_by_url(read_records(spark, tables_dir("odd"))).collect()}
    mean, want = statistics.mean(c.total() for _, c in docs.values()), set()
    for q in valid_keywords(read_filters(spark, tables_dir("odd"))).collect():
        scores = Counter()
        for word in set(words(q.keyword)):
            holders = {i: c for i, (_, c) in docs.items() if c[word]}
            rarity = math.log(1 + (len(docs) - len(holders) + 0.5) / (len(holders) + 0.5))
            for i, c in holders.items():
                scores[i] += rarity * 2.2 * c[word] / (c[word] + 0.3 + 0.9 * c.total() / mean)
        ranked = sorted((-round(score, 6), i) for i, score in scores.items())[:4]
        want |= {(q.filter_id, q.keyword, n, i, docs[i][0].url, docs[i][0]["name"], -score) for n, (score, i) in enumerate(ranked, 1)}
    for _ in range(2):  # a rerun replaces the index
        found = run_recipe_search_job(spark, tables_dir("odd"), scratch_dir, k=4).collect()
    assert want and len(found) == len(want)
    for got, right in zip(sorted(map(tuple, found), key=lambda r: r[:3:2]), sorted(want, key=lambda r: r[:3:2]), strict=True):
        assert got[:6] == right[:6] and got[6] == pytest.approx(right[6], abs=2e-6)


def test_frequent_words_stay_spread(spark, monkeypatch):
    """A word that every recipe holds fills several index partitions, and is not gathered to score it."""
    monkeypatch.setattr(search, "WORDS_PER_TASK", 500)
    recipes = spark.range(3000).selectExpr("id AS record_id", "'u' AS url", "'Salt' AS name", "'salt' AS ingredients")
    documents = search.searchable(recipes)
    index = search.word_index(documents)
    sizes = index.withColumn("part", F.spark_partition_id()).groupBy("part").count().collect()
    assert sum(r["count"] for r in sizes) == 3000 and max(r["count"] for r in sizes) <= 600
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        keywords = spark.createDataFrame([(1, "salt")], "filter_id long, keyword string")
        best = search.best_matches(index, documents, keywords, 3)
        assert best._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin [word") == 2
        assert [(r["rank"], r.record_id) for r in best.orderBy("rank").collect()] == [(1, 0), (2, 1), (3, 2)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_published_times(spark):
    folder = tables_dir("sf0.001")

    def timed(rows):
        for r in with_total_time(rows).collect():
            dish = (r["name"] or "").strip(WHITE_SPACE).lower()
            if dish and r.cookTimeProcessed.transform_status == r.prepTimeProcessed.transform_status == "SUCCESS":
                yield dish, r

    measured, sites = defaultdict(list), defaultdict(list)
    for dish, r in timed(read_kitchen_recipes(spark, folder)):
        measured[dish].append(r.total_cook_time)
    for dish, r in timed(latest_by_url(read_records(spark, folder))):
        if dish in measured:
            sites[r.site].append((r.total_cook_time, statistics.median(measured[dish])))
    band = lambda minutes: (minutes >= 30) + (minutes > 60)
    want = {s: (len(x), pytest.approx(statistics.mean(a - b for a, b in x)), sum(band(a) != band(b) for a, b in x)) for s, x in sites.items()}
    assert want and {r.site: tuple(r)[1:] for r in batch.published_time_check(spark, folder).collect()} == want
