"""Suggested recipes against a comparison of all pairs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import regex

from stovetop.operators import similar
from stovetop.operators.similar import similar_recipes
from stovetop.plans import batch
from stovetop.sources.tables import read_kitchen_recipes
from tests.conftest import tables_dir


def all_pairs(recipes):
    """The similarities of each recipe to the others that share a word with it."""
    sets = {i: set(regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())) for i, text in recipes.items()}
    sets = {i: x for i, x in sets.items() if x}
    weight = {w: math.log(1 + len(sets) / n) for w, n in Counter(w for x in sets.values() for w in x).items()}
    whole, found = {i: sum(weight[w] for w in x) for i, x in sets.items()}, {i: {} for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i != j and (both := a & b):
                shared = sum(weight[w] for w in both)
                found[i][j] = shared / (whole[i] + whole[j] - shared)
    return found


def check(rows, recipes, k, least):
    want, got = all_pairs(recipes), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.recipe_id, r.rank)):
        assert r.similarity == pytest.approx(want[r.recipe_id][r.similar_id])
        got[r.recipe_id].append(r)
    for i, others in want.items():
        own = got[i]
        assert [r.rank for r in own] == list(range(1, min(k, len(others)) + 1))
        assert len({r.similar_id for r in own}) == len(own) and sorted(own, key=lambda r: -r.similarity) == own
    best = sum(sum(sorted(x.values())[-k:]) for x in want.values())
    assert sum(r.similarity for r in rows) >= least * best


def test_kitchen_recipes(spark):
    recipes = {r.recipe_id: r.ingredients for r in read_kitchen_recipes(spark, tables_dir("odd")).collect()}
    check(batch.similar_recipes(spark, tables_dir("odd")).collect(), recipes, 5, 1 - 1e-9)


def test_small_blocks_copies_and_loners(spark):
    """Made-up recipes: variations on a few dishes, many copies of one, and some that share few words or none."""
    rng = random.Random(3)
    names = [a + b for a in "bcdfgklmnprst" for b in ("an", "el", "or", "um")]
    dishes = [rng.sample(names, 12) for _ in range(40)]
    texts = [" ".join(rng.sample(rng.choice(dishes), 9) + rng.sample(names, 3)) for _ in range(500)]
    texts += ["Salt, pepper\nban"] * 250 + [None, "", "12 %", "alone", "pair x", "pair y", "zest zest", "zest ban"]
    recipes = dict(enumerate(texts))
    frame = spark.createDataFrame([(i, x, "odd") for i, x in recipes.items()], "recipe_id long, ingredients string, words string")
    check(similar_recipes(frame, 3, block=40).collect(), recipes, 3, 0.95)
    assert similar_recipes(frame.limit(0)).count() == 0


def test_an_order_ranks_each_word_once(monkeypatch):
    """However many recipes hold a word, and a recipe's places don't depend on the others of its batch."""
    asked = []
    monkeypatch.setattr(similar, "_turns", lambda words, order, turns=similar._turns: asked.append(len(words)) or turns(words, order))

    def places(recipes):
        rows = [{"recipe_id": i, "words": [{"id": w, "weight": 1.0 + w % 3} for w in x]} for i, x in recipes]
        kind = pa.struct([("recipe_id", pa.int64()), ("words", pa.list_(pa.struct([("id", pa.int64()), ("weight", pa.float64())])))])
        found = similar._places([pa.RecordBatch.from_struct_array(pa.array(rows, kind))])
        return {(r["recipe_id"], r["place"]): r["near"] for batch in found for r in batch.to_pylist()}

    recipes = [(i, [-5, 7, i % 4 + 10]) for i in range(1000)]
    together = places(recipes)
    assert asked == [6] * similar.LISTS * similar.ORDERS and len(together) == 1000 * similar.LISTS
    assert places(recipes[3:4]).items() <= together.items()
