"""For each recipe the others whose ingredients are most alike.

Two recipes are as alike as the weight of the words they share, divided by
that of the words in either; rare words weigh more.  Comparing all pairs would
grow with the square of the recipes, so each is compared with those near it in
several sorted lists:

1. A list orders the words at random, heavier ones mostly first, several times
   over.  The first word of each order that a recipe holds gives its place, so
   recipes with many words in common tend to stand together.
2. Each list is cut into blocks of a fixed size, in which all are compared.
   Copies of one recipe fill further blocks, never a larger one.
3. The best of all lists stay.

So a better suggestion may be missed, but the similarity given is right for its
pair.  A recipe that met too few others gets some that share a word with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stovetop.functions.text import words
from stovetop.session import Scratch

LISTS, ORDERS = 8, 6
BLOCK = 2_000
BLOCKS_PER_TASK = 8
WORDS_AT_ONCE = 4_096
LISTED = "recipe_id long, words array<struct<id: long, weight: double>>, place int, near array<long>"
FOUND = "recipe_id long, similar_id long, similarity double"


def weighed_words(recipes: DataFrame, scratch: Scratch) -> DataFrame:
    """``recipe_id`` and its distinct ``words`` (``id`` and ``weight``), for recipes that have any."""
    texts = scratch.save(recipes.select("recipe_id", F.array_distinct(words(F.col("ingredients"))).alias("words")), "ingredient-words")
    said = texts.select("recipe_id", F.explode("words").alias("word"))
    total = said.select(F.count_distinct("recipe_id")).first()[0]
    weights = said.groupBy("word").agg(F.log(1 + F.lit(total) / F.count(F.lit(1))).alias("weight"))
    word = F.struct(F.xxhash64("word").alias("id"), "weight")
    return said.join(weights, "word").groupBy("recipe_id").agg(F.array_sort(F.collect_list(word)).alias("words"))


def _turns(words: np.ndarray, order: int) -> np.ndarray:
    """An even number from 0 to 1 for each word in a random order, the same wherever it is asked for."""
    x = words.astype(np.uint64) + np.uint64((order + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (((x ^ (x >> np.uint64(31))) >> np.uint64(12)) + np.uint64(1)) / float(1 << 52)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each recipe once per list, with the first word that it holds of each of the list's orders.

    An order ranks the words of a batch once, however many recipes hold them.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        held = batch.column("words")
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(held).to_numpy())[:-1]])
        word, weight = (x.to_numpy() for x in held.flatten().flatten())
        known, at, code = np.unique(word, return_index=True, return_inverse=True)
        for place in range(LISTS):
            near = np.empty((batch.num_rows, ORDERS), np.int64)
            for order in range(ORDERS):
                ranked = np.argsort(-np.log(_turns(known, place * ORDERS + order)) / weight[at])
                rank = np.empty(len(known), np.int64)
                rank[ranked] = np.arange(len(known))
                near[:, order] = known[ranked[np.minimum.reduceat(rank[code], starts)]]
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * ORDERS)
            lists = pa.ListArray.from_arrays(ends, pa.array(near.ravel()))
            one = pa.array(np.full(batch.num_rows, place, np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("recipe_id"), held, one, lists], ["recipe_id", "words", "place", "near"])


def _portions(held: pa.ListArray) -> Iterator[np.ndarray]:
    """The roots of the weights of the words that each recipe of a block holds, a bounded number of words at a time."""
    row = np.repeat(np.arange(len(held)), pc.list_value_length(held).to_numpy())
    word, weight = held.flatten().flatten()
    known, code = np.unique(word.to_numpy(), return_inverse=True)
    root = np.sqrt(weight.to_numpy())
    for start in range(0, len(known), WORDS_AT_ONCE):
        own = (code >= start) & (code < start + WORDS_AT_ONCE)
        holds = np.zeros((len(held), min(WORDS_AT_ONCE, len(known) - start)))
        holds[row[own], code[own] - start] = root[own]
        yield holds


def _best(held: pa.ListArray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each recipe of a block the rows of the ``k`` closest others, and their similarities (0 for none).

    All pairs are compared in single precision; the similarities of the chosen ones are exact.
    """
    n, every = len(held), np.arange(len(held))
    alike = np.zeros((n, n), np.float32)
    for holds in _portions(held):
        single = holds.astype(np.float32)
        alike += single @ single.T
    whole = alike.diagonal().copy()
    either = np.add.outer(whole, whole)
    either -= alike
    alike /= either
    np.fill_diagonal(alike, -1)
    best, fits = np.empty((n, min(k, n)), np.int64), np.empty((n, min(k, n)), bool)
    for i in range(best.shape[1]):
        best[:, i] = alike.argmax(1)
        fits[:, i] = alike[every, best[:, i]] > 0
        alike[every, best[:, i]] = -1
    shared, whole = np.zeros(best.shape), np.zeros(n)
    for holds in _portions(held):
        whole += np.einsum("ij,ij->i", holds, holds)
        for i in range(best.shape[1]):
            shared[:, i] += np.einsum("ij,ij->i", holds, holds[best[:, i]])
    return best, np.where(fits, shared / (whole[:, None] + whole[best] - shared), 0)


def _closest(batches: Iterator[pa.RecordBatch], k: int, block: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` closest of its block for each recipe; the last block of a list reaches back to be full."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    place, ids = rows["place"].to_numpy(), rows["recipe_id"].to_numpy()
    bounds = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(rows)]
    for low, high in zip(bounds, bounds[1:], strict=False):
        for start in range(low, high, block):
            stop = min(start + block, high)
            start = max(low, stop - block)
            best, score = _best(rows["words"].slice(start, stop - start).combine_chunks(), k)
            own = ids[start:stop]
            fits = score > 0
            one = np.broadcast_to(own[:, None], best.shape)
            yield pa.RecordBatch.from_arrays([pa.array(one[fits]), pa.array(own[best][fits]), pa.array(score[fits])], ["recipe_id", "similar_id", "similarity"])


def _sharing_a_word(few: DataFrame, held: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """For the recipes in ``few`` up to ``k`` others or more that share a word, by way of ``k + 1`` holders of each word.

    ``few`` and its words are read from written tables, so Spark knows their size: mostly there are
    hardly any, and the words of all other recipes then need no shuffle.
    """
    said = held.select("recipe_id", F.explode("words.id").alias("word"))
    wanted = scratch.save(said.join(few, "recipe_id", "left_semi"), "wanted-words")
    turn = F.row_number().over(Window.partitionBy("word").orderBy("recipe_id"))
    holders = said.join(wanted.select("word").distinct(), "word", "left_semi").withColumn("turn", turn).where(F.col("turn") <= k + 1)
    pairs = wanted.join(holders.select("word", F.col("recipe_id").alias("similar_id")), "word").where("recipe_id != similar_id")
    both = pairs.select("recipe_id", "similar_id").distinct().join(held, "recipe_id").join(
        held.select(F.col("recipe_id").alias("similar_id"), F.col("words").alias("others")), "similar_id"
    )

    def weight(of: Column) -> Column:
        return F.aggregate(of, F.lit(0.0), lambda total, word: total + word["weight"])

    alike = weight(F.array_intersect("words", "others")) / weight(F.array_union("words", "others"))
    return both.select("recipe_id", "similar_id", alike.alias("similarity"))


def similar_recipes(recipes: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """``recipe_id``, ``rank`` (from 1), ``similar_id`` and ``similarity``, up to ``k`` rows per recipe.

    ``recipes`` holds each recipe once.  Those without a word in their ingredients have no rows and
    are never suggested.  Ties go to the smaller ``similar_id`` among the candidates.
    """
    scratch = Scratch(recipes.sparkSession)
    held = scratch.save(weighed_words(recipes, scratch), "recipe-words")
    tasks = held.count() * LISTS // (block * BLOCKS_PER_TASK) + 1
    listed = held.select("recipe_id", "words").mapInArrow(_places, LISTED)
    # The id's hash lets range bounds fall between recipes of the same words.
    order = ["place", "near", F.xxhash64("recipe_id")]
    dealt = listed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("place", "recipe_id", "words")
    met = dealt.mapInArrow(lambda batches: _closest(batches, k, block), FOUND)
    found = scratch.save(met.groupBy("recipe_id", "similar_id").agg(F.max("similarity").alias("similarity")), "similar-recipes")
    enough = found.groupBy("recipe_id").count().where(F.col("count") >= k)
    few = scratch.save(held.select("recipe_id").join(enough, "recipe_id", "left_anti"), "few-suggestions")
    every = found.unionByName(_sharing_a_word(few, held, k, scratch)).withColumn("similarity", F.round("similarity", 12))
    rank = F.row_number().over(Window.partitionBy("recipe_id").orderBy(F.desc("similarity"), "similar_id"))
    once = every.dropDuplicates(["recipe_id", "similar_id"])
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("recipe_id", "rank", "similar_id", "similarity")
