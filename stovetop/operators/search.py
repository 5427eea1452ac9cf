"""Ranked search over recipes with a word index (BM25 scores).

A recipe fits a keyword better the more often its title and ingredients hold
the keyword's words, the shorter it is, and the rarer those words are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stovetop.functions.text import words

# How fast repeats of a word stop counting, and how much a recipe's length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
WORDS_PER_TASK = 1_000_000


def searchable(recipes: DataFrame) -> DataFrame:
    """``record_id``, ``url`` and ``name`` of each recipe, its ``words`` in order and how many there are."""
    said = F.concat(*[F.coalesce(words(F.col(c)), F.array().cast("array<string>")) for c in ("name", "ingredients")])
    return recipes.select("record_id", "url", "name", said.alias("words")).withColumn("length", F.size("words"))


def word_index(documents: DataFrame) -> DataFrame:
    """One row per word and document that holds it: how many ``times``, and the document's ``length``.

    Sorted by word over all partitions, so a written index keeps a word's rows together.  There are
    as many partitions as the words need, and a frequent word fills several.
    """
    parts = (documents.agg(F.sum("length")).first()[0] or 0) // WORDS_PER_TASK + 1
    said = documents.select("record_id", "length", F.explode("words").alias("word")).repartitionByRange(parts, "word", "record_id")
    return said.groupBy("word", "record_id", "length").agg(F.count(F.lit(1)).alias("times")).sortWithinPartitions("word", "record_id")


def best_matches(index: DataFrame, documents: DataFrame, keywords: DataFrame, k: int) -> DataFrame:
    """For each keyword the ``k`` documents with the highest scores, ties to the smaller ``record_id``.

    A document needs one of the keyword's words at least.  The keywords' words, a short list, go to
    every task, so the rows of a frequent word stay spread.  Tasks keep their own best ``k`` before
    anything is ranked together, so a keyword that fits most recipes needs no large task.
    """
    total, mean = documents.agg(F.count(F.lit(1)), F.avg("length")).first()
    terms = keywords.select("filter_id", "keyword", F.explode(F.array_distinct(words(F.col("keyword")))).alias("word"))
    wanted = terms.select("word").distinct()
    spread = index.join(F.broadcast(wanted), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighed = terms.join(spread, "word").withColumn("rarity", rarity)
    relative = F.col("length") / F.lit(mean or 1.0)
    weight = (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative))
    scored = index.join(F.broadcast(weighed), "word").groupBy("filter_id", "keyword", "record_id")
    scored = scored.agg(F.round(F.sum(F.col("rarity") * weight), 6).alias("score"))
    order = Window.partitionBy("filter_id").orderBy(F.desc("score"), "record_id")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(documents.select("record_id", "url", "name"), "record_id").select(
        "filter_id", "keyword", "rank", "record_id", "url", "name", "score"
    )
