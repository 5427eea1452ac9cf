"""Ingredient amounts, the company that ingredients keep, and published times against measured ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stovetop.functions.amounts import amount, servings
from stovetop.functions.bands import difficulty_band
from stovetop.functions.text import any_line_contains, contains_ignore_case, normalize_line, split_lines, words
from stovetop.operators.enrich import DURATION_COLUMNS, with_total_time
from stovetop.operators.quality import is_error


def rescaled_lines(records: DataFrame, wanted: int = 4) -> DataFrame:
    """Every ingredient line with its amount (``low`` to ``high``), and that for ``wanted`` servings.

    Lines without an amount, and recipes that don't say how many they serve, have nulls there.
    """
    lines = records.select("record_id", servings(F.col("recipeYield")).alias("serves"), F.posexplode(split_lines(F.col("ingredients"))).alias("pos", "line"))
    read = lines.withColumn("amount", amount(F.col("line")))
    scaled = [(F.col(f"amount.{c}") * wanted / F.col("serves")).alias(f"scaled_{c}") for c in ("low", "high")]
    return read.select("record_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "amount.low", "amount.high", *scaled)


def keyword_companions(recipes: DataFrame, keyword: str) -> DataFrame:
    """Words of recipes with ``keyword`` and how much more often they occur there than in all (``lift``).

    ``recipes`` holds each recipe once.  Lines that contain the keyword themselves don't count, so
    it is never its own companion.  A word counts once per recipe.
    """
    able = recipes.where("ingredients IS NOT NULL")
    match = any_line_contains(F.col("ingredients"), keyword)
    total, matching = able.agg(F.count(F.lit(1)), F.count_if(match)).first()
    others = F.filter(split_lines(F.col("ingredients")), lambda line: ~contains_ignore_case(line, keyword))
    said = able.select(match.alias("match"), F.explode(F.array_distinct(words(F.array_join(others, "\n")))).alias("word"))
    counts = said.groupBy("word").agg(F.count_if("match").alias("matching_recipes"), F.count(F.lit(1)).alias("all_recipes"))
    lift = (F.col("matching_recipes") / F.lit(max(matching, 1))) / (F.col("all_recipes") / F.lit(max(total, 1)))
    return counts.where("matching_recipes > 0").withColumn("lift", lift)


def _timed_dishes(recipes: DataFrame) -> DataFrame:
    """The recipes that have a title and readable times, with their ``dish``: the title but for case and outer white space."""
    readable = ~is_error(DURATION_COLUMNS[0]) & ~is_error(DURATION_COLUMNS[1])
    return with_total_time(recipes).where(readable).withColumn("dish", normalize_line(F.col("name"))).where("dish != ''")


def published_time_check(published: DataFrame, kitchen: DataFrame) -> DataFrame:
    """Per site, how the times it publishes differ from those that kitchens measured for the same dish.

    ``published`` and ``kitchen`` hold each recipe once.  A dish's measured time is its median.
    ``mean_difference`` is negative where a site promises too little, and ``other_band`` counts
    the recipes whose difficulty label the measured time contradicts.
    """
    measured = _timed_dishes(kitchen).groupBy("dish").agg(F.median("total_cook_time").alias("measured"))
    both = _timed_dishes(published).select("site", "dish", "total_cook_time").join(measured, "dish")
    time = F.col("total_cook_time")
    return both.groupBy("site").agg(
        F.count(F.lit(1)).alias("recipes"),
        F.avg(time - F.col("measured")).alias("mean_difference"),
        F.count_if(difficulty_band(time) != difficulty_band(F.col("measured"))).alias("other_band"),
    )
