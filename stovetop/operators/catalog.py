"""The clean recipe catalogue: one row per recipe, however many pages carry it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stovetop.functions.text import is_blank, normalize_line, split_lines
from stovetop.operators.enrich import DURATION_COLUMNS, with_difficulty, with_total_time
from stovetop.operators.quality import is_error

CATALOG_COLUMNS = ("record_id", "site", "url", "name", "ingredientsProcessed", "total_cook_time", "difficulty", "urls", "sites")


def judged(candidates: DataFrame) -> DataFrame:
    """``candidates`` with times, difficulty and ``reasons``: the columns that make a recipe
    unusable, empty for a usable one.  Titles and ingredients must say something, times be readable."""
    timed = with_difficulty(with_total_time(candidates))
    reasons = [F.when(F.coalesce(is_blank(F.col(c)), F.lit(True)), F.lit(c)) for c in ("name", "ingredients")]
    reasons += [F.when(is_error(c), F.lit(c)) for c in DURATION_COLUMNS]
    return timed.withColumn("reasons", F.array_compact(F.array(*reasons)))


def merged_recipes(usable: DataFrame) -> DataFrame:
    """One row per recipe of the judged rows in ``usable``, which hold each url once.

    Recipes are the same if title and ingredients are equal but for case and surrounding
    white space.  The latest fetch stands for all; ``urls`` and ``sites`` count where it is found.
    Both steps aggregate within tasks first, so a recipe copied everywhere needs no task of its own.
    """
    fields = ("fetched_at", "record_id", "site", "url", "name", "ingredients", "total_cook_time", "difficulty")
    texts = [normalize_line(F.col(c)) for c in ("name", "ingredients")]
    recipe = F.sha2(F.concat(F.length(texts[0]), F.lit(":"), *texts), 256)
    by_site = usable.groupBy(recipe.alias("recipe"), F.col("site").alias("on")).agg(
        F.max(F.struct(*fields)).alias("latest"), F.count(F.lit(1)).alias("urls")
    )
    found = by_site.groupBy("recipe").agg(F.max("latest").alias("latest"), F.sum("urls").alias("urls"), F.count(F.lit(1)).alias("sites"))
    rows = found.select("latest.*", "urls", "sites")
    return rows.withColumn("ingredientsProcessed", split_lines(F.col("ingredients"))).select(*CATALOG_COLUMNS)
