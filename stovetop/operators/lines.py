"""Ingredient-line frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stovetop.functions.text import normalize_line, split_lines


def normalized_lines(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every ingredient line, trimmed of Unicode white space and lower-cased; empty ones dropped."""
    lines = records.select(*keep, F.explode(split_lines(F.col("ingredients"))).alias("raw_line"))
    normalized = lines.select(*keep, normalize_line(F.col("raw_line")).alias("line"))
    return normalized.where(F.col("line") != "")


def line_counts(records: DataFrame) -> DataFrame:
    """``line`` and ``occurrences`` over all normalized lines, repeats counting each time."""
    return normalized_lines(records).groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"))


def top_ingredient_lines(records: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalized lines: ``rank``, ``line``, ``occurrences``.

    Ties go to the line that sorts first by code point.  The top-k is taken
    per task and merged, so only ``k`` rows per task reach one place.
    """
    top = line_counts(records).orderBy(F.desc("occurrences"), F.asc("line")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("line"))).cast("int")
    return top.select(rank.alias("rank"), "line", "occurrences")
