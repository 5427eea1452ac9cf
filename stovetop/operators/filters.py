"""Row filters over recipe records."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stovetop.functions.text import any_element, any_line_contains, contains_ignore_case, split_lines


def ingredient_filter(df: DataFrame, keyword: str) -> DataFrame:
    """Rows where some ingredient line contains ``keyword``, ignoring case.

    The keyword is literal (``.``, ``%`` and ``_`` mean themselves) and used
    as given, untrimmed.  Null ingredients never match; an empty keyword
    matches every row with ingredients; a keyword holding a line feed
    matches nothing.  Only ``ingredients`` is searched.  The test reads the
    raw text column, so it can run before enrichment and below it in the plan.
    """
    return df.where(any_line_contains(F.col("ingredients"), keyword))


def threshold_filter(df: DataFrame, column: str = "total_cook_time", value: int = 20) -> DataFrame:
    """Rows whose ``column`` is strictly above ``value``; equal and null values drop."""
    return df.where(F.col(column) > F.lit(value))


def ingredient_lines(df: DataFrame, id_column: str = "record_id") -> DataFrame:
    """One row per ingredient line: ``id_column``, ``line_no`` (1-based) and ``line``.

    Lines are cut at line feeds only, untrimmed and possibly empty; null
    ingredients give no rows.
    """
    exploded = df.select(id_column, F.posexplode(split_lines(F.col("ingredients"))).alias("pos", "line"))
    return exploded.select(id_column, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def ingredient_match_lines(df: DataFrame, keyword: str, id_column: str = "record_id") -> DataFrame:
    """The ingredient lines that contain ``keyword`` (ignoring case): why a record matched."""
    lines = ingredient_lines(df, id_column)
    if "\n" in keyword:
        return lines.where(F.lit(False))
    return lines.where(contains_ignore_case(F.col("line"), keyword))


def records_with_line(df: DataFrame, condition: Callable[[Column], Column]) -> DataFrame:
    """Rows where one single ingredient line meets ``condition``, with those lines as ``lines``.

    ``condition`` turns a line's column into a boolean column.  Null ingredients never match.
    """
    pieces = split_lines(F.col("ingredients"))
    return df.where(any_element(pieces, condition)).withColumn("lines", F.filter(pieces, condition))


def holds_words(phrase: str) -> Callable[[Column], Column]:
    """A condition for :func:`records_with_line`: the line contains every word of ``phrase``, in
    any order and ignoring case.  A phrase without words holds for every line."""
    return lambda line: reduce(and_, [contains_ignore_case(line, word) for word in phrase.split()], F.lit(True))
