"""Enrichment: the four derived columns every report builds on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stovetop.functions.bands import difficulty_band
from stovetop.functions.durations import parse_durations
from stovetop.functions.text import split_lines

DURATION_COLUMNS = ("cookTime", "prepTime")
ENRICHED_COLUMNS = ("ingredientsProcessed", "cookTimeProcessed", "prepTimeProcessed", "total_cook_time")


def processed_name(column: str) -> str:
    return f"{column}Processed"


def enrich(df: DataFrame) -> DataFrame:
    """Append ``ingredientsProcessed``, ``cookTimeProcessed``,
    ``prepTimeProcessed`` and ``total_cook_time``, keeping every row and column.

    A duration that cannot be read counts as 0 minutes in the total and stays
    in every average; its status marks it.  Each side is wrapped to one day
    and floored on its own, so the total lies in 0..2878.
    """
    return with_total_time(df.withColumn("ingredientsProcessed", split_lines(F.col("ingredients"))))


def with_total_time(df: DataFrame) -> DataFrame:
    """The part of :func:`enrich` that reads only the two duration columns."""
    parsed = parse_durations(df, DURATION_COLUMNS)
    total = (F.col("cookTimeProcessed.value") + F.col("prepTimeProcessed.value")).cast("int")
    return parsed.withColumn("total_cook_time", total)


def with_difficulty(df: DataFrame, low: int = 30, high: int = 60) -> DataFrame:
    """Add ``difficulty`` from ``total_cook_time``, enriching first if needed."""
    if "total_cook_time" not in df.columns:
        df = enrich(df)
    return df.withColumn("difficulty", difficulty_band(F.col("total_cook_time"), low, high))


def with_elapsed_total(df: DataFrame) -> DataFrame:
    """Add ``elapsed_total``: cook plus prep as true elapsed minutes, errors counting 0."""
    parsed = parse_durations(df, DURATION_COLUMNS, wrap_days=False, suffix="Elapsed")
    total = F.col("cookTimeElapsed.value") + F.col("prepTimeElapsed.value")
    return parsed.withColumn("elapsed_total", total).drop("cookTimeElapsed", "prepTimeElapsed")
