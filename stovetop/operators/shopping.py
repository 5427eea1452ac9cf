"""What test kitchens needed of each ingredient, from free-text ingredient lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stovetop.functions.amounts import amount
from stovetop.functions.text import split_lines
from stovetop.operators.reports import utc_date

# What one of a unit is worth in grams or millilitres, and how the unit is written.
UNITS = (
    ("g", 28.35, ("ounces, weight", "ounces", "ounce", "oz")),
    ("g", 453.6, ("pounds", "pound", "lb")),
    ("g", 1.0, ("g",)),
    ("ml", 240.0, ("cups", "cup")),
    ("ml", 15.0, ("tablespoons", "tablespoon", "tbsp")),
    ("ml", 5.0, ("teaspoons", "teaspoon", "tsp")),
    ("ml", 1.0, ("ml",)),
)
PIECE = "piece"
_UNIT = rf"^({'|'.join(name for *_, names in UNITS for name in names)})(?= |\z)"


def measured_lines(recipes: DataFrame) -> DataFrame:
    """Every ingredient line with its ``month``, ``ingredient``, ``measure`` and ``quantity``.

    The upper end of an amount counts (``1 to 2 cups`` is 480 ml).  What stands in brackets or behind
    a comma doesn't name the ingredient.  Without an amount ``quantity`` is null; a line that names
    nothing has an empty ``ingredient``.
    """
    month = F.trunc(utc_date("tested_at"), "month")
    lines = recipes.select("recipe_id", month.alias("month"), F.explode(split_lines(F.col("ingredients"))).alias("line"))
    read = lines.withColumn("amount", amount(F.col("line")))
    named = F.regexp_replace(F.substr("line", F.length("amount.text") + 1), r"\([^)]*\)", "")
    read = read.withColumn("text", F.trim(F.regexp_replace(F.lower(named), r"(?U)\s+", " ")))
    read = read.withColumn("unit", F.regexp_extract("text", _UNIT, 1))
    measure, worth = F.lit(PIECE), F.lit(1.0)
    for kind, each, names in UNITS:
        known = F.col("unit").isin(*names)
        measure, worth = F.when(known, kind).otherwise(measure), F.when(known, each).otherwise(worth)
    ingredient = F.trim(F.substring_index(F.substr("text", F.length("unit") + 1), ",", 1))
    return read.select(
        "recipe_id", "month", "line", ingredient.alias("ingredient"), measure.alias("measure"), (F.col("amount.high") * worth).alias("quantity")
    )


def monthly_needs(lines: DataFrame) -> DataFrame:
    """Per month, ingredient and measure of the measured ``lines``: their ``total`` and number."""
    return lines.groupBy("month", "ingredient", "measure").agg(F.sum("quantity").alias("total"), F.count(F.lit(1)).alias("lines"))
