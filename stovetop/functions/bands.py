"""Difficulty bands and exactly rounded means."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

EASY, MEDIUM, HARD = "easy", "medium", "hard"
BANDS = (EASY, MEDIUM, HARD)

# Band limits in minutes: under LOW is easy, LOW..HIGH inclusive is medium,
# over HIGH is hard.
LOW, HIGH = 30, 60


def difficulty_band(total: Column, low: int = LOW, high: int = HIGH) -> Column:
    """'easy', 'medium' or 'hard' from a total time; null stays null."""
    return (
        F.when(total < low, F.lit(EASY))
        .when(total <= high, F.lit(MEDIUM))
        .when(total > high, F.lit(HARD))
    )


def band_order(band: Column) -> Column:
    """Sort key that puts bands in the order easy, medium, hard."""
    return F.when(band == EASY, 0).when(band == MEDIUM, 1).when(band == HARD, 2).otherwise(3)


def rounded_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded to two decimals, ties away from zero, as a double.

    ``total`` and ``count`` are integral aggregates; the rounding is done in
    exact decimal arithmetic, so a mean such as 19.625 always becomes 19.63
    (a double mean followed by ``round`` can land on the wrong side of a tie).
    """
    s = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    two_n = n * F.lit(Decimal(2))
    scaled = F.abs(s) * F.lit(Decimal(200)) + n  # 200|s| + n
    hundredths = ((scaled - F.pmod(scaled, two_n)) / two_n).cast("bigint")
    signed = F.when(s < 0, -hundredths).otherwise(hundredths)
    return F.when(n > 0, signed.cast("double") / F.lit(100.0))


def sum_count_mean(value: Column, name: str = "avg_total_cooking_time") -> list[Column]:
    """Aggregate expressions: a row count named ``recipes`` and the rounded mean."""
    return [F.count(F.lit(1)).alias("recipes"), rounded_mean(F.sum(value), F.count(value)).alias(name)]
