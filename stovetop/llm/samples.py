"""Samples whose size depends neither on the table nor on how it is split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1 << 40


def drawn(rows: DataFrame, key: str, count: int) -> DataFrame:
    """About ``count`` of the rows, always the same ones, by a hash of ``key``; all if there are fewer.

    Counting them takes one pass over a single column, and no row is moved.
    """
    total = rows.select(key).count()
    if total <= count:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(count), F.col(key)), F.lit(PARTS)) < PARTS * count // total)
