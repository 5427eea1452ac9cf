"""Average-time reports by difficulty band and other groupings.

Duration texts repeat heavily, so every report first counts its rows per key and
pair of duration texts, parses each pair once, and then adds up the bands.  Both
steps aggregate partially in each task, so a site or day holding a large share of
the rows is combined before the shuffle.
Means are exact, rounded half up to two decimals from integer sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stovetop.functions.bands import difficulty_band, rounded_mean
from stovetop.operators.enrich import DURATION_COLUMNS, with_difficulty, with_elapsed_total, with_total_time


def _per_duration(records: DataFrame, keys: list[str]) -> DataFrame:
    """``n`` records per ``keys`` and pair of duration texts."""
    return records.groupBy(*keys, *DURATION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def _mean(column: str, kind: str = "bigint"):
    return rounded_mean(F.sum(F.col(column).cast(kind) * F.col("n")), F.sum("n")).alias("avg_total_cooking_time")


def average_by(records: DataFrame, keys: list[str], with_count: bool = True) -> DataFrame:
    """Recipes and rounded mean total time per ``keys`` plus difficulty band."""
    banded = with_difficulty(with_total_time(_per_duration(records, keys)))
    aggs = [F.sum("n").alias("recipes")] if with_count else []
    return banded.groupBy(*keys, "difficulty").agg(*aggs, _mean("total_cook_time"))


def difficulty_report(records: DataFrame) -> DataFrame:
    """``difficulty``, ``avg_total_cooking_time``: the main report, at most three rows."""
    return average_by(records, [], with_count=False)


def difficulty_report_with_counts(records: DataFrame) -> DataFrame:
    """``difficulty``, ``recipes``, ``avg_total_cooking_time``."""
    return average_by(records, [])


def difficulty_report_elapsed(records: DataFrame) -> DataFrame:
    """The difficulty report on true elapsed minutes; means may be negative."""
    timed = with_elapsed_total(_per_duration(records, []))
    banded = timed.withColumn("difficulty", difficulty_band(F.col("elapsed_total")))
    return banded.groupBy("difficulty").agg(F.sum("n").alias("recipes"), _mean("elapsed_total", "decimal(18,0)"))


def difficulty_distribution(records: DataFrame) -> DataFrame:
    """Per band: ``recipes``, ``share`` of all rows and ``bad_duration_rows``.

    The total row count comes from a window over the (at most three) band
    rows, not from a second pass over the data.
    """
    banded = with_difficulty(with_total_time(_per_duration(records, [])))
    bad = (F.col("cookTimeProcessed.transform_status") == "ERROR") | (
        F.col("prepTimeProcessed.transform_status") == "ERROR"
    )
    per_band = banded.groupBy("difficulty").agg(
        F.sum("n").alias("recipes"), F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("bad_duration_rows")
    )
    total = F.sum("recipes").over(Window.partitionBy(F.lit(1)))
    return per_band.select("difficulty", "recipes", (F.col("recipes") / total).alias("share"), "bad_duration_rows")


def utc_date(ts_column: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_column)) / F.lit(86_400_000_000)).cast("int"))


def publish_month(date_text: str = "datePublished"):
    """``yyyy-MM`` of a ``yyyy-MM-dd`` text naming a real date, else null."""
    text = F.col(date_text)
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    exact = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (F.date_format(parsed, "yyyy-MM-dd") == text)
    return F.when(exact, F.substring(text, 1, 7))


def daily_fetch_report(records: DataFrame) -> DataFrame:
    """Per UTC fetch day and band: recipes and rounded mean total time."""
    return average_by(records.withColumn("fetch_date", utc_date("fetched_at")), ["fetch_date"])


def publish_month_report(records: DataFrame) -> DataFrame:
    """Per publication month (null when the date is not a real ``yyyy-MM-dd``) and band."""
    return average_by(records.withColumn("month", publish_month()), ["month"])


def site_difficulty_report(records: DataFrame) -> DataFrame:
    """Per site and band: recipes and rounded mean total time."""
    return average_by(records, ["site"])
