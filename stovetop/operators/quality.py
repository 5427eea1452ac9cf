"""Bad-record reporting: unreadable durations and field validation.

The enriched table marks each duration with a status rather than dropping
bad rows, so these reports list, count and set aside what could not be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stovetop.functions.durations import ERROR, parse_durations
from stovetop.functions.text import is_blank
from stovetop.operators.enrich import DURATION_COLUMNS, processed_name
from stovetop.operators.reports import utc_date
from stovetop.sources.tables import RECIPE_FIELDS


def is_error(column: str) -> Column:
    return F.col(processed_name(column)).getField("transform_status") == ERROR


def error_records(enriched: DataFrame, column: str = "cookTime") -> DataFrame:
    """Rows whose ``column`` could not be read: ``name``, the raw text and its status struct."""
    return enriched.where(is_error(column)).select("name", column, processed_name(column))


def error_sample(enriched: DataFrame, n: int = 100, column: str = "cookTime") -> DataFrame:
    """The first ``n`` error records by ``record_id``, with a 1-based ``rank``.

    Top-n runs as a per-task top-n and a merge of at most ``n`` rows per
    task, so only the bounded sample is ever gathered in one place.
    """
    errors = enriched.where(is_error(column)).select("record_id", "name", column)
    top = errors.orderBy("record_id", "name", column).limit(n)
    rank = F.row_number().over(Window.orderBy("record_id", "name", column)).cast("int")
    return top.select(rank.alias("rank"), "record_id", "name", column)


def unpivot_durations(df: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """One row per input row and duration column: ``*keep``, ``column``, ``raw``."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw")) for c in DURATION_COLUMNS]
    )
    return df.select(*keep, F.inline(pairs))


def duration_minutes_long(df: DataFrame, wrap_days: bool = True) -> DataFrame:
    """Long form of the duration parse: ``record_id``, ``column``, ``raw``, ``status``, ``minutes``."""
    parsed = parse_durations(unpivot_durations(df), ["raw"], wrap_days=wrap_days, suffix="Parsed")
    return parsed.select(
        "record_id",
        "column",
        "raw",
        F.col("rawParsed.transform_status").alias("status"),
        F.col("rawParsed.value").alias("minutes"),
    )


def error_records_all_columns(df: DataFrame) -> DataFrame:
    """Every unreadable duration: ``record_id``, ``name``, ``column``, ``raw``; one row per failing column."""
    parsed = parse_durations(unpivot_durations(df, ("record_id", "name")), ["raw"], suffix="Parsed")
    return parsed.where(F.col("rawParsed.transform_status") == ERROR).select("record_id", "name", "column", "raw")


def bad_duration_values(df: DataFrame) -> DataFrame:
    """Distinct unreadable raw texts with how often each appears per column.

    Texts compare exactly and null is one value.  Aggregation is partial
    per task before the shuffle, so a very common bad text stays cheap.
    """
    texts = unpivot_durations(df, ()).groupBy("raw").agg(
        F.count(F.when(F.col("column") == "cookTime", 1)).alias("cook_rows"),
        F.count(F.when(F.col("column") == "prepTime", 1)).alias("prep_rows"),
    )
    parsed = parse_durations(texts, ["raw"], suffix="Parsed")
    return parsed.where(F.col("rawParsed.transform_status") == ERROR).drop("rawParsed")


def day_wrap_affected(df: DataFrame) -> DataFrame:
    """Durations whose status or minutes differ between the day-wrapped and elapsed parses."""
    both = parse_durations(unpivot_durations(df), ["raw"], wrap_days=True, suffix="Wrapped")
    both = parse_durations(both, ["raw"], wrap_days=False, suffix="Elapsed")
    w, e = F.col("rawWrapped"), F.col("rawElapsed")
    differs = (w.getField("transform_status") != e.getField("transform_status")) | (
        w.getField("value").cast("bigint") != e.getField("value")
    )
    return both.where(differs).select(
        "record_id",
        "column",
        "raw",
        w.getField("value").alias("wrapped_minutes"),
        F.when(e.getField("transform_status") != ERROR, e.getField("value")).alias("elapsed_minutes"),
    )


def duration_split(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rows whose durations all parse, and the rest.

    Accepted rows keep the twelve source columns and ``total_cook_time``;
    rejected rows carry ``record_id``, ``name`` and ``bad_columns`` (failing
    columns in the order cookTime, prepTime).
    """
    bad = F.filter(
        F.array(*[F.when(is_error(c), F.lit(c)) for c in DURATION_COLUMNS]), lambda x: x.isNotNull()
    )
    marked = enriched.withColumn("bad_columns", bad)
    source_columns = [c for c in enriched.columns if c not in ("ingredientsProcessed", "cookTimeProcessed", "prepTimeProcessed")]
    accepted = marked.where(F.size("bad_columns") == 0).select(*source_columns)
    rejected = marked.where(F.size("bad_columns") > 0).select("record_id", "name", "bad_columns")
    return accepted, rejected


def error_rate_by_site(enriched: DataFrame) -> DataFrame:
    """Per site: recipes, cook and prep errors, rows with both, and the cook error rate."""
    cook, prep = is_error("cookTime"), is_error("prepTime")
    counts = enriched.groupBy("site").agg(
        F.count(F.lit(1)).alias("recipes"),
        F.count(F.when(cook, 1)).alias("cook_errors"),
        F.count(F.when(prep, 1)).alias("prep_errors"),
        F.count(F.when(cook & prep, 1)).alias("both_errors"),
    )
    return counts.withColumn("cook_error_rate", F.col("cook_errors") / F.col("recipes"))


def site_error_trend(enriched: DataFrame) -> DataFrame:
    """Per site and UTC fetch month: recipes, unreadable cook and prep times, and the share of
    recipes with any unreadable time, to see whether a source is getting better or worse."""
    cook, prep = is_error("cookTime"), is_error("prepTime")
    month = F.date_format(utc_date("fetched_at"), "yyyy-MM")
    counts = enriched.withColumn("fetch_month", month).groupBy("site", "fetch_month").agg(
        F.count(F.lit(1)).alias("recipes"),
        F.count(F.when(cook, 1)).alias("cook_errors"),
        F.count(F.when(prep, 1)).alias("prep_errors"),
        F.count(F.when(cook | prep, 1)).alias("any_errors"),
    )
    return counts.withColumn("error_rate", F.col("any_errors") / F.col("recipes"))


RECRAWL_FIELDS = ("cookTime", "prepTime", "image", "name")


def recrawl_change_report(records: DataFrame) -> DataFrame:
    """Per site: urls fetched under more than one record id, and how many of them changed
    each of cookTime, prepTime, image and name (exact text, null counting as a value).

    Changes show as a smallest value other than the largest, or as nulls beside values, which
    partial aggregation finds without ordering each url's fetches, so a url fetched a
    great many times never lands in one task.
    """
    keyed = records.where(F.col("url").isNotNull())
    per_url = keyed.groupBy("site", "url").agg(
        (F.min("record_id") < F.max("record_id")).alias("recrawled"),
        *[((F.min(f) != F.max(f)) | F.count(f).between(1, F.count(F.lit(1)) - 1)).alias(f"{f}_changed") for f in RECRAWL_FIELDS],
    )
    recrawled = per_url.where("recrawled")
    return recrawled.groupBy("site").agg(
        F.count(F.lit(1)).alias("recrawled_urls"),
        *[F.count(F.when(F.col(f"{f}_changed"), 1)).alias(f"{f}_changed") for f in RECRAWL_FIELDS],
    )


def field_validation_report(df: DataFrame) -> DataFrame:
    """Null, blank and unreadable counts for each of the nine recipe fields.

    One pass computes every count as a single-row aggregate (partial per
    task), which is then turned into one row per field.
    """
    parsed = parse_durations(df.select(*RECIPE_FIELDS), DURATION_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for field in RECIPE_FIELDS:
        value = F.col(field)
        aggs.append(F.count(F.when(value.isNull(), 1)).alias(f"{field}__nulls"))
        aggs.append(F.count(F.when(is_blank(value), 1)).alias(f"{field}__blanks"))
        if field in DURATION_COLUMNS:
            invalid = value.isNotNull() & ~is_blank(value) & is_error(field)
            aggs.append(F.count(F.when(invalid, 1)).alias(f"{field}__invalid"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{field}__invalid"))
    totals = parsed.agg(*aggs)
    per_field = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col("rows").alias("rows"),
                F.col(f"{f}__nulls").alias("nulls"),
                F.col(f"{f}__blanks").alias("blanks"),
                F.col(f"{f}__invalid").alias("invalid"),
            )
            for f in RECIPE_FIELDS
        ]
    )
    return totals.select(F.inline(per_field))
