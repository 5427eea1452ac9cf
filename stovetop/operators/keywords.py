"""Matching many filter keywords against the recipes in one pass.

Instead of pairing every recipe with every keyword (a cross join), the
distinct lower-cased keywords, which come from a small table of filter
configs, are gathered to the driver and placed in the plan as a literal array.  Each recipe then tests them all
inside one projection and emits only the keywords it matches, which are
counted with partial aggregation.  Many keywords are processed in
chunks, one pass per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stovetop.functions.bands import rounded_mean
from stovetop.operators.enrich import with_difficulty

MAX_KEYWORDS_PER_PASS = 1000


def _distinct_lower_keywords(keywords: DataFrame) -> list[str]:
    lowered = keywords.select(F.lower(F.col("keyword")).alias("k")).distinct()
    return [r["k"] for r in lowered.orderBy("k").collect()]


def _chunks(items: list[str], size: int) -> list[list[str]]:
    return [items[i : i + size] for i in range(0, len(items), size)] or [[]]


def matched_keywords(records: DataFrame, keywords: list[str], keep: list[str]) -> DataFrame:
    """One row per record and matching keyword: ``*keep`` and ``keyword_lower``.

    A keyword matches when some ingredient line contains it ignoring case;
    keywords holding a line feed never match and are left out.
    """
    usable = [k for k in keywords if "\n" not in k]
    # Lower-case each text once; the keyword test then reads the column.
    lowered = records.where(F.col("ingredients").isNotNull()).select(*keep, F.lower(F.col("ingredients")).alias("__text"))
    text = F.col("__text")
    parts = []
    for chunk in _chunks(usable, MAX_KEYWORDS_PER_PASS):
        candidates = F.array(*[F.lit(k) for k in chunk]) if chunk else F.array().cast("array<string>")
        hits = F.filter(candidates, lambda k: text.contains(k))
        parts.append(lowered.select(*keep, F.explode(hits).alias("keyword_lower")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _with_lower(keywords: DataFrame) -> DataFrame:
    return keywords.withColumn("keyword_lower", F.lower(F.col("keyword")))


def keyword_match_counts(records: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per valid config: ``filter_id``, ``config_name``, ``keyword``, ``matched`` (0 when none)."""
    words = _distinct_lower_keywords(keywords)
    counts = matched_keywords(records, words, []).groupBy("keyword_lower").agg(F.count(F.lit(1)).alias("matched"))
    joined = _with_lower(keywords).join(counts, "keyword_lower", "left")
    return joined.select("filter_id", "config_name", "keyword", F.coalesce("matched", F.lit(0)).alias("matched"))


def keyword_site_matrix(records: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per valid config and site with a match: ``filter_id``, ``site``, ``matched``."""
    words = _distinct_lower_keywords(keywords)
    counts = matched_keywords(records, words, ["site"]).groupBy("keyword_lower", "site").agg(
        F.count(F.lit(1)).alias("matched")
    )
    configs = _with_lower(keywords).select("filter_id", "keyword_lower")
    return counts.join(configs, "keyword_lower").select("filter_id", "site", "matched")


def multi_keyword_report(enriched: DataFrame, keywords: DataFrame) -> DataFrame:
    """The keyword difficulty report for every valid config at once.

    Per config and band with a match: ``filter_id``, ``keyword``,
    ``difficulty``, ``recipes`` and the rounded mean total time.
    """
    words = _distinct_lower_keywords(keywords)
    banded = with_difficulty(enriched)
    hits = matched_keywords(banded, words, ["difficulty", "total_cook_time"])
    per_band = hits.groupBy("keyword_lower", "difficulty").agg(
        F.count(F.lit(1)).alias("recipes"),
        rounded_mean(F.sum("total_cook_time"), F.count("total_cook_time")).alias("avg_total_cooking_time"),
    )
    configs = _with_lower(keywords).select("filter_id", "keyword", "keyword_lower")
    joined = per_band.join(configs, "keyword_lower")
    return joined.select("filter_id", "keyword", "difficulty", "recipes", "avg_total_cooking_time")
