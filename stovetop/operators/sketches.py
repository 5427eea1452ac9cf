"""Approximate counts and quantiles with stated error bounds.

All use Spark's mergeable aggregates, so each task reduces its rows to one
small sketch per group before the shuffle, however skewed the groups are:

* distinct counts use Apache DataSketches HLL (``hll_sketch_agg``) with
  2^14 buckets: a relative standard error near 0.8 %, well inside a 5 %
  bound, and exact coupon lists while a group is small (HyperLogLog++ in
  ``approx_count_distinct`` can lose whole items to register collisions at
  small counts, which breaks a relative bound);
* quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``)
  with accuracy 1000, a rank error of at most 0.1 % of the group, well
  inside a 1 % bound; the returned values occur in the data;
* frequent lines use Spark's frequent-items sketch (``approx_top_k``) with
  65,536 tracked lines, an error of at most 0.01 % of all lines, and are
  reported above the midpoint of the allowed support band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stovetop.operators.enrich import with_difficulty
from stovetop.operators.lines import normalized_lines

HLL_LG_K = 14
QUANTILE_ACCURACY = 1000
TRACKED_LINES = 1 << 16


def _distinct_estimate(column: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), HLL_LG_K)).cast("double")


def approx_distinct_ingredient_lines(records: DataFrame) -> DataFrame:
    """Per site with at least one line: ``site``, ``distinct_lines_estimate``."""
    lines = normalized_lines(records, keep=("site",))
    return lines.groupBy("site").agg(
        _distinct_estimate("line").alias("distinct_lines_estimate")
    )


def approx_distinct_urls_by_site(records: DataFrame) -> DataFrame:
    """Per site with a url: ``site``, ``records`` (exact), ``distinct_urls_estimate``."""
    # The sketch skips empty texts, and an empty url counts like any other.
    per_site = records.select("site", "url", F.concat(F.lit("u"), "url").alias("marked")).groupBy("site").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("url").alias("with_url"),
        _distinct_estimate("marked").alias("distinct_urls_estimate"),
    )
    return per_site.where(F.col("with_url") > 0).select("site", "records", "distinct_urls_estimate")


def approx_total_time_quantiles(enriched: DataFrame) -> DataFrame:
    """Per band: ``difficulty``, ``recipes`` (exact), approximate ``p50`` and ``p90`` total time."""
    banded = with_difficulty(enriched)
    q = F.percentile_approx("total_cook_time", [0.5, 0.9], QUANTILE_ACCURACY)
    per_band = banded.groupBy("difficulty").agg(F.count(F.lit(1)).alias("recipes"), q.alias("q"))
    return per_band.select(
        "difficulty", "recipes", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def frequent_ingredient_lines(records: DataFrame, support: float = 0.001, floor: float = 0.0005) -> DataFrame:
    """Lines whose share of all normalized lines is at least ``support``: ``line``, ``occurrences_estimate``.

    Lines below ``floor`` never appear; the cut sits halfway between the two.
    """
    sketch = F.expr(f"approx_top_k(line, {round(1 / floor)}, {TRACKED_LINES})")
    found = normalized_lines(records).agg(F.count(F.lit(1)).alias("total"), sketch.alias("top")).select("total", F.inline("top"))
    return found.where(F.col("count") >= F.col("total") * ((support + floor) / 2)).select(
        F.col("item").alias("line"), F.col("count").alias("occurrences_estimate")
    )
