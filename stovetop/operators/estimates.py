"""Cooking times and difficulty bands estimated from what a recipe says.

Recipes that a test kitchen timed teach two models which words go with long
cooking: those of the title and of the ingredients, the number of lines and
the preparation time.  They stand in where a crawled recipe's own times can't
be read and would otherwise count as zero.  A fifth of the timed recipes is
kept out of the fit and tells how far to trust the estimates.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stovetop.functions.bands import BANDS, band_order, difficulty_band
from stovetop.functions.durations import SUCCESS
from stovetop.functions.text import split_lines, words
from stovetop.operators.enrich import with_total_time
from stovetop.operators.quality import is_error

log = logging.getLogger(__name__)

FEATURES = 1 << 13
# Weights are not scaled by how common a word is, so rare words need more evidence.
RIDGE = 3e-3


@dataclass(frozen=True)
class Estimator:
    """A fitted model, its ``error`` on recipes it hasn't seen, and that of a ``constant`` guess.

    For minutes these are mean absolute errors, for bands the shares of wrong ones.
    """

    model: PipelineModel
    error: float
    constant: float


def _readable(column: str) -> Column:
    return F.col(f"{column}Processed.transform_status") == SUCCESS


def _described(recipes: DataFrame) -> DataFrame:
    """``recipes`` with parsed times and ``words``: what the models look at."""
    timed = with_total_time(recipes)
    text = [F.transform(F.coalesce(words(F.col(c)), F.array()), lambda w, mark=mark: F.concat(F.lit(mark), w)) for c, mark in (("name", "title "), ("ingredients", ""))]
    lines = F.concat(F.lit("lines "), F.size(split_lines(F.coalesce("ingredients", F.lit("")))))
    prep = F.when(_readable("prepTime"), F.concat(F.lit("prep "), F.floor(F.col("prepTimeProcessed.value") / 10))).otherwise("no prep")
    return timed.withColumn("words", F.array_distinct(F.concat(*text, F.array(lines, prep))))


def _fitted(rows: DataFrame, learner) -> tuple[PipelineModel, DataFrame]:
    """A model of ``label``, and its predictions for the rows kept out."""
    out = F.pmod(F.xxhash64("recipe_id"), F.lit(5)) == 0
    stages = [HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True), learner]
    model = Pipeline(stages=stages).fit(rows.where(~out))
    return model, model.transform(rows.where(out))


def fit_minutes(timed_recipes: DataFrame) -> Estimator:
    """Learn cooking minutes.  Effects multiply (a stew takes long, a slow one longer), so they add up in logarithms."""
    minutes = F.col("cookTimeProcessed.value")
    rows = _described(timed_recipes).where(_readable("cookTime")).select("recipe_id", "words", minutes.alias("minutes"), F.log1p(minutes).alias("label"))
    model, held = _fitted(rows, LinearRegression(regParam=RIDGE, standardization=False, solver="l-bfgs"))
    mean = rows.agg(F.avg("minutes")).first()[0]
    error, constant = held.agg(F.avg(F.abs(F.expm1("prediction") - F.col("minutes"))), F.avg(F.abs(F.lit(mean) - F.col("minutes")))).first()
    log.info("cooking minutes: mean error %.1f, by the mean %.1f", error, constant)
    return Estimator(model, error, constant)


def fit_bands(timed_recipes: DataFrame) -> Estimator:
    """Learn difficulty bands from recipes whose two times are both readable."""
    rows = _described(timed_recipes).where(_readable("cookTime") & _readable("prepTime"))
    rows = rows.select("recipe_id", "words", band_order(difficulty_band(F.col("total_cook_time"))).cast("double").alias("label"))
    model, held = _fitted(rows, LogisticRegression(regParam=RIDGE, standardization=False, family="multinomial"))
    wrong = held.agg(F.avg((F.col("prediction") != F.col("label")).cast("int"))).first()[0]
    counts = [r["count"] for r in held.groupBy("label").count().collect()]
    constant = 1 - max(counts) / sum(counts)
    log.info("difficulty bands: %.3f wrong, by the most frequent band %.3f", wrong, constant)
    return Estimator(model, wrong, constant)


def estimated_cook_times(records: DataFrame, estimator: Estimator) -> DataFrame:
    """Records whose ``cookTime`` can't be read, with estimated ``cook_minutes`` and the mean ``error`` of such estimates."""
    missing = _described(records).where(is_error("cookTime")).select("record_id", "name", "cookTime", "words")
    minutes = F.greatest(F.lit(0), F.round(F.expm1("prediction"))).cast("int")
    return estimator.model.transform(missing).select("record_id", "name", "cookTime", minutes.alias("cook_minutes"), F.lit(estimator.error).alias("error"))


def estimated_bands(records: DataFrame, estimator: Estimator) -> DataFrame:
    """Records with an unreadable time, their likeliest ``difficulty`` and its ``probability``.

    Where one of the two times is readable, the whole can't take less, so easier bands are ruled out.
    """
    missing = _described(records).where(is_error("cookTime") | is_error("prepTime"))
    known = band_order(difficulty_band(F.col("total_cook_time")))
    scored = estimator.model.transform(missing.select("record_id", "name", "cookTime", "prepTime", "words", known.alias("known")))
    chances = F.transform(vector_to_array("probability"), lambda p, i: F.struct(F.when(i >= F.col("known"), p).otherwise(0.0).alias("p"), i.alias("band")))
    scored = scored.select("record_id", "name", "cookTime", "prepTime", F.array_max(chances).alias("best"), F.aggregate(chances, F.lit(0.0), lambda s, c: s + c["p"]).alias("all"))
    name = F.get(F.array(*map(F.lit, BANDS)), F.col("best.band"))
    return scored.select("record_id", "name", "cookTime", "prepTime", name.alias("difficulty"), (F.col("best.p") / F.col("all")).alias("probability"))
