"""Estimates learned from timed recipes: their error on unseen ones, and odd records."""

from __future__ import annotations

import pytest

from stovetop.functions.bands import BANDS
from stovetop.operators import estimates
from stovetop.sources.tables import read_kitchen_recipes, read_records
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def timed(spark):
    return read_kitchen_recipes(spark, tables_dir("sf0.1")).cache()


def test_cook_times(spark, timed):
    estimator = estimates.fit_minutes(timed)
    assert estimator.error < 0.5 * estimator.constant
    records = read_records(spark, tables_dir("odd"))
    found = estimates.estimated_cook_times(records, estimator).collect()
    assert len(found) == records.join(estimates.with_total_time(records).where(estimates.is_error("cookTime")).select("record_id"), "record_id", "left_semi").count()
    assert all(r.cook_minutes >= 0 for r in found)


def test_bands(spark, timed):
    estimator = estimates.fit_bands(timed)
    assert estimator.error < 0.6 * estimator.constant
    found = estimates.estimated_bands(read_records(spark, tables_dir("odd")), estimator).collect()
    assert {r.difficulty for r in found} == set(BANDS) and all(0.3 < r.probability <= 1 for r in found)
    # A readable preparation time of two hours leaves only one band.
    long = spark.createDataFrame([(1, "Quick Salad", "1 cup kale", "soon", "PT2H"), (2, None, None, None, None)], "record_id long, name string, ingredients string, cookTime string, prepTime string")
    rows = {r.record_id: r for r in estimates.estimated_bands(long, estimator).collect()}
    assert (rows[1].difficulty, rows[1].probability) == ("hard", 1.0) and rows[2].difficulty in BANDS
