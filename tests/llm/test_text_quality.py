"""The quality classifier on held-out labels, its class prior and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stovetop.llm import quality_classifier, samples
from stovetop.llm.queries import quality_scores
from tests.conftest import tables_dir
from tests.llm import rows


def test_held_out_labels(spark):
    labels = spark.read.parquet(f"{tables_dir('sf0.1')}/labels.parquet")
    scored = quality_scores(spark, tables_dir("sf0.1")).where("held_out").join(labels, "doc_id").collect()
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in scored)
    for quality in (0, 1):
        own = [r for r in scored if r.quality == quality]
        assert sum(r.predicted == quality for r in own) >= 0.97 * len(own) > 0


def test_bad_labels_are_never_read(spark):
    docs, labels = (spark.read.parquet(f"{tables_dir('sf0.01')}/{name}.parquet") for name in ("documents", "labels"))
    one = quality_classifier.fit(docs, labels)
    other = quality_classifier.fit(docs, labels.where("quality = 1"))
    assert (one.weights == other.weights).all() and one.prior == other.prior


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_class_prior(prior):
    """Made-up features: two overlapping clouds in a known mixture."""
    rng = np.random.default_rng(3)

    def cloud(n, middle):
        return np.column_stack([rng.normal(middle, 1, (n, 2)), np.ones(n)]).astype(np.float32)

    mixed = np.concatenate([cloud(int(8000 * prior), 1.5), cloud(int(8000 * (1 - prior)), -1.5)])
    assert abs(quality_classifier.estimated_prior(cloud(4000, 1.5), rng.permutation(mixed)) - prior) < 0.06


def test_odd_rows(spark):
    docs = rows.documents(spark)
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 5), (None, 1), (99, 1)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    scores = docs.select("doc_id", quality_classifier.score(F.col("text"), model).alias("s")).collect()
    assert len(scores) == docs.count() and all(0 <= r.s <= 1 for r in scores)
    assert len({r.s for r in scores if r.doc_id in (4, 5, 6)}) == 1
    for few in (labels.limit(0), labels.where("quality = 5")):
        unlearned = quality_classifier.fit(docs, few)
        assert {r.s for r in docs.select(quality_classifier.score(F.col("text"), unlearned).alias("s")).collect()} == {0.5}
    assert rows.empty(docs).select(quality_classifier.score(F.col("text"), model)).count() == 0


def test_features_are_shares():
    found = quality_classifier.features(pa.array(["Two words", None, "again " * 50, "x" * 100_000]))
    assert found.shape == (4, quality_classifier.WIDTH) and found.min() >= 0 and found.max() <= 1
    assert not found[1].any() and found[2][-1] > 0.9


def test_samples_do_not_depend_on_partitions(spark):
    ids = spark.range(50_000)
    one, many = (samples.drawn(x, "id", 1000) for x in (ids.coalesce(1), ids.repartition(40)))
    assert 850 < one.count() < 1150 and not one.exceptAll(many).count()
    assert samples.drawn(ids, "id", 50_000).count() == 50_000
