"""Testing a keyword on the whole lower-cased text equals testing each lower-cased line.

The ingredient filter relies on this to stay inside generated code: for a
keyword without a line feed, the two tests must agree on every text,
including characters whose lower-casing depends on context or changes length.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stovetop.functions.text import any_element, split_lines

_ALPHABET = st.sampled_from(list("abeEfB \r\nİıΣσςKk.%_") + [" ", "ﬀ"])
_texts = st.one_of(st.none(), st.text(_ALPHABET, max_size=20))
_keywords = st.text(_ALPHABET, max_size=4)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(_texts, _keywords), min_size=40, max_size=200))
def test_whole_text_test_equals_per_line_test(spark, pairs):
    df = spark.createDataFrame(pairs, "ingredients string, keyword string")
    text, keyword = F.col("ingredients"), F.lower(F.col("keyword"))
    whole = F.when(F.col("keyword").contains("\n"), F.lit(False)).otherwise(F.lower(text).contains(keyword))
    per_line = any_element(split_lines(text), lambda line: F.lower(line).contains(keyword))
    disagree = df.where(F.coalesce(whole, F.lit(False)) != F.coalesce(per_line, F.lit(False)))
    assert disagree.count() == 0, disagree.collect()[:5]
