"""A training corpus from crawled documents, in four stages.

Toxic documents go, then those that fail a quality rule, then all but one
document of each group of near duplicates; the rest is packed into training
sequences.  Each stage reads what the one before it wrote.  Rows and columns
that a stage keeps stay as they are, whatever further columns there are.

Documents without an id, and those with null or empty texts, are judged like
others: they are not toxic, but have too few words to be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stovetop.llm import near_duplicates, packing, quality, toxicity
from stovetop.llm.queries import WORD_TOKENIZER, table
from stovetop.llm.tokens import tokenizer_path
from stovetop.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier trained on all labels does not find toxic."""
    model = toxicity.fit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), model) < toxicity.THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass every quality rule."""
    return quality.clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    found = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    # Repeated rows share an id, of which one stays; rows without an id each count as their own.
    own = "row" + "_" * max(map(len, docs.columns))
    rest = docs.join(found, "doc_id", "left_anti").select(*docs.columns)
    numbered = rest.withColumn(own, F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))
    return numbered.dropDuplicates(["doc_id", own]).drop(own)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document, or piece of a long one, in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents`` in turn; each result is written and read back."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
