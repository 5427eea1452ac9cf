"""The operators of this package applied to whole tables.

Each function takes a session and the folder that holds the tables and
returns one row per document, page, vector or piece.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stovetop.llm import (
    centroids,
    html_text,
    merkle,
    near_duplicates,
    packing,
    piece_codec,
    quality,
    quality_classifier,
    token_archive,
    token_counts,
    toxicity,
    url_filter,
    vector_duplicates,
)
from stovetop.llm.tokens import tokenizer_path
from stovetop.session import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
UPPER, LOWER = string.ascii_uppercase, string.ascii_lowercase


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def archived_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to an archive and describe what it reads back."""
    path = scratch_path(spark, "token-archive")
    token_archive.write_archive(table(spark, tables_dir, "documents"), path, tokenizer_path(WORD_TOKENIZER))
    return token_archive.read_archive(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 4096."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_path(WORD_TOKENIZER))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share most of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and judge it by the quality rules."""
    return quality.measured(table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the held-out quarter of the labels."""
    documents, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit(documents, labels.where(~toxicity.held_out(F.col("doc_id"))))
    scored = documents.select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def piece_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again."""
    digests = piece_codec.round_trip(F.col("text"), tokenizer_path(PIECE_MODEL))
    return table(spark, tables_dir, "documents").select("doc_id", digests.alias("r")).select("doc_id", "r.*")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens and mark those over the limit of a context window."""
    documents = table(spark, tables_dir, "documents")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(documents, tokenizer_path(BYTE_TOKENIZER)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block or allow every page by its address."""
    return url_filter.judge(table(spark, tables_dir, "pages"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article of every page."""
    pages = table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the embeddings of a label that point almost the same way."""
    return vector_duplicates.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def manifest_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign all documents and check each against the root, a fifth of them with their texts lower-cased."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = merkle.leaf_digest(*fields[:-1], F.translate("text", UPPER, LOWER))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", "source", merkle.leaf_digest(*fields).alias("leaf"),
        F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, changed).alias("changed"),
    )
    signed = merkle.manifest(rows, group="source", order="doc_id", leaf="leaf")
    return signed.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof(F.col("path")), 256).alias("proof_sha256"),
        merkle.folded(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every embedding to one of 16 centroids, in whole numbers."""
    return centroids.clustered(table(spark, tables_dir, "embeddings"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the held-out third."""
    documents, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    seen = ~quality_classifier.held_out(F.col("doc_id"))
    model = quality_classifier.fit(documents.where(seen), labels.where(seen))
    scored = documents.select(
        "doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), quality_classifier.score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= quality_classifier.THRESHOLD).cast("int"))
