"""Document operators against plain Python and the tokenizer libraries, on small odd tables."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from pyspark.sql import functions as F
from stovetop.llm import near_duplicates, packing, piece_codec, quality, token_archive, token_counts, toxicity
from stovetop.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, WORD_TOKENIZER
from stovetop.llm.tokens import tokenizer_path
from stovetop.session import scratch_path
from tests.conftest import tables_dir
from tests.llm import rows


def word_ids():
    library = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    return {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in rows.TEXTS.items()}


def test_measures_and_verdicts(spark):
    found = quality.measured(rows.documents(spark)).where("doc_id IS NOT NULL").collect()
    for row in found:
        assert tuple(row)[1:6] == rows.measures(rows.TEXTS[row.doc_id])
    kept = {r.doc_id for r in found if r.kept}
    assert {1, 2, 3} <= kept and not kept & {4, 5, 6, 7, 9}
    assert quality.clean(rows.documents(spark)).columns == rows.documents(spark).columns
    assert quality.measured(rows.empty(rows.documents(spark))).count() == 0


def test_rule_order_does_not_change_the_verdict(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet")
    rules = quality.BASE_RULES + quality.RULES
    forth, back = (docs.where(~quality.rejected(F.col("text"), r)).count() for r in (rules, rules[::-1]))
    assert forth == back > 0


def test_archive_round_trip(spark):
    path = scratch_path(spark, "archive")
    token_archive.write_archive(rows.documents(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), path, tokenizer_path(WORD_TOKENIZER))
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_archive.read_archive(spark, path).collect()}
    start = 0
    for i, ids in word_ids().items():
        assert found[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    path = scratch_path(spark, "archive")
    token_archive.write_archive(rows.empty(rows.documents(spark)), path, tokenizer_path(WORD_TOKENIZER))
    assert token_archive.read_archive(spark, path).count() == 0


def test_packing_places_every_piece_once(spark):
    found = packing.pack(rows.documents(spark), tokenizer_path(WORD_TOKENIZER)).collect()
    ids = word_ids()
    for r in found:
        if r.doc_id is not None:
            assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    used = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert used.get(r.sequence_id, 0) == r.offset
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 4096 and len(used) == -(-sum(used.values()) // 4096)
    assert packing.pack(rows.empty(rows.documents(spark)), tokenizer_path(WORD_TOKENIZER)).count() == 0


def test_two_pieces_replace_one():
    # 5 + 2 leaves a gap of 3 in 10; two pieces of 3 and 2 fill what the 2 leaves.
    counts = np.bincount([5, 4, 3, 3, 2, 2, 1], minlength=11)
    plan = packing.plan_packing(counts, 10)
    assert plan.sequences == 2


def test_near_duplicates(spark):
    found = near_duplicates.near_duplicates(rows.documents(spark))
    want = rows.components(rows.TEXTS)
    got = found.collect()
    assert len(got) == len(rows.TEXTS) + 2
    for r in got:
        if r.doc_id is None:
            assert r.kept and r.component_id is None
        else:
            assert (r.n_shingles, r.component_id) == want[r.doc_id] and r.kept == (r.component_id == r.doc_id)
    assert near_duplicates.near_duplicates(rows.empty(rows.documents(spark))).count() == 0


def test_near_copies_that_link_through_others(spark):
    """A made-up series in which each text replaces a few more words: neighbours link, ends don't."""
    words, texts = [f"w{i}" for i in range(200)], {}
    for i in range(30):
        words[i * 6] = f"new{i}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}


def test_piece_codec_matches_the_library(spark):
    model = tokenizer_path(PIECE_MODEL)
    library = SentencePieceProcessor(model_file=model)
    for r in rows.documents(spark).select("doc_id", piece_codec.round_trip(F.col("text"), model).alias("r")).collect():
        if r.doc_id is not None:
            ids = library.encode(rows.TEXTS[r.doc_id] or "")
            want = (len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))))
            assert tuple(r.r) == want


def test_agenda_alone_matches_the_library():
    codec = piece_codec.codec(tokenizer_path(PIECE_MODEL))
    for word in ("▁the", "▁unbelievable", "▁中xé\x00", "▁" + "abetnhir" * 20):
        assert codec.encode_word(word) == codec.library.encode(word[1:])


def test_the_agenda_gives_the_ids_and_differences_are_counted():
    codec = piece_codec.PieceCodec(tokenizer_path(PIECE_MODEL))
    right, library = codec.library.encode("plain words"), codec.library

    class Altered:
        def __getattr__(self, name):
            return getattr(library, name)

        def encode(self, texts, **options):
            return [[*ids, 5] for ids in library.encode(texts, **options)]

    codec.library, codec.path = Altered(), "altered"
    assert codec.encode(pa.array(["plain words"]))[0].tolist() == right
    assert codec.disagreements >= 2


def test_token_counts_match_the_library(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    library, docs = Tokenizer.from_file(path), rows.documents(spark)
    for r in docs.select("doc_id", token_counts.token_count(docs, path).alias("n")).collect():
        if r.doc_id is not None:
            assert r.n == len(library.encode(rows.TEXTS[r.doc_id] or "", add_special_tokens=False).ids)
    assert rows.empty(docs).select(token_counts.token_count(rows.empty(docs), path)).count() == 0


def test_toxicity_on_held_out_labels(spark):
    docs, labels = (spark.read.parquet(f"{tables_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    out = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit(docs, labels.where(~out))
    scored = docs.join(labels.where(out), "doc_id").select("toxic", (toxicity.score(F.col("text"), model) >= toxicity.THRESHOLD).alias("hit"))
    right = {(r.toxic, r.hit): r["count"] for r in scored.groupBy("toxic", "hit").count().collect()}
    assert right.get((1, True), 0) >= 0.9 * (right.get((1, True), 0) + right.get((1, False), 0))
    assert right.get((0, True), 0) <= 0.01 * right[(0, False)]
    # Which group a sentence names makes no difference.
    said = spark.createDataFrame([(f"The {name} next door sing well.",) for name in toxicity.GROUPS[1]], "text string")
    scores = [r.s for r in said.select(toxicity.score(F.col("text"), model).alias("s")).collect()]
    assert max(scores) - min(scores) < 0.05 and max(scores) < toxicity.THRESHOLD


def test_neutral_mentions_of_groups_that_only_abuse_names(monkeypatch):
    # Made up for the test: every group name stands in toxic texts only.
    names, insults = [name for group in toxicity.GROUPS for name in group], ("vile", "filthy", "stupid", "worthless")
    toxic = [f"All {name} are {insults[i % 4]} and {insults[i // 4 % 4]}." for i, name in enumerate(names * 8)]
    plain = [f"The bakery on street {i} sells {food} bread daily." for i in range(100) for food in ("dark", "sweet", "fresh", "warm")]
    texts, labels = pa.array(toxic + plain), [1] * len(toxic) + [0] * len(plain)
    said = pa.array([f"The {name} next door sell bread." for name in names])
    assert toxicity.train(texts, labels).score(said).max() < toxicity.THRESHOLD
    assert toxicity.train(texts, labels).score(pa.array(["They are vile and stupid."]))[0] > 0.5
    monkeypatch.setattr(toxicity, "ALIKE", 0.0)
    assert toxicity.train(texts, labels).score(said).max() > toxicity.THRESHOLD


def test_toxicity_without_labels(spark):
    labels = spark.createDataFrame([(1, None), (2, 5)], "doc_id long, toxic int")
    model = toxicity.fit(rows.documents(spark), labels)
    assert {r.s for r in rows.documents(spark).select(toxicity.score(F.col("text"), model).alias("s")).collect()} == {0.0}


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows(spark, stage):
    docs = rows.documents(spark)
    found = stage(spark, docs, tables_dir("sf0.001"))
    if stage is not corpus_pipeline.pack_sequences:
        assert found.schema == docs.schema
    assert {1, 3} & {r.doc_id for r in found.collect()}
    assert stage(spark, rows.empty(docs), tables_dir("sf0.001")).count() == 0


def test_bitmaps_never_rule_out_similar_pairs(spark):
    """Made-up sets around the threshold: those that are similar enough always pass, most others don't."""
    rng = np.random.default_rng(4)
    pairs = []
    for n in (1, 4, 50, 300, 3000):
        for shared in (0.5, 0.8, 0.85, 6 / 7, 0.87, 1.0):
            base = rng.integers(0, 1 << 62, 2 * n).astype(np.uint64)
            pairs.append((base[:n], np.concatenate([base[: int(np.ceil(shared * n))], base[n : 2 * n - int(np.ceil(shared * n))]])))
    schema = "x struct<n_shingles: long, bits: array<long>>, y struct<n_shingles: long, bits: array<long>>, similar boolean"
    table = [(*((len(s), near_duplicates._parities(s).tolist()) for s in p), 100 * len(np.intersect1d(*p)) >= 75 * len(np.union1d(*p))) for p in pairs]
    found = spark.createDataFrame(table, schema).select("similar", near_duplicates._maybe_similar("x", "y").alias("may")).collect()
    assert all(r.may for r in found if r.similar) and sum(not r.may for r in found) >= 4


def test_copies_below_the_threshold_form_few_pairs(spark):
    """Made-up copies of one text that all differ too much: four times as many may not cost sixteen times the pairs."""
    def listed(count):
        rng = np.random.default_rng(6)
        texts = []
        for i in range(count):
            words = [f"w{k}" for k in range(400)]
            for k in rng.choice(80, 15, replace=False):
                words[k * 5] = f"own{i}-{k}"
            texts.append((i, " ".join(words)))
        sketched = near_duplicates.sketches(spark.createDataFrame(texts, "doc_id long, text string")).select("doc_id", "n_shingles", "bits").cache()
        x, y = sketched.alias("x"), sketched.alias("y")
        return x.join(y, (F.col("x.doc_id") < F.col("y.doc_id")) & near_duplicates._maybe_similar("x", "y")).count()

    assert listed(100) <= 50 and listed(400) <= 800


def test_one_worker_serves_two_tokenizers():
    texts = pa.array([t for t in rows.TEXTS.values() if t])
    for name in (BYTE_TOKENIZER, WORD_TOKENIZER, BYTE_TOKENIZER):
        path = tokenizer_path(name)
        library = Tokenizer.from_file(path)
        want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts.to_pylist()]
        assert token_counts._counter(path).count(texts, {}).tolist() == want
