"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is the set of its distinct five-word shingles (A-Z lower-cased);
with fewer words, the whole sequence is its one shingle.  Documents are
linked when their sets' Jaccard similarity is 0.75 or more, and links chain.

1. *Sketch.*  A first permutation scatters the shingles over a circle of
   positions, a second one, shifted by one place for each coordinate, ranks
   them.  The whole signature is thus the minimum over windows of a single
   table.  Coordinates are banded, five to a band.
2. *Copies.*  Documents with the same set become one class, whose smallest
   id stands for it from here on.
3. *First links.*  In each band's bucket the most typical class (the one
   with the largest buckets) is compared with all others; each class first
   takes only the partner that it shares most buckets with.
4. *The rest.*  Buckets that still hold several components are compared
   further: each round draws sixteen times as many classes of a bucket and
   compares them with the members of other components, until none is left to
   draw.  A large group of near copies is one component after a round or
   two, so its pairs are never listed, yet no pair of a bucket that could
   join two components is skipped.  Copies with so many edits that they miss the
   threshold would be compared in vain again and again.  A bitmap with the parity of
   a set's shingles in each of 1024 places rules them out: two bitmaps differ in no
   more places than the sets do in shingles, which bounds the similarity.

Links are confirmed on full sets.  A pair at similarity 0.75 shares no bucket
with probability 2e-6, a more similar one with less.

Texts without words (null and empty ones too) have no shingles and link with
nothing.  Repeated rows get the same result as often as they occur; if rows
that share a ``doc_id`` hold different texts, each reports the smallest
component among them.  Rows without an id link with nothing and are kept.
Other columns are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stovetop.llm.words import slices, split_words, worker_caches
from stovetop.operators.components import connected_components
from stovetop.session import Scratch

WORDS = 5
PERCENT = 75
BANDS, ROWS = 48, 5
CIRCLE = 1 << 20
BITS = 1024
MOST_SENT = 2_000_000
SPACE = "\n\t\r\x0b\x0c"
ODD = np.uint64(0x9E3779B97F4A7C15)
SKETCH = "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, bits array<long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number's bits over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _ranks() -> np.ndarray:
    """For each position of the circle the ranks that the shifted permutations give it."""
    table = np.random.default_rng(5).permutation(CIRCLE).astype(np.uint32)
    circle = np.concatenate([table, table[: BANDS * ROWS]])
    return np.lib.stride_tricks.sliding_window_view(circle, BANDS * ROWS)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    """64 bits a word, from two checksums; new words are added to this worker's cache."""
    known = worker_caches("shingles")[0]
    found = list(map(known.get, words))
    for i, value in enumerate(found):
        if value is None:
            word = words[i]
            found[i] = known[word] = zlib.crc32(word) << 32 | zlib.crc32(word[::-1], len(word))
    return _mixed(np.array(found, np.uint64))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in slices(texts):
        words = split_words(pc.ascii_lower(part), SPACE, keep_empty=False)
        hashes = _word_hashes(words.distinct)[words.codes]
        count = max(0, len(hashes) - WORDS + 1)
        runs = np.zeros(count, np.uint64)
        for i in range(WORDS):
            runs = runs * ODD + hashes[i : i + count]
        runs = _mixed(runs)
        for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist(), strict=True):
            if b - a >= WORDS:
                yield np.unique(runs[a : b - WORDS + 1])
            else:
                whole = np.zeros(int(b > a), np.uint64)
                for x in hashes[a:b]:
                    whole = whole * ODD + x
                yield _mixed(whole + np.uint64(b - a))


def _bands(shingles: np.ndarray) -> np.ndarray:
    """One number for each band of a set's signature."""
    places = (shingles >> np.uint64(44)).astype(np.int64)
    ranks = np.full(BANDS * ROWS, CIRCLE, np.uint32)
    for i in range(0, len(places), 4096):
        np.minimum(ranks, _ranks()[places[i : i + 4096]].min(0), out=ranks)
    bands = np.arange(BANDS, dtype=np.uint64)
    for column in ranks.reshape(BANDS, ROWS).T:
        bands = _mixed(bands * ODD + column)
    return bands


def _parities(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of the places that an odd number of shingles falls on."""
    places = (shingles & np.uint64(BITS - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=BITS) & 1).view(np.int64)


def _maybe_similar(x: str, y: str) -> Column:
    """False only for pairs whose bitmaps prove them too different."""
    apart = reduce(add, [F.bit_count(F.get(f"{x}.bits", i).bitwiseXOR(F.get(f"{y}.bits", i))) for i in range(BITS // 64)])
    most = (100 - PERCENT) * (F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles"))
    return (100 + PERCENT) * apart <= most


def sketches(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, set size, a 128-bit print of the set, a bucket number per band and the bitmap."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, bands, bits = [], [], [], [np.zeros(0, np.int64)]
            for own in shingle_sets(batch.column(1)):
                sizes.append(len(own))
                prints.append((own.sum(dtype=np.uint64), np.bitwise_xor.reduce(_mixed(own * ODD)) if len(own) else np.uint64(0)))
                bands.append(_bands(own) if len(own) else np.zeros(0, np.uint64))
                bits.append(_parities(own))
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            values = np.concatenate(bands) if bands else np.zeros(0, np.uint64)
            width = np.arange(len(sizes) + 1, dtype=np.int32) * (BITS // 64)
            pair = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(pair[:, 0]), pa.array(pair[:, 1]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(width), pa.array(np.concatenate(bits))),
                ],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands", "bits"],
            )

    return documents.select("doc_id", "text").mapInArrow(sketch, SKETCH)


def _sets(documents: DataFrame) -> DataFrame:
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in slices(batch.column(1)):
                sets = [x.view(np.int64) for x in shingle_sets(part)]
                ends = pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32))
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(part)).cast(pa.int64()), lists], ["id", "shingles"])
                row += len(part)

    return documents.select("doc_id", "text").mapInArrow(gather, "id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.join(left, "a").join(right, "b")
    size_a, size_b = F.size("set_a"), F.size("set_b")
    able = 100 * F.least(size_a, size_b) >= PERCENT * F.greatest(size_a, size_b)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(able).where(100 * shared >= PERCENT * (size_a + size_b - shared)).select("a", "b")


def _first_pairs(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Each class with the partner it shares most buckets with: the other class of a bucket
    of two, or the most typical class of a larger one."""
    typical = members.groupBy("id").agg(F.sum("size").alias("score"))
    leaders = members.join(typical, "id").groupBy("bucket").agg(F.max(F.struct("score", "id")).alias("top"))
    stars = members.join(leaders, "bucket").select("id", F.col("top.id").alias("with")).where("id != with")
    two = buckets.where("size = 2").select(F.col("high").alias("id"), F.col("low").alias("with"))
    shared = two.unionByName(stars).groupBy("id", "with").count()
    best = shared.groupBy("id").agg(F.max(F.struct("count", "with")).alias("best"))
    return best.select(F.greatest("id", "best.with").alias("a"), F.least("id", "best.with").alias("b")).distinct()


def _open_pairs(members: DataFrame, components: DataFrame, marks: DataFrame, drawn: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Members of buckets that hold several components (a saved table), and the pairs of this round."""
    held = members.select("bucket", "id", "size").join(components.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    several = held.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    rest = scratch.save(held.join(several.select("bucket"), "bucket").join(marks, "id"), "open-buckets")
    # A class keeps its place in the draw across buckets, so a group that meets in many of them
    # is compared with the same few classes in each.
    number = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) * F.col("size")
    marked = rest.withColumn("number", number).where(F.col("number") >= (drawn // 16 if drawn > 16 else 0))
    x, y = marked.where(F.col("number") < drawn).alias("x"), marked.alias("y")
    pairs = x.join(
        y,
        (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.number") >= drawn) | (F.col("x.id") < F.col("y.id"))) & _maybe_similar("x", "y"),
    )
    return rest, pairs.select(
        F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")
    ).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable by links) and ``kept`` (whether that is its own)."""
    scratch = Scratch(documents.sparkSession)
    whole = scratch.save(sketches(documents), "sketches")
    classes = whole.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("print_a", "print_b", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.min_by(F.struct("bands", "bits"), "doc_id").alias("own")
    )
    classes = scratch.save(classes.select("print_a", "print_b", "n_shingles", "id", "own.*"), "classes")
    sketched = scratch.save(whole.drop("bands", "bits"), "prints")
    scratch.drop(whole)
    able = sketched.where("doc_id IS NOT NULL AND n_shingles > 0")
    rows = classes.select("id", F.explode(F.array_distinct("bands")).alias("bucket"))
    buckets = scratch.save(
        rows.groupBy("bucket").agg(F.count("id").alias("size"), F.min("id").alias("low"), F.max("id").alias("high")).where("size > 1"),
        "buckets",
    )
    members = scratch.save(rows.join(buckets.where("size > 2").select("bucket", "size"), "bucket"), "members")
    two = buckets.where("size = 2")
    met = members.select("id").unionByName(two.select(F.col("low").alias("id"))).unionByName(two.select(F.col("high").alias("id")))
    met = scratch.save(met.distinct().withColumnRenamed("id", "doc_id"), "met")
    # Up to this number, ids go to the texts instead of texts to the ids.
    few = F.broadcast(met) if met.count() <= MOST_SENT else met
    sets = scratch.save(_sets(documents.join(few, "doc_id", "left_semi")), "shingle-sets")

    links = scratch.save(_confirmed(_first_pairs(buckets, members), sets), "links")
    rest = members
    for side in ("low", "high"):
        rest = rest.unionByName(two.select("bucket", F.col(side).alias("id"), "size"))
    marks = classes.select("id", "n_shingles", "bits")
    largest = buckets.agg(F.max("size")).first()[0] or 0
    drawn, spent = 16, [buckets, members]
    components = connected_components(links)
    while largest:
        rest, pairs = _open_pairs(rest, components, marks, drawn, scratch)
        scratch.drop(*spent)
        spent = [rest]
        links = links.unionByName(scratch.save(_confirmed(pairs, sets), "links"))
        components = connected_components(links)
        if drawn >= largest:
            break
        drawn *= 16
    scratch.drop(sets, *spent)

    # Copies of a class share its component; the print leads from one to the other.
    copies = able.join(classes.select("print_a", "print_b", "n_shingles", "id"), ["print_a", "print_b", "n_shingles"])
    ids = copies.select("doc_id", "id").distinct().join(components.withColumnRenamed("node", "id"), "id", "left")
    found = ids.groupBy("doc_id").agg(F.min(F.coalesce("component", "id")).alias("component_id"))
    result = sketched.select("doc_id", "n_shingles").join(found, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id").isNull() | (component == F.col("doc_id"))).alias("kept")
    )
