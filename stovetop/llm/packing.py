"""Best-fit packing of documents into training sequences of a fixed length.

Documents are tokenized and only those longer than a sequence are cut.  What
fits into a sequence depends on piece lengths alone, so the packing is
planned on the histogram of lengths, whose size the sequence length bounds
however large the corpus is:

* *Fill greedily*: take the longest length left, then again and again the
  longest that still fits.
* *Best two fit*: replace the sequence's smallest piece with two unpacked
  pieces when they fill the gap it leaves more tightly.
* Repeat the pattern until one of its lengths runs out.  Each pattern uses up
  a length, so there are at most as many patterns as lengths.

Pieces then take their places by their rank among pieces of their length.
Ranks are counted within salted groups of each length, so that a length that
a third of all pieces share is spread over many tasks.

Null and empty texts hold the end id alone.  Repeated rows are packed as
often as they occur.  Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stovetop.llm.tokens import word_encoder
from stovetop.session import scratch_path

GROUP_ROWS = 200_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Plan:
    """Runs of ranks within a length, ordered by ``key`` (length, then first rank).

    Piece ``r`` of a run that begins at ``first`` goes to sequence
    ``sequence + (r - first) // each``, at ``offset + (r - first) % each * length``.
    """

    key: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def _pattern(left: np.ndarray, capacity: int) -> dict[int, int]:
    """How often each length occurs in the next sequence."""
    left, gap, taken = left.copy(), capacity, {}
    longest = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))
    top = capacity
    while gap and (size := int(longest[min(gap, top)])):
        count = min(int(left[size]), gap // size)
        taken[size] = count
        left[size] -= count
        gap -= count * size
        top = size - 1
    if gap and len(taken) + sum(taken.values()) > 2:
        small = min(taken)
        room = gap + small
        left[small] += 1
        longest = np.maximum.accumulate(np.where(left[: room + 1] > 0, np.arange(room + 1), 0))
        one = np.flatnonzero(left[: room + 1])
        two = longest[room - one]
        # A pair of the same length needs two of it; else the next shorter one is the partner.
        two = np.where((two == one) & (left[one] < 2), longest[np.maximum(one - 1, 0)], two)
        both = np.where(two > 0, one + two, 0)
        best = int(np.argmax(both))
        if both[best] > small:
            taken[small] -= 1
            for size in (int(one[best]), int(two[best])):
                taken[size] = taken.get(size, 0) + 1
    return {size: count for size, count in taken.items() if count}


def plan_packing(counts: np.ndarray, capacity: int) -> Plan:
    """Plan sequences for ``counts[n]`` pieces of each length ``n`` up to ``capacity``."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    used = np.zeros_like(left)
    runs, sequences = [], 0
    while left.any():
        pattern = _pattern(left, capacity)
        times = min(int(left[size]) // count for size, count in pattern.items())
        offset = 0
        for size, count in sorted(pattern.items(), reverse=True):
            runs.append((size, int(used[size]), count, sequences, offset))
            used[size] += times * count
            left[size] -= times * count
            offset += size * count
        sequences += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return Plan((table[0] << 44) + table[1], table[1], table[2], table[3], table[4], sequences)


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids with ``end_id`` behind them, in pieces of at most ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            docs, row, out = batch.column(0).to_pylist(), 0, []
            for ids, starts in encoder.encode(batch.column(1)):
                raw = memoryview(ids).cast("B")
                for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                    n = b - a + 1
                    for piece, at in enumerate(range(0, n, capacity)):
                        size = min(capacity, n - at)
                        crc = zlib.crc32(raw[4 * (a + at) : 4 * min(a + at + size, b)])
                        out.append((docs[row], piece, at, size, zlib.crc32(end, crc) if at + size == n else crc))
                    row += 1
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack(documents: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence."""
    spark = documents.sparkSession
    path = scratch_path(spark, "pieces")
    token_pieces(documents, tokenizer_file, end_id, capacity).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)

    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row a length
        counts[row["length"]] = row["count"]
    plan = plan_packing(counts, capacity)

    salts = int(counts.sum() // GROUP_ROWS) + 16
    order = ["doc_id", "piece", "start", "ids_crc32"]
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = (
        salted.groupBy("length", "salt").count()
        .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count"))
        .drop("count")
    )
    ranked = salted.withColumn("rank", F.row_number().over(Window.partitionBy("length", "salt").orderBy(*order)) - 1)
    placed = ranked.join(before, ["length", "salt"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 5))
            run = np.searchsorted(plan.key, (length << 44) + rank, side="right") - 1
            step = rank - plan.first[run]
            sequence = plan.sequence[run] + step // plan.each[run]
            offset = plan.offset[run] + step % plan.each[run] * length
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"]
            )

    return placed.mapInArrow(place, PIECES + ", sequence_id long, offset long")
