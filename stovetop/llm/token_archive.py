"""Token ids of a corpus as compressed binary segments, in ascending document order.

:func:`write_archive` spreads the documents over tasks by ranges of
``doc_id``, tokenizes each range in order and writes *segments*: whole
documents of about ``SEGMENT_IDS`` ids, coded by :mod:`stovetop.llm.ans` with
one frequency table.  A segment is one row of a Parquet file, so any store
that Spark can write will do:

=============  ==========================================================
``part``       number of the range, ascending with ``doc_id``
``before``     ids in the range before this segment
``doc_ids``    its documents, in order
``lengths``    ids of each document, the end id included
``table``      frequency table: bits, then symbols, then their shares
``blocks``     checkpoints and checksums of the blocks, then their words
=============  ==========================================================

:func:`read_archive` decodes segments independently of each other.

Null and empty texts hold the end id alone.  Documents without an id come
first.  Repeated rows are written as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stovetop.llm import ans
from stovetop.llm.tokens import word_encoder

SEGMENT_IDS = 4_000_000
SEGMENT = "part int, before long, n_ids long, doc_ids array<long>, lengths array<long>, table binary, blocks binary"


def _packed(table: ans.Table, blocks: ans.Blocks) -> tuple[bytes, bytes]:
    head = np.array([blocks.count, len(blocks.crcs)], "<u8")
    parts = (head, blocks.states.astype("<u8"), blocks.sizes, blocks.crcs, blocks.words)
    return (
        np.array([table.bits], "<u4").tobytes() + table.symbols.tobytes() + table.freqs.tobytes(),
        b"".join(x.tobytes() for x in parts),
    )


def _unpacked(table: bytes, blocks: bytes) -> np.ndarray:
    numbers = np.frombuffer(table, "<u4")
    half = len(numbers) // 2
    count, n = np.frombuffer(blocks, "<u8", 2).tolist()
    at, found = 16, []
    for kind, size in (("<u8", n * ans.LANES), ("<u2", n * ans.LANES), ("<u4", n)):
        found.append(np.frombuffer(blocks, kind, size, at))
        at += found[-1].nbytes
    coded = ans.Blocks(count, *found, np.frombuffer(blocks, "<u4", offset=at))
    return ans.decode(coded, ans.Table(numbers[1 : half + 1], numbers[half + 1 :], int(numbers[0])))


def write_archive(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Tokenize ``documents`` and write their ids to the new folder ``path``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        docs: list = []
        lengths: list[np.ndarray] = []
        held: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(held)
            table = ans.build_table(ids)
            row = (part, before, len(ids), docs, np.concatenate(lengths).tolist(), *_packed(table, ans.encode(ids, table)))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], names)

        names = ["part", "before", "n_ids", "doc_ids", "lengths", "table", "blocks"]
        for batch in batches:
            row = 0
            for ids, starts in encoder.encode(batch.column(1)):
                docs += batch.column(0).slice(row, len(starts) - 1).to_pylist()
                row += len(starts) - 1
                lengths.append(np.diff(starts) + 1)
                held.append(np.insert(ids, starts[1:], end_id))
                if sum(map(len, held)) >= SEGMENT_IDS:
                    yield segment()
                    before += sum(map(len, held))
                    docs, lengths, held = [], [], []
        if docs:
            yield segment()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, SEGMENT).write.parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` over its ids as little-endian unsigned 32-bit integers."""
    segments = spark.read.schema(SEGMENT).parquet(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, docs, lengths, table, blocks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ends = np.cumsum(lengths)
                raw = memoryview(_unpacked(table, blocks)).cast("B")
                crcs = [zlib.crc32(raw[4 * (b - n) : 4 * b]) for n, b in zip(lengths, ends.tolist(), strict=True)]
                columns = ([part] * len(docs), docs, ends - lengths + before, lengths, crcs)
                kinds = (pa.int32(), *[pa.int64()] * 4)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["part", "doc_id", "at", "n_tokens", "ids_crc32"]
                )

    # One row for each range that a task wrote, so its size is the number of tasks.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start")
    )
    return (
        segments.select("part", "before", "doc_ids", "lengths", "table", "blocks")
        .mapInArrow(read, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
        .join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("part_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
    )
