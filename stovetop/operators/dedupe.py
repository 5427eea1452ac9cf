"""Repeat removal and keep-the-latest merges.

Both are aggregations rather than window sorts: each task first reduces its
own rows per key (partial aggregation), so a key repeated many times, or a
url fetched very often, ships one row per task through the shuffle instead
of all of its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_records(records: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per ``key``; rows sharing a key are identical copies, so any one is kept."""
    return records.dropDuplicates([key])


def latest_by_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order`` tuple.

    ``order`` must break ties between different rows; exact copies collapse.
    Implemented as ``max`` over a struct whose leading fields are ``order``,
    an aggregate with a partial step, so the result does not depend on how
    the rows were split or ordered.
    """
    others = [c for c in rows.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("__latest"))
    return best.select(key, *[F.col(f"__latest.{c}").alias(c) for c in list(order) + others]).select(*rows.columns)


def latest_by_url(records: DataFrame) -> DataFrame:
    """Latest fetched version of each url (ties: larger ``record_id``), url first."""
    latest = latest_by_key(records, "url", ["fetched_at", "record_id"])
    return latest.select("url", *[c for c in records.columns if c != "url"])


def merge_latest(target: DataFrame, batch: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into ``target`` keyed by ``key``: a row is replaced only by a later version.

    Merging the same batch twice changes nothing, and merging batches in any
    split or order gives the same table.
    """
    return latest_by_key(target.unionByName(batch), key, order)
