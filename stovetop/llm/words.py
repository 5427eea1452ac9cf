"""Texts as arrays of word codes, built column-wise with Arrow.

Splitting a text and looking up each word costs Python about a microsecond a
word.  Here a slice of a text column is split at once and dictionary-encoded,
so Python code touches every distinct word of the slice once, however often
it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
CACHE_WORDS = 250_000


@dataclass(frozen=True)
class Words:
    """``distinct``: the words as UTF-8; ``codes``: every word's place in it, in text
    order; text ``i`` holds ``codes[starts[i]:starts[i + 1]]``."""

    distinct: list[bytes]
    codes: np.ndarray
    starts: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a text column of about ``limit`` bytes; null becomes empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.zeros(0, int)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, breaks: str = "\n", keep_empty: bool = True, at: str = " ") -> Words:
    """Split texts without nulls at each ``at`` and at each character of ``breaks``.

    Neighbouring breaks leave empty words, which ``keep_empty=False`` removes.
    """
    for char in breaks:
        texts = pc.replace_substring(texts, char, at)
    lists = pc.split_pattern(texts, at)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
    if not keep_empty and b"" in distinct:
        full = codes != distinct.index(b"")
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        codes = codes[full]
    return Words(distinct, codes, starts)


def joined(values: list[bytes], codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The items of ``values[c]`` for each code in order, and where each code's items start.

    An item has ``width`` bytes; the result is an array of unsigned integers of that width.
    """
    kind = np.dtype(f"<u{width}")
    ends = np.cumsum(np.fromiter(map(len, values), np.int64, len(values))) // width
    flat = pa.array(np.frombuffer(b"".join(values), kind))
    lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int64)), flat)
    taken = lists.take(pa.array(codes))
    return taken.flatten().to_numpy(zero_copy_only=False), taken.offsets.to_numpy(zero_copy_only=False)


_owner = ""
_caches: list[dict] = []


def worker_caches(owner: str, count: int = 1) -> list[dict]:
    """The caches of this worker process for one operator.

    A worker serves many operators in turn, so those of the one before are dropped.  A cache
    that has reached its limit keeps its older half: frequent words turn up first.
    """
    global _owner, _caches
    if _owner != owner:
        for cache in _caches:
            cache.clear()
        _owner, _caches = owner, [{} for _ in range(count)]
    for cache in _caches:
        if len(cache) >= CACHE_WORDS:
            older = list(islice(cache.items(), CACHE_WORDS // 2))
            cache.clear()
            cache.update(older)
    return _caches
