"""Static range asymmetric numeral system over token ids.

All blocks of a segment share one table of symbol frequencies.  A block holds
``BLOCK`` symbols in ``LANES`` interleaved streams, each with a state of its
own, so many streams are coded at once with array operations.  The states
and stream lengths kept with each block are checkpoints: any block can be
decoded alone, and its checksum tells whether it was.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 16
STEPS = 1024
BLOCK = LANES * STEPS
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


@dataclass(frozen=True)
class Table:
    """``symbols``: the ids that occur; ``freqs``: their shares, which sum to ``2 ** bits``."""

    symbols: np.ndarray
    freqs: np.ndarray
    bits: int


@dataclass(frozen=True)
class Blocks:
    """Coded blocks: ``states`` and ``sizes`` (words per stream) are checkpoints, one row a block."""

    count: int
    states: np.ndarray
    sizes: np.ndarray
    crcs: np.ndarray
    words: np.ndarray


def build_table(ids: np.ndarray) -> Table:
    """Frequencies in proportion to the counts, at least 1 for each id that occurs."""
    symbols, counts = np.unique(ids, return_counts=True)
    bits = max(12, min(20, int(len(symbols)).bit_length() + 4))
    if len(symbols) > 1 << (bits - 1):
        raise ValueError(f"{len(symbols)} different ids are too many for one table")
    total = 1 << bits
    freqs = np.maximum(1, counts * (total - len(symbols)) // max(1, counts.sum())).astype(np.int64)
    if len(freqs):
        freqs[np.argmax(freqs)] += total - freqs.sum()
    return Table(symbols.astype("<u4"), freqs.astype("<u4"), bits)


def encode(ids: np.ndarray, table: Table) -> Blocks:
    blocks = -(-len(ids) // BLOCK)
    places = np.full(blocks * BLOCK, int(np.argmax(table.freqs)) if len(ids) else 0, np.int64)
    places[: len(ids)] = np.searchsorted(table.symbols, ids)
    grid = places.reshape(blocks, STEPS, LANES).transpose(1, 0, 2).reshape(STEPS, -1)
    freqs = table.freqs.astype(np.uint64)
    before = np.cumsum(freqs) - freqs
    bits, room = np.uint64(table.bits), np.uint64(63 - table.bits)
    state = np.full(grid.shape[1], LOW)
    words = np.zeros(grid.shape, "<u4")
    moved = np.zeros(grid.shape, bool)
    for step in range(STEPS - 1, -1, -1):
        freq = freqs[grid[step]]
        full = state >= freq << room
        words[step] = state.astype("<u4")
        moved[step] = full
        state = np.where(full, state >> WORD, state)
        times = state // freq
        state = (times << bits) + (state - times * freq) + before[grid[step]]
    crcs = [zlib.crc32(ids[i : i + BLOCK].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK)]
    return Blocks(
        len(ids), state.reshape(blocks, LANES), moved.sum(0, dtype="<u2").reshape(blocks, LANES),
        np.array(crcs, "<u4"), words.T[moved.T],
    )


def decode(blocks: Blocks, table: Table) -> np.ndarray:
    """The ids again; raises ``ValueError`` where a state or checksum is off."""
    freqs = table.freqs.astype(np.uint64)
    before = np.cumsum(freqs) - freqs
    symbol_at = np.repeat(np.arange(len(freqs)), table.freqs)
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    state = blocks.states.reshape(-1).astype(np.uint64)
    sizes = blocks.sizes.reshape(-1).astype(np.int64)
    at = np.cumsum(sizes) - sizes
    words = np.append(blocks.words, 0).astype(np.uint64)
    grid = np.zeros((STEPS, len(state)), np.int64)
    for step in range(STEPS):
        slot = state & mask
        grid[step] = found = symbol_at[slot.astype(np.int64)]
        state = freqs[found] * (state >> bits) + slot - before[found]
        low = state < LOW
        state = np.where(low, state << WORD | words[np.where(low, at, 0)], state)
        at += low
    ids = table.symbols[grid.reshape(STEPS, -1, LANES).transpose(1, 0, 2).reshape(-1)[: blocks.count]]
    crcs = [zlib.crc32(ids[i : i + BLOCK].tobytes()) for i in range(0, len(ids), BLOCK)]
    if (state != LOW).any() or crcs != blocks.crcs.tolist():
        raise ValueError("a block of token ids is damaged")
    return ids
