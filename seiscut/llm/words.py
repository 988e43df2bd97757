"""Vectorised access to the words of Arrow text columns.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
Words are represented by 64-bit hashes computed from prefix sums over the bytes
of many documents at once, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are handled in one go; a longer document is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix finaliser), differently for each seed."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_PLAIN = mix(np.arange(256, dtype=np.uint64), 1)
_FOLDED = _PLAIN.copy()
_FOLDED[65:91] = _PLAIN[97:123]
_POWERS: dict[str, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    held = _POWERS.get(str(base))
    if held is None or len(held) < n:
        held = np.full(max(n, BLOCK_BYTES + 1), base)
        held[0] = 1
        held = np.multiply.accumulate(held)
        if n <= BLOCK_BYTES + 1:
            _POWERS[str(base)] = held
    return held[:n]


@dataclass
class Block:
    """The bytes of some documents: document i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES, max_rows: int = 4096) -> Iterator[Block]:
    """Cut a text column into blocks of whole documents; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), row + max_rows, len(column))
        yield Block(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end


class ByteHashes:
    """Hashes of any byte range of a block, from prefix sums modulo 2**64."""

    def __init__(self, data: np.ndarray, fold_case: bool = False) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _PLAIN)[data] * _powers(_BASE, len(data)), out=self.sums[1:])
        self.back = _powers(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start], seed)


@dataclass
class Words:
    """Words of a block in text order: their hashes, places and number per document."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def words(block: Block, fold_case: bool = True) -> Words:
    """Hash every word of a block; ``fold_case`` lowers A-Z only."""
    n = len(block.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(block), np.int64))
    inside = ~IS_SPACE[block.data]
    edge = np.zeros(n + 1, bool)
    edge[block.offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    counts = np.diff(np.searchsorted(starts, block.offsets))
    return Words(ByteHashes(block.data, fold_case).of(starts, ends), starts, ends, counts)
