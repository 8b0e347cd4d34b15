"""Vectorised hashing of words and of stretches of text.

Texts arrive as Arrow string arrays. They are cut into blocks of whole texts of
about a megabyte, and each block is hashed with numpy in a few passes, so the
memory in use follows the block, not the batch or the partition. Hashes are
polynomials modulo 2**64 and depend on content only, never on the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _STEP, dtype=np.uint64)
    down = np.full(size, pow(_STEP, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Rolling:
    """Content hash of any range of a sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << max(16, (len(symbols) + 1).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * up[: len(symbols)], out=self._sums[1:])

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the ranges [first, end)."""
        return mix((self._sums[end] - self._sums[first]) * self._down[first] + (end - first).astype(np.uint64))

    def grams(self, length: int) -> np.ndarray:
        """Hashes of all ranges of `length` symbols, in order."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


@dataclass
class Block:
    """Some consecutive texts of a batch as one run of UTF-8 bytes."""

    row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def byte_symbols(self) -> np.ndarray:
        return _SYMBOLS[self.data]

    def lower(self) -> Block:
        """The same texts with A-Z in lower case."""
        capital = (self.data >= 65) & (self.data <= 90)
        return Block(self.row, self.data + np.uint8(32) * capital, self.bounds)

    def words(self, plain: bool = False) -> Words:
        """The words of each text: runs of anything but blanks, tabs and line ends.

        `plain` words are runs of ASCII letters and digits and of all other characters above ASCII.
        """
        data, bounds = self.data, self.bounds
        inside = np.zeros(len(data) + 1, dtype=bool)
        if plain:
            letter = data | np.uint8(32)
            inside[:-1] = (data >= 128) | ((letter >= 97) & (letter <= 122)) | ((data >= 48) & (data <= 57))
        else:
            inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[bounds] = True
        before = np.concatenate(([False], inside[:-1]))
        first = np.flatnonzero(inside & (~before | cut))
        end = np.flatnonzero(before & (~inside | cut))
        return Words(first, end, np.searchsorted(first, bounds))


@dataclass
class Words:
    """Byte ranges of words; `bounds` are the first word of each text and the total."""

    first: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def symbols(self, block: Block) -> np.ndarray:
        return Rolling(block.byte_symbols()).of(self.first, self.end)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES, most: int | None = None) -> Iterator[Block]:
    """Blocks of at most `size` bytes and `most` texts, or of one longer text; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        stop = min(max(stop, row + 1), row + (most or len(texts)), len(texts))
        yield Block(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop
