"""Whole texts as flat byte arrays, so that numpy can work on many at once.

An Arrow string column is one run of UTF-8 bytes with offsets. The helpers here
cut it into blocks of bounded size, find words in it and hash words and runs of
words, without making a Python object for each word. Texts are never shortened:
a text longer than a block gets a block of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_SPACE = [0x20, *range(0x09, 0x0E)]


def byte_set(members: list[int]) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[members] = True
    return table


#: Bytes of words that white space separates; all separators are ASCII.
NOT_SPACE = ~byte_set(_SPACE)
#: Bytes of words made of ASCII letters, digits and all other characters beyond ASCII.
WORD_BYTES = byte_set([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x41, 0x5B), *range(0x80, 0x100)])
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Block:
    """Some whole texts: their bytes and where each begins and ends."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, and per text the number of its first word.

        ``inside`` tells for each byte value whether it belongs to a word. Words
        never reach from one text into the next.
        """
        n = len(self.data)
        mask = np.zeros(n + 1, dtype=bool)
        mask[:n] = inside[self.data]
        before = np.zeros(n + 1, dtype=bool)
        before[1:] = mask[:-1]
        before[self.offsets] = False
        starts = np.flatnonzero(mask & ~before)
        after = np.zeros(n + 1, dtype=bool)
        after[:-1] = mask[1:]
        ends = self.offsets[1:][np.diff(self.offsets) > 0]
        after[ends - 1] = False
        stops = np.flatnonzero(mask & ~after) + 1
        return starts, stops, np.searchsorted(starts, self.offsets)


def return_memory() -> None:
    """Give the system back what Arrow and the C library keep of freed memory.

    Idle Python workers stay for a while; several of them would otherwise hold the
    peak of the largest batch that each has seen.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes; null counts as empty.

    After the last block, freed memory goes back to the system.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
    return_memory()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_CODES = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE, _INVERSE = 0x9E3779B97F4A7C13, pow(0x9E3779B97F4A7C13, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, _INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Runs:
    """Hashes of any run of a sequence, each from two entries of one running sum."""

    def __init__(self, codes: np.ndarray):
        n = len(codes) + 1
        self.up, self.down = _powers(max(BLOCK_BYTES + 1, 1 << (n - 1).bit_length() if n > BLOCK_BYTES + 1 else 0))
        self.sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(codes * self.up[: n - 1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.down[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` members, by its first member."""
        if len(self.sums) <= size:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size])


def byte_runs(data: np.ndarray) -> Runs:
    """Hashes of runs of bytes, such as words and character n-grams."""
    return Runs(_BYTE_CODES[data])


def sums_by_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; ``firsts`` has each text's first member and the end."""
    total = np.zeros(len(values) + 1, dtype=values.dtype if values.dtype.kind != "b" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[firsts[1:]] - total[firsts[:-1]]


def without_words(texts: pa.Array, spans: pa.Array, inside: np.ndarray, folded: np.ndarray | None = None) -> pa.Array:
    """The texts without the given ranges of words, as lists of ``first`` and ``end``.

    What stands between a removed word and the next word goes too. Texts without spans,
    null ones included, come back as they were.
    """
    lists, out = spans.to_pylist(), texts.to_pylist()
    for block in blocks(texts):
        wanted = [i for i in range(len(block)) if lists[block.first + i]]
        if not wanted:
            continue
        starts, _, firsts = Block(block.first, block.data if folded is None else folded[block.data], block.offsets).words(inside)
        for i in wanted:
            own, end = starts[firsts[i] : firsts[i + 1]], int(block.offsets[i + 1])
            places, at, parts = np.append(own, end), int(block.offsets[i]), []
            for span in lists[block.first + i]:
                parts.append(block.data[at : places[span["first"]]])
                at = int(places[span["end"]])
            out[block.first + i] = np.concatenate([*parts, block.data[at:end]]).tobytes().decode()
    return pa.array(out, pa.string())
