"""Vectorised words of text batches: positions, 64-bit hashes and word n-grams.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]``. The functions work on
blocks of whole texts (a few megabytes at a time), so a batch of long documents
never multiplies into arrays many times its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_PRIME = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240611).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_PRIME, pow(_PRIME, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


@dataclass
class Block:
    """Consecutive rows of a batch: ``rows`` is their slice, ``data`` their bytes,
    ``offsets`` where each text starts in them (one more entry for the end)."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def words(self, separator: np.ndarray = SPACE) -> Words:
        """The words between bytes that ``separator`` (a flag per byte value) marks."""
        space = separator[self.data]
        opens = np.empty(len(space) + 1, bool)
        opens[0] = opens[-1] = True
        opens[1:-1] = space[:-1]
        opens[self.offsets] = True
        starts = np.flatnonzero(opens[:-1] & ~space)
        closes = np.append(space[1:], True)
        closes[self.offsets[1:][self.offsets[1:] > 0] - 1] = True
        ends = np.flatnonzero(closes & ~space) + 1
        return Words(starts, ends, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """``starts`` and ``ends`` of the words in a block's bytes; the words of text i are
    those from ``first[i]`` up to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """One 64-bit hash per word, the same wherever the word stands."""
        size = 1 << max(16, int(len(data)).bit_length())
        power, inverse = _powers(size)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * inverse[self.starts])

    def ids(self, data: np.ndarray) -> np.ndarray:
        """Numbers from 0 up, equal for equal words of this block and only for those."""
        inside = np.zeros(len(data) + 1, np.int8)
        inside[self.starts] += 1
        inside[self.ends] -= 1
        kept = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        ends = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), [None, pa.py_buffer(ends), pa.py_buffer(kept)])
        return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` consecutive words (of one text)."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_PRIME) + hashes[i : i + count]
    return mix(out)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of words of any length, given by their starts and ends."""
    power, inverse = _powers(1 << max(16, len(hashes).bit_length()))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes) * power[: len(hashes)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield Block(slice(row, end), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class Tally:
    """Counts of 64-bit values, merged as blocks arrive.

    ``add`` returns what has been counted so far, and starts anew, once that has more than
    ``limit`` distinct values; the caller passes it on to be summed with the rest.
    """

    def __init__(self, limit: int = 2_000_000):
        self.limit = limit
        self.values = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)

    def add(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        new, counts = np.unique(values.view(np.int64), return_counts=True)
        both = np.concatenate([self.values, new])
        order = np.argsort(both, kind="stable")
        both = both[order]
        first = np.flatnonzero(np.append(True, both[1:] != both[:-1])) if len(both) else np.zeros(0, np.int64)
        self.values = both[first]
        self.counts = np.add.reduceat(np.concatenate([self.counts, counts])[order], first) if len(both) else self.counts
        return self.take() if len(self.values) > self.limit else None

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        out = self.values, self.counts
        self.values = self.counts = np.zeros(0, np.int64)
        return out
