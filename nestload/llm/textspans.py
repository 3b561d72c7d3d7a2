"""Words of Arrow text columns as numpy spans and 64-bit hashes.

A word is a run of bytes outside space and tab to carriage return; A-Z count as a-z.
Batches are worked through in blocks of whole texts, so memory follows the block size (or
the longest text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Texts `first_text` up to `first_text + len(self)` of a batch, cut into words."""

    first_text: int
    data: np.ndarray        # lower-cased bytes of the block
    bounds: np.ndarray      # text i covers data[bounds[i]:bounds[i + 1]]
    starts: np.ndarray      # of each word in data
    ends: np.ndarray
    of_text: np.ndarray     # text i has the words of_text[i]:of_text[i + 1]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.of_text)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, from prefix sums of a polynomial over the block."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        terms = self.data.astype(np.uint64)
        terms += np.uint64(1)
        terms *= _power_table(_BASE, len(self.data))
        np.cumsum(terms, out=sums[1:])
        back = _power_table(_BASE_INVERSE, len(self.data))
        return mix((sums[self.ends] - sums[self.starts]) * back[self.starts])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words, and where each text's runs begin and end.

        A shorter text is one run as a whole; a text without words has none.
        """
        words = self.hashes()
        total = np.full(len(words), size, np.uint64)
        for j in range(size):
            total *= np.uint64(_BASE)
            total[:len(words) - j] += words[j:]
        whole = np.ones(len(words), bool)
        for back in range(1, size):
            cut = self.of_text[1:] - back
            whole[cut[cut >= self.of_text[:-1]]] = False
        for text in np.flatnonzero((self.counts > 0) & (self.counts < size)):
            first, value = self.of_text[text], np.uint64(self.counts[text])
            with np.errstate(over="ignore"):
                for word in words[first:self.of_text[text + 1]]:
                    value = value * np.uint64(_BASE) + word
            total[first], whole[first] = value, True
        before = np.concatenate([[0], np.cumsum(whole)])
        return mix(total[whole]), before[self.of_text]


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below n; kept for blocks of the usual size."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if n <= BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32, len(texts) + 1,
                           texts.offset * (8 if wide else 4)).astype(np.int64)
    return bounds, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def split_words(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """Cut a text column into words, block by block; null texts count as empty."""
    bounds, data = _buffers(texts)
    lo = 0
    while lo < len(bounds) - 1:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + block_bytes, "right")) - 1)
        yield _block(lo, data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo])
        lo = hi


def _block(first: int, data: np.ndarray, bounds: np.ndarray) -> Words:
    inside = ~_SPACE[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = bounds[bounds < len(data)]      # a word ends with its text
    begin[edges] = inside[edges]
    edges = bounds[bounds > 0] - 1
    end[edges] = inside[edges]
    starts = np.flatnonzero(begin)
    return Words(first, _LOWER[data], bounds, starts, np.flatnonzero(end) + 1,
                 np.searchsorted(starts, bounds))
