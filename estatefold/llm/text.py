"""Words, word shingles and their 64-bit hashes for whole Arrow columns of text.

Everything here works on the column's UTF-8 buffer with numpy, not text by text, so a
task needs tens of nanoseconds a word. A word is a run of characters other than space
and U+0009 to U+000D. Hashes are 64 bits wide: two different words or shingles of a pair
of documents share one with a probability below 1e-12.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Text handled at once: bounds a task's memory, whatever the size of an Arrow batch."""

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
"""Masks that keep the first 0 to 8 bytes of a little-endian word."""
_ODD_1 = np.uint64(0xD6E8FEB86659FD93)
_ODD_2 = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * _ODD_1
    x = (x ^ (x >> np.uint64(29))) * _ODD_2
    return x ^ (x >> np.uint64(32))


def distinct(x: np.ndarray) -> np.ndarray:
    """The values of an array, sorted and without repeats."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def lowered(data: np.ndarray) -> np.ndarray:
    """Text bytes with A-Z as a-z."""
    return _LOWER[data]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts, with the end last; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1] - offsets[0], offsets[0])
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``most_bytes`` of text each; a longer text is alone."""
    _, offsets = utf8(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


@dataclass
class Words:
    """The words of several texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash a word, from its bytes and its length."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        h = mix((eight[self.starts] & KEEP_BYTES[np.minimum(self.lengths, 8)]) + self.lengths.astype(np.uint64) * _ODD_2)
        at, done = np.flatnonzero(self.lengths > 8), 8
        while at.size:
            left = np.minimum(self.lengths[at] - done, 8)
            h[at] = mix(h[at] * _ODD_1 + (eight[self.starts[at] + done] & KEEP_BYTES[left]))
            done += 8
            at = at[self.lengths[at] > done]
        return h


def words(texts: pa.Array, lower: bool = False, separators: np.ndarray = IS_SPACE) -> Words:
    """Find the words of every text; ``lower`` turns A-Z into a-z first.

    ``separators`` tells for each byte value whether it separates words.
    """
    data, offsets = utf8(texts)
    if lower:
        data = lowered(data)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    begins, ends = inside[:-1].copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]  # a text's first word may touch the last one of the text before
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends) + 1 - starts, np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, width: int = 5, lower: bool = True) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has its whole sequence of words as one shingle; a text without
    words has none.
    """
    found = words(texts, lower)
    h, first, counts = found.hashes(), found.first, found.counts()
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(len(h), np.uint64)
    whole = max(len(h) - width + 1, 0)
    for i in range(width):
        runs[:whole] += h[i:i + whole] * factors[i]
    short = np.flatnonzero((counts > 0) & (counts < width))
    runs[first[short]] = counts[short].astype(np.uint64)
    for i in range(width - 1):
        longer = short[counts[short] > i]
        runs[first[longer]] += h[first[longer] + i] * factors[i]
    runs = mix(runs)
    ends = first[:-1] + np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    return [distinct(runs[a:b]) for a, b in zip(first[:-1].tolist(), ends.tolist(), strict=True)]
