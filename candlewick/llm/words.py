"""Vectorised word tables over Arrow text columns.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.  These
separators are single bytes in UTF-8 and never part of a longer character, so
words can be found on the raw bytes of a whole column at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once inside a task; one longer text is handled alone.
SLICE_BYTES = 4_000_000

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def keys(count: int, seed: int = 1) -> np.ndarray:
    """``count`` fixed pseudo-random odd 64-bit multipliers."""
    steps = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


WORD_KEYS = np.where(SPACES, np.uint64(0), keys(256, seed=2))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch by rows so that each part holds about ``limit`` bytes of ``column``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for begin, end in zip(cuts, cuts[1:], strict=False):
        if end > begin:
            yield batch.slice(begin, end - begin)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a text column and each row's bounds in them (null: empty)."""
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    texts = pc.fill_null(texts, b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """The words of many rows, in order: bounds in ``data``, and each row's range of words."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return run_hashes(self.data, self.starts, WORD_KEYS)

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """All words with one space after each, and the bounds of the words there."""
        lengths = self.ends - self.starts + 1
        bounds = np.append(0, np.cumsum(lengths))
        places = np.arange(bounds[-1]) + np.repeat(self.starts - bounds[:-1], lengths)
        text = np.append(self.data, np.uint8(0x20))[places]
        text[bounds[1:] - 1] = 0x20
        return text, bounds


def run_hashes(data: np.ndarray, starts: np.ndarray, byte_keys: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start to the next: keyed bytes times keyed places, summed and mixed.

    Bytes whose key is 0 don't count, so runs may be followed by separators.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    data, starts = data[starts[0] :], starts - starts[0]
    lengths = np.diff(np.append(starts, len(data)))
    places = np.arange(len(data)) - np.repeat(starts, lengths)
    products = byte_keys[data] * keys(int(lengths.max()), seed=3)[places]
    return mix(np.add.reduceat(products, starts))


def word_table(texts: pa.Array, lower: bool = False) -> Words:
    """Find all words of a text column, on request with A-Z lowered; a null text has none."""
    data, bounds = text_bytes(texts)
    if lower:
        data = np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(32), data)
    space = SPACES[data]
    after = np.ones(len(data) + 1, bool)
    after[1:] = space
    after[bounds] = True
    before = np.ones(len(data) + 1, bool)
    before[:-1] = space
    before[bounds] = True
    starts = np.flatnonzero(after[:-1] & ~space)
    ends = np.flatnonzero(before[1:] & ~space) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive values; place i covers i to i + length - 1."""
    size = len(hashes) - length + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(size, np.uint64)
    for shift, key in enumerate(keys(length, seed=4)):
        total += hashes[shift : shift + size] * key
    return mix(total)


def within_rows(first: np.ndarray, length: int) -> np.ndarray:
    """For each place of a joined array, whether ``length`` values from there lie in one row."""
    total = int(first[-1])
    left = np.repeat(first[1:], np.diff(first)) - np.arange(total)
    return left[: max(0, total - length + 1)] >= length


def row_sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags in each row."""
    return np.diff(np.append(0, np.cumsum(flags))[bounds])


def repeated(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in their row, and which of them aren't the first."""
    again, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    own = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    later[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again | later, later
