"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled together up to this many bytes; a longer text is handled alone.
PACK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words that white space separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words of digits, ASCII letters and non-ASCII characters.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_BASE = 0x9E3779B97F4A7C13


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below n, kept between calls."""
    if len(_powers.get(base, ())) < n:
        known = np.full(max(n, 2 * PACK_BYTES), base, np.uint64)
        known[0] = 1
        _powers[base] = np.cumprod(known)
    return _powers[base][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets at which its texts begin and end; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64, len(column) + 1, column.offset * 8) if at else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def packs(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows whose texts hold at most PACK_BYTES; yields rows, bytes and offsets."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PACK_BYTES, "right")) - 1)
            end = min(end, len(batch))
            yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and the text that it belongs to. No word runs over a text's end."""
    inside = letters[data]
    filled = offsets[:-1] < offsets[1:]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of each slice of the bytes, ASCII letters folded to lower case by default."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[fold][data] * powers(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 1 << 64), n + 1)[starts])


def shingles(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of n words within a text and their texts; a text of fewer words gives one shingle of them all."""
    if not len(words):
        return words, owner
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    length = np.diff(np.r_[first, len(owner)])
    left = np.repeat(first + length, length) - np.arange(len(owner))
    size = np.minimum(n, np.repeat(length, length))
    total = np.zeros(len(words), np.uint64)
    for i in range(n):
        there = np.minimum(np.arange(len(words)) + i, len(words) - 1)
        total = total * np.uint64(_BASE) + np.where(i < size, words[there] | np.uint64(1), np.uint64(0))
    keep = left >= size
    return mix(total)[keep], owner[keep]


Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
