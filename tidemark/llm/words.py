"""Hashes of the words of whole texts, computed over Arrow buffers with NumPy.

All functions work on the UTF-8 bytes of a string column. A word's hash is a
polynomial over a random value per byte, so it is read off prefix sums in a
few array passes and does not depend on where the word stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
CHUNK_BYTES = 1 << 20  # of text at a time; its arrays take some fifty times as much
_BASE = 0x9E3779B97F4A7C15 | 1
_RANDOM = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters parts words; bytes of longer characters belong to them.
NO_LETTER = np.ones(256, bool)
NO_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for n places at least."""
    size = max(BLOCK_BYTES, 1 << int(n).bit_length())
    if size == BLOCK_BYTES and size in _POWERS:
        return _POWERS[size]
    tables = powers(size, _BASE), powers(size, pow(_BASE, -1, 2**64))
    if size == BLOCK_BYTES:
        _POWERS[size] = tables
    return tables


def slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about chunk_bytes each, and one row at least."""
    ends = np.cumsum(lengths(column), dtype=np.int64)
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + chunk_bytes, "right")))
        yield start, stop
        start = stop


def lengths(column: pa.Array) -> np.ndarray:
    """Bytes of each text; 0 for null."""
    import pyarrow.compute as pc

    return np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one offset more than texts)."""
    if column.null_count:
        column = column.fill_null("")
    wide = column.type in (pa.large_string(), pa.large_binary())
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(offsets) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; the end of a text ends a word."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~parts[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2] | border[1:-1]
    ends = inside[:-1] & (~inside[1:] | border[1:])
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(
    column: pa.Array, parts: np.ndarray = SPACE, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A to Z lower-cased, and each text's first word (one offset more than texts).

    parts marks the bytes between words. With prefixes, the result has a row
    for each of those lengths in bytes (0 where a word is not longer) after
    the row of whole words.
    """
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets, parts)
    out = np.zeros((1 + len(prefixes), len(starts)), np.uint64)
    first = 0
    while first < len(starts):  # blocks of whole words keep the prefix sums small
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        a, b = starts[first], ends[last - 1]
        power, inverse = _tables(b - a)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_RANDOM[_LOWER[data[a:b]]] * power[: b - a], out=sums[1:])
        s, e = starts[first:last] - a, ends[first:last] - a
        out[0, first:last] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        for row, n in enumerate(prefixes, 1):
            cut = np.minimum(s + n, e)
            value = mix((sums[cut] - sums[s]) * inverse[s] + np.uint64(1_000_003 * n))
            out[row, first:last] = np.where(e - s > n, value, 0)
        first = last
    return (out if prefixes else out[0]), np.searchsorted(starts, offsets)
