"""Hashes of the words and shingles of whole texts, computed on UTF-8 bytes in numpy.

Words are runs of bytes other than space and the five ASCII controls from tab to
carriage return; the letters A-Z count as a-z. Hashes depend on the words alone,
so equal words hash alike in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

# Bytes hashed at once; bounds the memory of the 8-byte products per input byte.
_BLOCK = 1 << 17
# Text bytes of the documents handled together: about a megabyte.
_SLICE = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_VALUES = _byte_values()
_IS_SEPARATOR = np.isin(np.arange(256), SEPARATORS)
_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _tables or len(_tables["up"]) < n:
        n = max(n, _BLOCK)
        _tables["up"] = _powers(_BASE, n)
        _tables["down"] = _powers(pow(_BASE, -1, 2**64), n)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the ``len + 1`` offsets of its texts; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive rows of a few megabytes of text each: row range, bytes and offsets."""
    data, offsets = utf8_bytes(column)
    start, n = 0, len(column)
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + _SLICE, side="right")) - 1
        end = min(max(end, start + 1), n)
        yield slice(start, end), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _IS_SEPARATOR
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the ``len + 1`` word offsets of the texts.

    ``separator`` tells for each of the 256 bytes whether it parts words.
    """
    hashes, starts = [], []
    text_starts = offsets[:-1]
    pos, n = 0, len(data)
    while pos < n:
        end = _block_end(data, text_starts, pos, n, separator)
        inside = ~separator[data[pos:end]]
        opens = np.ones(end - pos, bool)
        opens[1:] = ~inside[:-1]
        first = text_starts[np.searchsorted(text_starts, pos) : np.searchsorted(text_starts, end)] - pos
        opens[first] = True
        begin = np.flatnonzero(inside & opens)
        closes = np.ones(end - pos, bool)
        closes[:-1] = ~inside[1:] | opens[1:]
        last = np.flatnonzero(inside & closes)
        up, down = _power_tables(end - pos)
        total = np.zeros(end - pos + 1, np.uint64)
        np.cumsum(_VALUES[data[pos:end]] * up[: end - pos], out=total[1:])
        hashes.append(mix((total[last + 1] - total[begin]) * down[begin]))
        starts.append(begin + pos)
        pos = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _block_end(data: np.ndarray, text_starts: np.ndarray, pos: int, n: int, separator: np.ndarray) -> int:
    """The end of the block that starts at ``pos``: never inside a word."""
    size = _BLOCK
    while pos + size < n:
        end = pos + size
        gaps = np.flatnonzero(separator[data[end - min(size, 4096) : end]])
        if len(gaps):
            return end - min(size, 4096) + int(gaps[-1]) + 1
        k = int(np.searchsorted(text_starts, end, side="right")) - 1
        if k >= 0 and text_starts[k] > pos:
            return int(text_starts[k])
        size *= 2
    return n


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words of each text, and the texts' offsets.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(made)])
    text = np.repeat(np.arange(len(counts)), made)
    first = offsets[:-1][text] + np.arange(out_offsets[-1]) - out_offsets[:-1][text]
    size = np.minimum(counts, length)[text]
    total = size.astype(np.uint64)
    for k in range(length):
        here = words[np.minimum(first + k, max(len(words) - 1, 0))] if len(words) else words
        step = mix(total * np.uint64(_BASE) + here)
        total = np.where(size > k, step, total)
    return total, out_offsets


def distinct_in_texts(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and the texts' new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(values)]] = True
    total = np.concatenate([[0], np.cumsum(fresh)])
    return values[fresh], total[offsets]
