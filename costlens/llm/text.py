"""Vectorised access to the text of Arrow batches: UTF-8 bytes, words, hashes.

A batch's texts lie in one byte buffer, so words, n-grams and windows of many
documents are found and hashed with a few numpy passes instead of one Python
step per word. Hashes are 64-bit and depend on the bytes alone: equal strings
hash alike in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer document is handled alone.
PORTION_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_powers: dict[str, np.ndarray] = {}


def power(n: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 to n - 1 of the hash base (or of its inverse), modulo 2^64."""
    name = "inverse" if inverse else "base"
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, PORTION_BYTES + 1), _BASE_INVERSE if inverse else _BASE)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; null texts are empty."""
    if len(column) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    if column.null_count:
        column = pc.fill_null(column, "")
    large = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def portions(column: pa.Array, size: int = PORTION_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The column in runs of rows of about ``size`` bytes: first row, row
    after the last, offsets and bytes. Texts are never split."""
    offsets, data = utf8(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power(len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes in [start, end), wherever they lie."""
    raw = (sums[end] - sums[start]) * power(len(sums), inverse=True)[start]
    return mix(raw + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and where each document's words begin.

    Words are runs of bytes other than space and 0x09 to 0x0D; A-Z count as
    a-z. The second array has one entry more than there are documents.
    """
    solid = np.append(~SPACE[data], False)
    first, last = solid[:-1].copy(), solid[:-1].copy()
    first[1:] &= ~solid[:-2]
    last &= ~solid[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return span_hash(prefix_hash(LOWER[data]), start, end), np.searchsorted(start, offsets)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words."""
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i, p in enumerate(power(n + 1)[1:]):
        total += words[i : i + len(total)] * p
    return mix(total + np.uint64(n))


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's long."""
    return x.view(np.int64)
