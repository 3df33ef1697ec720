"""Prefix polynomial hashes over bytes and tokens, as numpy arrays.

``prefix(values)[j] - prefix(values)[i]`` holds the polynomial of the tokens
``i..j-1`` times a power of the base; multiplying by the inverse power gives the
same number wherever that sequence stands.  All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK = 1 << 19

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0..n of the base and of its inverse."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n, CHUNK) + 1
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64))]) for base in (BASE, INVERSE)
        )
    return _powers[0][: n + 1], _powers[1][: n + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
#: The same with A-Z read as a-z.
FOLDED_VALUES = BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def prefix(values: np.ndarray) -> np.ndarray:
    """Polynomial of every prefix of the token values; one entry more than tokens."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0][:-1], out=out[1:])
    return out


def span_hash(prefixes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each token span, equal for equal sequences."""
    return mix((prefixes[end] - prefixes[start]) * powers(len(prefixes))[1][start])


def gram_hashes(prefixes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` tokens from each position on."""
    n = max(len(prefixes) - length, 0)
    return mix((prefixes[length:] - prefixes[:n]) * powers(len(prefixes))[1][:n])


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each begins (null: empty)."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], array.type)
    array = pc.fill_null(array.cast(pa.large_binary()), b"")
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = array.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each text's words begin in them.

    A word is a run of bytes other than space and 0x09-0x0D within one text.
    """
    inside = (data != 32) & ((data < 9) | (data > 13))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hash of every word, worked out over half a million bytes at a time."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(int(np.searchsorted(ends, starts[i] + CHUNK, "right")), i + 1)
        base = starts[i]
        out[i:j] = span_hash(prefix(values[data[base : ends[j - 1]]]), starts[i:j] - base, ends[i:j] - base)
        i = j
    return out
