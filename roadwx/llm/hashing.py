"""Rabin-Karp hashes of word windows for whole Arrow batches, in numpy.

Hashes are polynomials modulo 2**64 taken from running sums, so a window of any length costs
the same. Each level is scrambled before the next one builds on it, which breaks the patterns
that defeat plain polynomials of a power-of-two modulus.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    inverse = pow(base, -1, 1 << 64)
    up, down = (np.full(size, value, np.uint64) for value in (base, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(base, 1 << max(16, int(size).bit_length()))


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def running_sums(values: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power_tables(base, len(values) + 1)[0][:len(values)], out=sums[1:])
    return sums


def hash_spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of the spans [start, end) of the values behind the running sums."""
    return scramble((sums[ends] - sums[starts]) * power_tables(base, len(sums))[1][starts])


def word_hashes(texts: pa.StringArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and where each text's words begin (one more than texts)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = data + (((data >= 65) & (data <= 90)) * np.uint8(32))
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    starts_here, ends_here = inside[:-1].copy(), inside[1:].copy()
    starts_here[1:] &= ~inside[:-2]
    ends_here = inside[:-1] & ~ends_here
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts_here[edges] = inside[edges]
    ends_here[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    sums = running_sums(data.astype(np.uint64) + np.uint64(1), BYTE_BASE)
    return hash_spans(sums, starts, ends, BYTE_BASE), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words; windows that cross a text's end are the caller's to drop."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    starts = np.arange(len(words) - length + 1)
    return hash_spans(running_sums(words, WORD_BASE), starts, starts + length, WORD_BASE)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of ``width`` values."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1:width - 1 + count])
