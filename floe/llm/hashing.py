"""Hashes of words and word n-grams for whole batches of texts, computed on their UTF-8 bytes."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

# An odd base has an inverse modulo 2^64, so the hash of a word is a difference of running sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


@functools.lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.StringArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text where its words begin (one entry more than texts).

    Words are runs without blank, tab, line feed, vertical tab, form feed and carriage return.
    ``lower`` takes A to Z as a to z.  ``texts`` must hold no nulls.
    """
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.empty(0, np.uint8)
    ends = ends - ends[0]
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    if lower:
        raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    space = SPACE[raw]
    gap = np.empty(len(raw) + 1, bool)
    gap[0] = gap[-1] = True
    gap[1:-1] = space[:-1]
    gap[ends] = True
    starts = np.flatnonzero(gap[:-1] & ~space)
    gap[:-1] |= space
    gap[ends] = True
    stops = np.flatnonzero(gap[1:] & ~space) + 1
    size = 1 << max(20, (len(raw) - 1).bit_length())
    total = np.empty(len(raw) + 1, np.uint64)
    total[0] = 0
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(BASE, size)[:len(raw)], out=total[1:])
    words = (total[stops] - total[starts]) * _powers(INVERSE, size)[starts]
    return mix(words), np.searchsorted(starts, ends)


def gram_hashes(words: np.ndarray, begins: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``n`` words, and where each text's runs begin.

    A text of fewer words, but at least one, has one run: all of it.
    """
    counts = np.diff(begins)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(begins[:-1] - at[:-1], runs) + np.arange(at[-1])
    last = np.repeat(begins[1:], runs)
    out = np.zeros(at[-1], np.uint64)
    for i in range(n):
        place = first + i
        inside = place < last
        word = words[np.where(inside, place, 0)] if len(words) else out
        out = np.where(inside, out * np.uint64(BASE) + word, out)
    return mix(out), at
