"""Vectorised word and window hashes of whole texts in an Arrow column.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.  Every
hash is a polynomial in the bytes (or words) modulo 2**64, so one running sum
gives the hash of every range in it; nothing loops over words in Python.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BYTE_BASE = 0x9E3779B97F4A7C15 | 1
WORD_BASE = 0xC2B2AE3D27D4EB4F | 1
SLICE = 1 << 20  # bytes hashed at a time, which bounds memory for texts of any length


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i in 0..n-1 (base is odd)."""
    out = []
    for b in (base % (1 << 64), pow(base, -1, 1 << 64)):
        p = np.full(n, b, np.uint64)
        p[:1] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@lru_cache(maxsize=4)
def _cached_powers(base: int, log_n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, 1 << log_n)


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``_powers``, kept between calls for up to 4 million terms."""
    log_n = max(20, int(n - 1).bit_length()) if n > 1 else 20
    return _cached_powers(base, log_n) if log_n <= 22 else _powers(base, n)


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets; null reads as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1 + texts.offset)[texts.offset:] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)), bounds


def _slices(data: np.ndarray, bounds: np.ndarray):
    """Cut the column's bytes into pieces that never split a word."""
    at, end = int(bounds[0]), int(bounds[-1])
    while at < end:
        cut = min(end, at + SLICE)
        if cut < end:
            inner = bounds[np.searchsorted(bounds, cut, "right") - 1]
            back = np.flatnonzero(~_IS_WORD[data[max(at, cut - 4096):cut]])
            if len(back):
                cut = max(at, cut - 4096) + int(back[-1]) + 1
            elif inner > at:
                cut = int(inner)
            else:  # one word longer than a slice: go on to its end
                stop = int(bounds[np.searchsorted(bounds, cut, "left")])
                while cut < stop and len(gap := np.flatnonzero(~_IS_WORD[data[cut:cut + SLICE]])) == 0:
                    cut = min(stop, cut + SLICE)
                cut = cut + int(gap[0]) if cut < stop else stop
        yield at, cut
        at = cut


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Every word's 64-bit hash in order, and where each text's words begin and end.

    ``lower`` folds A-Z only.  The second array has one more entry than the
    column: text i owns hashes ``[ends[i], ends[i + 1])``.
    """
    data, bounds = text_bytes(texts)
    values, found, starts_at = _byte_values(lower), [], []
    for a, b in _slices(data, bounds):
        part = data[a:b]
        word = _IS_WORD[part]
        first, last = word.copy(), word.copy()
        heads = bounds[np.searchsorted(bounds, a, "left"):np.searchsorted(bounds, b, "left")] - a
        joined = word[1:] & word[:-1]
        joined[heads[heads > 0] - 1] = False
        first[1:] &= ~joined
        last[:-1] &= ~joined
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = powers(BYTE_BASE, len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[:len(part)], out=sums[1:])
        found.append(mix((sums[e] - sums[s]) * down[s]))
        starts_at.append(s + a)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts_at), bounds, "left")


def window_hashes(words: np.ndarray, ends: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of every ``k`` consecutive words within a text.

    Returns the hashes and the index of each window's first word.
    """
    n = len(words)
    if n < k:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    up, down = powers(WORD_BASE, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * up[:n], out=sums[1:])
    whole = np.ones(n - k + 1, bool)
    inner = ends[1:-1]
    for back in range(1, k):  # windows that would run over a text's end
        at = inner - back
        whole[at[(at >= 0) & (at <= n - k)]] = False
    start = np.flatnonzero(whole)
    return mix((sums[start + k] - sums[start]) * down[start]), start


def shingle_sets(words: np.ndarray, ends: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``k``-word shingles of each text, sorted, and the texts' bounds in them.

    A text with fewer than ``k`` words has its whole sequence as one shingle;
    one without words has none.
    """
    hashes, start = window_hashes(words, ends, k)
    sizes = np.diff(ends)
    at = np.searchsorted(start, ends)
    up = powers(WORD_BASE, k)[0]
    out = []
    for i, n in enumerate(sizes):
        if n >= k:
            out.append(np.unique(hashes[at[i]:at[i + 1]]))
        elif n:
            out.append(mix((words[ends[i]:ends[i + 1]] * up[:n]).sum(keepdims=True) + np.uint64(n)))
        else:
            out.append(words[:0])
    return (np.concatenate(out) if out else words[:0]), np.concatenate([[0], np.cumsum([len(x) for x in out], dtype=np.int64)])
