"""Word shingles of texts as sorted arrays of 64-bit hashes, computed with NumPy.

Words are what ASCII white space separates; shingles ignore the case of A-Z.  Two different
shingles of a corpus share a hash with a chance of about one in 2**64 per pair.
"""

from __future__ import annotations

import numpy as np

#: An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_powers = np.ones((2, 1), dtype=np.uint64)


def _power_table(size: int) -> np.ndarray:
    """Powers of the multiplier and of its inverse, at least ``size`` of each."""
    global _powers
    while _powers.shape[1] < size:
        n = _powers.shape[1]
        step = np.array([[pow(_BASE, n, 2**64)], [pow(_INVERSE, n, 2**64)]], dtype=np.uint64)
        _powers = np.concatenate([_powers, _powers * step], axis=1)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word of ``text``, in order."""
    raw = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=bool)
    np.logical_not(_SPACE[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _power_table(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` consecutive words, sorted; a shorter text is one shingle."""
    hashes = word_hashes((text or "").encode("utf-8", "replace").lower())
    width = min(words, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    joined = hashes[:count]
    for i in range(1, width):
        joined = mix(joined * np.uint64(_BASE) + hashes[i:i + count])
    return np.unique(joined)
