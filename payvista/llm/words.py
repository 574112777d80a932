"""Words of a text as 64-bit hashes, computed with numpy a block at a time.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. These are single bytes in UTF-8, so words are
found on the encoded text. The hash of a word is a polynomial over random
per-byte numbers, taken as the difference of two prefix sums; so a block costs a
few passes over its bytes whatever its words are.
"""

from __future__ import annotations

import re

import numpy as np

_BLOCK = 1 << 18
_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE = np.random.RandomState(7).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C17
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.ones(max(n, _BLOCK + 1024), dtype=np.uint64)
        np.cumprod(np.full(len(known) - 1, base, dtype=np.uint64), out=known[1:])
        _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice ``values[start:end]``, equal for equal slices wherever they stand."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(pow(_BASE, -1, 2**64), n + 1)[starts])


def words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word of an encoded text."""
    hashes, firsts, ends, at = [], [], [], 0
    while at < len(data):
        end = len(data)
        if end - at > _BLOCK:
            space = _SPACE.search(data, at + _BLOCK)
            end = space.start() if space else end
        block = np.frombuffer(data, np.uint8, end - at, at)
        inside = np.zeros(len(block) + 2, dtype=np.int8)
        inside[1:-1] = ~_IS_SPACE[block]
        edges = np.flatnonzero(np.diff(inside))
        hashes.append(spans_hash(_BYTE[block], edges[::2], edges[1::2]))
        firsts.append(edges[::2] + at)
        ends.append(edges[1::2] + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(firsts), np.concatenate(ends)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; the whole text as one run if it is shorter."""
    n = len(hashes)
    if not n:
        return hashes
    starts = np.arange(max(1, n - size + 1))
    return spans_hash(hashes, starts, np.minimum(starts + size, n))
