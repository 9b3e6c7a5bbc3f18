"""Stable 64-bit hashes of a text's words and word shingles, computed over whole byte arrays."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.where(_SPACES, 0, _RANDOM.integers(1, 2**63, 256, np.uint64))
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base)]), dtype=np.uint64)


# Long texts are read in blocks of so many bytes, which bounds what a byte takes in memory.
BLOCK_BYTES = 1 << 16
_POWERS, _INVERSES = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all others."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(data: bytes) -> np.ndarray:
    """One hash for each word between white space, in order.

    A word's hash is a polynomial of its bytes. The difference of two running sums gives it
    for all words at once, times a power that takes out where the word stands.
    """
    codes = np.frombuffer(data, np.uint8)
    if len(codes) > BLOCK_BYTES:
        return _hashes_by_block(codes)
    inside = np.concatenate([[False], ~_SPACES[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[codes] * _POWERS[: len(codes)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _INVERSES[starts])


def _hashes_by_block(codes: np.ndarray) -> np.ndarray:
    """The same hashes for a long text: sums and powers run on from block to block, also within a word."""
    before, after, scales = [], [], []
    total, power, inverse, inside = np.zeros(1, np.uint64), _POWERS[:1], _INVERSES[:1], 0
    for at in range(0, len(codes), BLOCK_BYTES):
        block = codes[at : at + BLOCK_BYTES]
        solid = np.concatenate([[bool(inside)], ~_SPACES[block]])
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        starts, ends = edges[inside::2], edges[1 - inside :: 2]
        steps = np.cumsum(_BYTE[block] * _POWERS[: len(block)], dtype=np.uint64)
        sums = total + power * np.concatenate([np.zeros(1, np.uint64), steps])
        before.append(sums[starts])
        after.append(sums[ends])
        scales.append(inverse * _INVERSES[starts])
        total, power, inverse, inside = sums[-1:], power * _POWERS[-1:], inverse * _INVERSES[-1:], int(solid[-1])
    if inside:
        after.append(total)
    return mix((np.concatenate(after) - np.concatenate(before)) * np.concatenate(scales))


def shingle_set(data: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z lower-cased.

    A text of fewer words is one run as a whole; a text without words has none.
    """
    words = word_hashes(data.lower())
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    found = words[:count]
    for i in range(1, size):
        found = found * _BASE + words[i : i + count]
    return np.unique(mix(found + np.uint64(size)))
