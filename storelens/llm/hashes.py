"""Hashes of words and word sequences over whole texts, a text at a time in NumPy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\f"))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    steps = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        step = np.full(size, factor, dtype=np.uint64)
        step[0] = 1
        steps.append(np.cumprod(step))
    return steps[0], steps[1]


def _block_hashes(data: np.ndarray) -> np.ndarray:
    forward, back = _powers(max(BLOCK_BYTES, 1 << len(data).bit_length()))
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * forward[:len(data)])])
    return mixed((sums[ends] - sums[starts]) * back[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order; words are separated by ASCII white space.

    Very long texts are taken in blocks that end between words.
    """
    if len(data) <= BLOCK_BYTES:
        return _block_hashes(np.frombuffer(data, dtype=np.uint8))
    found, start, raw = [], 0, np.frombuffer(data, dtype=np.uint8)
    while start < len(data):
        end = min(len(data), start + BLOCK_BYTES)
        while end < len(data) and not _SPACE[raw[end]]:
            end += 1
        found.append(_block_hashes(raw[start:end]))
        start = end
    return np.concatenate(found)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:count].copy()
    for shift in range(1, length):
        total = total * np.uint64(_BASE) + words[shift:shift + count]
    return mixed(total)
