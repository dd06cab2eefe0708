"""64-bit hashes of words and of runs of words, computed batch-wise in NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, starts: np.ndarray, length: int, base: np.uint64 = _BASE) -> np.ndarray:
    """Hashes of the runs of ``length`` words at ``starts``, as signed integers."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(length):
        out = out * base + words[starts + k]
    out ^= out >> np.uint64(32)
    return (out * base).view(np.int64)
