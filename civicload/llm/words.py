"""Hashes of words and of runs of words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# Distinct words whose hashes a worker remembers, none longer than this many bytes;
# beyond that number the memory starts afresh.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 100_000, 64
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


class _WordHashes(dict):
    """Hashes of words, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh64_intdigest(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = h
        return h


_HASHES = _WordHashes()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(_HASHES.__getitem__, words), "uint64", len(words))


def run_hashes(hashes: np.ndarray, n: int, kind: int = 0) -> np.ndarray:
    """Hashes of each run of ``n`` consecutive words; each kind has hashes of its own."""
    mixed = np.full(max(len(hashes) - n + 1, 0), n + 64 * kind, "uint64")
    for i in range(n):
        mixed = mixed * _MIX[0] + hashes[i:len(mixed) + i]
        mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX[1]
    return mixed ^ (mixed >> np.uint64(29))
