"""Hashes of word sequences, shared by the fingerprint operators."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text: runs without ASCII white space, A-Z lower-cased."""
    return (text or "").encode().lower().split()


def shingle_hashes(text: str | None, length: int, seed: int = 42) -> np.ndarray:
    """``run_hashes`` of the words of a text."""
    return run_hashes(words(text), length, seed)


def run_hashes(found: list[bytes], length: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``length`` words joined by one space, repeats
    included. Fewer words are one shingle; no words give no hash."""
    if not found:
        return np.empty(0, np.uint64)
    length = min(length, len(found))
    runs = map(b" ".join, zip(*(islice(found, first, None) for first in range(length))))
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(seed)), np.uint64, len(found) - length + 1)
