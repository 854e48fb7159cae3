"""Hashes of word shingles, shared by the fingerprinting operators."""

from __future__ import annotations

import numpy as np
import xxhash


def shingle_hashes(text: str | None, width: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``width`` words, repeats included, in text order.

    Words are split at ASCII white space and lower-cased from A to Z. A text of
    fewer words gives one hash of all of them; a text without words, none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined, width, digest = b" ".join(words), min(width, len(words)), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[: len(words) - width])).tolist()
    return np.array([digest(joined[a:b], seed) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist(), strict=True)], np.uint64)
