"""Hashed byte n-grams of texts, as numpy columns."""

from __future__ import annotations

import numpy as np

GRAM_BYTES = 4


def hashed_grams(flat: np.ndarray, buckets: int, gram_bytes: int = GRAM_BYTES) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte; ``buckets`` is a power of two.
    N-grams that would run past the end of ``flat`` are left out."""
    n = max(0, len(flat) - gram_bytes + 1)
    code = np.zeros(n, np.uint32)
    for i in range(gram_bytes):
        code = code << np.uint32(8) | flat[i : i + n]
    code *= np.uint32(2654435761)  # Knuth's multiplicative hash: the upper bits depend on all bytes
    return code >> np.uint32(33 - buckets.bit_length())
