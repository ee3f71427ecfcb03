"""The perfect binary Golay code of 23-bit words, as keys for near-equal words.

Every 23-bit word lies within three bits of exactly one codeword, whose 12
message bits index it.  Two words that differ in at most one bit share a key:
the index of one of them is among the indices of the other's neighbours.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

BITS = 23
#: Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def remainder(word: int) -> int:
    """Remainder (11 bits) of a word's polynomial by the generator; zero for codewords."""
    for bit in range(BITS - 1, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << bit - 11
    return word


@cache
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the high 12 and low 11 bits, and the error pattern of each remainder."""
    high = np.array([remainder(i << 11) for i in range(1 << 12)], np.uint32)
    low = np.arange(1 << 11, dtype=np.uint32)
    errors = np.zeros(1 << 11, np.uint32)
    for weight in range(1, 4):
        for bits in combinations(range(BITS), weight):
            word = sum(1 << b for b in bits)
            errors[remainder(word)] = word
    return high, low, errors


def index(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each word."""
    high, low, errors = tables()
    return (words ^ errors[high[words >> 11] ^ low[words & 0x7FF]]) >> 11


def neighbour_indices(words: np.ndarray) -> np.ndarray:
    """Indices of each word (first column) and of all words one bit away, one row per word."""
    flips = np.array([0] + [1 << b for b in range(BITS)], np.uint32)
    return index(words[:, None] ^ flips)
