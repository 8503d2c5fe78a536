"""The binary Golay code, in which every 23-bit word is within three bits of one codeword.

Words that differ little have a codeword in common near them, so codewords can serve as
keys under which unequal words meet.
"""

from __future__ import annotations

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
CHECK_BITS = WORD_BITS - INDEX_BITS
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011


def _checks() -> np.ndarray:
    """Check bits of each codeword, by its index: the remainder by the generator."""
    rest = np.arange(1 << INDEX_BITS) << CHECK_BITS
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        rest ^= (rest >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return rest


CHECKS = _checks()


def syndromes(words: np.ndarray) -> np.ndarray:
    """Which check bits are wrong; this depends only on how a word differs from codewords."""
    return words & (1 << CHECK_BITS) - 1 ^ CHECKS[words >> CHECK_BITS]


def _differences() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome the bits in which the nearest codeword differs, and the same for
    all codewords within four bits (at most six; the nearest fills the other places)."""
    single = 1 << np.arange(WORD_BITS)
    patterns = np.array([0])
    for _ in range(3):
        patterns = np.unique(np.concatenate([patterns, (patterns[:, None] ^ single).ravel()]))
    nearest = np.zeros(1 << CHECK_BITS, np.int64)
    nearest[syndromes(patterns)] = patterns
    near = np.repeat(nearest[:, None], 6, axis=1)
    # A codeword four bits away is nearest to the word with one of these bits changed.
    around = nearest[np.arange(1 << CHECK_BITS)[:, None] ^ syndromes(single)] ^ single
    for own, found in zip(near, around):
        others = np.setdiff1d(found[np.bitwise_count(found) <= 4], own[:1])
        own[1 : 1 + len(others)] = others
    return nearest, near


NEAREST, NEAR = _differences()


def nearest_index(words: np.ndarray) -> np.ndarray:
    """Index of each word's nearest codeword."""
    return (words ^ NEAREST[syndromes(words)]) >> CHECK_BITS


def near_indices(words: np.ndarray) -> np.ndarray:
    """Indices of all codewords within four bits of each word, six places for each; where
    there are fewer, the nearest one repeats."""
    return (words[:, None] ^ NEAR[syndromes(words)]) >> CHECK_BITS
