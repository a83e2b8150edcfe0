"""Fuzzy hashing of 23-bit words with the binary Golay code.

This is a perfect code: every word is within Hamming distance 3 of exactly one of its 4,096 codewords. A word's
fuzzy keys are the indices of the codewords that it and its 23 neighbours decode to. A word at distance 3 from
its codeword has six keys; any other word has one. Two words within Hamming distance 2 share a neighbour,
and therefore a key.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
_CHECK_BITS = 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def generate_bit_masks(n_bits: int, max_weight: int) -> list[int]:
    """Return all `n_bits`-bit masks with at most `max_weight` bits set, in order of increasing Hamming weight."""
    bit_combinations = (
        bits
        for weight in range(max_weight + 1)
        for bits in combinations(range(n_bits), weight)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


class GolayCode:
    """A syndrome decoder for arrays of words."""

    def __init__(self):
        errors = np.array(generate_bit_masks(WORD_BITS, 3), np.int32)
        self._error_by_syndrome = np.empty(1 << _CHECK_BITS, np.int32)
        self._error_by_syndrome[_compute_syndromes(errors)] = errors
        self._flips = errors[: WORD_BITS + 1]

    def fuzzy_keys(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (index into `words`, 12-bit index of a nearby codeword) pairs as two parallel arrays."""
        words = words.astype(np.int32)[:, None]
        errors = self._error_by_syndrome[
            _compute_syndromes(words) ^ _compute_syndromes(self._flips)
        ]
        codeword_indices = np.sort(
            (words ^ self._flips ^ errors) >> _CHECK_BITS, axis=1
        )
        rows, columns = np.nonzero(np.diff(codeword_indices, axis=1, prepend=-1))
        return rows, codeword_indices[rows, columns]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words
