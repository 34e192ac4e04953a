"""Blocking keys for fuzzy matching of 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word is within 3 bits of exactly one of its 4,096 codewords. A
fingerprint is split into three segments, and a 36-bit key encodes one nearby codeword per segment.

Two fingerprints within Hamming distance d have a midpoint within ceil(d / 2) bits of both. The
keys cover every distribution of that many bit errors across the segments, so both fingerprints
always generate the key formed by the midpoint's codewords.
"""

from itertools import combinations, product

import numpy as np

_GENERATOR_POLYNOMIAL = 0b110001110101
_LENGTH = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_RADIUS = 3
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial (zero for codewords)."""
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_error_table(weights: range) -> np.ndarray:
    """Map each syndrome to its error patterns of the given Hamming weights, padded with -1."""
    bits = [1 << bit for bit in range(_LENGTH)]
    errors = np.array(
        [sum(error_bits) for n in weights for error_bits in combinations(bits, n)]
    )
    errors = errors[np.argsort(compute_syndromes(errors), kind="stable")]
    syndromes = compute_syndromes(errors)
    columns = np.arange(len(syndromes)) - np.searchsorted(syndromes, syndromes)
    table = np.full((1 << _CHECK_BITS, columns.max() + 1), -1)
    table[syndromes, columns] = errors
    return table


class GolayKeys:
    """Generates blocking keys such that fingerprints within `max_distance` bits always share one.

    A fingerprint has at most 16 keys at distance 2, and about ten times as many for every two
    additional bits.
    """

    def __init__(self, max_distance: int):
        max_errors = (max_distance + 1) // 2
        shells = [range(_RADIUS + n, _RADIUS + n + 1) for n in range(1, max_errors + 1)]
        self._tables = [
            _build_error_table(weights) for weights in (range(_RADIUS + 1), *shells)
        ]
        self._shares = [
            error_counts
            for error_counts in product(range(max_errors + 1), repeat=len(_SEGMENTS))
            if sum(error_counts) <= max_errors
        ]

    def of(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys for signed 64-bit fingerprints, as (fingerprint indices, keys)."""
        codewords = [
            [
                self._decode(fingerprints >> shift & (1 << width) - 1, x)
                for x in self._tables
            ]
            for shift, width in _SEGMENTS
        ]
        results = []
        for error_counts in self._shares:
            row_ids = np.arange(len(fingerprints))
            keys = np.zeros(len(fingerprints), np.int64)
            for segment_codewords, n_errors in zip(
                codewords, error_counts, strict=True
            ):
                indices = segment_codewords[n_errors][row_ids]
                row, column = np.nonzero(indices >= 0)
                row_ids = row_ids[row]
                keys = keys[row] << _INDEX_BITS | indices[row, column]
            results.append([row_ids, keys])
        return tuple(np.hstack(results))

    @staticmethod
    def _decode(words: np.ndarray, error_table: np.ndarray) -> np.ndarray:
        """Decode words to codeword indices by syndrome lookup. Padding yields negative indices."""
        return (words[:, None] ^ error_table[compute_syndromes(words)]) >> _CHECK_BITS
