"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a
word and its 23 one-bit neighbours gives one or six codewords, called its nearby codewords. Two
words within distance 2 share a nearby codeword, since some word is within one bit of both.

A fingerprint is split into three segments. If two fingerprints differ in up to three bits, then

* one segment is equal and the next differs in at most two bits, or
* each segment differs in exactly one bit.

Each case has a family of hash keys, so such fingerprints always share a key. A fingerprint has
about 47 keys, and two unrelated fingerprints collide with probability about 1 in 20 million.
"""

from itertools import combinations

import numpy as np

from termatlas.llm.batches import enumerate_runs

MAX_DISTANCE = 3

_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR = 0b110001110101
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class GolayCode:
    """Golay decoder backed by syndrome lookup tables."""

    def __init__(self) -> None:
        bit_masks = [1 << bit for bit in range(_WORD_BITS)]
        errors = np.array(
            [
                sum(masks)
                for weight in range(4)
                for masks in combinations(bit_masks, weight)
            ]
        )
        error_by_syndrome = np.empty(2**_CHECK_BITS, np.int64)
        error_by_syndrome[_compute_syndromes(errors)] = errors

        flip_masks = np.array([0, *bit_masks])
        all_syndromes = np.arange(2**_CHECK_BITS)[:, None]
        corrections = (
            flip_masks
            ^ error_by_syndrome[all_syndromes ^ _compute_syndromes(flip_masks)]
        )
        unique_corrections = [list(dict.fromkeys(row)) for row in corrections.tolist()]
        self._counts = np.array([len(row) for row in unique_corrections])
        self._corrections = np.array([(row * 6)[:6] for row in unique_corrections])

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each word's nearby codewords, nearest first, and their count."""
        syndromes = _compute_syndromes(words)
        codewords = words[:, None] ^ self._corrections[syndromes]
        return codewords >> _CHECK_BITS, self._counts[syndromes]

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all hash keys for the signed 64-bit fingerprints, with each key's row index."""
        segments = [
            (fingerprints >> offset) & (2**width - 1) for offset, width in _SEGMENTS
        ]
        decoded = [self.nearby(segment) for segment in segments]
        key_families = []

        for segment_idx, segment in enumerate(segments):
            indices, counts = decoded[(segment_idx + 1) % len(segments)]
            rows, positions = enumerate_runs(counts)
            keys = (
                (segment_idx + 1) << 40
                | segment[rows] << _INDEX_BITS
                | indices[rows, positions]
            )
            key_families.append((keys, rows))

        # If two words differ by one bit, one has even Hamming weight. That word needs only its
        # nearest codeword, which is among the other word's nearby codewords.
        rows = np.arange(len(fingerprints))
        keys = np.zeros(len(fingerprints), np.int64)
        for segment, (indices, counts) in zip(segments, decoded):
            num_codewords = np.where(np.bitwise_count(segment) % 2, counts, 1)
            parent_indices, positions = enumerate_runs(num_codewords[rows])
            rows = rows[parent_indices]
            keys = keys[parent_indices] << _INDEX_BITS | indices[rows, positions]
        key_families.append((keys, rows))

        keys, rows = zip(*key_families)
        return np.concatenate(keys), np.concatenate(rows)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words
