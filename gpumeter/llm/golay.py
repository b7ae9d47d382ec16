"""Blocking keys for matching 64-bit fingerprints within a Hamming distance of three.

The Golay (23, 12) code is perfect: every 23-bit word lies within three bits of exactly one
codeword. Two words that differ in at most two bits therefore both lie within four bits of the
codeword nearest to a word between them. Each word has either one or six codewords within that
distance, and their 12-bit indices are its fuzzy hashes.

A fingerprint is split into three segments. Two fingerprints that differ in at most three bits
always share a key, because one of two cases applies:

* One segment matches exactly, and the next (wrapping around) differs in at most two bits. The key
  combines the matching segment with a fuzzy hash of the next.
* Each segment differs in one bit. The key combines a fuzzy hash of the first segment with the
  matching half of each of the other two.

This gives seven tables and about 37 keys per fingerprint, each with 32 to 34 bits of selectivity.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, product

import numpy as np

MAX_DISTANCE = 3

# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_MAX_NEARBY_CODEWORDS = 6

# Bit fields as (offset, width), counted from the least significant bit.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HALVES = (((22, 10), (32, 11)), ((43, 10), (53, 11)))

# Each table is (segment to fuzzy-hash, fields that must match exactly).
_TABLES = (
    *((_SEGMENTS[index], (_SEGMENTS[index - 1],)) for index in range(3)),
    *((_SEGMENTS[0], halves) for halves in product(*_HALVES)),
)


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (word positions, codeword indices) for codewords within 4 bits of each 23-bit word."""
    errors = _errors_by_syndrome()[_syndromes(words)]
    positions, slots = np.nonzero(errors >= 0)
    return positions, (words[positions] ^ errors[positions, slots]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel int64 arrays of blocking keys and their fingerprints."""
    keys, key_fingerprints = [], []
    for table_id, (fuzzy_segment, exact_fields) in enumerate(_TABLES):
        positions, key = nearby_codewords(_extract_bits(fingerprints, *fuzzy_segment))
        key_fingerprints.append(fingerprints[positions])
        for offset, width in exact_fields:
            key = (key << width) | _extract_bits(key_fingerprints[-1], offset, width)
        keys.append(key * len(_TABLES) + table_id)
    return np.concatenate(keys), np.concatenate(key_fingerprints)


def _extract_bits(fingerprints: np.ndarray, offset: int, width: int) -> np.ndarray:
    return (fingerprints >> offset) & ((1 << width) - 1)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _errors_by_syndrome() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of up to four bits, padded with -1."""
    bit_sets = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_sets])
    errors = np.full((1 << _CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1)
    for pattern, syndrome in zip(patterns, _syndromes(patterns)):
        errors[syndrome, errors[syndrome].argmin()] = pattern
    return errors
