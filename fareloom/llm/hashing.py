"""Vectorised 64-bit hashing of words and n-grams."""

from collections.abc import Sequence

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that the high bits depend on all input bits."""
    values = values ^ (values >> _HALF_BITS)
    values *= _MIX_MULTIPLIER
    return values


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive ``values`` in about log2(length) passes."""
    values = values.astype(np.uint64, copy=False)
    hashes, span = values, 1
    for bit in f"{length:b}"[1:]:
        hashes = hashes[:-span] * np.uint64(pow(_BASE, span, 2**64)) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_BASE) + values[span:]
            span += 1
    return mixed(hashes)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Hashes are compared by their high 32 bits, and ties go to the first. Selection depends only on
    the window's content.
    """
    minima = (hashes & ~_LOW_HALF_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _LOW_HALF_MASK).view(np.int64)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start.nonzero()[0]
