"""64-bit hashing of the words and word shingles in a single text."""

import numpy as np
import xxhash

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HALF_WORD = np.uint64(32)


def combine_hashes(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Combine hashes element-wise. The result depends on argument order."""
    mixed = left * ODD_MULTIPLIER
    mixed ^= mixed >> HALF_WORD
    mixed += right
    mixed *= ODD_MULTIPLIER
    mixed ^= mixed >> HALF_WORD
    return mixed


def hash_shingles(words: list[bytes], width: int) -> np.ndarray:
    """Hash every ``width``-word shingle by prefix doubling. Requires at least ``width`` words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    # The combined halves may overlap, so add the width to stop "a b c" colliding with "a b b c".
    return hashes + np.uint64(width)
