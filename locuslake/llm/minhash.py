"""b-bit MinHash: text sketching and similarity matching within one tile of an LSH bucket."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from locuslake.llm.hashing import HALF_WORD, hash_shingles

# Permutations are applied to this many shingles at a time, which keeps the work in the CPU cache.
SHINGLE_BATCH_SIZE = 1024


class Member(NamedTuple):
    """A distinct shingle set in a tile. Members of one ``component`` are known to be connected."""

    node: int
    component: int
    side: int
    bands: list[int]
    signature: bytes
    shingles: bytes


class MinHasher:
    """Builds sketches to find word shingle sets with a Jaccard similarity of ``percent`` or more.

    Args:
        percent: Minimum Jaccard similarity for two sets to match, as a percentage.
        shingle_words: Number of words per shingle.
        bits: Number of low bits of each MinHash value stored in the signature: 1, 2, 4 or 8.
        rows_per_band: Number of MinHash values per LSH band.
        miss_rate: Allowed false negative rate for a pair exactly at the threshold, applied
            separately to banding and to the similarity estimate. Determines the number of bands
            and the estimate's margin.
    """

    def __init__(
        self,
        percent: int = 80,
        shingle_words: int = 5,
        bits: int = 2,
        rows_per_band: int = 5,
        miss_rate: float = 1e-7,
    ) -> None:
        if not 0 < percent <= 100 or bits not in (1, 2, 4, 8):
            raise ValueError(
                "percent must be from 1 to 100, and bits one of 1, 2, 4 and 8"
            )
        self.percent = percent
        self.shingle_words = shingle_words
        self.bits = bits
        band_mismatch_prob = max(1 - (percent / 100) ** rows_per_band, miss_rate)
        self.n_bands = math.ceil(math.log(miss_rate, band_mismatch_prob))
        self.n_minima = self.n_bands * rows_per_band
        self.least_estimate = self._least_estimate(miss_rate)

        seeds = (xxhash.xxh3_64_intdigest(b"", seed) for seed in range(self.n_minima))
        constants = np.fromiter(seeds, np.uint64) | np.uint64(1)
        self.multipliers = constants.astype(np.uint32)[:, None]
        self.band_weights = constants.reshape(self.n_bands, rows_per_band)

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Estimate similarity from the matching field count, correcting for random collisions."""
        collision_prob = 0.5**self.bits
        return (n_matches / self.n_minima - collision_prob) / (1 - collision_prob)

    def _least_estimate(self, miss_rate: float) -> float:
        mismatch_prob = (1 - self.percent / 100) * (1 - 0.5**self.bits)
        pmf = np.polynomial.polynomial.polypow(
            [mismatch_prob, 1 - mismatch_prob], self.n_minima
        )
        return self._corrected(int(np.searchsorted(np.cumsum(pmf), miss_rate)))

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct shingle hashes. A text shorter than a shingle counts as one."""
        words = text.lower().split()
        hashes = np.sort(hash_shingles(words, min(self.shingle_words, len(words))))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def sketch(
        self, text: bytes
    ) -> tuple[int, bytes | None, np.ndarray | None, bytes | None]:
        """Return the shingle set's size and, if non-empty, its digest, band keys and signature."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None, None
        values = shingles.astype(np.uint32) | np.uint32(1)
        offsets = range(0, len(values), SHINGLE_BATCH_SIZE)
        batch_minima = [
            (self.multipliers * values[i : i + SHINGLE_BATCH_SIZE]).min(1)
            for i in offsets
        ]
        minima = np.minimum.reduce(batch_minima).reshape(self.band_weights.shape)

        # The low bits of a product are poorly mixed, so rehash each minimum before truncating it.
        weighted = minima * self.band_weights
        low_bytes = (weighted >> HALF_WORD).astype(np.uint8).reshape(-1, 1)
        fields = np.unpackbits(low_bytes, axis=1, count=self.bits, bitorder="little")
        packed = np.packbits(fields, bitorder="little").tobytes()
        signature = packed + bytes(-len(packed) % 8)
        bands = weighted.sum(axis=1).view(np.int64)
        return len(shingles), xxhash.xxh3_128_digest(shingles), bands, signature

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate one set's similarity to several others from signatures packed as uint64."""
        diff_bits = signature ^ others
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> np.uint64(1 << step)
        diff_bits &= np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(self.n_minima - np.bitwise_count(diff_bits).sum(axis=-1))

    def links(self, members: Sequence[Member], band: int) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest that connects the similar members of a tile.

        Members must be sorted by side. Two sides are compared with each other, and a single side
        with itself. Pairs that share a band before ``band`` are handled by that band's tiles, and
        already connected pairs are skipped. The remaining pairs must pass the size filter, the
        similarity estimate and an exact Jaccard check.
        """
        nodes, components, sides, bands, signatures, shingles = zip(*members)
        labels = np.array(components)
        earlier_bands = np.array(bands)[:, :band]
        sig_matrix = np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(nodes), -1
        )
        shingle_sets = [np.frombuffer(packed, np.uint64) for packed in shingles]
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        n_left = sides.count(sides[0])

        for i in range(min(n_left, len(nodes) - 1)):
            search_range = slice(n_left if n_left < len(nodes) else i + 1, None)
            min_sizes = np.minimum(sizes, sizes[i])
            max_sizes = np.maximum(sizes, sizes[i])
            size_mask = 100 * min_sizes >= self.percent * max_sizes
            candidates = search_range.start + np.flatnonzero(
                (size_mask & (labels != labels[i]))[search_range]
            )
            candidates = candidates[
                self.estimate(sig_matrix[i], sig_matrix[candidates])
                >= self.least_estimate
            ]
            candidates = candidates[
                (earlier_bands[candidates] != earlier_bands[i]).all(axis=1)
            ]
            for j in candidates.tolist():
                if labels[j] != labels[i] and self._similar(
                    shingle_sets[i], shingle_sets[j]
                ):
                    labels[labels == labels[j]] = labels[i]
                    yield nodes[i], nodes[j]

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )
