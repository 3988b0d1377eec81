"""Shingle sets, MinHash LSH bands and odd sketches for a batch of texts.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash sample.
Samples shared by two texts cancel out in the XOR of their bitmaps, so the remaining bits reflect
only their differences. The estimate is therefore most accurate for highly similar texts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetwarden.llm.batches import Columns
from fleetwarden.llm.words import (
    GOLDEN_RATIO_64,
    mix64,
    ngram_hashes,
    counts_to_offsets,
    split_words,
)

SIGNATURE_SCHEMA = "node string, n_shingles bigint, bands array<bigint>"
PROFILE_SCHEMA = "shingles binary, bands binary, sketch binary"

# Prune a pair only if its sketch estimate is this many standard deviations below the threshold.
_SAFETY_MARGIN = 6


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent` percent. The number of bands is chosen so that the false
    negative rate at that threshold is at most `miss_rate`.
    """

    shingle_words: int = 5
    percent: int = 80
    band_samples: int = 7
    miss_rate: float = 1e-6

    @property
    def n_bands(self) -> int:
        """The number of LSH bands."""
        p_mismatch = 1 - (self.percent / 100) ** self.band_samples
        return math.ceil(math.log(self.miss_rate, p_mismatch)) if p_mismatch else 1

    @property
    def n_samples(self) -> int:
        """The number of MinHash samples per text."""
        return self.n_bands * self.band_samples

    @property
    def sketch_bits(self) -> int:
        """The sketch size: six bits per sample not shared by a pair, rounded up to 64-bit words."""
        return 64 * (1 + int(6 * 2 * self.n_samples * (1 - self.percent / 100)) // 64)

    @property
    def least_estimate(self) -> float:
        """The minimum sketch estimate for a pair to qualify for exact comparison."""
        threshold = self.percent / 100
        k = self.n_samples
        n = self.sketch_bits
        load = 8 * k * (1 - threshold) / n
        variance = (
            threshold * (1 - threshold) / k
            + n * (math.expm1(load) - load) / (4 * k) ** 2
        )
        return threshold - _SAFETY_MARGIN * math.sqrt(variance)

    def estimate(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity between `sketch` and each of `others` from XOR popcounts."""
        n_odd = np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.int64)
        unsaturated = np.maximum(1 - 2 * n_odd / self.sketch_bits, 1e-9)
        return 1 + self.sketch_bits / (4 * self.n_samples) * np.log(unsaturated)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes after ASCII lowercasing."""
        words = split_words(pc.ascii_lower(texts))
        hashes, counts = ngram_hashes(
            words.hashes(), words.counts, self.shingle_words, True
        )
        return [
            _deduplicate_sorted(part)
            for part in np.split(hashes, np.cumsum(counts)[:-1])
        ]

    def signatures(self, texts: pa.Array) -> Columns:
        """Compute the SIGNATURE_SCHEMA columns. `node` is a 128-bit hash of the shingle set."""
        sets = self.shingle_sets(texts)
        bands = self._bands(self._samples(sets))
        return [
            [xxhash.xxh3_128_hexdigest(shingles) for shingles in sets],
            [len(shingles) for shingles in sets],
            pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * self.n_bands, bands.ravel()
            ),
        ]

    def profiles(self, texts: pa.Array) -> Columns:
        """Compute the PROFILE_SCHEMA columns: the 64-bit integer arrays needed to verify a pair."""
        sets = self.shingle_sets(texts)
        samples = self._samples(sets)
        columns = sets, self._bands(samples), self._sketches(samples)
        return [[values.tobytes() for values in column] for column in columns]

    def _samples(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return MinHash samples, shape (sets, permutations), hashing each minimum with its seed."""
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = counts_to_offsets(sizes)[:-1][sizes > 0]
        hashes = (np.concatenate(sets) >> 32).astype(np.uint32)
        seeds = mix64(
            np.arange(1, self.n_samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        minima = np.empty((self.n_samples, len(offsets)), np.uint32)
        permuted = np.empty_like(hashes)
        for row, odd_factor in zip(minima, seeds.astype(np.uint32) | 1):
            np.minimum.reduceat(
                np.multiply(hashes, odd_factor, out=permuted), offsets, out=row
            )
        samples = np.zeros((len(sets), self.n_samples), np.uint64)
        samples[sizes > 0] = mix64(minima.T + seeds)
        return samples

    def _bands(self, samples: np.ndarray) -> np.ndarray:
        return (
            samples.reshape(-1, self.n_bands, self.band_samples)
            .sum(axis=2)
            .view(np.int64)
        )

    def _sketches(self, samples: np.ndarray) -> np.ndarray:
        n_sets, n_bits = len(samples), self.sketch_bits
        bits = (samples % n_bits).view(np.int64) + n_bits * np.arange(n_sets)[:, None]
        parity = np.bincount(bits.ravel(), minlength=n_sets * n_bits) & 1
        return np.packbits(parity.reshape(n_sets, n_bits), axis=1)
