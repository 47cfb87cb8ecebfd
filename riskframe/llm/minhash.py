"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    lit,
    shiftrightunsigned,
    zip_with,
)

from riskframe.llm.documents import struct_array
from riskframe.llm.ragged import RaggedArray, to_python_list, split_words

SKETCH_FIELDS = (
    "n_shingles bigint, digest binary, bands array<bigint>, signature array<bigint>"
)

# Prune a pair only if its estimate is this many standard deviations below the threshold (false negative rate < 1e-6).
MAX_STANDARD_DEVIATIONS = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and the Jaccard similarity threshold for near-duplicates.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``. With the defaults, this
    false negative rate is about one in ten million at the threshold, and lower above it.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    rows: int = 5
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or min(self.shingle_words, self.bands, self.rows, self.min_percent) < 1
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and all other settings positive."
            )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words produces one shingle, or none if it has no words.
        """
        words, vocabulary = split_words(pc.ascii_lower(texts))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_python_list(vocabulary)), np.uint64
        )[words.values]
        n_shingles = np.maximum(
            words.lengths - self.shingle_words + 1, np.minimum(words.lengths, 1)
        )
        shingles = RaggedArray.from_lengths(
            np.zeros(n_shingles.sum(), np.uint64), n_shingles
        )
        row_ids = shingles.owners()
        starts = np.arange(len(row_ids)) + (words.offsets - shingles.offsets)[row_ids]
        ends = words.offsets[row_ids + 1]
        for offset in range(self.shingle_words):
            updated_hashes = _splitmix64_mix(
                shingles.values + word_hashes.take(starts + offset, mode="clip")
            )
            np.copyto(shingles.values, updated_hashes, where=starts + offset < ends)
        for row_shingles in shingles:
            row_shingles.sort()
        is_first = np.ones(len(row_ids), bool)
        is_first[1:] = (shingles.values[1:] != shingles.values[:-1]) | (
            row_ids[1:] != row_ids[:-1]
        )
        return RaggedArray.from_lengths(
            shingles.values[is_first], shingles.sums(is_first)
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Compute ``SKETCH_FIELDS`` per text. Bands hash full MinHash values; the signature packs only the low bits."""
        shingle_sets = self.shingle_sets(texts)
        keys = (shingle_sets.values >> 32).astype(np.uint32)
        seeds = _splitmix64_mix(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        )
        permutations = zip(
            (seeds | 1).astype(np.uint32), (seeds >> 32).astype(np.uint32), strict=True
        )
        non_empty = shingle_sets.lengths > 0
        min_hashes = np.zeros((len(shingle_sets), len(seeds)), np.uint64)
        for column, (multiplier, offset) in enumerate(permutations):
            min_hashes[non_empty, column] = np.minimum.reduceat(
                keys * multiplier + offset, shingle_sets.offsets[:-1][non_empty]
            )

        bands = seeds[None, : self.bands]
        for row in range(self.rows):
            bands = _splitmix64_mix(bands + min_hashes[:, row :: self.rows])
        return struct_array(
            n_shingles=shingle_sets.lengths,
            digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            bands=_matrix_to_list_array(bands),
            signature=_matrix_to_list_array(self._packed(min_hashes)),
        )

    def similarity(self, signature: Column | str, other: Column | str) -> Column:
        """Estimate Jaccard similarity from two packed signatures."""

        def count_mismatches(word: Column, other_word: Column) -> Column:
            diff_bits = word.bitwiseXOR(other_word)
            for shift in self._folding_shifts():
                diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, shift))
            return bit_count(
                diff_bits.bitwiseAND(lit(int(self._field_mask().view(np.int64))))
            )

        return self._corrected(
            aggregate(
                zip_with(signature, other, count_mismatches),
                lit(0),
                lambda acc, x: acc + x,
            )
        )

    def similarities(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Compute ``similarity`` between one signature and each row of ``others`` in NumPy, for use within a task."""
        diff_bits = (others ^ signature).view(np.uint64)
        for shift in self._folding_shifts():
            diff_bits |= diff_bits >> shift
        return self._corrected(
            np.bitwise_count(diff_bits & self._field_mask()).sum(axis=1)
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair to proceed to exact verification."""
        threshold = self.min_percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_dev = math.sqrt(
            match_prob * (1 - match_prob) / (self.bands * self.rows)
        ) / (1 - collision_prob)
        return threshold - MAX_STANDARD_DEVIATIONS * std_dev

    def is_link(
        self, intersection_size: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Check whether the exact Jaccard similarity meets the threshold, given the set and intersection sizes."""
        return (intersection_size > 0) & (
            100 * intersection_size
            >= self.min_percent * (size + other_size - intersection_size)
        )

    def _corrected(self, n_mismatches: Column | np.ndarray) -> Column | np.ndarray:
        """Convert a mismatch count to a similarity estimate, correcting for random collisions in the low bits."""
        return 1 - n_mismatches / (self.bands * self.rows) / (1 - 2.0**-self.bits)

    def _packed(self, min_hashes: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = np.pad(
            min_hashes & (2**self.bits - 1),
            [(0, 0), (0, -min_hashes.shape[1] % len(shifts))],
        )
        return np.bitwise_or.reduce(
            low_bits.reshape(len(low_bits), -1, len(shifts)) << shifts, axis=2
        )

    def _folding_shifts(self) -> list[int]:
        """Return the right shifts needed to OR-reduce each packed field into its lowest bit."""
        return [1 << power for power in range(self.bits.bit_length() - 1)]

    def _field_mask(self) -> np.uint64:
        return np.uint64(sum(1 << position for position in range(0, 64, self.bits)))


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return RaggedArray.from_lengths(
        matrix.ravel().view(np.int64), [matrix.shape[1]] * len(matrix)
    ).to_lists()
