"""b-bit MinHash sketches of word shingles (Li and König, 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    lit,
    shiftrightunsigned,
    zip_with,
)

from aerolake.functions.columns import ColumnOrName
from aerolake.llm.batches import arrow_batch_udf, in_slices, lengths_to_offsets, mix64
from aerolake.llm.columns import to_valid_text
from aerolake.llm.words import ascii_lower, shingle_hashes, shingles, words

SKETCH_SCHEMA = (
    "set_key binary, n_shingles bigint, bands array<bigint>, signature array<bigint>"
)

SHINGLES_PER_BLOCK = 512


@dataclass(frozen=True)
class MinHash:
    """Parameters and operations for b-bit MinHash sketching.

    Each text is ASCII-lowercased and reduced to its set of ``width``-word shingles. The minima of ``permutations`` hash
    functions are grouped into LSH bands of ``band_rows``, and only their lowest ``bits`` are kept as the signature.
    With the defaults, the probability that two sets share no band is one in a million at similarity 0.75, and one in
    600 million at 0.8. A lower threshold needs fewer ``band_rows``.
    """

    width: int = 5
    permutations: int = 256
    band_rows: int = 5
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "A signature must fill whole 64-bit words with fields of 1, 2, 4 or 8 bits"
            )

    def shingle_set(self, text: ColumnOrName) -> Column:
        """Return the distinct shingles of a text as an array of strings."""
        return array_distinct(
            shingles(words(ascii_lower(to_valid_text(text))), self.width)
        )

    def sketch(self, text: ColumnOrName) -> Column:
        """Sketch a text as a struct of 128-bit ``set_key``, ``n_shingles``, LSH ``bands`` and packed ``signature``."""
        return arrow_batch_udf(in_slices(self._sketches), SKETCH_SCHEMA)(
            to_valid_text(text).cast("binary")
        )

    def estimate(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity from two signatures.

        Mismatched fields are counted with one popcount per 64-bit word. The result is corrected for collisions, since
        different minima have the same low bits with probability ``2 ** -bits``.
        """
        field_low_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = lit(int(np.uint64(field_low_bits).view(np.int64)))

        def count_mismatches(left: Column, right: Column) -> Column:
            diff_bits = left.bitwiseXOR(right)
            for step in range(int(math.log2(self.bits))):
                diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 2**step))
            return bit_count(diff_bits.bitwiseAND(mask))

        n_mismatches = aggregate(
            zip_with(first, second, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        collision_prob = 2.0**-self.bits
        return (1 - n_mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def lowest_estimate(
        self, similarity: float, false_negative_rate: float = 1e-7
    ) -> float:
        """Return a lower confidence bound on :meth:`estimate` at this ``similarity`` and ``false_negative_rate``."""
        n_fields = self.permutations
        collision_prob = 2.0**-self.bits
        match_prob = similarity + (1 - similarity) * collision_prob
        pmf = (
            math.comb(n_fields, n) * match_prob**n * (1 - match_prob) ** (n_fields - n)
            for n in range(n_fields + 1)
        )
        min_matches = next(
            n for n, cdf in enumerate(accumulate(pmf)) if cdf > false_negative_rate
        )
        return ((min_matches - 0.5) / n_fields - collision_prob) / (1 - collision_prob)

    def _sketches(self, texts: pa.Array) -> pa.StructArray:
        hashes, counts = shingle_hashes(
            [text.lower() for text in texts.to_pylist()], self.width
        )
        shingle_sets = [
            _distinct(text_hashes)
            for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1])
        ]
        # A raw minimum's low bits are determined by those of its shingle, so mix it with its permutation index first.
        permutation_indices = np.arange(self.permutations, dtype=np.uint64)
        minima = mix64(self._minima(shingle_sets) + (permutation_indices << 32))

        n_bands = self.permutations // self.band_rows
        bands = (
            minima[:, : n_bands * self.band_rows]
            .reshape(len(shingle_sets), n_bands, -1)
            .sum(axis=2)
        )
        fields = (minima & (2**self.bits - 1)).reshape(
            len(shingle_sets), -1, 64 // self.bits
        )
        signatures = (fields << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=2
        )
        return pa.StructArray.from_arrays(
            [
                pa.array(
                    [
                        xxhash.xxh3_128_digest(shingle_set.tobytes())
                        for shingle_set in shingle_sets
                    ],
                    pa.binary(),
                ),
                pa.array(list(map(len, shingle_sets)), pa.int64()),
                _to_list_array(bands),
                _to_list_array(signatures),
            ],
            ["set_key", "n_shingles", "bands", "signature"],
        )

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's minimum under every 32-bit affine permutation ``a * x + b``, where ``a`` must be odd."""
        coefficients = mix64(
            np.arange(1, 2 * self.permutations + 1, dtype=np.uint64) + (self.seed << 32)
        )
        multipliers, increments = coefficients.astype(np.uint32).reshape(2, -1, 1)
        multipliers |= 1
        minima = np.full((len(shingle_sets), self.permutations), 2**32 - 1, np.uint32)
        for set_minima, shingle_set in zip(minima, shingle_sets):
            for start in range(0, len(shingle_set), SHINGLES_PER_BLOCK):
                permuted = multipliers * shingle_set[
                    start : start + SHINGLES_PER_BLOCK
                ].astype(np.uint32)
                permuted += increments
                np.minimum(set_minima, permuted.min(axis=1), out=set_minima)
        return minima


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.view(np.int64).ravel())
