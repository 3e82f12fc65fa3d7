"""Similarity digests from statistically improbable features (Roussev, 2010).

Each 32-byte window is ranked by how rare its entropy is in the corpus. Windows that repeatedly outrank their neighbours
are selected as features, so a passage yields the same features regardless of its position. The features are inserted
into a chain of small Bloom filters, which forms a fingerprint about a twelfth the size of the text. Two texts are
similar if their filters share more bits than expected by chance.

Null and empty texts have the same fingerprint, and chain length grows with text length. Ties between equally rare
windows go to the leftmost. Duplicate rows are preserved, empty input yields empty output, and only an existing
``fingerprint`` column is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, struct

from aerolake.functions.columns import ColumnOrName
from aerolake.llm.batches import (
    SLICE_BYTES,
    arrow_batch_udf,
    read_uint64_at,
    in_slices,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from aerolake.llm.columns import to_utf8_bytes, with_struct_fields

WINDOW_BYTES = 32

# A window is a feature if it is the rarest in at least MIN_POPULARITY runs of POPULARITY_WINDOW consecutive windows.
POPULARITY_WINDOW = WINDOW_BYTES
MIN_POPULARITY = 8

FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 128

# Entropy is scaled from 0 (one repeated byte) to 1000 (all bytes distinct). Both extremes are uninformative.
MAX_ENTROPY = 1000
INFORMATIVE_ENTROPY_RANGE = range(101, 991)

# Overlap is significant once it is this many standard deviations above the expected overlap of unrelated filters.
CHANCE_OVERLAP_STDDEVS = 3.0

# Entropy a window loses with the 1st, 2nd, 3rd, ... occurrence of a byte value. Integers keep the running sums exact.
_COUNTS = np.arange(WINDOW_BYTES + 1)
_CUMULATIVE_ENTROPY_COST = np.rint(
    MAX_ENTROPY
    * _COUNTS
    * np.log2(np.maximum(_COUNTS, 1))
    / (WINDOW_BYTES * np.log2(WINDOW_BYTES))
)
ENTROPY_COST = np.diff(_CUMULATIVE_ENTROPY_COST, prepend=0).astype(np.int16)

# Sentinel entropy value and rank for windows that cross a text boundary.
ENTROPY_SENTINEL = MAX_ENTROPY + 1


def compute_entropy_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank entropy values by frequency across all windows in the corpus, rarest first, breaking ties by entropy.

    Fingerprints are only comparable if they were built with the same ranks, so store the ranks alongside them.
    """

    def count_entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(ENTROPY_SENTINEL + 1, np.int64)
        for batch in batches:
            entropies = _window_entropies(*_concat_texts(batch[0]))
            for start in range(0, len(entropies), SLICE_BYTES):
                histogram += np.bincount(
                    entropies[start : start + SLICE_BYTES], minlength=len(histogram)
                )
        yield pa.record_batch(
            {
                "entropy": np.arange(ENTROPY_SENTINEL),
                "windows": histogram[:ENTROPY_SENTINEL],
            }
        )

    partition_counts_df = docs.select(to_utf8_bytes(text)).mapInArrow(
        count_entropies, "entropy bigint, windows bigint"
    )
    frequency = np.full(ENTROPY_SENTINEL + 1, np.inf)
    frequency[INFORMATIVE_ENTROPY_RANGE] = 0
    for entropy, n_windows in (
        partition_counts_df.groupBy("entropy").sum("windows").collect()
    ):
        frequency[entropy] += n_windows
    return np.argsort(np.argsort(frequency, kind="stable")).astype(np.uint32)


def fingerprint(text: ColumnOrName, rarity: np.ndarray) -> Column:
    """Return the Bloom filter chain of the full text as a hex string.

    A text shorter than one window, including a null or empty one, is a single feature and only matches identical texts.
    """
    return lower(
        F.hex(
            arrow_batch_udf(in_slices(partial(_build_filter_chains, rarity)), "binary")(
                to_utf8_bytes(text)
            )
        )
    )


def fingerprint_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the fraction of set bits matched between two fingerprints: 1 for identical texts, near 0 if unrelated.

    The measure is symmetric, and null if either fingerprint is null.
    """

    def compare_batch(left_chains: pa.Array, right_chains: pa.Array) -> pa.Array:
        pairs = zip(left_chains.to_pylist(), right_chains.to_pylist())
        return pa.array(
            [
                _chain_similarity(left, right) if left and right else None
                for left, right in pairs
            ],
            pa.float64(),
        )

    return arrow_batch_udf(compare_batch, "double")(first, second)


def with_fingerprint(
    docs: DataFrame, rarity: np.ndarray, text: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column, which depends only on the text and ``rarity``. No shuffle is required."""
    return with_struct_fields(
        docs, struct(fingerprint(text, rarity).alias("fingerprint"))
    )


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their offsets. Short texts are padded with 0xFF, which UTF-8 never uses."""
    padded = [text.ljust(WINDOW_BYTES, b"\xff") for text in texts.to_pylist()]
    return b"".join([*padded, bytes(WINDOW_BYTES - 1)]), lengths_to_offsets(
        list(map(len, padded))
    )


def _apply_in_blocks(
    func: Callable[[np.ndarray], np.ndarray], values: np.ndarray, window_size: int
) -> np.ndarray:
    """Apply a sliding-window function to ``values`` in overlapping blocks to bound memory usage."""
    starts = range(0, len(values) - window_size + 1, SLICE_BYTES // 4)
    return np.concatenate(
        [
            func(values[start : start + starts.step + window_size - 1])
            for start in starts
        ]
    )


def _window_entropies(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Compute the entropy of the window starting at each byte of the texts."""

    def compute_rolling_entropy(byte_values: np.ndarray) -> np.ndarray:
        """Update the entropy incrementally from the in-window counts of the incoming and outgoing bytes."""
        counts_ahead = np.ones_like(byte_values)
        counts_behind = np.ones_like(byte_values)
        for distance in range(1, WINDOW_BYTES):
            matches = (byte_values[distance:] == byte_values[:-distance]).view(np.uint8)
            counts_ahead[:-distance] += matches
            counts_behind[distance:] += matches
        cost_deltas = ENTROPY_COST.take(counts_behind)
        cost_deltas[WINDOW_BYTES:] -= ENTROPY_COST.take(counts_ahead[:-WINDOW_BYTES])
        return MAX_ENTROPY - np.cumsum(cost_deltas, dtype=np.int16)[WINDOW_BYTES - 1 :]

    entropies = _apply_in_blocks(
        compute_rolling_entropy, np.frombuffer(data, np.uint8), WINDOW_BYTES
    )
    entropies[offsets[1:, None] - np.arange(1, WINDOW_BYTES)] = ENTROPY_SENTINEL
    return entropies


def _select_features(entropies: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Return the start offsets of windows that meet the popularity threshold. Runs never span two texts."""

    def find_popular_windows(block: np.ndarray) -> np.ndarray:
        """Return the 1-based offset of each run's leftmost rarest window, or 0 unless the next runs also select it."""
        positions = np.arange(len(block), dtype=np.uint32)
        min_keys = (rarity.take(block) << 20) | positions
        for stride in 2 ** np.arange(int(np.log2(POPULARITY_WINDOW))):
            min_keys = np.minimum(min_keys[:-stride], min_keys[stride:])
        current_keys = min_keys[: 1 - MIN_POPULARITY]
        later_keys = min_keys[MIN_POPULARITY - 1 :]
        return (current_keys - positions[: len(current_keys)] + 1).astype(np.uint8) * (
            current_keys == later_keys
        )

    padded = np.pad(entropies, POPULARITY_WINDOW, constant_values=ENTROPY_SENTINEL)
    selected_offsets = _apply_in_blocks(
        find_popular_windows, padded, POPULARITY_WINDOW + MIN_POPULARITY - 1
    )
    run_starts = np.flatnonzero(selected_offsets)
    starts = run_starts + selected_offsets[run_starts] - 1 - POPULARITY_WINDOW
    return starts[np.diff(starts, prepend=-1) > 0]


def _build_filter_chains(rarity: np.ndarray, texts: pa.Array) -> pa.Array:
    data, offsets = _concat_texts(texts)
    starts = _select_features(_window_entropies(data, offsets), rarity)
    hashes = np.zeros(len(starts), np.uint64)
    for byte_offset in range(0, WINDOW_BYTES, 8):
        hashes = mix64(hashes + read_uint64_at(data, starts + byte_offset) + 1)

    # Deduplicate features within each text, keeping the first occurrence.
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    first_indices = np.sort(
        np.unique(hashes + text_indices.view(np.uint64), return_index=True)[1]
    )
    feature_counts = np.bincount(text_indices[first_indices], minlength=len(texts))
    chain_starts = lengths_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_indices = (
        concat_ranges(chain_starts[:-1] * FEATURES_PER_FILTER, feature_counts)
        // FEATURES_PER_FILTER
    )

    bits = np.zeros((chain_starts[-1], FILTER_BITS), bool)
    for shift in range(0, 12 * BITS_PER_FEATURE, 12):
        bits[filter_indices, (hashes[first_indices] >> shift) % FILTER_BITS] = True
    packed = np.packbits(bits, axis=1)
    return pa.array(
        [
            packed[start:end].tobytes()
            for start, end in zip(chain_starts, chain_starts[1:])
        ],
        pa.binary(),
    )


def _decode_filters(chain: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(chain), np.uint64).reshape(-1, FILTER_BITS // 64)


def _chain_similarity(first: str, second: str) -> float:
    """Compare each filter with every filter in the other chain and score it by its two best matches.

    Two matches are needed because an insertion shifts the filter boundaries.
    """
    left_filters = _decode_filters(first)
    right_filters = _decode_filters(second)
    left_bits, right_bits = (
        np.bitwise_count(chain).sum(axis=1, dtype=float)
        for chain in (left_filters, right_filters)
    )
    matched_bits = 0.0
    top_right_overlaps = np.zeros((0, len(right_filters)))
    block_size = max(1, SLICE_BYTES // right_filters.size)
    for start in range(0, len(left_filters), block_size):
        block_bits = left_bits[start : start + block_size, None]
        overlap = np.bitwise_count(
            left_filters[start : start + block_size, None] & right_filters
        ).sum(axis=2)
        adjusted_overlap = _chance_adjusted_overlap(
            overlap,
            np.minimum(block_bits, right_bits),
            np.maximum(block_bits, right_bits),
        )
        matched_bits += np.minimum(
            np.sort(adjusted_overlap, axis=1)[:, -2:].sum(axis=1), block_bits[:, 0]
        ).sum()
        top_right_overlaps = np.sort(
            np.concatenate([top_right_overlaps, adjusted_overlap]), axis=0
        )[-2:]
    matched_bits += np.minimum(top_right_overlaps.sum(axis=0), right_bits).sum()
    return round(matched_bits / (left_bits.sum() + right_bits.sum()), 6)


def _chance_adjusted_overlap(
    overlap: np.ndarray, fewer: np.ndarray, more: np.ndarray
) -> np.ndarray:
    """Rescale the overlap of two filters to range from 0, at the chance cutoff, to the sparser filter's bit count."""
    fill_ratio = more / FILTER_BITS
    max_chance_overlap = fewer * fill_ratio + CHANCE_OVERLAP_STDDEVS * np.sqrt(
        fewer * fill_ratio * (1 - fill_ratio)
    )
    # An overlap of less than one full feature is not significant either.
    cutoff = np.minimum(np.maximum(max_chance_overlap, BITS_PER_FEATURE - 1), fewer - 1)
    return fewer * np.maximum(overlap - cutoff, 0) / (fewer - cutoff)
