"""Word tokenization and shingling, as Spark expressions and as vectorized batch hash functions.

Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

from aerolake.llm.batches import (
    read_uint64_at,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd 64-bit hash multiplier derived from the golden ratio.
STRIDE = np.uint64(0x9E3779B97F4A7C15)
BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def shingles(word_array: Column, width: int) -> Column:
    """Return the ``width``-word shingles as strings, in order. Shorter input yields one shingle, and empty input none."""

    def build_shingles(tokens: Column) -> Column:
        starts = sequence(lit(0), greatest(size(tokens) - width, lit(0)))
        # ``slice`` would copy the whole array for every shingle.
        ngrams = transform(
            starts,
            lambda start: concat_ws(
                " ", *(get(tokens, start + offset) for offset in range(width))
            ),
        )
        return when(size(tokens) > 0, ngrams).otherwise(tokens)

    return let(word_array, build_shingles)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes for all texts, and the word count per text."""
    data = b" ".join([b"", *texts, b" " * 8])
    codes = np.frombuffer(data, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Hash each word in 8-byte chunks, mixing in each chunk's distance from the end of the word.
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = (
        read_uint64_at(data, np.repeat(starts, chunk_counts) + chunk_offsets)
        & BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
    )
    prefix_sums = np.cumsum(mix64(chunks + remaining_bytes.view(np.uint64) * STRIDE))
    hashes = np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))

    text_starts = lengths_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    return hashes, np.diff(np.searchsorted(starts, text_starts))


def shingle_hashes(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit hashes of the :func:`shingles` of all texts, and the shingle count per text."""
    hashes, word_counts = word_hashes(texts)
    # Zero-pad each text so that a short text's single shingle does not include words from the next text.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hashes
    combined = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        combined = combined * STRIDE + padded[offset : offset + len(combined)]
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - (width - 1), 1), 0
    )
    return mix64(combined[concat_ranges(starts[:-1], shingle_counts)]), shingle_counts
