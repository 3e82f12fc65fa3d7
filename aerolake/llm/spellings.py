"""Tokenize and normalize text: lowercase words, strip punctuation and rejoin words that were split apart."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

from aerolake.functions.columns import ColumnOrName
from aerolake.llm.batches import lengths_to_offsets, concat_ranges
from aerolake.llm.columns import to_valid_text

# A raw token is three or more space-separated letters, or any sequence of non-whitespace characters.
RAW_TOKEN_PATTERN = r"(?:\p{L} ){2,31}\p{L}(?!\p{L})|\S+"

# Longer words are split into sliding windows of this many letters, which overlap by at least half.
WINDOW_LETTERS = 32

# Enough to rejoin the longest word even with a separator between every pair of letters.
MAX_PIECES = 64


class WordBatch(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts.

    ``numbers`` holds each word's ID in ``vocabulary``, ``offsets`` marks the text boundaries, and ``runs`` holds the
    index of each word's raw token. ``is_part`` is true for a part of that token and false for the variant that
    concatenates all of its parts.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray
    runs: np.ndarray
    is_part: np.ndarray

    def distinct(self, row: int) -> np.ndarray:
        """Return the distinct word IDs in one text."""
        return np.unique(self.numbers[self.offsets[row] : self.offsets[row + 1]])

    def flagged(self, row: int, margins: np.ndarray) -> np.ndarray:
        """Return the IDs of one text's words with a non-negative margin, without double-counting token variants."""
        start, end = self.offsets[row : row + 2]
        positions = start + np.flatnonzero(margins[self.numbers[start:end]] >= 0)
        selected = []
        for _, token_positions in groupby(positions, lambda pos: self.runs[pos]):
            token_positions = list(token_positions)
            parts = [pos for pos in token_positions if self.is_part[pos]]
            selected += (
                parts
                if len(parts) > 1
                else [max(token_positions, key=lambda pos: margins[self.numbers[pos]])]
            )
        return np.unique(self.numbers[selected])

    def rejoined(self, targets: Sequence[str]) -> WordBatch:
        """Find consecutive parts of a text that spell a word in ``targets`` and replace the first part with that word.

        The targets are appended to the vocabulary. A candidate is extended only while it is a prefix of a target.
        """
        prefixes = pa.array(
            [target[:length] for target in targets for length in range(1, len(target))],
            pa.string(),
        )
        targets, word_ids = pa.array(targets, pa.string()), self.numbers.copy()

        def is_prefix(candidates: pa.Array) -> np.ndarray:
            return np.asarray(pc.is_in(candidates, prefixes), bool)

        starts = np.flatnonzero(is_prefix(self.vocabulary)[self.numbers] & self.is_part)
        ends = self.offsets[np.searchsorted(self.offsets, starts, side="right")]
        candidates = self.vocabulary.take(self.numbers[starts])
        for step in range(1, MAX_PIECES):
            active = is_prefix(candidates) & (starts + step < ends)
            if not active.any():
                break
            starts, ends = starts[active], ends[active]
            next_parts = pc.if_else(
                self.is_part[starts + step],
                self.vocabulary.take(self.numbers[starts + step]),
                "",
            )
            candidates = pc.binary_join_element_wise(
                candidates.filter(active), next_parts, ""
            )
            target_ids = pc.index_in(candidates, targets).fill_null(-1).to_numpy()
            word_ids[starts[target_ids >= 0]] = (
                len(self.vocabulary) + target_ids[target_ids >= 0]
            )
        return self._replace(
            vocabulary=pa.concat_arrays([self.vocabulary, targets]), numbers=word_ids
        )


def extract_raw_tokens(text: ColumnOrName) -> Column:
    """Extract the unnormalized tokens of a text. A null text yields no tokens."""
    return regexp_extract_all(to_valid_text(text), lit(RAW_TOKEN_PATTERN), 0)


def parse_words(texts: pa.ListArray) -> WordBatch:
    """Parse a batch of :func:`extract_raw_tokens` output into normalized words, ignoring case and digits.

    Punctuation can separate words or obfuscate a single one, so a token yields its parts and then their concatenation.
    """
    encoded_tokens = pc.dictionary_encode(texts.flatten().cast(pa.string()))
    variants, variant_counts, is_part = _expand_word_variants(encoded_tokens.dictionary)
    encoded_words = pc.dictionary_encode(variants)
    token_ids = encoded_tokens.indices.to_numpy()
    words_per_token = variant_counts[token_ids]
    positions = concat_ranges(
        lengths_to_offsets(variant_counts)[token_ids], words_per_token
    )
    offsets = lengths_to_offsets(words_per_token)[
        lengths_to_offsets(pc.list_value_length(texts).to_numpy())
    ]
    token_indices = np.repeat(
        np.arange(len(token_ids), dtype=np.int32), words_per_token
    )
    return WordBatch(
        encoded_words.dictionary,
        encoded_words.indices.to_numpy()[positions],
        offsets,
        token_indices,
        is_part[positions],
    )


def _expand_word_variants(tokens: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the flattened word variants, the variant count per token, and a mask of the variants that are parts.

    A token without letters yields an empty word.
    """
    normalized = pc.replace_substring_regex(pc.utf8_lower(tokens), r"\pN+", "")
    spaced = pc.utf8_trim(
        pc.replace_substring_regex(normalized, r"[^\pL\pM]+", " "), " "
    )
    parts = pc.split_pattern(spaced, " ")
    n_parts = pc.list_value_length(parts).to_numpy()
    multipart = np.flatnonzero(n_parts > 1)
    words, source_indices = _character_windows(
        pa.concat_arrays(
            [parts.flatten(), pc.replace_substring(spaced.take(multipart), " ", "")]
        )
    )
    token_indices = np.concatenate(
        [np.repeat(np.arange(len(tokens)), n_parts), multipart]
    )[source_indices]
    order = np.lexsort((source_indices, token_indices))
    return (
        words.take(order),
        np.bincount(token_indices),
        source_indices[order] < n_parts.sum(),
    )


def _character_windows(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the short words and sliding windows over the long ones, each with the index of its source word."""
    is_long = pc.utf8_length(words).to_numpy() > WINDOW_LETTERS
    windows, counts = [], []
    for word in words.filter(is_long).to_pylist():
        last_start = len(word) - WINDOW_LETTERS
        starts = [*range(0, last_start, WINDOW_LETTERS // 2), last_start]
        windows += [word[start : start + WINDOW_LETTERS] for start in starts]
        counts.append(len(starts))
    source_indices = np.concatenate(
        [
            np.flatnonzero(~is_long),
            np.repeat(np.flatnonzero(is_long), np.array(counts, int)),
        ]
    )
    return (
        pa.concat_arrays([words.filter(~is_long), pa.array(windows, pa.string())]),
        source_indices,
    )
