"""Byte-pair encoding (BPE) of whole partitions using an inverted index of symbol pairs, plus decoding.

A conventional encoder repeatedly scans each word for its best pair. Here each task processes its partition in
size-bounded batches, flattens the distinct pieces (pre-tokens) and indexes the positions of every mergeable pair.
Merges are then applied in ascending rank order, each to all of its positions at once. No shuffle is required.

Null and empty texts produce no tokens, and there is no limit on text or word length. When identical pairs overlap, the
leftmost is merged. Duplicate rows are preserved, empty input yields empty output, and existing columns are overwritten
only if they share a name with an output column.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, make_valid_utf8, size, struct

from aerolake.functions.columns import ColumnOrName, column
from aerolake.llm.batches import arrow_batch_udf, lengths_to_offsets
from aerolake.llm.bpe_vocabulary import Vocabulary, token_bytes
from aerolake.llm.columns import to_valid_text, with_struct_fields

# Sentinel that separates pieces and replaces a symbol that was merged into its predecessor.
NO_SYMBOL = -1


def encode(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids (none if null or empty). Special tokens are recognised but never added."""
    return arrow_batch_udf(partial(_encode, vocabulary), "array<int>")(
        to_valid_text(text)
    )


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode ids to text, keeping special tokens. Null and unknown ids are skipped; a null array counts as empty."""
    ids_or_empty = coalesce(column(ids).cast("array<int>"), array().cast("array<int>"))
    return make_valid_utf8(
        arrow_batch_udf(partial(_decode, _build_decode_table(vocabulary)), "binary")(
            ids_or_empty
        ).cast("string")
    )


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` (see :func:`encode`) and their count, ``n_tokens``. Duplicate rows are preserved."""
    encoded_df = with_struct_fields(
        docs, struct(encode(text, vocabulary).alias("token_ids"))
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


class PairIndex:
    """A doubly linked list of symbols, with an index from each merge rank to the start positions of its pair.

    Pairs created by a merge are added to the index. Invalidated pairs are deleted lazily: they remain in the index and
    are skipped when their rank is processed.
    """

    def __init__(self, symbols: np.ndarray, merges: np.ndarray):
        """Build the index. ``symbols`` must start and end with :data:`NO_SYMBOL` and is modified in place."""
        self.symbols = symbols
        self._merges = merges
        self._pairs = pd.Index(_pair_keys(merges[:, 0], merges[:, 1]))
        self._next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._previous = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._add(np.flatnonzero(symbols != NO_SYMBOL).astype(np.int32))

    def merge_all(self) -> np.ndarray:
        """Apply all pending merges in ascending rank order and return the symbols."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        return self.symbols

    def _apply(self, rank: int) -> None:
        left, right, merged = self._merges[rank]
        starts = np.concatenate(self._positions.pop(rank))
        starts = starts[
            (self.symbols[starts] == left) & (self.symbols[self._next[starts]] == right)
        ]
        if not len(starts):
            return
        if left == right:
            starts = self._without_overlaps(np.unique(starts))
        right_positions = self._next[starts]
        successors = self._next[right_positions]
        self.symbols[starts], self.symbols[right_positions] = merged, NO_SYMBOL
        self._next[starts], self._previous[successors] = successors, starts
        predecessors = self._previous[starts]
        self._add(np.union1d(predecessors, starts))

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair from the left."""
        indices = np.arange(len(starts))
        is_run_start = np.concatenate([[True], self._next[starts[:-1]] != starts[1:]])
        return starts[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _add(self, starts: np.ndarray) -> None:
        ranks = self._pairs.get_indexer(
            _pair_keys(self.symbols[starts], self.symbols[self._next[starts]])
        )
        sorted_keys = np.sort(_pair_keys(ranks, starts)[ranks >= 0])
        ranks = sorted_keys >> 32
        starts = sorted_keys.astype(np.int32)
        boundaries = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, first, end in zip(
            ranks[boundaries].tolist(), boundaries, [*boundaries[1:], len(starts)]
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(starts[first:end])


def _pair_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high.astype(np.int64) << 32) | low


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    split = vocabulary.splitter()
    piece_to_id = defaultdict(count().__next__)
    piece_ids_per_text = [
        np.fromiter(map(piece_to_id.__getitem__, split(text.as_py())), np.int32)
        for text in texts
    ]

    symbols, starts = _flatten_pieces(list(piece_to_id), vocabulary)
    symbols = PairIndex(symbols, vocabulary.merges).merge_all()
    token_positions = np.flatnonzero(symbols != NO_SYMBOL)
    tokens_per_piece = pa.ListArray.from_arrays(
        np.searchsorted(token_positions, starts).astype(np.int32),
        symbols[token_positions],
    )

    encoded = tokens_per_piece.take(np.concatenate(piece_ids_per_text))
    return pa.ListArray.from_arrays(
        encoded.offsets.take(lengths_to_offsets(list(map(len, piece_ids_per_text)))),
        encoded.values,
    )


def _flatten_pieces(
    pieces: list[str | int], vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ids of all pieces, delimited by :data:`NO_SYMBOL`, and their start offsets plus an end offset."""
    piece_bytes = [
        piece.encode() if isinstance(piece, str) else b"?" for piece in pieces
    ]
    data = np.frombuffer(b" ".join([b"", *piece_bytes, b""]), np.uint8)
    starts = 1 + lengths_to_offsets(np.fromiter(map(len, piece_bytes), np.int64) + 1)
    symbols = vocabulary.byte_ids[data]
    symbols[starts[1:] - 2] = vocabulary.last_byte_ids[data[starts[1:] - 2]]
    symbols[starts - 1] = NO_SYMBOL
    for start, piece in zip(starts.tolist(), pieces):
        if isinstance(piece, int):
            symbols[start] = piece
    return symbols, starts


def _build_decode_table(vocabulary: Vocabulary) -> tuple[pa.Array, bytes]:
    """Return the id-to-bytes lookup table and the separator to insert between tokens."""
    if not vocabulary.decodes_to_bytes:
        return vocabulary.tokens.cast(pa.binary()), b" "
    return (
        pa.array(
            [token and token_bytes(token) for token in vocabulary.tokens.to_pylist()],
            pa.binary(),
        ),
        b"",
    )


def _decode(spellings: tuple[pa.Array, bytes], ids: pa.ListArray) -> pa.Array:
    tokens, separator = spellings
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    decoded = tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
    )
    offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
    offsets -= np.searchsorted(
        np.flatnonzero(decoded.is_null().to_numpy(zero_copy_only=False)), offsets
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), decoded.drop_null()),
        separator,
    )
