"""A support vector machine (SVM) with a gap-weighted subsequence kernel (Lodhi et al., 2002).

Two words are similar if they share short character subsequences, contiguous or not. Each skipped character only
down-weights a match, so ``idxiot`` stays close to ``idiot``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from aerolake.llm.batches import concat_ranges, mix64

BLOCK_LETTERS = 2**13

# The low bits of a subsequence hash carry its gap count through the sort that groups equal subsequences.
GAP_BITS = 3

# The bias is fixed so that a word unlike any training word always falls outside the margin, on the negative side.
BIAS = -1.0


class SparseFeatures(NamedTuple):
    """L2-normalized word vectors in sparse COO format: one ``value`` per ``word`` index and ``subsequence`` hash."""

    word: np.ndarray
    subsequence: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel that counts shared subsequences of the given ``lengths``, weighted by ``decay`` per gap.

    A subsequence may have up to ``max_gaps`` gaps, and word boundary markers count as characters. The kernel is
    normalized, so every word has similarity 1 with itself.
    """

    lengths: tuple[int, ...] = (3, 5)
    decay: float = 0.8
    max_gaps: int = 2

    def features(self, words: pa.Array) -> Iterator[SparseFeatures]:
        """Yield the feature vectors whose inner products give the kernel, one block of equal-length words at a time."""
        sizes = pc.utf8_length(words).to_numpy() + 2
        for size in np.unique(sizes[sizes >= min(self.lengths)]):
            indices = np.flatnonzero(sizes == size)
            for block in np.array_split(
                indices, min(len(indices), len(indices) * size // BLOCK_LETTERS + 1)
            ):
                padded = "^" + "$^".join(words.take(block).to_pylist()) + "$"
                code_points = np.frombuffer(
                    padded.encode("utf-32-le"), np.uint32
                ).reshape(-1, size)
                row, subsequence, value = self._embed(code_points.astype(np.uint64))
                yield SparseFeatures(block[row], subsequence, value)

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        landmark_features = self.sorted_features(landmarks)
        result = np.zeros((len(words), len(landmarks)))
        for word, subsequence, value in self.features(words):
            starts = np.searchsorted(landmark_features.subsequence, subsequence)
            n_matches = (
                np.searchsorted(
                    landmark_features.subsequence, subsequence, side="right"
                )
                - starts
            )
            matches = concat_ranges(starts, n_matches)
            flat_indices = (
                np.repeat(word, n_matches) * len(landmarks)
                + landmark_features.word[matches]
            )
            np.add.at(
                result.reshape(-1),
                flat_indices,
                np.repeat(value, n_matches) * landmark_features.value[matches],
            )
        return result

    def sorted_features(self, words: pa.Array) -> SparseFeatures:
        """Return all :meth:`features` of a small set of words, sorted by subsequence hash."""
        features = SparseFeatures(*map(np.concatenate, zip(*self.features(words))))
        order = np.argsort(features.subsequence, kind="stable")
        return SparseFeatures(*(array[order] for array in features))

    def _embed(self, code_points: np.ndarray) -> SparseFeatures:
        size = code_points.shape[1]
        position_hashes = [
            mix64(code_points.T + (pos << 32)) << GAP_BITS
            for pos in range(max(self.lengths))
        ]
        hashes = []
        for length in self.lengths:
            for offsets in combinations(
                range(1, min(length + self.max_gaps, size)), length - 1
            ):
                n_starts, gaps = size - offsets[-1], offsets[-1] + 1 - length
                hashes.append(
                    sum(
                        (
                            codes[i : i + n_starts]
                            for codes, i in zip(position_hashes, (0, *offsets))
                        ),
                        gaps,
                    )
                )
        occurrences = np.sort(np.ascontiguousarray(np.concatenate(hashes).T), axis=1)

        subsequences = occurrences >> GAP_BITS
        is_first = np.ones(subsequences.shape, bool)
        is_first[:, 1:] = subsequences[:, 1:] != subsequences[:, :-1]
        weights = (self.decay ** np.arange(2**GAP_BITS))[
            occurrences.view(np.int64) & (2**GAP_BITS - 1)
        ]
        values = np.bincount(np.cumsum(is_first) - 1, weights.ravel())
        rows = np.repeat(np.arange(len(code_points)), is_first.sum(axis=1))
        return SparseFeatures(
            rows,
            subsequences[is_first],
            values * (np.bincount(rows, values * values) ** -0.5)[rows],
        )


@dataclass(frozen=True, eq=False)
class KernelMachine:
    """A trained kernel SVM in primal form: the sum over landmarks is expanded into one weight per subsequence."""

    kernel: SubsequenceKernel
    weights: pd.Series = field(
        default_factory=lambda: pd.Series([], pd.Index([], np.uint64), float)
    )

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's signed distance from the decision boundary."""
        result = np.full(len(words), BIAS)
        for word, subsequence, value in self.kernel.features(words):
            weight_indices = self.weights.index.get_indexer(subsequence)
            matched = np.flatnonzero(weight_indices >= 0)
            np.add.at(
                result,
                word[matched],
                value[matched] * self.weights.to_numpy()[weight_indices[matched]],
            )
        return result


def train_machine(
    kernel: SubsequenceKernel,
    words: pa.Array,
    is_positive: np.ndarray,
    costs: np.ndarray,
    landmarks: pa.Array,
) -> KernelMachine:
    """Fit an SVM in the span of the ``landmarks`` (the Nyström method; Williams and Seeger, 2001).

    ``costs`` holds each word's penalty for violating the margin.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    coefficients = _fit_linear_svm(
        kernel.matrix(words, landmarks) @ whitening,
        np.where(is_positive, 1.0, -1.0),
        costs,
    )
    features = kernel.sorted_features(landmarks)
    weights = (
        pd.Series(features.value * (whitening @ coefficients)[features.word])
        .groupby(features.subsequence)
        .sum()
    )
    return KernelMachine(kernel, weights)


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize the L2-regularized squared hinge loss with Newton's method (Keerthi and DeCoste, 2005)."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(0, 1 - labels * (features @ weights + BIAS)) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        is_support = labels * (features @ weights + BIAS) <= 1
        scaled = features[is_support] * np.sqrt(costs[is_support, None])
        rhs = scaled.T @ ((labels - BIAS) * np.sqrt(costs))[is_support]
        step = np.linalg.solve(scaled.T @ scaled + np.eye(len(weights)), rhs) - weights
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights
