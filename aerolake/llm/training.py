"""Shared classifier training utilities: bounded stratified sampling and probability calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from aerolake.llm.columns import to_valid_text
from aerolake.session import materialize_iteration

MAX_CLASSES = 256


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_per_class: int,
    key: str = "doc_id",
) -> DataFrame:
    """Return ``text`` and ``label`` for a bounded sample of ``labels``, without shuffling the documents.

    The labels are sampled before the join, so the broadcast side has at most ``max_per_class`` keys per class.
    """
    sampled_labels = sample_per_class(labels.select(key, label), label, max_per_class)
    return materialize_iteration(
        docs.select(key, "text")
        .join(broadcast(sampled_labels), key)
        .select("text", label)
    )


def training_sample(
    labelled: DataFrame, text: str, label: str, max_per_class: int
) -> DataFrame:
    """Materialize a :func:`sample_per_class` sample as ``text`` and ``label``, repartitioned across all cores."""
    df = labelled.select(to_valid_text(text).alias("text"), col(label).alias("label"))
    n_partitions = labelled.sparkSession.sparkContext.defaultParallelism
    return materialize_iteration(
        sample_per_class(df, "label", max_per_class).repartition(n_partitions)
    )


def sample_per_class(df: DataFrame, label: str, max_per_class: int) -> DataFrame:
    """Deterministically sample up to ``max_per_class`` distinct rows per class by keeping the lowest row hashes.

    Unlabelled rows are dropped. Hashes are uniform, so the class size gives a cutoff that retains about twice the
    requested number of rows. Only those candidates are ranked, so a large class is never shuffled to one partition.
    """

    def lookup_by_class(pairs: list[tuple]) -> Column:
        return create_map(*(lit(item) for pair in pairs for item in pair))[col(label)]

    df, hash_fraction = (
        df.dropna(subset=label),
        shiftrightunsigned(xxhash64(*df.columns), 11) / 2**53,
    )
    hashes = df.select(label, hash_fraction.alias("draw")).distinct()
    class_sizes = hashes.groupBy(label).count().take(MAX_CLASSES + 1)
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"Column {label} has more than {MAX_CLASSES} classes")
    if all(size <= max_per_class for _, size in class_sizes):
        return df.distinct()
    candidates = hashes.filter(
        col("draw") * lookup_by_class(class_sizes) <= 2 * max_per_class + 50
    )
    ranked = candidates.withColumn(
        "place", row_number().over(Window.partitionBy(label).orderBy("draw"))
    )
    cutoffs = (
        ranked.filter(col("place") <= max_per_class)
        .groupBy(label)
        .max("draw")
        .collect()
    )
    return df.filter(hash_fraction <= lookup_by_class(cutoffs)).distinct()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept for which ``sigmoid(slope * margin + intercept)`` is the positive-class probability.

    This is Platt scaling. Its smoothed targets keep the fit finite when the margins perfectly separate the classes.
    """
    if not len(margins):
        return 0.0, 0.0
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    mean, std = margins.mean(), margins.std() or 1.0
    features = np.column_stack([(margins - mean) / std, np.ones(len(margins))])

    def loss(weights: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    weights = np.zeros(2)
    for _ in range(100):
        probabilities = sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / std), float(weights[1] - weights[0] * mean / std)
