"""Soft domain classification of texts using naive Bayes on hashed word features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from aerolake.functions.columns import ColumnOrName
from aerolake.llm.batches import arrow_batch_udf, in_slices, lengths_to_offsets
from aerolake.llm.columns import to_utf8_bytes
from aerolake.llm.training import training_sample
from aerolake.llm.words import word_hashes

WORD_BUCKETS = 2**15
MAX_TEXTS_PER_DOMAIN = 1_000

# Words are not independent, so naive Bayes is overconfident on long texts. Cap the effective word count at this value.
EVIDENCE_WORDS = 5

# Round posteriors to this many decimal places so that documents with similar ones can be aggregated before fitting.
POSTERIOR_DIGITS = 3


@dataclass(frozen=True, eq=False)
class DomainClassifier:
    """A naive Bayes model with per-domain log likelihoods for each word bucket and a uniform prior over ``domains``."""

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray

    def classify(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of ``n_words`` and the per-domain ``posterior``, which is uniform for texts with no words."""
        return arrow_batch_udf(
            in_slices(self._classify), "n_words bigint, posterior array<double>"
        )(to_utf8_bytes(text))

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        buckets, word_counts = _hash_words_to_buckets(texts)
        starts = lengths_to_offsets(word_counts[word_counts > 0])[:-1]
        logits = np.zeros((len(texts), len(self.domains)))
        for domain_index, log_likelihoods in enumerate(self.log_likelihoods):
            logits[word_counts > 0, domain_index] = np.add.reduceat(
                log_likelihoods[buckets], starts
            )
        logits *= (EVIDENCE_WORDS / np.maximum(word_counts, EVIDENCE_WORDS))[:, None]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        posteriors = (odds / odds.sum(axis=1, keepdims=True)).round(POSTERIOR_DIGITS)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.domains)
        fields = [
            pa.array(word_counts),
            pa.ListArray.from_arrays(offsets, posteriors.ravel()),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "posterior"])


def train_domain_classifier(
    labelled_df: DataFrame,
    label: str,
    text: str = "text",
    max_per_domain: int = MAX_TEXTS_PER_DOMAIN,
) -> DomainClassifier:
    """Train a classifier for the domains in ``label``, using at most ``max_per_domain`` distinct texts per domain.

    Unlabelled rows are ignored. If the labelled texts contain no words, the model has one domain with an empty name.
    """

    def to_bucket_lists(texts: pa.Array) -> pa.ListArray:
        buckets, word_counts = _hash_words_to_buckets(texts)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(word_counts).astype(np.int32), buckets
        )

    bucket = explode(
        arrow_batch_udf(in_slices(to_bucket_lists), "array<bigint>")(
            to_utf8_bytes("text")
        )
    ).alias("bucket")
    words_df = training_sample(labelled_df, text, label, max_per_domain).select(
        col("label").cast("string"), bucket
    )
    counts_pdf = words_df.groupBy("label", "bucket").count().toArrow().to_pandas()
    domains, domain_indices = np.unique(counts_pdf["label"], return_inverse=True)
    counts = np.zeros((max(len(domains), 1), WORD_BUCKETS))
    counts[domain_indices, counts_pdf["bucket"]] = counts_pdf["count"]
    # Smooth with a uniform distribution so unseen words are equally likely in every domain, regardless of sample size.
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return DomainClassifier(
        tuple(domains) or ("",), np.log(0.9 * frequencies + 0.1 / WORD_BUCKETS)
    )


def _hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, word_counts = word_hashes([text.lower() for text in texts.to_pylist()])
    return hashes.view(np.int64) & (WORD_BUCKETS - 1), word_counts
