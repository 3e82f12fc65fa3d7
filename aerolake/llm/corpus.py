"""Read corpus tables, each a Parquet file or directory named ``<name>.parquet``, and train models on them.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``. ``labels`` has ``quality`` and ``toxic`` labels, each
0 or 1, for a subset of the documents. ``pages`` has ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, sqrt

from aerolake.llm import compression_quality, domains, toxicity
from aerolake.llm.bpe_vocabulary import Vocabulary, read_vocabulary
from aerolake.llm.mixing import Mixture, fit_mixture
from aerolake.llm.training import sample_labelled_texts
from aerolake.session import configure

VOCABULARY_FILE = "word_bpe_49k.json"


def fold_id(n_folds: int) -> Column:
    """Assign each document a deterministic fold: the CRC-32 of its id as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the word-level vocabulary from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return read_vocabulary(
        Path(folder or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def balanced_mixture(docs: DataFrame) -> Mixture:
    """Fit a size-preserving mixture that weights each language and source by the square root of its document count.

    This is the standard way to stop large groups from dominating small ones. ``lang`` only trains the classifier, so
    documents whose language is missing, wrong or mixed are classified by content. The number of sources is unlimited.
    Raises ``ValueError`` if there are more languages than the classifier supports (``training.MAX_CLASSES``).
    """
    labelled_df = sample_labelled_texts(
        docs, docs, "lang", domains.MAX_TEXTS_PER_DOMAIN
    )
    language_weights = {
        lang: math.sqrt(count)
        for lang, count in docs.dropna(subset="lang").groupBy("lang").count().collect()
    }
    source_weights_df = docs.groupBy("source").agg(sqrt(F.count("*")).alias("weight"))
    return fit_mixture(
        docs,
        domains.train_domain_classifier(labelled_df, "lang"),
        language_weights,
        source_weights_df,
    )


class Corpus:
    """Input data for the built-in corpus queries and the pipeline."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table with all its columns."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning up to the default parallelism. Use for work far costlier than a shuffle."""
        df = self.table(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if df.rdd.getNumPartitions() < parallelism
            else df
        )

    def toxicity_model(self, label_filter: Column) -> toxicity.ToxicityModel:
        """Train a toxicity model on the labels matching ``label_filter``."""
        labels_df = self.table("labels").filter(label_filter)
        labelled_df = sample_labelled_texts(
            self.table("documents"), labels_df, "toxic", toxicity.MAX_TEXTS_PER_CLASS
        )
        return toxicity.train_toxicity(labelled_df)

    def quality_model(
        self, label_filter: Column
    ) -> compression_quality.CompressionModel:
        """Train a quality model on the labels matching ``label_filter``, calibrated to their class balance."""
        labels_df = self.table("labels").filter(label_filter)
        labelled_df = sample_labelled_texts(
            self.table("documents"),
            labels_df,
            "quality",
            compression_quality.MAX_TEXTS_PER_CLASS,
        )
        return compression_quality.train_compression_model(
            labelled_df, good_share=labels_df.agg(avg("quality")).first()[0]
        )
