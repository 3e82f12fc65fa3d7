"""Convert raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and processes the full
output of the previous stage. All stages but the last preserve their input columns. All five support extra columns with
any name, texts of any length, and empty input.

When run as a script, it takes the input table directory and a new output directory.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from aerolake.llm.bpe import with_token_ids
from aerolake.llm.corpus import Corpus, balanced_mixture, default_vocabulary, fold_id
from aerolake.llm.near_duplicates import drop_near_duplicates
from aerolake.llm.quality_rules import filter_by_rules
from aerolake.llm.toxicity import drop_toxic
from aerolake.session import build_session, configure, materialize_iteration


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones. Duplicate rows are kept or dropped together."""
    configure(spark)
    return filter_by_rules(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, keeping null and empty ones. Duplicate rows are kept or dropped together.

    The model is trained on the labels in ``sf_dir``, with one of five folds held out for testing.
    """
    return drop_toxic(docs, Corpus(spark, sf_dir).toxicity_model(fold_id(5) != 0))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of the lowest-ID document in each near-duplicate cluster. Documents with no words are not clustered."""
    configure(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Balance languages and sources by downsampling large groups and upsampling small ones.

    Documents with no words are dropped. Language is predicted whether or not it is null in the input, and a null source
    is treated as a separate source.
    """
    configure(spark)
    return balanced_mixture(docs).sample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens."""
    configure(spark)
    return with_token_ids(docs, default_vocabulary()).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results to shared storage."""
    docs = Corpus(spark, sf_dir).spread("documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize_iteration(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.tables).write.parquet(arguments.output)
