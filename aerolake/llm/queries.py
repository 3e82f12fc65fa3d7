"""Predefined queries over a directory of corpus tables. Each applies one operator to a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_overlap, col, concat_ws, lit, sha2

from aerolake.llm import bpe, sharding
from aerolake.llm.compression_quality import with_quality_score
from aerolake.llm.corpus import Corpus, balanced_mixture, default_vocabulary, fold_id
from aerolake.llm.near_duplicates import near_duplicate_groups
from aerolake.llm.quality_rules import BASE_THRESHOLDS, with_quality_rules
from aerolake.llm.toxicity import with_toxicity
from aerolake.llm.url_filters import (
    ALLOW,
    BLOCK,
    ListRule,
    judge_urls,
    mine_block_rules,
    seed_label,
)
from aerolake.session import new_scratch_path

URL_LIST = (
    ListRule(ALLOW, "com", "/"),
    ListRule(BLOCK, "example.com", "/en/"),
    ListRule(ALLOW, "www.example.com", "/en/"),
    ListRule(BLOCK, "net", "/es/"),
    ListRule(BLOCK, "net", "/fr/"),
)

# Small enough for a training loader to keep dozens of shards open and shuffle across them.
LOADER_SHARD_BYTES = 16 * 2**20


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score`` and ``predicted`` label, with one fifth ``held_out`` from training."""
    corpus = Corpus(spark, data_dir)
    held_out = fold_id(5) == 0
    return _select_predictions(
        with_toxicity(corpus.spread("documents"), corpus.toxicity_model(~held_out)),
        held_out,
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token IDs and decoded text."""
    vocabulary = default_vocabulary(tokenizer_dir)
    return bpe.with_token_ids(
        Corpus(spark, data_dir).spread("documents"), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score`` and ``predicted`` label, with one third ``held_out`` from training."""
    corpus = Corpus(spark, data_dir)
    held_out = fold_id(3) == 1
    return _select_predictions(
        with_quality_score(corpus.spread("documents"), corpus.quality_model(~held_out)),
        held_out,
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate in a mixture balanced across languages and sources."""
    docs = Corpus(spark, data_dir).table("documents")
    docs_with_rates = balanced_mixture(docs).with_rates(docs)
    return docs_with_rates.select(
        "doc_id", "source", "n_tokens", "domain", "posterior", "rate", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with ``URL_LIST``, falling back to rules mined from the weak labels of all pages."""
    pages = Corpus(spark, data_dir).table("pages").select("page_id", "url")
    labelled = pages.select("url", seed_label("url", URL_LIST).alias("blocked"))
    return judge_urls(pages, mine_block_rules(labelled), URL_LIST).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-limited shards and return each stored document's ``shard`` and ``n_bytes``."""
    sharded = sharding.assign_shards(
        Corpus(spark, data_dir).table("documents"), LOADER_SHARD_BYTES
    )
    stored = sharding.write_shards(sharded, new_scratch_path(spark, "shards"))
    return stored.selectExpr(
        "doc_id", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results. ``base_failed`` flags texts that are too short or repetitive."""
    base_rules = lit([rule.measure for rule in BASE_THRESHOLDS])
    return with_quality_rules(Corpus(spark, data_dir).spread("documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, with ``kept`` marking the canonical document."""
    return near_duplicate_groups(Corpus(spark, data_dir).spread("documents"))


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
