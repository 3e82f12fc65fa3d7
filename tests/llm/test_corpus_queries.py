"""Test the built-in corpus queries and the pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import hashlib
import os
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aerolake.llm import queries
from aerolake.llm.corpus import VOCABULARY_FILE, Corpus
from aerolake.session import materialize_iteration
from tests.comparison import (
    assert_tables_equal,
    run_reference_query,
    collect_as_arrow,
    physical_plan,
    collect_sorted_rows,
)
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

PREDICTION_COLUMNS = ["doc_id", "held_out", "score", "predicted"]
EXPECTED_COLUMNS = {
    queries.toxicity_scores: PREDICTION_COLUMNS,
    queries.duplicate_groups: ["doc_id", "n_shingles", "component_id", "kept"],
    queries.quality_scores: PREDICTION_COLUMNS,
    queries.token_digests: ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    queries.mixing_rates: [
        "doc_id",
        "source",
        "n_tokens",
        "domain",
        "posterior",
        "rate",
        "copies",
    ],
    queries.url_verdicts: [
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "mined_rule",
        "confidence",
    ],
    queries.document_shards: ["doc_id", "shard", "n_bytes"],
    queries.rule_verdicts: [
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rules"),
    ],
}

ALL_TABLES = pytest.mark.parametrize("tables", ["sample", "odd", "empty"])


@pytest.fixture(scope="module")
def outcome(spark, corpora):
    """Yield a function that returns a query's result and physical plan for a given corpus.

    The Spark jobs are small, so the queries run concurrently.
    """

    def run_query(query, corpus_name: str):
        result_df = query(spark.newSession(), corpora[corpus_name])
        return collect_as_arrow(result_df), physical_plan(result_df)

    pool = ThreadPoolExecutor(max_workers=6)
    futures = {
        (query, corpus_name): pool.submit(run_query, query, corpus_name)
        for query in EXPECTED_COLUMNS
        for corpus_name in corpora
    }
    yield lambda query, corpus_name: futures[query, corpus_name].result()
    pool.shutdown(cancel_futures=True)


def read_table(corpus_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(corpus_dir) / f"{name}.parquet")


@ALL_TABLES
@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_query_returns_one_row_per_input_row(outcome, corpora, query, tables):
    result, plan = outcome(query, tables)
    key_column = result.schema.names[0]
    assert result.schema.names == EXPECTED_COLUMNS[query]
    source_pdf = read_table(
        corpora[tables], "pages" if key_column == "page_id" else "documents"
    )
    assert sorted(result[key_column].to_pylist()) == sorted(source_pdf[key_column])
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoop", "BatchEvalPython")
        if operator in plan
    ]


@ALL_TABLES
def test_duplicate_groups_match_all_pairs_reference(outcome, corpora, tables):
    assert_tables_equal(
        outcome(queries.duplicate_groups, tables)[0],
        run_reference_query("duplicate_groups", corpora[tables]),
    )


@ALL_TABLES
def test_text_counts_match_reference_sql(outcome, corpora, tables):
    result = outcome(queries.rule_verdicts, tables)[0]
    expected = run_reference_query("text_counts", corpora[tables])
    assert_tables_equal(result.select(expected.schema.names), expected)
    assert not any(row["kept"] and row["base_failed"] for row in result.to_pylist())


@ALL_TABLES
def test_listed_urls_use_verdict_of_longest_matching_rule(outcome, corpora, tables):
    result = outcome(queries.url_verdicts, tables)[0]
    listed_verdicts = pc.if_else(result["rule"].is_valid(), result["verdict"], None)
    assert_tables_equal(
        result.select(range(4)).append_column("verdict", listed_verdicts),
        run_reference_query("listed_urls", corpora[tables]),
    )
    assert set(result["verdict"].to_pylist()) <= {"allow", "block"}


@ALL_TABLES
def test_token_digests_match_tokenizers_library(outcome, corpora, tables):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE)
    )
    texts = read_table(corpora[tables], "documents").set_index("doc_id")["text"]
    for row in outcome(queries.token_digests, tables)[0].to_pylist():
        token_ids = reference_tokenizer.encode(
            texts[row["doc_id"]] or "", add_special_tokens=False
        ).ids
        digest_inputs = " ".join(map(str, token_ids)), reference_tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        assert list(row.values())[1:] == [
            len(token_ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs),
        ]


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
    ids=["toxicity", "quality"],
)
def test_classifiers_meet_accuracy_and_recall_thresholds_on_held_out_rows(
    outcome, corpora, tables, query, label, folds, held_out
):
    scored_pdf = outcome(query, tables)[0].to_pandas()
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % folds == held_out for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        read_table(corpora[tables], "labels").dropna()
    )
    is_correct = held_out_pdf.predicted == held_out_pdf[label]
    assert (
        is_correct.mean() >= 0.93
        and is_correct.groupby(held_out_pdf[label]).mean().min() >= 0.75
    )


def test_rules_separate_high_and_low_quality_documents(outcome, corpora):
    verdicts_pdf = (
        outcome(queries.rule_verdicts, "sample")[0]
        .to_pandas()
        .merge(read_table(corpora["sample"], "labels"))
    )
    assert (verdicts_pdf.kept == verdicts_pdf.quality).groupby(
        verdicts_pdf.quality
    ).mean().min() >= 0.97


def test_each_pipeline_stage_returns_expected_rows_and_preserves_columns(
    spark, corpora
):
    docs = Corpus(spark, corpora["odd"]).table("documents")
    docs = with_conflicting_columns(docs.union(docs.where("doc_id = 7")))
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize_iteration(stage(spark, docs, corpora["odd"]))
        assert result_df.dtypes == docs.dtypes or name == "bpe_encoding"
        assert_conflicting_columns_preserved(result_df)
        docs, ids_by_stage[name] = result_df, [
            doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
        ]

    clean_ids = [*range(80), 411]
    assert ids_by_stage["quality_rules"] == sorted(
        [*clean_ids, 7, *range(100, 130), 300, 301, 302, 406]
    )
    assert ids_by_stage["toxicity"] == sorted([*clean_ids, 7, 300, 301, 302, 406])
    assert ids_by_stage["near_duplicates"] == sorted([*clean_ids, 406])
    assert set(ids_by_stage["mixing"]) <= set(ids_by_stage["near_duplicates"]) and len(
        ids_by_stage["mixing"]
    ) > len(set(ids_by_stage["mixing"]))
    assert (
        ids_by_stage["bpe_encoding"] == ids_by_stage["mixing"]
        and docs.where("n_tokens = 0").isEmpty()
    )


def test_downstream_stages_handle_rows_that_fail_quality_rules(spark, corpora):
    docs = (
        Corpus(spark, corpora["odd"])
        .table("documents")
        .where("doc_id IN (400, 401, 402)")
    )
    stages = (corpus_pipeline.deduplicate, corpus_pipeline.mix, corpus_pipeline.encode)
    assert [
        stage(spark, docs.union(docs), corpora["odd"]).count() for stage in stages
    ] == [3, 0, 6]


def test_pipeline_handles_empty_corpus(spark, corpora):
    encoded_df = corpus_pipeline.run_pipeline(spark, corpora["empty"])
    assert (
        encoded_df.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
        and encoded_df.isEmpty()
    )
