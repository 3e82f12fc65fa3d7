"""Test quality rules against hand-computed counts, and the compression classifier on held-out texts.

All low-quality text is synthetic.
"""

from __future__ import annotations

import numpy as np
import pytest

from aerolake.llm import quality_rules
from aerolake.llm.compression_quality import train_compression_model, with_quality_score
from aerolake.llm.quality_rules import Threshold, filter_by_rules, with_quality_rules
from aerolake.llm.training import fit_sigmoid, sample_per_class, sigmoid
from tests.builders import table
from tests.comparison import physical_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = {"text": "string", "quality": "int"}


def generate_junk_text(seed: int, n_words: int = 120) -> str:
    return generate_prose(seed, n_words).upper().replace(" ", "!! | ")


def test_text_counts_match_hand_computed_values(spark):
    expected_counts = {
        None: (0, 0, 0, 0, 0),
        "é🛫 a b\x0b#|": (3, 7, 2, 0, 0),
        "a b\n\n \n\na b\na b \na b": (8, 8, 0, 2, 8),
        "a b c d e x a b c d e y A b c d e": (17, 17, 0, 0, 10),
        "o o o o o": (5, 5, 0, 0, 0),
        "x o o o o o o y": (8, 8, 0, 0, 6),
    }
    result_df = with_quality_rules(make_documents(spark, expected_counts))
    actual_rows = collect_sorted_rows(
        result_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert [row[1:] for row in actual_rows] == list(expected_counts.values())


def test_each_rule_flags_expected_violation(spark):
    expected_failures = {
        generate_prose(1): [],
        generate_prose(1, 200_000): [],
        generate_prose(1, 10): [],
        generate_prose(1, 9): ["n_words"],
        f"{generate_prose(1, 90)} {generate_prose(1, 10)}": [],
        f"{generate_prose(1, 89)} {generate_prose(1, 11)}": ["repeat_word_ratio"],
        generate_prose(1).replace("a", "a" * 12): ["mean_word_length"],
        generate_prose(1).replace(".", "##"): ["symbol_ratio"],
        generate_prose(1).replace(" ", "s "): ["stop_word_ratio"],
        generate_prose(1).upper(): ["capital_ratio"],
        generate_prose(1) + "\nmore" * 4: ["duplicate_line_ratio"],
        "- " + generate_prose(1).replace(". ", "\n• "): ["bullet_line_ratio"],
        generate_prose(1).replace(". ", "...\n"): ["ellipsis_line_ratio"],
    }
    actual_rows = collect_sorted_rows(
        with_quality_rules(make_documents(spark, expected_failures)),
        "doc_id",
        "failed_rules",
        "kept",
    )
    assert [row[1:] for row in actual_rows] == [
        (failed_rules, not failed_rules) for failed_rules in expected_failures.values()
    ]


def test_reads_thresholds_from_table(spark):
    schema = {
        "measure": "string",
        "minimum": "double",
        "maximum": "double",
        "from_words": "int",
    }
    rules = quality_rules.read_thresholds(
        table(spark, schema, [("n_words", None, 2.0, None)])
    )
    docs = make_documents(spark, [None, "a b", "a b", "a b c"])
    assert collect_sorted_rows(filter_by_rules(docs, rules), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert filter_by_rules(docs, []).count() == 4
    with pytest.raises(ValueError, match="Unknown measures"):
        filter_by_rules(docs, [Threshold("beauty", 1)])


def test_rules_run_once_per_row_in_the_jvm(spark, corpora):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpora['odd']}/documents.parquet")
    )
    for result_df in (with_quality_rules(docs).filter("kept"), filter_by_rules(docs)):
        plan = physical_plan(result_df)
        assert (
            plan.count("split(") == 1
            and "Python" not in plan
            and "Exchange" not in plan
        )
        assert_conflicting_columns_preserved(result_df)


def test_compression_model_classifies_held_out_documents_using_full_text(spark):
    rows = (
        [(generate_prose(n), 1) for n in range(150)]
        + [(generate_junk_text(n), 0) for n in range(150, 200)]
        + [(None, 1), ("x", None)]
    )
    model = train_compression_model(
        table(spark, LABELLED_SCHEMA, rows), dictionary_bytes=2**13
    )
    texts = [
        generate_prose(500),
        generate_prose(501, 100_000),
        generate_junk_text(502),
        generate_prose(503) + generate_junk_text(504, 5000),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = with_quality_score(
        with_conflicting_columns(make_documents(spark, texts)), model
    )
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert [score >= 0.5 for score in scores[:4]] == [True, True, False, False]
    assert all(0 <= score <= 1 for score in scores) and scores[4] == scores[5]
    assert_conflicting_columns_preserved(scored_df)


def test_long_mixed_text_is_scored_by_majority_content_regardless_of_order(spark):
    rows = [(generate_prose(n), 1) for n in range(150)] + [
        (generate_junk_text(n), 0) for n in range(150, 300)
    ]
    model = train_compression_model(
        table(spark, LABELLED_SCHEMA, rows), dictionary_bytes=2**13
    )
    pairs = [
        (generate_prose(500, 20_000), generate_junk_text(501, 140_000)),
        (generate_junk_text(502, 20_000), generate_prose(503, 140_000)),
    ]
    texts = [
        text
        for minority, majority in pairs
        for text in (minority + majority, majority + minority)
    ]
    differences = [
        value
        for _, value in collect_sorted_rows(
            make_documents(spark, texts).select("doc_id", model.difference())
        )
    ]
    assert list(np.sign(differences)) == [-1, -1, 1, 1]
    assert differences[::2] == pytest.approx(differences[1::2], rel=0.1)


@pytest.mark.parametrize(
    ("rows", "side"),
    [([], 0), ([(generate_prose(1), 1)], 1), ([(generate_junk_text(1), 0)], -1)],
    ids=range(3),
)
def test_compression_model_without_both_classes_is_constant(spark, rows, side):
    model = train_compression_model(table(spark, LABELLED_SCHEMA, rows))
    scored_df = with_quality_score(
        make_documents(spark, [generate_prose(2), generate_junk_text(2)]), model
    )
    assert {
        np.sign(score - 0.5) for (score,) in collect_sorted_rows(scored_df, "score")
    } == {side}


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(1)
    margins = rng.normal(5, 2, 50_000)
    is_positive = rng.random(50_000) < sigmoid(1.5 * margins - 6)
    assert fit_sigmoid(margins, is_positive) == pytest.approx((1.5, -6), rel=0.05)


def test_training_sample_is_bounded_per_class_and_independent_of_partitioning(spark):
    labelled_df = spark.range(300).selectExpr(
        "id % 150 AS key", "CASE WHEN key < 3 THEN 1 WHEN key > 9 THEN 0 END AS label"
    )
    sample = collect_sorted_rows(sample_per_class(labelled_df, "label", 10))
    assert sorted(label for _, label in sample) == [0] * 10 + [1] * 3
    assert (
        collect_sorted_rows(sample_per_class(labelled_df.repartition(5), "label", 10))
        == sample
    )
