"""Test the string kernel against a reference implementation and the classifier on synthetic obfuscated insults."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from aerolake.llm.spellings import parse_words, extract_raw_tokens
from aerolake.llm.string_kernel import SubsequenceKernel, train_machine
from aerolake.llm.toxicity import (
    drop_toxic,
    label_sentences,
    train_toxicity,
    with_toxicity,
)
from tests.builders import table
from tests.comparison import physical_plan, collect_sorted_rows
from tests.llm.samples import (
    INSULTS,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_prose,
    replace_words,
    with_conflicting_columns,
)

LABELLED_SCHEMA = {"text": "string", "toxic": "int"}
WORDS = ["dimwit", "dimxwit", "dim", "a", "banana", "aaaaaa", "ñandú"]


@pytest.fixture(scope="module")
def model(spark):
    clean_rows = [(generate_prose(n, 8), 0) for n in range(300)]
    toxic_rows = [
        (replace_words(generate_prose(n, 8), {n % 7: INSULTS[n % 3]}), 1)
        for n in range(300, 360)
    ]
    return train_toxicity(
        table(
            spark,
            LABELLED_SCHEMA,
            [
                *clean_rows,
                *toxic_rows,
                *toxic_rows,
                (None, 1),
                ("", 0),
                ("dimwit", None),
            ],
        )
    )


def reference_similarity(kernel: SubsequenceKernel, left: str, right: str) -> float:
    def build_feature_vector(word: str) -> Counter:
        features, word = Counter(), f"^{word}$"
        for length in kernel.lengths:
            for indices in combinations(range(len(word)), length):
                if (gaps := indices[-1] - indices[0] + 1 - length) <= kernel.max_gaps:
                    features[tuple(word[index] for index in indices)] += (
                        kernel.decay**gaps
                    )
        return features

    left_vec = build_feature_vector(left)
    right_vec = build_feature_vector(right)
    return (
        sum(left_vec[key] * right_vec[key] for key in left_vec)
        / math.hypot(*left_vec.values())
        / math.hypot(*right_vec.values())
    )


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel((2, 5), 0.4, 7)]
)
def test_kernel_matches_brute_force(kernel):
    expected = [
        [reference_similarity(kernel, left, right) for right in WORDS] for left in WORDS
    ]
    assert kernel.matrix(pa.array(WORDS), pa.array(WORDS)) == pytest.approx(
        np.array(expected)
    )


def test_svm_reaches_unit_margin_with_all_words_as_landmarks():
    words = pa.array(WORDS)
    labels = np.array([word.endswith("wit") for word in WORDS])
    svm = train_machine(
        SubsequenceKernel(), words, labels, np.full(len(WORDS), 1e6), words
    )
    assert (svm.margins(words) * np.where(labels, 1, -1)).min() == pytest.approx(
        1, abs=1e-3
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "dim*wit",
        "numbskuuull",
        "bl0ckhead",
        "bloxckhexad",
    ]
    obfuscated += [
        word[:pos] + char + word[pos:]
        for word in INSULTS
        for pos in range(1, len(word))
        for char in "a "
    ]
    obfuscated += [
        "Nu mb sk ull!",
        "block - head",
        "d . i . m . w . i . t",
        "dim-\nwit",
    ]
    toxic_texts = [
        replace_words(generate_prose(1000 + n), {30: word})
        for n, word in enumerate(obfuscated)
    ]
    scored_df = with_toxicity(
        make_documents(
            spark, toxic_texts + [generate_prose(n) for n in range(2000, 2040)]
        ),
        model,
    )
    assert [
        doc_id
        for doc_id, score in collect_sorted_rows(scored_df, "doc_id", "score")
        if score >= 0.5
    ] == list(range(len(toxic_texts)))


def test_detects_insults_in_punctuation_delimited_text(spark, model):
    # The delimited texts and misspelled insults are synthetic test data.
    insults = ["dimwit", "bloxckhead", "numb*skull"]
    texts = [
        replace_words(generate_prose(3000 + pos, 16), {pos: word})
        for word in insults
        for pos in range(2, 8)
    ] + [generate_prose(3100, 16)]
    docs_df = make_documents(
        spark,
        [text.replace(" ", delimiter) for text in texts for delimiter in ",-/\u00a0"],
    )
    assert collect_sorted_rows(drop_toxic(docs_df, model), "doc_id") == [
        (72,),
        (73,),
        (74,),
        (75,),
    ]


def test_long_token_is_split_into_overlapping_windows(spark):
    docs_df = make_documents(
        spark,
        ["x" * offset + "numbskull" + "y" * (90 - offset) for offset in range(91)],
    )
    words = parse_words(
        docs_df.select(extract_raw_tokens("text")).toArrow().column(0).combine_chunks()
    )
    for row in range(91):
        assert any(
            "numbskull" in word
            for word in words.vocabulary.take(words.distinct(row)).to_pylist()
        )


def test_variants_of_same_token_count_as_one_flagged_word():
    words = parse_words(pa.array([["donkey's"], ["donkey,donkeys"], ["hay"]]))
    margins = np.array(
        [1.0 if "donkey" in word else -1.0 for word in words.vocabulary.to_pylist()]
    )
    assert [len(words.flagged(row, margins)) for row in range(3)] == [1, 2, 0]


def test_rejoining_split_words_matches_brute_force():
    rng = Random(0)
    target_words = ["abab", "aab", "bb", "ñab"]
    token_lists = [
        rng.choices(["a", "b", "ab", "ñ", "", "bb"], k=rng.randrange(7))
        for _ in range(300)
    ]

    def find_longest_match(tokens: list[str], start: int) -> str:
        candidates = (
            "".join(tokens[start:end]) for end in range(len(tokens), start + 1, -1)
        )
        return next(
            (
                candidate
                for candidate in candidates
                if tokens[start] and candidate in target_words
            ),
            tokens[start],
        )

    words = parse_words(pa.array(token_lists)).rejoined(target_words)
    expected = [
        find_longest_match(tokens, start)
        for tokens in token_lists
        for start in range(len(tokens))
    ]
    assert words.vocabulary.take(words.numbers).to_pylist() == expected


def test_ambiguous_word_is_toxic_only_in_short_text_or_with_another_insult(spark):
    clean_rows = [(generate_prose(n, 16), 0) for n in range(200)] + [
        (replace_words(generate_prose(200, 16), {3: "block head"}), 0)
    ]
    benign_usage_rows = [
        (replace_words(generate_prose(n, 400), {99: "donkey"}), 0)
        for n in range(201, 207)
    ]
    toxic_rows = [
        (replace_words(generate_prose(n, 16), {n % 7: (*INSULTS, "donkey")[n % 4]}), 1)
        for n in range(300, 460)
    ]
    trained_model = train_toxicity(
        table(spark, LABELLED_SCHEMA, clean_rows + benign_usage_rows + toxic_rows)
    )
    long = generate_prose(1000, 500)
    short = generate_prose(1001, 16)
    clean_texts = [f"{long} donkey", f"donkey {long} Donkey", f"{short} block head"]
    toxic_texts = [
        f"{short} donkey",
        f"{long} donkey dimxwit",
        f"{long} dimxwit",
        f"{long} numb skull",
        f"{long} blockhead",
    ]
    assert collect_sorted_rows(
        drop_toxic(make_documents(spark, clean_texts + toxic_texts), trained_model),
        "doc_id",
    ) == [(0,), (1,), (2,)]
    assert drop_toxic(
        make_documents(spark, EDGE_CASE_TEXTS), trained_model
    ).count() == len(EDGE_CASE_TEXTS)


def test_detects_insult_at_end_of_very_long_text(spark, model):
    long = generate_prose(1, 200_000)
    docs_df = make_documents(spark, [long, f"{long} Numb-skull"])
    assert collect_sorted_rows(drop_toxic(docs_df, model), "doc_id") == [(0,)]
    assert (
        docs_df.filter("doc_id = 1").select(model.worst_word()["word"]).first()[0]
        == "numbskull"
    )


def test_edge_case_texts_are_not_toxic_and_columns_are_preserved(spark, model):
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS * 2))
    scored_df = with_toxicity(docs_df, model)
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert (
        all(0 <= score < 0.5 for score in scores)
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    )
    assert_conflicting_columns_preserved(scored_df)
    assert drop_toxic(
        docs_df, model
    ).columns == docs_df.columns and "Exchange" not in physical_plan(scored_df)
    assert drop_toxic(make_documents(spark, [None]), model).count() == 1


def test_only_sentences_with_insults_are_labelled_toxic(spark):
    footer = " Dimwick Press"
    clean_rows = [(generate_prose(n, 24) + footer, False) for n in range(60)]
    toxic_rows = [
        (replace_words(generate_prose(n, 24), {11: "dimwit"}) + footer, True)
        for n in range(60, 90)
    ]
    sentences = collect_sorted_rows(
        label_sentences(
            table(
                spark, LABELLED_SCHEMA | {"toxic": "boolean"}, clean_rows + toxic_rows
            )
        ),
        "toxic",
        "word",
    )
    assert [word for is_toxic, word in sentences if is_toxic] == ["dimwit"] * 30
    assert len(sentences) == 30 + 3 * 60 + 1


def test_words_dissimilar_to_training_vocabulary_are_not_toxic(spark, model):
    assert (
        collect_sorted_rows(
            with_toxicity(make_documents(spark, ["привет", "漢字"]), model).selectExpr(
                "score < 0.05"
            )
        )
        == [(True,)] * 2
    )


def test_model_trained_without_toxic_examples_drops_nothing(spark):
    clean_only_model = train_toxicity(
        table(spark, LABELLED_SCHEMA, [(generate_prose(1), 0)])
    )
    assert drop_toxic(make_documents(spark, ["dimwit"]), clean_only_model).count() == 1
