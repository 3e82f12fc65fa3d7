"""Test fitted sampling rates against their token targets and a projected gradient descent reference."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from aerolake.llm.corpus import balanced_mixture
from aerolake.llm.domains import train_domain_classifier
from aerolake.llm.mixing import fit_mixture
from aerolake.llm.training import MAX_CLASSES
from aerolake.operators import joins
from tests.builders import table
from tests.comparison import physical_plan, collect_sorted_rows
from tests.llm.samples import (
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)

UNIFORM_WEIGHTS = {"north": 1, "south": 1}
DOCUMENT_SCHEMA = TEXT_SCHEMA | {"lang": "string", "source": "string"}


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_prose(n, 400, lang), lang)
        for lang in UNIFORM_WEIGHTS
        for n in range(30)
    ] + [(None, "north"), ("x", None)]
    return train_domain_classifier(
        table(spark, {"text": "string", "domain": "string"}, rows), "domain"
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Return mostly "north" documents plus some "south" and mixed ones, with two thirds from a single source."""
    south_word_counts = [0] * 400 + [40] * 120 + [18, 20, 22] * 26
    texts = [
        f"{generate_prose(n, 40 - n_words)} {generate_prose(n, n_words, 'south')}"
        for n, n_words in enumerate(south_word_counts, 100)
    ] + [None, ""]
    rows = [
        (n, text, ["big", "big", "small", "big", "big", None][n % 6])
        for n, text in enumerate(texts)
    ]
    return table(spark, TEXT_SCHEMA | {"source": "string"}, rows)


def domain_tokens(docs, classifier) -> np.ndarray:
    """Return the expected token count per document and domain."""
    classified_df = docs.select("doc_id", classifier.classify().alias("found")).select(
        "doc_id", "found.*"
    )
    return np.array(
        [
            np.multiply(n_tokens, posterior)
            for _, n_tokens, posterior in collect_sorted_rows(classified_df)
        ]
    )


def test_mixed_and_null_texts_split_posterior_across_domains(spark, classifier):
    texts = [
        generate_prose(99),
        generate_prose(99, 100_000, "south"),
        f"{generate_prose(99)} {generate_prose(99, lang='south')}",
        None,
    ]
    classified_df = make_documents(spark, texts).select(
        "doc_id", classifier.classify()["posterior"][0]
    )
    assert [
        north_posterior for _, north_posterior in collect_sorted_rows(classified_df)
    ] == [1, 0, pytest.approx(0.5, abs=0.4), 0.5]


def test_expected_tokens_meet_domain_and_source_targets(docs, classifier):
    weights = {"north": 2, "south": 3, "unheard of": 9}
    mixture = fit_mixture(
        docs, classifier, weights, {"big": 2, "small": 1, None: 1}, total_tokens=20_000
    )
    rates_df = mixture.with_rates(docs)
    rates = np.array(
        [rate for _, rate in collect_sorted_rows(rates_df, "doc_id", "rate")]
    )
    assert rates @ domain_tokens(docs, classifier) == pytest.approx(
        [8_000, 12_000], abs=20
    )
    assert rates.min() >= 0 and rates.max() <= 4 and list(rates[-2:]) == [0, 0]
    by_source = rates_df.selectExpr(
        "source", "n_tokens * rate AS mean", "n_tokens * copies AS drawn"
    ).groupBy("source")
    for (_, expected_tokens, sampled_tokens), target in zip(
        collect_sorted_rows(by_source.sum()), [5_000, 10_000, 5_000]
    ):
        assert (expected_tokens, sampled_tokens) == (
            pytest.approx(target, abs=20),
            pytest.approx(target, rel=0.1),
        )
    assert [share.expected for share in mixture.shares] == pytest.approx(
        [8e3, 12e3, 10e3, 5e3, 5e3], abs=20
    )


def test_infeasible_target_yields_least_squares_mixture(docs, classifier, caplog):
    mixture = fit_mixture(docs, classifier, {"north": 1, "south": 9}, max_rate=2)
    tokens = domain_tokens(docs, classifier)[:-2]
    targets = np.array([share.target for share in mixture.shares])
    posteriors = tokens / tokens.sum(axis=1, keepdims=True)
    expected_rates = np.ones(len(tokens))
    for _ in mixture.rates.steps:
        expected_rates = (
            expected_rates
            + posteriors
            @ np.linalg.solve(tokens.T @ posteriors, targets - expected_rates @ tokens)
        ).clip(0, 2)
    fitted_rates = [
        rate
        for _, rate in collect_sorted_rows(mixture.with_rates(docs), "doc_id", "rate")
    ]
    assert fitted_rates[:-2] == pytest.approx(expected_rates, abs=1e-4)
    assert expected_rates.max() == 2 and "misses a target" in caplog.text


def test_sample_replicates_rows_by_copy_count_without_shuffle(docs, classifier):
    docs = with_conflicting_columns(docs.union(docs.filter("doc_id = 450")))
    mixture = fit_mixture(docs, classifier, UNIFORM_WEIGHTS)
    sample_df = mixture.sample(docs)
    copy_counts = collect_sorted_rows(mixture.with_rates(docs), "doc_id", "copies")
    assert Counter(collect_sorted_rows(sample_df, "doc_id")) == Counter(
        (doc_id,) for doc_id, copies in copy_counts for _ in range(copies)
    )
    assert sample_df.columns == docs.columns and "Exchange" not in physical_plan(
        sample_df
    )
    assert collect_sorted_rows(
        mixture.sample(docs, seed=1), "doc_id"
    ) != collect_sorted_rows(sample_df, "doc_id")
    assert_conflicting_columns_preserved(sample_df)


def test_ignores_unknown_domains_and_rejects_negative_weights(docs, classifier):
    assert fit_mixture(docs, classifier, {"unheard of": 1}, {}).rates.steps == ()
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(docs, classifier, {"north": -1})


@pytest.mark.parametrize(
    "sizes",
    [[500] + [1] * 1000, [1, 2] * 600],
    ids=["one large", "all below the tolerance"],
)
def test_many_sources_are_weighted_by_sqrt_of_document_count(spark, monkeypatch, sizes):
    # The second case has more sources than this broadcast limit, so it uses a shuffle join.
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1100)
    source_ids = np.repeat(np.arange(len(sizes)), sizes)
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (n, generate_prose(n, 8), "north", f"site{source_id}")
            for n, source_id in enumerate(source_ids)
        ],
    )
    rates = [
        rate
        for _, rate in collect_sorted_rows(
            balanced_mixture(docs).with_rates(docs), "doc_id", "rate"
        )
    ]
    assert rates == pytest.approx(
        (sum(sizes) / np.sqrt(sizes).sum() / np.sqrt(sizes))[source_ids]
    )


def test_creates_one_domain_per_language_and_enforces_class_limit(spark):
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, f"word{n}", f"lang{n}", None) for n in range(MAX_CLASSES + 1)],
    )
    assert len(balanced_mixture(docs.filter("doc_id < 105")).classifier.domains) == 105
    with pytest.raises(ValueError, match="lang has more than"):
        balanced_mixture(docs)


def test_conflicting_domain_and_source_targets_are_averaged(spark, classifier):
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (n, generate_prose(n, 400, lang), lang, lang)
            for n, lang in enumerate(UNIFORM_WEIGHTS)
        ],
    )
    mixture = fit_mixture(
        docs, classifier, UNIFORM_WEIGHTS, {"north": 3, "south": 1}, total_tokens=800
    )
    assert [share.expected for share in mixture.shares] == pytest.approx(
        [500, 300, 500, 300, 0], abs=1
    )
