"""Test near-duplicate groups against an all-pairs reference, including clusters with oversized LSH buckets."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from aerolake.llm import near_duplicates
from aerolake.llm.minhash import MinHash
from aerolake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from aerolake.llm.words import word_hashes
from aerolake.operators import joins
from tests import brute_force
from tests.builders import table
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_prose,
    replace_words,
    with_conflicting_columns,
)


def make_text_with_shingles(start: int, n_shingles: int) -> str:
    """Build a text with ``n_shingles`` five-word shingles, numbering its words consecutively from ``start``."""
    return " ".join(f"w{number}" for number in range(start, start + n_shingles + 4))


def shingle_set(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    shingle_sets = list(map(shingle_set, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (m, n)
        for (m, left), (n, right) in pairs
        if left and 4 * len(left & right) >= 3 * len(left | right)
    ]
    components = brute_force.connected_components(
        [*edges, *((n, n) for n in range(len(shingle_sets)))]
    )
    return [
        (n, len(shingles), min(components[n]), n == min(components[n]))
        for n, shingles in enumerate(shingle_sets)
    ]


def make_adversarial_corpus() -> list[str | None]:
    """Build a corpus of hard cases for near-duplicate detection.

    Includes a cluster with outliers and truncated copies, a transitive chain, pairs at the
    similarity threshold, and texts that share a passage.
    """
    rng, original = Random(1), generate_prose(0, 150)
    cluster = [
        replace_words(
            original,
            {rng.randrange(150): rng.choice("abc") for _ in range(rng.randrange(9))},
        )
        for _ in range(150)
    ]
    cluster += [text[: rng.randrange(700, 1000)] for text in cluster[:40]]
    chain = [make_text_with_shingles(10 * step, 100) for step in range(30)]
    borderline = [
        make_text_with_shingles(1000 * n, size)
        for n in range(1, 30)
        for size in (100, 75 - n % 2)
    ]
    shared_prefix_texts = [
        f"{generate_prose(1, 80)} {generate_prose(n, 25)}" for n in range(2, 60)
    ]
    texts = [
        *cluster,
        *chain,
        *borderline,
        *shared_prefix_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a B  c\nd",
        "É",
        "é",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("max_paired", "max_broadcast_rows"),
    [(near_duplicates.MAX_PAIRED_BUCKET, 10**6), (1, 0)],
)
def test_duplicate_groups_match_brute_force(
    spark, monkeypatch, max_paired, max_broadcast_rows
):
    monkeypatch.setattr(near_duplicates, "MAX_PAIRED_BUCKET", max_paired)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    texts = make_adversarial_corpus()
    assert collect_sorted_rows(
        near_duplicate_groups(make_documents(spark, texts))
    ) == brute_force_duplicate_groups(texts)


def test_candidate_pair_count_is_linear_in_cluster_size(spark, monkeypatch):
    verify_pairs = near_duplicates._confirmed
    pair_counts = []

    def count_and_verify_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify_pairs)
    original = generate_prose(0, 150)
    similar_texts = [
        replace_words(original, {n % 150: f"near{n}"}) for n in range(2000)
    ]
    outlier_texts = [
        replace_words(original, {10 + n % 20 + 20 * k: f"far{n}" for k in range(6)})
        for n in range(1000)
    ]
    assert near_duplicate_groups(
        make_documents(spark, similar_texts + outlier_texts)
    ).filter("kept").count() == 1 + len(outlier_texts)
    assert sum(pair_counts) < 20 * len(similar_texts + outlier_texts)


def test_keeps_one_row_per_group_with_duplicate_and_null_keys(spark):
    long_text = generate_prose(3, 100_000)
    expected_rows = [
        (None, generate_prose(4)),
        (1, generate_prose(1)),
        (1, generate_prose(2)),
        (5, long_text),
        (7, None),
        (8, None),
    ]
    duplicate_rows = [
        (None, generate_prose(1)),
        (None, generate_prose(4)),
        (1, generate_prose(1)),
        (2, generate_prose(2)),
        (6, f"{long_text} end"),
        (7, None),
    ]
    docs = with_conflicting_columns(
        table(spark, TEXT_SCHEMA, duplicate_rows + expected_rows)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        collect_sorted_rows(deduplicated_df, *TEXT_SCHEMA)
        == collect_sorted_rows(table(spark, TEXT_SCHEMA, expected_rows))
        and deduplicated_df.columns == docs.columns
    )
    assert_conflicting_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimate_is_corrected_for_collisions(spark, bits):
    minhash = MinHash(bits=bits)
    shifts = (0, 20, 60, 120)
    rows = [
        (
            shift,
            make_text_with_shingles(999 * n, 120),
            make_text_with_shingles(999 * n + shift, 120),
        )
        for shift in shifts
        for n in range(50)
    ]
    pairs_df = table(spark, {"shift": "int", "one": "string", "other": "string"}, rows)
    signatures_df = pairs_df.select(
        "shift",
        *(minhash.sketch(name)["signature"].alias(name) for name in ("one", "other")),
    )
    mean_estimates_df = signatures_df.groupBy("shift", F.size("one")).agg(
        avg(minhash.estimate(col("one"), col("other")))
    )
    assert collect_sorted_rows(mean_estimates_df) == [
        (n, 4 * bits, pytest.approx((120 - n) / (120 + n), abs=0.025)) for n in shifts
    ]


def test_word_hashes_depend_on_all_bytes():
    words = [
        b"a",
        b"a\0",
        b"abcdefgh",
        b"abcdefgh\0",
        b"abcdefghABCDEFGH",
        b"ABCDEFGHabcdefgh",
        b"\xc2\xa0",
    ]
    hashes, counts = word_hashes([b" ".join(words), b"", b"\t" + b"\r\n".join(words)])
    assert (
        counts.tolist() == [7, 0, 7]
        and len(set(hashes)) == 7
        and (hashes[:7] == hashes[7:]).all()
    )
