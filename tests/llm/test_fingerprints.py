"""Test fingerprints against a naive sliding-window reference, and their similarity on synthetic edits."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from aerolake.llm import fingerprints
from aerolake.llm.batches import mix64
from aerolake.llm.fingerprints import (
    WINDOW_BYTES,
    fingerprint,
    fingerprint_similarity,
    compute_entropy_ranks,
    with_fingerprint,
)
from tests.builders import table
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_prose(size)[:size] for size in (31, 32, 33, 70)),
    generate_prose(1, 1500),
    generate_prose(2) * 3,
    generate_prose(2) * 3,
]


@pytest.fixture(scope="module")
def rarity(spark):
    return compute_entropy_ranks(make_documents(spark, TEXTS))


def windows(text: str | None) -> list[bytes]:
    data = (text or "").encode().ljust(WINDOW_BYTES, b"\xff")
    return [
        data[start : start + WINDOW_BYTES]
        for start in range(len(data) - WINDOW_BYTES + 1)
    ]


def entropy_score(window: bytes) -> int:
    return 1000 - sum(
        round(1000 * n * math.log2(n) / (WINDOW_BYTES * math.log2(WINDOW_BYTES)))
        for n in Counter(window).values()
    )


def reference_fingerprint(text: str | None, entropy_ranks: np.ndarray) -> str:
    text_windows = windows(text)
    ranks = [
        (entropy_ranks[entropy_score(window)], position)
        for position, window in enumerate(text_windows)
    ]
    popularity = Counter(
        min(ranks[max(end - WINDOW_BYTES, 0) : end])[1]
        for end in range(1, len(ranks) + WINDOW_BYTES)
    )
    features = list(
        dict.fromkeys(
            text_windows[position]
            for position in sorted(popularity)
            if popularity[position] >= fingerprints.MIN_POPULARITY
        )
    )
    bloom_filters = np.zeros((math.ceil(len(features) / 128), 2048), bool)
    for index, feature in enumerate(features):
        feature_hash = np.zeros(1, np.uint64)
        for chunk in np.frombuffer(feature, "<u8"):
            feature_hash = mix64(feature_hash + chunk + 1)
        bloom_filters[
            index // 128,
            [(int(feature_hash[0]) >> shift) % 2048 for shift in range(0, 60, 12)],
        ] = True
    return np.packbits(bloom_filters).tobytes().hex()


def test_entropy_ranks_are_ordered_by_corpus_frequency(rarity):
    counts = Counter(
        entropy_score(window) for text in TEXTS for window in windows(text)
    )
    expected = sorted(fingerprints.INFORMATIVE_ENTROPY_RANGE, key=counts.__getitem__)
    assert np.argsort(rarity)[: len(expected)].tolist() == expected


@pytest.mark.parametrize(
    ("partitions", "slice_bytes"), [(1, 2**19), (1, 400), (7, 2**19)]
)
def test_fingerprint_is_independent_of_partitioning_and_slice_size(
    spark, rarity, monkeypatch, partitions, slice_bytes
):
    monkeypatch.setattr(fingerprints, "SLICE_BYTES", slice_bytes)
    fingerprints_df = with_fingerprint(
        with_conflicting_columns(make_documents(spark, TEXTS)).repartition(partitions),
        rarity,
    )
    expected = [reference_fingerprint(text, rarity) for text in TEXTS]
    assert collect_sorted_rows(fingerprints_df, "doc_id", "fingerprint") == list(
        enumerate(expected)
    )
    assert_conflicting_columns_preserved(fingerprints_df)


def test_similarity_reflects_content_overlap(spark, rarity):
    text_a = generate_prose(10, 2000)
    text_b = generate_prose(11, 2000)
    text_c = generate_prose(12, 2000)
    long_text = generate_prose(13, 300_000)
    cases = [
        (text_a, text_a, 1),
        (None, "", 1),
        ("short", "short", 1),
        (long_text, long_text, 1),
        ("short", "shorts", 0),
        (text_a, text_b, pytest.approx(0, abs=0.02)),
        (text_a[:200], long_text, pytest.approx(0, abs=0.02)),
        (text_a + text_b, text_b + text_a, pytest.approx(0.85, abs=0.15)),
        (text_a, text_c[:300] + text_a, pytest.approx(0.85, abs=0.15)),
        (text_a + text_b, text_a + text_c, pytest.approx(0.5, abs=0.1)),
        (text_a[:900], text_a[:600] + text_b[:300], pytest.approx(0.62, abs=0.15)),
    ]
    schema = {"n": "int", "one": "string", "other": "string"}
    pairs_df = table(
        spark, schema, [(n, left, right) for n, (left, right, _) in enumerate(cases)]
    )
    fingerprints_df = pairs_df.select(
        "n", *(fingerprint(name, rarity).alias(name) for name in ("one", "other"))
    )
    similarities = collect_sorted_rows(
        fingerprints_df.select(
            "n",
            fingerprint_similarity("one", "other"),
            fingerprint_similarity("other", "one"),
        )
    )
    assert (
        [forward for _, forward, _ in similarities]
        == [reverse for *_, reverse in similarities]
        == [row[2] for row in cases]
    )
    assert collect_sorted_rows(
        table(spark, schema, [(1, None, "00")]).select(
            fingerprint_similarity("one", "other")
        )
    ) == [(None,)]


def test_empty_corpus_has_ranks_and_no_fingerprints(spark):
    empty_df = make_documents(spark, [])
    assert (
        collect_sorted_rows(with_fingerprint(empty_df, compute_entropy_ranks(empty_df)))
        == []
    )
