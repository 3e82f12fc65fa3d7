"""Test mined URL rules against brute-force itemset counts. All URLs are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from aerolake.llm.url_filters import (
    ALLOW,
    BLOCK,
    ListRule,
    judge_urls,
    listed_verdict,
    mine_block_rules,
    seed_label,
)
from tests.builders import table
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

LABELLED_SCHEMA = {"url": "string", "blocked": "boolean"}


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled as blocked for ``casino`` in the host, or ``free`` in the host with ``prize`` in the path."""
    rng, rows = Random(seed), []
    for i in range(count):
        host = "-".join(
            rng.sample(["casino", "free", "news", "shop", "blog", "town"], 2)
        )
        path = rng.choice(["prize", "about", "help"])
        is_blocked = "casino" in host or ("free" in host and path == "prize")
        rows.append((f"https://{host}.test/{path}/{seed}x{i}", is_blocked))
    return rows


@pytest.fixture(scope="module")
def rules(spark):
    rows = generate_labelled_urls(1, 300)
    return mine_block_rules(
        table(
            spark,
            LABELLED_SCHEMA,
            rows + rows[:1] * 150 + [(None, True), ("https://news.test", None)],
        )
    )


def test_mined_rules_are_minimal_high_confidence_itemsets(rules):
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in generate_labelled_urls(1, 300):
        host, _, path = url.removeprefix("https://").partition("/")
        tokens = sorted(
            [
                *(f"host:{w}" for w in re.split("[-.]", host)),
                *(f"path:{w}" for w in path.split("/")),
            ]
        )
        for size in (1, 2, 3):
            total_counts.update(combinations(tokens, size))
            blocked_counts.update(combinations(tokens, size) if is_blocked else ())
    candidates = [
        tokens
        for tokens, count in blocked_counts.items()
        if count >= 3 and count >= 0.95 * total_counts[tokens]
    ]
    minimal_itemsets = [
        tokens
        for tokens in candidates
        if not any(set(other) < set(tokens) for other in candidates)
    ]
    assert collect_sorted_rows(rules, "tokens", "support") == sorted(
        (list(tokens), blocked_counts[tokens]) for tokens in minimal_itemsets
    )
    assert sorted(minimal_itemsets) == [("host:casino",), ("host:free", "path:prize")]


def test_rules_classify_unseen_urls(spark, rules):
    classified_df = judge_urls(
        table(spark, LABELLED_SCHEMA, generate_labelled_urls(2, 200)), rules
    )
    assert set(collect_sorted_rows(classified_df, "blocked", "verdict")) == {
        (True, BLOCK),
        (False, ALLOW),
    }


def test_list_rules_override_mined_rules_and_edge_case_urls_are_allowed(spark, rules):
    list_rules = [
        ListRule(ALLOW, "casino.test", "/history/"),
        ListRule(BLOCK, "news.test"),
    ]
    expected = [
        (None, ALLOW, None),
        ("casino.test/no-scheme", ALLOW, None),
        ("https://CASINO.test/", BLOCK, "host:casino"),
        ("https://CASINO.test/", BLOCK, "host:casino"),
        ("https://news.test/casino", BLOCK, None),
        ("https://town.test/" + "long/" * 20_000, ALLOW, None),
        ("https://www.casino.test/history/1", ALLOW, "host:casino"),
    ]
    pages_df = with_conflicting_columns(
        table(
            spark, {"url": "string", "verdict": "string"}, [row[:1] for row in expected]
        )
    )
    classified_df = judge_urls(pages_df, rules, list_rules)
    assert (
        collect_sorted_rows(classified_df, "url", "verdict", "mined_rule") == expected
    )
    assert_conflicting_columns_preserved(classified_df)


def test_block_takes_precedence_for_list_rules_of_equal_length(spark):
    list_rules = [ListRule(ALLOW, "a.test", "/"), ListRule(BLOCK, "test", "/b/")]
    pages_df = table(
        spark,
        {"url": "string"},
        zip(["http://a.test/b/", "http://a.test/poker", "http://poker.a.test/"]),
    )
    classified_df = pages_df.select(
        "url", listed_verdict("url", list_rules)["rule"], seed_label("url", list_rules)
    )
    assert [row[1:] for row in collect_sorted_rows(classified_df)] == [
        ("test/b/", True),
        ("a.test/", False),
        ("a.test/", True),
    ]


def test_tokens_shared_by_all_blocked_urls_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"part{i}" for i in range(60))
    rows = [(f"https://farm.test/{path}/{n}", True) for n in range(20)] + [
        ("https://town.test/", False)
    ]
    pages_df = table(spark, LABELLED_SCHEMA, rows)
    classified_df = judge_urls(pages_df, mine_block_rules(pages_df))
    assert set(collect_sorted_rows(classified_df, "blocked", "verdict")) == {
        (True, BLOCK),
        (False, ALLOW),
    }


def test_mines_multi_token_rules_from_long_and_short_urls(spark):
    rng = Random(3)
    rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    for i in range(500):
        words = rng.sample("abcdefg", 3)
        is_blocked = {"a", "b"} <= set(words) or {"c", "d", "e"} <= set(words)
        if rng.random() < (0.7 if is_blocked else 0.1):
            words += rng.sample([f"tag{n}" for n in range(14)], 12)
        rows.append((f"https://test/{'/'.join(words)}#{i}", is_blocked))
        for size in (1, 2, 3):
            itemsets = list(
                combinations(
                    sorted(["host:test", *(f"path:{word}" for word in words)]), size
                )
            )
            total_counts.update(itemsets)
            blocked_counts.update(itemsets if is_blocked else ())
    min_support_count = 0.1 * sum(is_blocked for _, is_blocked in rows)
    candidates = [
        tokens
        for tokens, count in blocked_counts.items()
        if count >= min_support_count and count >= 0.95 * total_counts[tokens]
    ]
    minimal_itemsets = [
        tokens
        for tokens in candidates
        if not any(set(other) < set(tokens) for other in candidates)
    ]
    rules_df = mine_block_rules(table(spark, LABELLED_SCHEMA, rows), min_support=0.1)
    assert collect_sorted_rows(rules_df, "tokens", "support") == sorted(
        (list(tokens), blocked_counts[tokens]) for tokens in minimal_itemsets
    )
    assert {("path:a", "path:b"), ("path:c", "path:d", "path:e")} <= set(
        minimal_itemsets
    )
