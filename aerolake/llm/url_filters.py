"""URL filtering with a manual allowlist/blocklist and association rules mined from labelled URLs.

An association rule is a set of URL tokens, such as ``host:casino`` with ``path:bonus``, that is frequent among blocked
URLs and rare among the others. Frequent itemsets are mined with FP-growth, except in URLs with many frequent tokens,
where they are counted level by level, as in Apriori.

Null and empty URLs match nothing, long URLs are not truncated, and duplicate rows are kept and get the same verdict.
Empty input produces no rules and no verdicts. Existing columns are replaced only if an output column has the same name.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    exists,
    explode,
    expr,
    forall,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from aerolake.functions.columns import ColumnOrName
from aerolake.llm.columns import to_valid_text, unique_column_name, with_struct_fields
from aerolake.llm.words import ascii_lower, let
from aerolake.operators.joins import broadcast_if_small, union_batches
from aerolake.session import materialize_iteration

ALLOW, BLOCK = "allow", "block"

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Keywords typical of gambling, drug, adult and advertising sites, used to bootstrap labels when none are available.
SEED_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
)

# FP-growth enumerates every subset of a frequent itemset, so longer baskets use level-wise counting. The rules are the same.
MAX_FP_GROWTH_TOKENS = 10


class ListRule(NamedTuple):
    """An allowlist or blocklist entry that applies ``verdict`` to a host and its subdomains under the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_tokens(url: ColumnOrName) -> Column:
    """Return the distinct alphanumeric tokens of a URL's host, path and query, each prefixed with its component."""

    def extract_tokens(group: int, prefix: str) -> Column:
        tokens = regexp_extract_all(
            lower(regexp_extract(to_valid_text(url), URL_PARTS_PATTERN, group)),
            lit(TOKEN_PATTERN),
            0,
        )
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(
            extract_tokens(1, "host"),
            extract_tokens(2, "path"),
            extract_tokens(3, "query"),
        )
    )


def listed_verdict(url: ColumnOrName, list_rules: Sequence[ListRule]) -> Column:
    """Return a struct of a URL's ``host`` and ``path``, the longest matching ``rule`` and its ``verdict``.

    A null URL, or one without ``://``, has an empty host and path. If no rule matches, rule and verdict are null.
    Block takes precedence between rules of equal length. The list is compiled into the query plan, so keep it small.
    """
    host, path = (
        regexp_extract(to_valid_text(url), URL_PARTS_PATTERN, group) for group in (1, 2)
    )
    sorted_rules = sorted(
        list_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )

    def build_verdict(rule: str | None, verdict: str | None) -> Column:
        return struct(
            lit(rule).cast("string").alias("rule"),
            lit(verdict).cast("string").alias("verdict"),
        )

    def apply_list_rules(parts: Column) -> Column:
        dotted_host = concat(lit("."), parts["host"])
        matches = [
            when(
                dotted_host.endswith(f".{host}") & parts["path"].startswith(path),
                build_verdict(host + path, verdict),
            )
            for verdict, host, path in sorted_rules
        ]
        best_match = coalesce(*matches, build_verdict(None, None))
        return let(
            best_match,
            lambda match: parts.withField("rule", match["rule"]).withField(
                "verdict", match["verdict"]
            ),
        )

    return let(
        struct(ascii_lower(host).alias("host"), path.alias("path")), apply_list_rules
    )


def seed_label(
    url: ColumnOrName, list_rules: Sequence[ListRule], words: Sequence[str] = SEED_WORDS
) -> Column:
    """Return a weak label: true if the URL is blocklisted or its host has a token in ``words``, otherwise false."""
    has_seed_word = exists(
        url_tokens(url), lambda token: token.isin([f"host:{word}" for word in words])
    )
    return has_seed_word | listed_verdict(url, list_rules)["verdict"].eqNullSafe(BLOCK)


def mine_block_rules(
    labelled_urls: DataFrame,
    url: str = "url",
    label: str = "blocked",
    min_support: float = 0.005,
    min_urls: int = 3,
    min_confidence: float = 0.95,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine the minimal sets of up to ``max_tokens`` ``tokens`` that predict a blocked URL.

    A rule's ``support`` is the number of blocked URLs it matches, which must reach both ``min_urls`` and the fraction
    ``min_support`` of blocked URLs. Its ``confidence`` is the fraction of matching labelled URLs that are blocked. A
    confidence below 1 must also exceed the base rate, or the rule would be uninformative. Duplicate URLs count once per
    label, and unlabelled rows are ignored. Input without labels produces no rules.
    """
    examples = labelled_urls.select(
        col(url).alias("url"), col(label).cast("boolean").alias("blocked")
    ).dropna()
    baskets = materialize_iteration(
        examples.distinct().withColumn("basket", url_tokens("url"))
    )
    n_blocked, n_allowed = baskets.agg(
        count_if("blocked"), count_if(~col("blocked"))
    ).first()
    min_count = max(min_urls, math.ceil(round(min_support * n_blocked, 6)), 1)
    is_informative = (col("sound") == 0) | (
        col("confidence") > n_blocked / max(n_blocked + n_allowed, 1)
    )
    is_frequent = col("support") >= min_count
    is_confident = (col("confidence") >= min_confidence) & is_informative
    metrics = [
        count_if("blocked").alias("support"),
        count_if(~col("blocked")).alias("sound"),
        avg(col("blocked").cast("int")).alias("confidence"),
    ]

    occurrences = baskets.select("url", "blocked", explode("basket").alias("token"))
    token_stats = materialize_iteration(
        occurrences.groupBy("token").agg(*metrics).filter(is_frequent)
    )

    def score_itemsets(itemsets: DataFrame) -> DataFrame:
        rarest_token = min_by("token", struct(expr("support + sound"), "token")).alias(
            "anchor"
        )
        itemset_tokens = itemsets.withColumn("token", explode("tokens")).join(
            token_stats, "token"
        )
        candidates = materialize_iteration(
            itemset_tokens.groupBy("tokens").agg(
                rarest_token, F.min("sound").alias("sound_alone")
            )
        )
        matched = _match_rules(baskets.select("basket", "blocked"), candidates)
        return materialize_iteration(
            matched.groupBy(*candidates.columns).agg(*metrics).filter(is_frequent)
        )

    # Prune tokens that are rules on their own, since they cannot be part of another minimal rule.
    candidate_tokens = occurrences.filter("blocked").join(
        broadcast_if_small(token_stats.filter(~is_confident).select("token")), "token"
    )
    pruned_baskets = materialize_iteration(
        candidate_tokens.groupBy("url")
        .agg(sort_array(collect_list("token")).alias("basket"))
        .drop("url")
    )
    is_short = size("basket") <= MAX_FP_GROWTH_TOKENS
    n_short, n_long = pruned_baskets.agg(
        count_if(is_short), count_if(~is_short)
    ).first()
    # A globally frequent itemset is also frequent among the short or the long baskets (Savasere et al., 1995).
    relative_support = (min_count - 0.5) / max(n_short + n_long, min_count)

    singletons = token_stats.withColumns(
        {"tokens": array("token"), "anchor": col("token")}
    )
    scored_itemsets = [singletons]
    if n_short:
        frequent_itemsets = (
            FPGrowth(itemsCol="basket", minSupport=relative_support)
            .fit(pruned_baskets.filter(is_short))
            .freqItemsets
        )
        frequent_itemsets = frequent_itemsets.filter(
            size("items").between(2, max_tokens)
        )
        scored_itemsets.append(
            score_itemsets(
                frequent_itemsets.select(sort_array("items").alias("tokens"))
            )
        )
    if n_long:
        long_baskets = materialize_iteration(
            pruned_baskets.filter(~is_short).groupBy("basket").count()
        )
        prefixes = singletons
        for _ in range(1, max_tokens):
            scored_itemsets.append(
                score_itemsets(
                    _extend_itemsets(
                        long_baskets,
                        prefixes.filter(~is_confident),
                        relative_support * n_long,
                    )
                )
            )
            # An itemset with as many false positives as one of its tokens alone cannot be part of a minimal rule.
            prefixes = scored_itemsets[-1].filter("sound < sound_alone")

    rules = (
        union_batches(*scored_itemsets)
        .filter(is_confident)
        .select("tokens", "anchor", "support", "confidence")
    )
    rules = materialize_iteration(rules.distinct())
    redundant_rules = _match_rules(
        rules.select(col("tokens").alias("basket")), rules
    ).filter("tokens <> basket")
    return materialize_iteration(
        rules.join(
            redundant_rules.select(col("basket").alias("tokens")), "tokens", "left_anti"
        )
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    list_rules: Sequence[ListRule] = (),
    url: str = "url",
) -> DataFrame:
    """Add the fields of :func:`listed_verdict`, plus the best matching ``mined_rule`` and its ``confidence``.

    List rules take precedence. Otherwise a URL is blocked if a mined rule matches and allowed if not, as are null and
    malformed URLs. URLs are deduplicated for matching. Mined rules are ranked by confidence, then support, then tokens.
    """
    match_column = unique_column_name(pages, "match")
    urls = (
        pages.select(col(url).alias("url"))
        .distinct()
        .withColumn("basket", url_tokens("url"))
    )
    best_rule = F.max(struct("confidence", "support", "tokens", "url")).alias(
        match_column
    )
    matched = materialize_iteration(
        _match_rules(urls, rules).groupBy("url").agg(best_rule).select(match_column)
    )

    mined_match = col(match_column)
    mined_verdict = when(mined_match.isNull(), ALLOW).otherwise(BLOCK)

    def merge_verdicts(list_match: Column) -> Column:
        return (
            list_match.withField(
                "verdict", coalesce(list_match["verdict"], mined_verdict)
            )
            .withField("mined_rule", array_join(mined_match["tokens"], " "))
            .withField("confidence", mined_match["confidence"])
        )

    joined = pages.join(
        broadcast_if_small(matched), col(url) == mined_match["url"], "left"
    )
    return with_struct_fields(
        joined, let(listed_verdict(url, list_rules), merge_verdicts)
    ).drop(match_column)


def _extend_itemsets(
    baskets: DataFrame, prefixes: DataFrame, min_count: float
) -> DataFrame:
    """Extend each prefix by one token that sorts after it, keeping itemsets whose total ``count`` reaches ``min_count``."""
    next_tokens = F.filter("basket", lambda token: token > element_at("tokens", -1))
    extensions = _match_rules(baskets, prefixes.select("tokens", "anchor")).select(
        "tokens", "count", explode(next_tokens).alias("next")
    )
    counts = extensions.groupBy(
        array_append("tokens", col("next")).alias("tokens")
    ).agg(F.sum("count").alias("urls"))
    return counts.filter(col("urls") >= min_count).select("tokens")


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``basket`` to every rule whose ``tokens`` are a subset of it.

    The join key is each rule's rarest token, ``anchor``, which acts as an inverted index to limit the candidate pairs.
    """
    candidates = baskets.withColumn("anchor", explode("basket")).join(
        broadcast_if_small(rules), "anchor"
    )
    return candidates.filter(
        forall("tokens", lambda token: array_contains("basket", token))
    )
