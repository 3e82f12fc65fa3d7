"""Rule-based quality filtering that compiles a table of thresholds into a single projection of built-in functions.

The measures follow published web corpus filters (Rae et al., 2021). No shuffles or Python UDFs are needed.

All counts are 0 for null and empty texts, texts are not truncated, and bounds are inclusive. Duplicate rows are kept,
empty input produces empty output, and input columns are overwritten only if they share a name with an output column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from aerolake.functions.columns import ColumnOrName
from aerolake.llm.columns import to_valid_text, with_struct_fields
from aerolake.llm.words import WORD_PATTERN, let, shingles, words

REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was with as be on by are this have from "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine "
    "de la le et les en un une du que est pour qui dans par sur avec "
    "el y los del las por se con una su no para"
).split()

MAX_THRESHOLDS = 256


class Threshold(NamedTuple):
    """Inclusive bounds on a ``measure``. Texts with fewer than ``from_words`` words are exempt."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None
    from_words: int = 0


# Measure -> (numerator, denominator). Plain counts have no denominator, and a ratio with a zero denominator is 0.
MEASURES: dict[str, tuple[str, str | None]] = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

BASE_THRESHOLDS = (
    Threshold("n_words", minimum=10),
    Threshold("repeat_word_ratio", maximum=0.2),
)

WEB_THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", minimum=2, maximum=12),
    Threshold("symbol_ratio", maximum=0.1),
    Threshold("stop_word_ratio", minimum=0.05, from_words=50),
    Threshold("capital_ratio", maximum=0.4),
    Threshold("duplicate_line_ratio", maximum=0.5),
    Threshold("bullet_line_ratio", maximum=0.9),
    Threshold("ellipsis_line_ratio", maximum=0.3),
)


def read_thresholds(table: DataFrame) -> list[Threshold]:
    """Load rules from a DataFrame with the columns of :class:`Threshold`. A null bound means unbounded."""
    rows = (
        table.select(*Threshold._fields)
        .fillna(0, "from_words")
        .take(MAX_THRESHOLDS + 1)
    )
    if len(rows) > MAX_THRESHOLDS:
        raise ValueError(f"A threshold table may have at most {MAX_THRESHOLDS} rows")
    return [Threshold(*row) for row in rows]


def compile_rules(
    text: ColumnOrName,
    thresholds: Sequence[Threshold] = WEB_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Build a struct column with the text's counts, its ``failed_rules`` in rule order, and a ``kept`` flag.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated 5-gram. All counts are 0 for null or empty text.
    """
    if unknown := {rule.measure for rule in thresholds} - MEASURES.keys():
        raise ValueError(
            f"Unknown measures {sorted(unknown, key=str)}; there are {list(MEASURES)}"
        )

    def apply_rules(counts: Column) -> Column:
        failures = array(
            *(when(_violates_rule(rule, counts), rule.measure) for rule in thresholds)
        )
        failed_rules = array_compact(failures.cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    def evaluate_text(valid_text: Column) -> Column:
        lines = F.filter(split(valid_text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        tokenized = struct(words(valid_text).alias("words"), lines.alias("lines"))
        return let(
            let(
                tokenized,
                lambda doc: _text_counts(
                    valid_text, doc["words"], doc["lines"], stop_words
                ),
            ),
            apply_rules,
        )

    return let(to_valid_text(text), evaluate_text)


def with_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = WEB_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the fields of :func:`compile_rules`. Rules apply per row, so duplicates are kept and get the same result."""
    return with_struct_fields(docs, compile_rules(text, thresholds, stop_words))


def filter_by_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = WEB_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass every rule. Null and empty texts fail the default minimum word count."""
    return docs.filter(compile_rules(text, thresholds, stop_words)["kept"])


def _violates_rule(rule: Threshold, counts: Column) -> Column:
    numerator, denominator = MEASURES[rule.measure]
    value = (
        counts[numerator] / greatest(counts[denominator], lit(1))
        if denominator
        else counts[numerator]
    )
    minimum, maximum = (
        lit(bound).cast("double") for bound in (rule.minimum, rule.maximum)
    )
    return (counts["n_words"] >= rule.from_words) & (
        (value < minimum) | (value > maximum)
    )


def _text_counts(
    text: Column, tokens: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_matching(items: Column, condition: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, condition))

    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": count_matching(
            tokens, lambda word: lower(word).isin(*stop_words)
        ),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching(
            lines, lambda line: line.rlike(BULLET_LINE_PATTERN)
        ),
        "n_ellipsis_lines": count_matching(
            lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN)
        ),
    }
    return struct(*(value.cast("bigint").alias(name) for name, value in counts.items()))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, keeping the cost O(n log n)."""

    def count_covered_words(starts: Column) -> Column:
        # Count each n-gram only up to the start of the next. For the last one the gap is null, which ``least`` ignores.
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return item["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(
            transform(F.filter(sorted_ngrams, is_duplicate), lambda item: item["start"])
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(let(sort_array(indexed), find_repeat_starts), count_covered_words),
        ).otherwise(0)

    return let(shingles(tokens, REPEAT_WINDOW), count_from_ngrams)
