"""Detect insults, including those obfuscated with spaces or extra characters.

A string-kernel SVM is trained on labelled sentences. Scores are max-pooled from words to sentences and from sentences
to texts, so a long text does not dilute an insult and clean words never add up to a toxic score. Labels do not identify
the offending word; training infers it (multiple-instance learning; Andrews et al., 2002).

Some insults also have benign uses, which become more likely as a text gets longer. If such an *ambiguous* word is the
only flagged word in a text, the score is the fraction of comparable training texts that are toxic.

Null and empty texts are non-toxic, texts are never truncated, and duplicate rows are kept and get the same score. Empty
input yields empty output. An existing ``score`` column is overwritten; all other columns are preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_and,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    sequence,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from aerolake.functions.columns import ColumnOrName
from aerolake.llm.batches import arrow_batch_udf
from aerolake.llm.columns import with_struct_fields
from aerolake.llm.spellings import WordBatch, parse_words, extract_raw_tokens
from aerolake.llm.string_kernel import (
    BIAS,
    KernelMachine,
    SubsequenceKernel,
    train_machine,
)
from aerolake.llm.training import fit_sigmoid, sigmoid, training_sample
from aerolake.session import materialize_iteration

SENTENCE_END_PATTERN = r"[.!?]\s|\n"

MAX_TEXTS_PER_CLASS = 5_000
MAX_WORDS_PER_FIT = 3_000
MAX_CUES = 20_000
MAX_FALSE_POSITIVES = 300

# A word on the edge of the margin scores 0.95 or 0.05.
SCORE_SLOPE = 3.0

# Initial word scores use character n-grams of these lengths, with additive smoothing of 5 pseudocounts per class.
CUE_LENGTHS = (4, 6)
CUE_SMOOTHING = 5.0

# A sentence inherits its text's toxic label if it has at least this fraction of the text's strongest evidence.
EVIDENCE_SHARE = 0.6

# Minimum kernel similarity for two words to count as forms of the same stem.
RELATED_WORD_SIMILARITY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity scorer. Its size is bounded by the number of landmarks, so it is shipped in the task closure.

    ``joinable`` lists insults that are detected even when split by spaces. ``false_alarms`` lists false positives:
    words that the SVM flags in clean training texts. These and similar words are treated as ambiguous. ``lone_odds``
    holds the slope and intercept that map the log of a text's distinct word count to its log odds of being toxic, for
    texts whose only flagged word is ambiguous.
    """

    machine: KernelMachine
    joinable: tuple[str, ...] = ()
    false_alarms: tuple[str, ...] = ()
    lone_odds: tuple[float, float] = (0.0, 0.0)

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return a score from 0 to 1, where 0.5 or more means toxic.

        A text without letters scores the same as a text of unknown words.
        """
        return arrow_batch_udf(self._scores, "double")(extract_raw_tokens(text))

    def worst_word(self, text: ColumnOrName = "text") -> Column:
        """Return a text's most toxic ``word``, in lowercase letters, and its ``margin``. Ties are broken by word."""
        return _most_toxic_word(text, self.machine.margins, self.joinable)

    def is_ambiguous(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the flagged words that are similar to a known false positive.

        A word whose margin exceeds that of every false positive is never ambiguous.
        """
        if not self.false_alarms:
            return np.zeros(len(words), bool)
        encoded = pc.dictionary_encode(words)
        false_positives = pa.array(self.false_alarms)
        margins = self.machine.margins(encoded.dictionary)
        ambiguous = (margins >= 0) & (
            margins <= self.machine.margins(false_positives).max()
        )
        similarity = self.machine.kernel.matrix(
            encoded.dictionary.filter(ambiguous), false_positives
        )
        ambiguous[ambiguous] = similarity.max(axis=1) >= RELATED_WORD_SIMILARITY
        return ambiguous[encoded.indices.to_numpy()]

    def _scores(self, texts: pa.ListArray) -> pa.Array:
        words = parse_words(texts).rejoined(self.joinable)
        margins = self.machine.margins(words.vocabulary)
        top_words = _most_toxic_word_per_text(words, margins)
        logits = SCORE_SLOPE * top_words.field("margin").to_numpy()
        for row in np.flatnonzero(self.is_ambiguous(top_words.field("word"))):
            if len(words.flagged(row, margins)) == 1:
                logits[row] = np.polyval(
                    self.lone_odds, np.log(len(words.distinct(row)))
                )
        return pa.array(sigmoid(logits))


def train_toxicity(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    max_per_class: int = MAX_TEXTS_PER_CLASS,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    n_landmarks: int = 600,
    cost: float = 3.0,
    n_refits: int = 2,
) -> ToxicityModel:
    """Train a toxicity model on sentences or longer texts whose ``label`` is 1 (toxic) or 0 (clean).

    At most ``max_per_class`` distinct texts per class are used, and unlabelled rows are ignored. In each of the
    ``n_refits`` iterations, Spark finds the most toxic word of every sentence and counts those words. The SVM is then
    refitted on a bounded subset: the likely insults and the hard negatives (the highest-scoring clean words). If either
    class is missing, the returned model classifies every text as non-toxic.
    """
    texts = training_sample(labelled, text, label, max_per_class)
    texts = texts.select("text", col("label").cast("boolean").alias("toxic"))
    sentences = materialize_iteration(label_sentences(texts))
    insults, negatives = _select_representative_words(sentences)
    if insults.empty or negatives.empty:
        return ToxicityModel(KernelMachine(kernel))

    def fit() -> ToxicityModel:
        examples = pd.concat(
            [insults, _augment_with_insertions(insults[: n_landmarks // 2]), negatives]
        )
        landmarks = pd.concat(
            [insults["word"][: n_landmarks // 2], negatives["word"]]
        ).unique()[:n_landmarks]
        costs = cost * examples["sentences"].to_numpy(float)
        words = pa.array(examples["word"])
        is_toxic = examples["toxic"].to_numpy(bool)
        return ToxicityModel(
            train_machine(kernel, words, is_toxic, costs, pa.array(landmarks))
        )

    # Track each clean word's highest margin across fits, so that earlier hard negatives remain landmarks.
    negatives = negatives.assign(margin=-np.inf)
    for _ in range(n_refits):
        insults, hard_negatives = _select_representative_words(
            _drop_ambiguous_sentences(
                with_struct_fields(sentences, fit().worst_word("sentence"))
            )
        )
        all_negatives = (
            pd.concat([hard_negatives, negatives])
            .groupby("word", as_index=False, sort=False)
            .max()
        )
        negatives = all_negatives.sort_values("margin", ascending=False, kind="stable")
    return _finalize_model(
        texts, fit().machine, pa.array(insults["word"][: n_landmarks // 2])
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a document-level toxicity ``score``. Null and empty texts are scored too, and equal texts score the same."""
    return with_struct_fields(docs, struct(model.score(text).alias("score")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    return docs.where(model.score(text) < threshold)


def label_sentences(texts: DataFrame) -> DataFrame:
    """Split labelled texts into deduplicated, labelled sentences.

    Each ``sentence`` has a ``toxic`` label, a count of ``copies`` and an initial estimate of its most toxic ``word``.
    In a toxic text, only the sentences with the strongest cues are labelled toxic; the rest are dropped. A sentence
    that occurs in any clean text is labelled clean everywhere, which handles boilerplate shared by both classes.
    """
    initial_margins = BIAS + _compute_cue_scores(texts)
    # Compute the ID in a separate projection. Otherwise every exploded sentence would carry its full text.
    split_texts = texts.select(
        "toxic",
        xxhash64("text").alias("text_id"),
        split("text", SENTENCE_END_PATTERN).alias("parts"),
    )
    sentences = split_texts.select(
        "toxic", "text_id", explode("parts").alias("sentence")
    )
    top_word = _most_toxic_word(
        "sentence",
        lambda words: initial_margins.reindex(
            words.to_pylist(), fill_value=BIAS
        ).to_numpy(),
    )
    aggregations = [
        bool_and("toxic").alias("toxic"),
        count("*").alias("copies"),
        F.min("text_id").alias("text_id"),
    ]
    return (
        _drop_ambiguous_sentences(with_struct_fields(sentences, top_word))
        .groupBy("sentence", "word", "margin")
        .agg(*aggregations)
    )


def _finalize_model(
    texts: DataFrame, svm: KernelMachine, insults: pa.Array
) -> ToxicityModel:
    """Derive false positives, joinable insults and calibration from the SVM's predictions on the full training texts.

    An insult is joinable if it lies outside the margin, is not ambiguous, and is not formed by adjacent words in any
    clean text.
    """
    confident_insults = insults.filter(svm.margins(insults) >= 1).cast(pa.string())

    def analyze_batch(batch: pa.ListArray) -> pa.StructArray:
        words = parse_words(batch)
        joined = words.rejoined(confident_insults.to_pylist())
        margins = svm.margins(words.vocabulary)

        def analyze_text(row: int) -> tuple[int, list[str], list[str]]:
            original_ids = words.distinct(row)
            joined_ids = joined.distinct(row)
            id_lists = (
                words.flagged(row, margins),
                joined_ids[joined_ids >= len(margins)],
            )
            return len(original_ids), *(
                joined.vocabulary.take(word_ids).to_pylist() for word_ids in id_lists
            )

        fields = {
            "n_words": pa.int64(),
            "flagged": pa.list_(pa.string()),
            "joined": pa.list_(pa.string()),
        }
        return pa.array(map(analyze_text, range(len(batch))), pa.struct(fields))

    analyze_udf = arrow_batch_udf(
        analyze_batch, "n_words bigint, flagged array<string>, joined array<string>"
    )
    predictions = materialize_iteration(
        with_struct_fields(texts, analyze_udf(extract_raw_tokens("text"))).drop("text")
    )

    def get_top_clean_words(array_col: str, limit: int) -> tuple[str, ...]:
        counts = (
            predictions.where("NOT toxic")
            .select(explode(array_col).alias("word"))
            .groupBy("word")
            .count()
        )
        return tuple(
            word for word, _ in counts.orderBy(desc("count"), "word").take(limit)
        )

    model = ToxicityModel(
        svm, false_alarms=get_top_clean_words("flagged", MAX_FALSE_POSITIVES)
    )
    joinable = set(
        confident_insults.filter(~model.is_ambiguous(confident_insults)).to_pylist()
    ) - set(get_top_clean_words("joined", len(confident_insults)))
    single_hits = (
        predictions.where("size(flagged) = 1")
        .selectExpr("flagged[0] AS word", "n_words", "toxic")
        .toArrow()
    )
    single_hits = (
        single_hits.filter(model.is_ambiguous(single_hits["word"].combine_chunks()))
        .to_pandas()
        .sort_values(["n_words", "toxic"])
    )
    calibration = fit_sigmoid(
        np.log(single_hits["n_words"].to_numpy(float)),
        single_hits["toxic"].to_numpy(bool),
    )
    return replace(model, joinable=tuple(sorted(joinable)), lone_odds=calibration)


def _drop_ambiguous_sentences(sentences: DataFrame) -> DataFrame:
    """Drop sentences of a toxic text whose margin is far below that of the text's highest-scoring sentence."""
    max_margin = F.max("margin").over(Window.partitionBy("text_id"))
    threshold = least(BIAS + EVIDENCE_SHARE * (max_margin - BIAS), lit(1.0))
    return (
        sentences.withColumn("needed", threshold)
        .where("NOT toxic OR margin > needed")
        .drop("needed")
    )


def _compute_cue_scores(texts: DataFrame) -> pd.Series:
    """Return the top words by cue score: the highest toxic-to-clean log odds ratio among a word's character n-grams.

    A word counts once per distinct preceding word, so duplicate texts and long repetitions do not inflate the counts.
    """

    def with_previous_word(word: Column, index: Column) -> Column:
        return struct(
            word.alias("word"), xxhash64(get("words", index - 1)).alias("before")
        )

    normalized = array_remove(
        arrow_batch_udf(_normalized_words_per_text, "array<string>")(
            extract_raw_tokens("text")
        ),
        "",
    )
    bigrams = texts.select("toxic", normalized.alias("words")).select(
        "toxic", inline(transform("words", with_previous_word))
    )
    class_counts = [
        count_if("toxic").alias("in_toxic"),
        count_if(~col("toxic")).alias("in_clean"),
    ]
    word_counts = materialize_iteration(
        bigrams.distinct().groupBy("word").agg(*class_counts)
    )
    toxic_total, clean_total = word_counts.agg(
        F.sum("in_toxic"), F.sum("in_clean")
    ).first()

    padded = concat(lit("^"), "word", lit("$"))
    starts = sequence(lit(1), greatest(length("word") + 3 - min(CUE_LENGTHS), lit(1)))
    word_ngrams = transform(
        starts, lambda start: array(*(substring(padded, start, n) for n in CUE_LENGTHS))
    )
    ngrams = word_counts.withColumn(
        "run", explode(array_distinct(flatten(word_ngrams)))
    )
    expected = F.sum("in_clean") * ((toxic_total or 1) / (clean_total or 1))
    log_odds = ngrams.groupBy("run").agg(
        log((F.sum("in_toxic") + CUE_SMOOTHING) / (expected + CUE_SMOOTHING)).alias(
            "cue"
        )
    )
    top_ngrams = broadcast(log_odds.orderBy(desc("cue"), "run").limit(MAX_CUES))
    word_scores = (
        ngrams.join(top_ngrams, "run").groupBy("word").agg(F.max("cue").alias("cue"))
    )
    return pd.Series(
        dict(word_scores.orderBy(desc("cue"), "word").take(MAX_CUES)), dtype=float
    )


def _select_representative_words(
    sentences: DataFrame,
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the words that most often represent toxic sentences, and the highest-margin words of clean sentences."""
    aggregations = [F.sum("copies").alias("sentences"), F.max("margin").alias("margin")]
    word_stats = materialize_iteration(
        sentences.where("word <> ''").groupBy("toxic", "word").agg(*aggregations)
    )

    def get_top_words(condition: str, order_col: str) -> pd.DataFrame:
        return (
            word_stats.where(condition)
            .orderBy(desc(order_col), "word")
            .limit(MAX_WORDS_PER_FIT)
            .toPandas()
        )

    return get_top_words("toxic", "sentences"), get_top_words("NOT toxic", "margin")


def _augment_with_insertions(insults: pd.DataFrame) -> pd.DataFrame:
    """Generate variants of each insult with a filler character at each interior position, for robustness to insertions.

    The variants of an insult have a combined sample weight of half the original's.
    """
    variants = insults["word"].map(
        lambda word: [f"{word[:i]}_{word[i:]}" for i in range(1, max(len(word), 2))]
    )
    return insults.assign(
        word=variants, sentences=insults["sentences"] / variants.map(len) / 2
    ).explode("word")


def _most_toxic_word(
    text: ColumnOrName,
    margin_fn: Callable[[pa.Array], np.ndarray],
    joinable: Sequence[str] = (),
) -> Column:
    """Return the highest ``margin`` in a text and its ``word``. Each distinct word is scored once per batch."""

    def find_top_words(texts: pa.ListArray) -> pa.StructArray:
        words = parse_words(texts).rejoined(joinable)
        return _most_toxic_word_per_text(words, margin_fn(words.vocabulary))

    return arrow_batch_udf(find_top_words, "margin double, word string")(
        extract_raw_tokens(text)
    )


def _most_toxic_word_per_text(words: WordBatch, margins: np.ndarray) -> pa.StructArray:
    scored = pa.StructArray.from_arrays([margins, words.vocabulary], ["margin", "word"])
    order = pc.sort_indices(
        scored, [("margin", "ascending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(order)[words.numbers]
    has_words = np.diff(words.offsets) > 0
    top_word_ids = np.zeros(len(has_words), np.int64)
    top_word_ids[has_words] = order[
        np.maximum.reduceat(ranks, words.offsets[:-1][has_words])
    ]
    return scored.take(pa.array(top_word_ids, mask=~has_words)).fill_null(
        {"margin": BIAS, "word": ""}
    )


def _normalized_words_per_text(texts: pa.ListArray) -> pa.ListArray:
    words = parse_words(texts)
    return pa.ListArray.from_arrays(
        words.offsets.astype(np.int32), words.vocabulary.take(words.numbers)
    )
