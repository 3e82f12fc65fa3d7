"""Score text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on text labelled good and one on text labelled bad. A text compresses better with the
dictionary of the class it resembles. The size difference is normalised for length and calibrated into a probability.

Null and empty texts are scored as a difference of zero, texts are never truncated, and duplicate rows are preserved
with identical scores. Empty input yields empty output. Existing columns are kept, but ``score`` is overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from aerolake.functions.columns import ColumnOrName
from aerolake.llm.batches import arrow_batch_udf
from aerolake.llm.columns import to_utf8_bytes, with_struct_fields
from aerolake.llm.training import fit_sigmoid, training_sample
from aerolake.llm.words import let

MAX_TEXTS_PER_CLASS = 4_000

# Size and maximum number of the passages used to train a dictionary: up to 8 MiB per class.
PASSAGE_BYTES = 1024
MAX_PASSAGES = 8192

# In a long frame, the text's own history displaces the dictionary, so start a new frame for each block of this size.
BLOCK_BYTES = 2**14

# Hold out one in this many sampled texts for calibration, since training texts compress unrealistically well.
CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class CompressionModel:
    """Two size-bounded dictionaries and a linear map from their compression difference to log odds of good quality."""

    good: bytes
    bad: bytes
    level: int
    slope: float = 0.0
    intercept: float = 0.0

    def difference(self, text: ColumnOrName = "text") -> Column:
        """Return the bytes the good dictionary saves over the bad one, divided by the square root of the text length.

        Noise grows with that square root, so the result is equally reliable for short and long texts. Savings are
        summed over all blocks, so every part of the text has equal weight.
        """
        return arrow_batch_udf(self._differences, "double")(to_utf8_bytes(text))

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is good. An empty text is scored as a difference of zero."""
        return 1 / (1 + exp(-(self.slope * self.difference(text) + self.intercept)))

    def _differences(self, texts: pa.Array) -> pa.Array:
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                self.level,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in (self.good, self.bad)
        )

        def count_saved_bytes(text: bytes) -> int:
            blocks = (
                text[start : start + BLOCK_BYTES]
                for start in range(0, len(text), BLOCK_BYTES)
            )
            return sum(
                len(compress_bad(block)) - len(compress_good(block)) for block in blocks
            )

        return pa.array(
            [
                count_saved_bytes(text) / (len(text) + 1) ** 0.5
                for text in texts.to_pylist()
            ],
            pa.float64(),
        )


def train_compression_model(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "quality",
    max_per_class: int = MAX_TEXTS_PER_CLASS,
    dictionary_bytes: int = 2**18,
    level: int = 3,
    good_share: float | None = None,
) -> CompressionModel:
    """Train on texts whose ``label`` is 1 (good) or 0 (bad), using at most ``max_per_class`` distinct texts per class.

    Scores are calibrated to the class prior ``good_share``, by default the fraction of good texts in ``labelled_df``.
    Unlabelled rows are ignored. If only one class is present, it is always predicted; with none, every score is 0.5.
    """
    if good_share is None:
        good_share = labelled_df.agg(
            avg(col(label).cast("boolean").cast("int"))
        ).first()[0]
    sample_df = training_sample(labelled_df, text, label, max_per_class).withColumn(
        "good", col("label").cast("boolean")
    )
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_STRIDE)) == 0
    train_df, calibration_df = sample_df.where(~is_holdout), sample_df.where(is_holdout)
    if sample_df.select("good", is_holdout).distinct().count() < 4:
        train_df = calibration_df = sample_df

    good_dict, bad_dict = (
        _train_dictionary(train_df.where(condition), dictionary_bytes, level)
        for condition in ("good", "NOT good")
    )
    model = CompressionModel(good_dict, bad_dict, level)
    calibration_pdf = calibration_df.select(
        model.difference().alias("difference"), "good"
    ).toPandas()
    calibration_pdf = calibration_pdf.sort_values(["difference", "good"])
    is_good = calibration_pdf["good"].to_numpy(bool)
    slope, intercept = fit_sigmoid(
        calibration_pdf["difference"].to_numpy(float), is_good
    )
    if is_good.any() and not is_good.all():
        intercept += _log_odds(good_share) - _log_odds(is_good.mean())
    return replace(model, slope=slope, intercept=intercept)


def with_quality_score(
    docs: DataFrame, model: CompressionModel, text: str = "text"
) -> DataFrame:
    """Add a deterministic ``score`` computed over the full text. Null and empty texts are scored too."""
    return with_struct_fields(docs, struct(model.score(text).alias("score")))


def _train_dictionary(texts_df: DataFrame, size: int, level: int) -> bytes:
    """Train a dictionary on passages sampled throughout the texts. With too little data, use the raw passages."""

    def split_into_passages(content: Column) -> Column:
        starts = sequence(lit(1), greatest(length(content), lit(1)), lit(PASSAGE_BYTES))
        return transform(starts, lambda start: substring(content, start, PASSAGE_BYTES))

    shuffled_df = texts_df.select(
        explode(let(to_utf8_bytes("text"), split_into_passages)).alias("passage")
    ).orderBy(xxhash64("passage"))
    passages = [bytes(passage) for (passage,) in shuffled_df.take(MAX_PASSAGES)]
    try:
        return zstandard.train_dictionary(
            size, passages, k=200, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(passages)[:size]


def _log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
