"""Test BPE encoding and decoding for parity with the tokenizers library and for lossless round trips."""

from __future__ import annotations

import json
import os
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerolake.llm import bpe
from aerolake.llm.bpe_vocabulary import read_vocabulary
from tests.comparison import physical_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def vocabulary_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def generate_fuzz_strings() -> list[str]:
    """Generate random strings from edge-case characters and from arbitrary code points."""
    rng = Random(1)
    edge_case_chars = [*"aab  \n\t'slΣİ1!.\x1f\x85́　", "<|endoftext|>"]
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    return ["".join(rng.choices(edge_case_chars, k=30)) for _ in range(300)] + [
        "".join(map(chr, rng.choices(code_points, k=size))) + "̣x"
        for size in (1, 2, 40)
        for _ in range(200)
    ]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_token_ids_and_decoded_text_match_tokenizers_library(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *generate_fuzz_strings(),
        generate_prose(1, 50_000),
        "ab" * 20_000,
    ]
    vocabulary = read_vocabulary(vocabulary_file(name))
    reference_tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
    encoded_df = bpe.with_token_ids(make_documents(spark, texts), vocabulary)
    decoded_df = encoded_df.withColumn("decoded", bpe.decode("token_ids", vocabulary))
    for doc_id, token_ids, n_tokens, decoded_text in collect_sorted_rows(
        decoded_df, "doc_id", "token_ids", "n_tokens", "decoded"
    ):
        assert token_ids == reference_tokenizer.encode(
            texts[doc_id] or "", add_special_tokens=False
        ).ids and n_tokens == len(token_ids)
        assert decoded_text == reference_tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        assert name == WORD_LEVEL or decoded_text == (texts[doc_id] or "")


def test_pair_index_matches_naive_greedy_merge():
    rng = Random(2)
    merges = [(0, 0, 2), (0, 1, 3), (2, 2, 4), (3, 3, 5), (2, 0, 6), (1, 4, 7)]
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    symbols = [
        bpe.NO_SYMBOL,
        *rng.choices([0, 0, 0, 0, 1, 1, bpe.NO_SYMBOL], k=600),
        bpe.NO_SYMBOL,
    ]
    merged = bpe.PairIndex(np.array(symbols), np.array(merges)).merge_all()
    while candidates := [
        (ranks[pair], position)
        for position, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]:
        rank, position = min(candidates)
        symbols[position : position + 2] = [merges[rank][2]]
    assert merged[merged != bpe.NO_SYMBOL].tolist() == [
        symbol for symbol in symbols if symbol != bpe.NO_SYMBOL
    ]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    token_ids_df = spark.sql(
        "SELECT posexplode(array(NULL, array(), array(64, NULL, -5, 99999, 65), array(127))) AS (n, ids)"
    )
    decoded_df = token_ids_df.select(
        "n",
        bpe.decode("ids", read_vocabulary(vocabulary_file(BYTE_LEVEL))).alias("text"),
    )
    assert [text for _, text in collect_sorted_rows(decoded_df)] == ["", "", "ab", "�"]


def test_encoding_runs_once_without_shuffle_and_preserves_other_columns(spark):
    vocabulary = read_vocabulary(vocabulary_file(WORD_LEVEL))
    encoded_df = bpe.with_token_ids(
        with_conflicting_columns(make_documents(spark, [None])), vocabulary
    )
    plan = physical_plan(encoded_df.filter("n_tokens < 9"))
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
    assert collect_sorted_rows(encoded_df, "token_ids") == [([],)]
    assert_conflicting_columns_preserved(encoded_df)


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["model"].update(dropout=0.1),
        lambda config: config["model"]["merges"].reverse(),
        lambda config: config.update(normalizer={"type": "StripAccents"}),
        lambda config: config.update(pre_tokenizer={"type": "Whitespace"}),
    ],
)
def test_rejects_unsupported_options_that_affect_token_ids(tmp_path, change):
    config = json.loads(vocabulary_file(WORD_LEVEL).read_text(encoding="utf-8"))
    change(config)
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        read_vocabulary(tmp_path / "changed.json")
