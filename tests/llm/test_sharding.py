"""Test sharding by extendible hashing against a reference that splits buckets recursively."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64

from aerolake.llm import sharding
from aerolake.llm.sharding import assign_shards, write_shards
from aerolake.operators import joins
from tests.builders import table
from tests.comparison import physical_plan, collect_sorted_rows
from tests.llm.samples import (
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)

LIMIT = 1000


def reference_shard_assignments(
    rows: list[tuple[int, str, int]], prefix: str = ""
) -> dict[int, str]:
    rows = [row for row in rows if row[1].startswith(prefix)]
    if len(rows) < 2 or sum(size for *_, size in rows) <= LIMIT:
        return {doc_id: f"b{prefix}" for doc_id, *_ in rows}
    return reference_shard_assignments(
        rows, prefix + "0"
    ) | reference_shard_assignments(rows, prefix + "1")


@pytest.mark.parametrize(("bits_per_pass", "max_broadcast_rows"), [(20, 10**6), (4, 0)])
def test_only_oversized_buckets_split(
    spark, monkeypatch, bits_per_pass, max_broadcast_rows
):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits_per_pass)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    texts = ["é" * size for size in Random(1).choices([0, 5, 20, 60, 450], k=300)] + [
        None,
        "x" * 5000,
    ]
    docs = make_documents(spark, texts)
    hashed_rows = collect_sorted_rows(
        docs.select("doc_id", xxhash64("doc_id"), octet_length("text"))
    )
    expected = reference_shard_assignments(
        [
            (doc_id, f"{key_hash % 2**64:064b}", size or 0)
            for doc_id, key_hash, size in hashed_rows
        ]
    )
    assert (
        dict(collect_sorted_rows(assign_shards(docs, LIMIT), "doc_id", "shard"))
        == expected
    )
    assert len(set(map(len, expected.values()))) > 4


def test_adding_documents_only_splits_existing_shards(spark):
    before_df, after_df = (
        assign_shards(make_documents(spark, ["x" * 90] * count), LIMIT)
        for count in (100, 130)
    )
    new_assignments = dict(collect_sorted_rows(after_df, "doc_id", "shard"))
    assert all(
        new_assignments[doc_id].startswith(shard)
        for doc_id, shard in collect_sorted_rows(before_df, "doc_id", "shard")
    )


def test_hot_and_null_keys_use_overflow_pages_within_size_limit(spark):
    sizes = Random(2).choices([0, 30, 30, 200, 500, 501, 1500], k=240)
    docs = table(
        spark,
        TEXT_SCHEMA,
        [([7, None, n][n % 3], "x" * size) for n, size in enumerate(sizes)],
    )
    sharded_df = assign_shards(with_conflicting_columns(docs), LIMIT)
    shard_stats = collect_sorted_rows(
        sharded_df.groupBy("shard").agg(F.count("*"), F.sum(octet_length("text")))
    )
    assert all(size <= LIMIT or row_count == 1 for _, row_count, size in shard_stats)
    assert any("-" in name and row_count > 1 for name, row_count, _ in shard_stats)
    assert collect_sorted_rows(sharded_df, *TEXT_SCHEMA) == collect_sorted_rows(docs)
    assert_conflicting_columns_preserved(sharded_df)


def test_sharding_uses_native_operators_and_writes_all_rows(spark, corpora, tmp_path):
    docs = spark.read.parquet(f"{corpora['sample']}/documents.parquet")
    sharded_df = assign_shards(docs, 2**18)
    assert not [
        operator
        for operator in ("Python", "Arrow", "RDD", "hashpartitioning")
        if operator in physical_plan(sharded_df)
    ]
    assert collect_sorted_rows(
        write_shards(sharded_df, str(tmp_path / "shards"))
    ) == collect_sorted_rows(sharded_df)
    assert (
        len(list(tmp_path.glob("shards/shard=b*")))
        == sharded_df.select("shard").distinct().count()
        > 8
    )
    with pytest.raises(ValueError):
        assign_shards(docs, 0)
