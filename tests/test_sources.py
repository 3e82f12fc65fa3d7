"""Tests for lookup files, external files, landed snapshots and topics. All corrupt files here are synthetic."""

from __future__ import annotations

import json
import math
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from aerolake import schemas
from aerolake.functions.regions import RegionBox
from aerolake.plans.ingest.snapshots import bootstrap_snapshots, decode_snapshots
from aerolake.sources import dataset, foreign_files, lookups, topics
from aerolake.sources.foreign_files import read_external_files
from aerolake.sources.snapshots import read_snapshots
from tests import odd_tables
from tests.builders import NOON, make_arrow_table, naive_datetime, table
from tests.comparison import collect_sorted_rows


def test_airport_lookup_csv_round_trip(spark, tmp_path):
    edge_case_row = ("#01", "", "two\r\nlines", 0.1 + 0.2, -1e-7, "null")
    airports_df = table(
        spark, schemas.AIRPORT_SCHEMA, [*odd_tables.AIRPORTS, edge_case_row]
    )
    lookups.write_lookup_csv(airports_df, str(tmp_path / "airports"))
    assert collect_sorted_rows(
        lookups.read_airports(spark, tmp_path / "airports")
    ) == collect_sorted_rows(airports_df.fillna(""))


def test_missing_airport_lookup_warns_and_returns_no_rows(spark, tmp_path, caplog):
    assert (
        collect_sorted_rows(lookups.read_airports(spark, tmp_path / "absent.csv")) == []
    )
    assert "does not exist" in caplog.text


@pytest.mark.parametrize("latitude", ["north", "", "NaN"])
def test_non_numeric_coordinate_raises(spark, tmp_path, latitude):
    (tmp_path / "airports.csv").write_text(
        f"{','.join(schemas.AIRPORT_SCHEMA)}\nHUB,,Hub,{latitude},30,\n"
    )
    with pytest.raises(Exception, match="not a number|FAILED_READ_FILE"):
        lookups.read_airports(spark, tmp_path / "airports.csv").collect()


def test_regions_are_read_in_priority_order(spark, tmp_path):
    (tmp_path / "regions.csv").write_text(
        f"{','.join(schemas.REGION_BOX_SCHEMA)}\nWide,10,0,9,0,9\nNarrow,2,0,1,0,1\n"
    )
    assert lookups.read_regions(spark, tmp_path / "regions.csv") == [
        RegionBox("Narrow", 0, 1, 0, 1),
        RegionBox("Wide", 0, 9, 0, 9),
    ]
    with pytest.raises(FileNotFoundError):
        lookups.read_regions(spark, tmp_path / "absent.csv")


def test_external_files_with_schema_drift_keep_all_readable_rows(spark, tmp_path):
    columns_by_file = {
        "whole.parquet": {
            "icao24": ["a"],
            "time_position": [2**53 + 1],
            "ingestion_ts": [NOON.isoformat()],
        },
        "day=1/100% sure [x]/floats.parquet": {
            "icao24": ["b", "c"],
            "time_position": [17e8, math.nan],
        },
        "other/nanos.parquet": {
            "icao24": ["d"],
            "time_position": pa.nulls(1),
            "ingestion_ts": pa.array([NOON], pa.timestamp("ns", "UTC")),
        },
    }
    for name, columns in columns_by_file.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / name)
    (tmp_path / "other/empty.parquet").touch()
    (tmp_path / "cut.parquet").write_bytes(
        (tmp_path / "whole.parquet").read_bytes()[:-20]
    )

    states_df, unreadable_df = read_external_files(spark.newSession(), tmp_path)
    assert states_df.dtypes == list(schemas.STATE_SCHEMA.items())
    assert collect_sorted_rows(
        states_df, "icao24", "time_position", "ingestion_ts"
    ) == [
        ("a", 2**53 + 1, naive_datetime("12:00")),
        ("b", 1_700_000_000, None),
        ("c", None, None),
        ("d", None, naive_datetime("12:00")),
    ]
    assert len(set(collect_sorted_rows(states_df.dropna(subset="seq"), "seq"))) == 4
    assert [
        path.rpartition("/")[2] for path, _ in collect_sorted_rows(unreadable_df)
    ] == ["cut.parquet", "empty.parquet"]


def test_missing_or_empty_directory_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(read_external_files(spark, tmp_path / "absent").rows) == []
    )
    assert collect_sorted_rows(read_external_files(spark, tmp_path).rows) == []


def test_raw_responses_are_read_as_snapshots(spark, tmp_path):
    for poll_number in (1, 2):
        (tmp_path / f"{poll_number}.json").write_text(
            json.dumps({"states": [[f"a{poll_number}"], [f"b{poll_number}"]]}, indent=2)
        )
    decoded_df = decode_snapshots(read_snapshots(spark, tmp_path, raw=True))
    assert collect_sorted_rows(decoded_df, "icao24", "vector_index") == [
        ("a1", 0),
        ("a2", 0),
        ("b1", 1),
        ("b2", 1),
    ]
    assert len(set(collect_sorted_rows(decoded_df, "seq"))) == 4


def test_topic_uri_resolves_to_kafka_or_folder_topic():
    assert topics.open_topic("kafka://one:9092,two:9092/raw") == topics.KafkaTopic(
        "one:9092,two:9092", "raw"
    )
    assert topics.open_topic("s3a://bucket/topic") == topics.FolderTopic(
        "s3a://bucket/topic"
    )


def test_message_offsets_are_unique_across_kafka_partitions(spark):
    kafka_df = spark.createDataFrame(
        [(b"a", "é".encode(), 0, 5, NOON), (None, b"\xff", 1, 5, NOON)],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = topics.from_kafka_records(kafka_df)
    assert len(set(collect_sorted_rows(messages_df, "msg_offset"))) == 2
    assert collect_sorted_rows(topics.to_kafka_records(messages_df)) == [
        (None, "\ufffd".encode()),
        (b"a", "é".encode()),
    ]


def test_strict_read_raises_on_corrupt_file(spark, tmp_path):
    (tmp_path / "cut.parquet").write_bytes(b"PAR1")
    with pytest.raises(ValueError, match="unreadable"):
        read_external_files(spark, tmp_path, strict=True)


def test_read_timeout_fails_job_instead_of_skipping_file(spark, tmp_path, monkeypatch):
    def raise_timeout(uri: str):
        raise TimeoutError("timeout made by the test")

    pq.write_table(pa.table({"icao24": ["a"]}), tmp_path / "sound.parquet")
    monkeypatch.setattr(foreign_files, "_fetch", raise_timeout)
    with pytest.raises(Exception, match="timeout made by the test"):
        read_external_files(spark, tmp_path)


def test_raw_snapshots_with_same_filename_in_different_folders_are_distinct(
    spark, lake, tmp_path
):
    for day in ("monday", "tuesday"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "0001.json").write_text(json.dumps({"states": [[day]]}))
        bootstrap_snapshots(
            read_snapshots(spark, tmp_path / day, raw=True), lake.staging
        )
    assert collect_sorted_rows(lake.staging.read().selectExpr("icao24", "seq < 0")) == [
        ("monday", True),
        ("tuesday", True),
    ]


@pytest.mark.parametrize("streaming", [False, True])
@pytest.mark.parametrize(
    "path", ["state_messages.parquet", "state_messages.parquet/part-0.parquet"]
)
def test_large_message_file_is_split_into_bounded_partitions(
    spark, lake, tmp_path, monkeypatch, path, streaming
):
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    file_path = tmp_path / path
    offsets = range(100 * num_partitions)
    file_path.parent.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(
            schemas.MESSAGE_SCHEMA, [(offset, None, "{}", NOON) for offset in offsets]
        ),
        file_path,
    )
    monkeypatch.setattr(
        dataset, "SHARE_BYTES", file_path.stat().st_size // num_partitions
    )
    source = dataset.Dataset(spark, tmp_path)
    partition_assignments = []

    def record_partition_ids(messages_df, label=""):
        partition_assignments.extend(
            messages_df.select("msg_offset", spark_partition_id()).collect()
        )

    if streaming:
        lake.schedule("deal").start_batches(
            source.stream("state_messages"), record_partition_ids
        ).awaitTermination()
    else:
        record_partition_ids(source.table("state_messages"))
    assert sorted(offset for offset, _ in partition_assignments) == list(offsets)
    assert (
        max(Counter(partition_id for _, partition_id in partition_assignments).values())
        <= 100
    )
