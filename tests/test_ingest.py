"""Tests for ingesting snapshots and messages into staging. All corrupted documents are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from aerolake import schemas
from aerolake.functions.clock import utc
from aerolake.plans.ingest import messages, queries, snapshots
from aerolake.sources.snapshots import read_snapshots
from aerolake.streaming.ingest import (
    FLUSH_INTERVAL,
    alert_on_low_altitude,
    land_messages,
    publish_snapshots,
)
from tests.builders import NOON, airports, naive_datetime, table
from tests.comparison import (
    assert_tables_equal,
    run_reference_query,
    collect_as_arrow,
    collect_sorted_rows,
)

FULL_STATE_VECTOR = [
    "a1",
    "XAB101  ",
    "Freedonia",
    17.0,
    18,
    30.1,
    52.1,
    3200.5,
    True,
    180.25,
    90,
    -2.5,
    [7],
    1,
    "0421",
    False,
    0,
]
VALID_MESSAGE = {"icao24": "a1", "ingestion_ts": NOON.isoformat()}


def make_snapshots(spark, *state_lists: list):
    return table(
        spark,
        schemas.SNAPSHOT_SCHEMA,
        [
            (n, NOON, json.dumps({"states": states}))
            for n, states in enumerate(state_lists)
        ],
    )


def topic(spark, *values: dict | str | None, first_offset: int = 0):
    payloads = (
        json.dumps(value) if isinstance(value, dict) else value for value in values
    )
    return table(
        spark,
        schemas.MESSAGE_SCHEMA,
        [(n, None, payload, NOON) for n, payload in enumerate(payloads, first_offset)],
    )


def test_decodes_short_and_long_state_vectors(spark):
    decoded_df = snapshots.decode_snapshots(
        make_snapshots(
            spark, [[*FULL_STATE_VECTOR, "extra"], ["a2", "        ", None, "soon"], []]
        )
    )
    assert collect_sorted_rows(
        decoded_df,
        "vector_index",
        "icao24",
        "callsign",
        "time_position",
        "on_ground",
        "squawk",
    ) == [
        (0, "a1", "XAB101", 17, True, "0421"),
        (1, "a2", "", None, False, None),
        (2, None, None, None, False, None),
    ]


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_published_messages_match_decoded_reports(spark, folders, tables):
    published = collect_as_arrow(queries.publish_state_messages(spark, folders[tables]))
    assert_tables_equal(
        published.drop_columns(["msg_key", "msg_value"]),
        run_reference_query("decoded_reports", folders[tables]),
    )
    for row in published.to_pylist():
        fields = json.loads(row["msg_value"])
        fields["ingestion_ts"] = utc(fields["ingestion_ts"]).replace(tzinfo=None)
        assert (
            fields == {name: row[name] for name in schemas.REPORT_SCHEMA}
            and row["msg_key"] == row["icao24"]
        )


def test_bootstrap_loads_each_snapshot_once(spark, lake):
    assert (
        snapshots.bootstrap_snapshots(make_snapshots(spark, []), lake.staging) is None
    )
    assert (
        snapshots.bootstrap_snapshots(
            make_snapshots(spark, [FULL_STATE_VECTOR, FULL_STATE_VECTOR]), lake.staging
        ).rows
        == 2
    )
    assert (
        snapshots.bootstrap_snapshots(
            make_snapshots(spark, [FULL_STATE_VECTOR, FULL_STATE_VECTOR]), lake.staging
        )
        is None
    )
    assert (
        snapshots.bootstrap_snapshots(
            make_snapshots(
                spark, [FULL_STATE_VECTOR, FULL_STATE_VECTOR], [FULL_STATE_VECTOR]
            ),
            lake.staging,
        ).rows
        == 1
    )


def test_rejection_reason_is_first_failed_validation(spark):
    cases = [
        (None, "empty"),
        (" \t\n", "empty"),
        ("{bad", "malformed"),
        ("{} {}", "malformed"),
        ("[]", "not_object"),
        ({"ICAO24": "a1", "time_position": "x"}, "no_icao24"),
        ({"icao24": "a1", "time_position": True}, "bad_time_position"),
        (
            {"icao24": "a1", "time_position": "17.5", "ingestion_ts": "2024-02-01"},
            "bad_ingestion_ts",
        ),
    ]
    rejected_df = messages.get_rejected_messages(
        messages.parse_messages(
            topic(spark, *(value for value, _ in cases), VALID_MESSAGE)
        )
    )
    assert collect_sorted_rows(rejected_df, "msg_offset", "reason", "dropped") == [
        (n, case[1], n < 5) for n, case in enumerate(cases)
    ]


def test_invalid_value_is_nulled_without_affecting_other_fields(spark):
    overflow_message = '{"icao24": "a1", "velocity": 1e999, "time_position": 5}'
    overrides = [
        {"velocity": "NaN", "time_position": 5.9},
        {"velocity": "2.5", "time_position": 10**30},
        {"velocity": []},
    ]
    parsed_df = messages.parse_messages(
        topic(
            spark, overflow_message, *(VALID_MESSAGE | fields for fields in overrides)
        )
    )
    assert collect_sorted_rows(
        messages.coerce_states(parsed_df), "seq", "icao24", "velocity", "time_position"
    ) == [
        (0, "a1", None, 5),
        (1, "a1", None, 5),
        (2, "a1", 2.5, None),
        (3, "a1", None, None),
    ]


def generate_corrupted_copies(document: dict) -> list[str]:
    """Return every prefix of the serialized document, plus copies with random character mutations."""
    rng, text = Random(9), json.dumps(document)
    copies = [text[:end] for end in range(len(text) + 1)]
    for _ in range(3000):
        mutated = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(mutated) + 1)
            replacement = rng.choice(["", "null", "[]", *'{}[]",:\\ \t\x000.e-/é'])
            mutated = (
                mutated[:start]
                + replacement
                + mutated[start + rng.choice([0, 1, 1, 4]) :]
            )
        copies.append(mutated)
    return copies


def parse_json_or_error(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError as error:
        return error


def test_corrupted_message_rejections_match_strict_parser(spark):
    def get_expected_reason(payload: str) -> str | None:
        if isinstance(value := parse_json_or_error(payload), ValueError):
            return "malformed" if payload else "empty"
        return None if isinstance(value, dict) else "not_object"

    payloads = generate_corrupted_copies(
        VALID_MESSAGE | {"velocity": -1.5e2, "unknown": [{"a": "b\n"}, None, True]}
    )
    dropped_df = messages.get_rejected_messages(
        messages.parse_messages(topic(spark, *payloads))
    ).filter("dropped")
    assert dict(collect_sorted_rows(dropped_df, "msg_value", "reason")) == {
        payload: get_expected_reason(payload)
        for payload in payloads
        if get_expected_reason(payload)
    }


def test_corrupted_snapshot_vector_counts_match_strict_parser(spark):
    def count_expected_vectors(payload: str) -> int:
        states = (
            value.get("states")
            if isinstance(value := parse_json_or_error(payload), dict)
            else None
        )
        return (
            len(states)
            if isinstance(states, list)
            and all(isinstance(item, list) for item in states)
            else 0
        )

    payloads = generate_corrupted_copies(
        {"time": 1, "states": [["a1", None, 2.5, [7]], [], ["a2"]], "more": {}}
    )
    validated_df = snapshots.validate_snapshots(
        table(
            spark,
            schemas.SNAPSHOT_SCHEMA,
            [(n, NOON, payload) for n, payload in enumerate(payloads)],
        )
    )
    vector_counts = {
        payloads[snapshot_id]: count
        for snapshot_id, count in collect_sorted_rows(
            validated_df, "snapshot_id", "vectors"
        )
    }
    assert vector_counts == {
        payload: count_expected_vectors(payload) for payload in payloads
    }


def test_interrupted_batch_lands_exactly_once_after_bootstrap(spark, lake, monkeypatch):
    def run_landing_query():
        stream_df = lake.topic.read_stream(spark)
        land_messages(
            stream_df, lake.staging, lake.quarantine, lake.schedule("land")
        ).awaitTermination()

    snapshots.bootstrap_snapshots(
        make_snapshots(spark, [FULL_STATE_VECTOR]), lake.staging
    )
    topic(spark, VALID_MESSAGE, "{bad", first_offset=10).write.parquet(
        lake.topic.location
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(lake.quarantine, "append", None)
        run_landing_query()
    topic(spark, VALID_MESSAGE | {"velocity": "fast"}, first_offset=12).write.mode(
        "append"
    ).parquet(lake.topic.location)
    run_landing_query()
    run_landing_query()
    expected_seqs = (snapshots.BOOTSTRAP_SEQ_START, 10, 12)
    assert collect_sorted_rows(lake.staging.read(), "seq", "ingestion_ts") == [
        (seq, naive_datetime("12:00")) for seq in expected_seqs
    ]
    assert collect_sorted_rows(lake.quarantine.read(), "msg_offset", "reason") == [
        (11, "malformed")
    ]
    assert len(lake.staging.batches()) == 3


def measure_landing_cache_bytes(lake, monkeypatch) -> int:
    """Land new messages and return the peak bytes cached on executors between a batch's staging and quarantine writes."""

    def get_cached_rdd_sizes() -> dict[int, int]:
        storage_info = lake.spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {rdd.id(): rdd.memSize() + rdd.diskSize() for rdd in storage_info}

    existing_rdds = get_cached_rdd_sizes()
    original_append = lake.quarantine.append
    cached_bytes = []

    def measure_and_append(rows, label):
        cached_bytes.append(
            sum(
                size
                for rdd_id, size in get_cached_rdd_sizes().items()
                if rdd_id not in existing_rdds
            )
        )
        return original_append(rows, label)

    with monkeypatch.context() as patch:
        patch.setattr(lake.quarantine, "append", measure_and_append)
        stream_df = lake.topic.read_stream(lake.spark)
        land_messages(
            stream_df, lake.staging, lake.quarantine, lake.schedule("land")
        ).awaitTermination()
    return max(cached_bytes)


def topic_bytes(lake) -> int:
    return sum(
        file.stat().st_size for file in Path(lake.topic.location).glob("*.parquet")
    )


def test_landing_cache_stays_within_topic_size_for_published_snapshots(
    spark, lake, tmp_path, monkeypatch
):
    make_snapshots(
        spark, [[f"a{n}", *FULL_STATE_VECTOR[1:]] for n in range(5000)]
    ).write.parquet(str(tmp_path / "polls"))
    snapshots_df = read_snapshots(spark, tmp_path / "polls", streaming=True)
    publish_snapshots(
        snapshots_df, lake.topic, lake.schedule("publish")
    ).awaitTermination()
    assert measure_landing_cache_bytes(lake, monkeypatch) <= topic_bytes(lake)
    assert collect_sorted_rows(lake.staging.read(), "vector_index", "icao24") == [
        (n, f"a{n}") for n in range(5000)
    ]


def test_landing_cache_stays_within_topic_size_for_invalid_backlog_after_restart(
    spark, lake, monkeypatch
):
    topic(spark, VALID_MESSAGE).write.parquet(lake.topic.location)
    stream_df = lake.topic.read_stream(spark)
    land_messages(
        stream_df, lake.staging, lake.quarantine, lake.schedule("land")
    ).awaitTermination()
    null_ts_messages = [
        json.dumps(dict.fromkeys(schemas.REPORT_SCHEMA) | {"icao24": f"a{n}"})
        for n in range(5000)
    ]
    topic(spark, *null_ts_messages, first_offset=1).write.mode("append").parquet(
        lake.topic.location
    )
    assert measure_landing_cache_bytes(lake, monkeypatch) <= topic_bytes(lake)
    assert collect_sorted_rows(lake.staging.read(), "seq") == [
        (n,) for n in range(5001)
    ]
    assert collect_sorted_rows(
        lake.quarantine.read(), "msg_offset", "msg_value"
    ) == list(enumerate(null_ts_messages, 1))


def test_continuous_consumer_lands_messages_until_stopped(spark, lake):
    assert FLUSH_INTERVAL <= timedelta(seconds=30)
    topic(spark, VALID_MESSAGE).write.parquet(lake.topic.location)
    schedule = lake.schedule("land", timedelta(milliseconds=200))
    query = land_messages(
        lake.topic.read_stream(spark), lake.staging, lake.quarantine, schedule
    )
    try:
        query.processAllAvailable()
        topic(spark, VALID_MESSAGE, first_offset=1).write.mode("append").parquet(
            lake.topic.location
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(lake.staging.read(), "seq") == [(0,), (1,)]


def test_restart_does_not_duplicate_alerts(spark, lake):
    low_altitude_message = VALID_MESSAGE | {
        "latitude": "5",
        "longitude": 5,
        "baro_altitude": 120,
    }
    output_path = lake.stream_folder("alerts")
    airports_df = airports(spark, HUB=(52, 30))
    for first_offset in (0, 10):
        messages_df = topic(
            spark,
            low_altitude_message,
            "{bad",
            low_altitude_message | {"latitude": 52, "longitude": 30.6},
            first_offset=first_offset,
        )
        messages_df.write.mode("append").parquet(lake.topic.location)
        alert_on_low_altitude(
            lake.topic.read_stream(spark),
            airports_df,
            output_path,
            lake.schedule("alerts"),
        ).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "msg_offset", "callsign"
    ) == [(0, ""), (10, "")]
