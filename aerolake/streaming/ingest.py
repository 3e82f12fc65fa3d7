"""Ingestion streams: snapshots to the raw topic, and the raw topic to staging and to alerts."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aerolake.plans.ingest.messages import (
    QuarantineTable,
    coerce_states,
    parse_messages,
    get_rejected_messages,
)
from aerolake.plans.ingest.snapshots import decode_snapshots, to_messages
from aerolake.plans.marts.anomalies import filter_remote_low_altitude
from aerolake.sources.staging import StagingTable
from aerolake.sources.topics import Topic
from aerolake.streaming.schedule import Schedule

log = logging.getLogger(__name__)

# Trigger interval for these streams when they run continuously.
FLUSH_INTERVAL = timedelta(seconds=30)

ALERT_SCHEMA = {
    "msg_offset": "bigint",
    "icao24": "string",
    "callsign": "string",
    "time_position": "bigint",
    "latitude": "double",
    "longitude": "double",
    "baro_altitude": "double",
}


def publish_snapshots(
    snapshots: DataFrame, topic: Topic, schedule: Schedule
) -> StreamingQuery:
    """Publish one message per report in a stream of snapshots, skipping malformed and empty snapshots."""
    return schedule.start(topic.writer(to_messages(decode_snapshots(snapshots))))


def land_messages(
    messages: DataFrame,
    staging: StagingTable,
    quarantine: QuarantineTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Write each well-formed message to staging exactly once and quarantine invalid messages.

    Both writes read and parse the batch separately, so the query's progress metrics count input rows twice.
    The batch is not cached because each task's messages would form one text block many times the size of the source files.
    """

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        parsed = parse_messages(batch_df)
        staging.append(coerce_states(parsed), batch_label)
        if quarantined := quarantine.append(get_rejected_messages(parsed), batch_label):
            log.warning(
                "%d faulty messages are in %s",
                quarantined.rows,
                quarantine.folder / quarantined.folder,
            )

    return schedule.start_batches(messages, write_batch)


def alert_on_low_altitude(
    messages: DataFrame, airports: DataFrame, output_path: str, schedule: Schedule
) -> StreamingQuery:
    """Append an alert to ``output_path`` for every message from a low-flying aircraft far from any airport.

    The query is stateless and has no shuffle, so an alert is emitted within one trigger of its message.
    """
    reports = coerce_states(parse_messages(messages)).dropna(subset="icao24")
    alerts = filter_remote_low_altitude(
        reports.fillna({"on_ground": False, "callsign": ""}), airports
    ).select(*ALERT_SCHEMA)
    return schedule.start(
        alerts.writeStream.format("parquet").option("path", output_path)
    )
