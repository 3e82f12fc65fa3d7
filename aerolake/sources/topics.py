"""The raw topic, backed by either Kafka or a directory of Parquet files. Both backends return the same schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, shiftleft
from pyspark.sql.streaming import DataStreamWriter

from aerolake import schemas
from aerolake.schemas import conform_to_schema, to_ddl
from aerolake.session import configure
from aerolake.sources.dataset import stream_files
from aerolake.sources.files import Folder

TOPIC_SCHEMA = schemas.MESSAGE_SCHEMA | schemas.LINEAGE_SCHEMA

KAFKA_SCHEME = "kafka://"
KAFKA_PARTITION_BITS = 16


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. The producer assigns offsets, and the file sink's log ensures exactly-once delivery."""

    location: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return configure(spark).read.schema(to_ddl(TOPIC_SCHEMA)).parquet(self.location)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, from the earliest on the first run. A consumer may start before any producer."""
        Folder(spark, self.location).make()
        return stream_files(spark, self.location, TOPIC_SCHEMA)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes messages to this topic."""
        return (
            conform_to_schema(messages_df, TOPIC_SCHEMA)
            .writeStream.format("parquet")
            .option("path", self.location)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the brokers."""
        return from_kafka_records(
            configure(spark).read.format("kafka").options(**self._subscription()).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, from the earliest offsets on the first run."""
        return from_kafka_records(
            configure(spark)
            .readStream.format("kafka")
            .options(**self._subscription())
            .load()
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes messages to this topic."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.linger.ms": "50",
        }
        return (
            to_kafka_records(messages_df).writeStream.format("kafka").options(**options)
        )

    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Return a :class:`KafkaTopic` for ``kafka://host:port/name``, or a :class:`FolderTopic` for any other address."""
    if address.startswith(KAFKA_SCHEME):
        servers, _, topic_name = address.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaTopic(servers, topic_name)
    return FolderTopic(address)


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the binary ``key`` and ``value`` columns that the Kafka sink expects."""
    return messages_df.selectExpr(
        "binary(msg_key) AS key", "binary(msg_value) AS value"
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Offsets repeat across partitions, so the partition is packed into the low bits."""
    messages_df = records_df.select(
        (shiftleft("offset", KAFKA_PARTITION_BITS) + col("partition")).alias(
            "msg_offset"
        ),
        make_valid_utf8(col("key").cast("string")).alias("msg_key"),
        make_valid_utf8(col("value").cast("string")).alias("msg_value"),
        col("timestamp").alias("sent_at"),
    )
    return conform_to_schema(messages_df, TOPIC_SCHEMA)
