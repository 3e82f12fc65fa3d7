"""Storage layout of the data lake for one deployment."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import SparkSession

from aerolake.plans.detail.facts import FactTable
from aerolake.plans.detail.history import HistoryTable
from aerolake.plans.ingest.messages import QuarantineTable
from aerolake.plans.marts import traffic
from aerolake.plans.marts.store import MartStore
from aerolake.session import configure, new_scratch_path
from aerolake.sources.parts_table import PartialAggregateTable
from aerolake.sources.staging import StagingTable
from aerolake.sources.topics import FolderTopic
from aerolake.streaming.schedule import Schedule


class Lake:
    """All tables under one root, which may be any Hadoop URI. Tables are created on first write.

    The ``staging``, ``detail`` and ``marts`` layer locations can each be overridden, for example with another bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        staging: str | None = None,
        detail: str | None = None,
        marts: str | None = None,
    ):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self._staging = staging or f"{self.root}/staging"
        self._detail = detail or f"{self.root}/detail"
        self._marts = marts or f"{self.root}/marts"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @cached_property
    def topic(self) -> FolderTopic:
        """File-based raw topic, used when no broker is available."""
        return FolderTopic(f"{self.root}/topic")

    @cached_property
    def quarantine(self) -> QuarantineTable:
        """Quarantine table of rejected messages."""
        return QuarantineTable(self.spark, f"{self.root}/quarantine")

    @cached_property
    def staging(self) -> StagingTable:
        """Staging table of all ingested reports."""
        return StagingTable(self.spark, self._staging)

    @cached_property
    def facts(self) -> FactTable:
        """Fact table with one enriched report per aircraft and position time."""
        return FactTable(self.spark, f"{self._detail}/flight_states_fact")

    @cached_property
    def history(self) -> HistoryTable:
        """SCD Type 2 history of each aircraft's callsign and country."""
        return HistoryTable(self.spark, f"{self._detail}/aircraft_dim")

    @cached_property
    def marts(self) -> MartStore:
        """Store for the five data marts."""
        return MartStore(self.spark, self._marts)

    @cached_property
    def airport_visitors(self) -> PartialAggregateTable:
        """Distinct aircraft underlying each count in the airport mart."""
        return PartialAggregateTable(
            self.spark,
            f"{self._marts}/parts/airport_visitors",
            traffic.VISITOR_SCHEMA,
            traffic.AIRPORT_HOUR_KEY,
        )

    @cached_property
    def airline_parts(self) -> PartialAggregateTable:
        """Per-aircraft partial aggregates underlying each row of the airline mart."""
        return PartialAggregateTable(
            self.spark,
            f"{self._marts}/parts/airlines",
            traffic.AIRLINE_PARTIAL_SCHEMA,
            traffic.AIRLINE_DAY_KEY,
        )

    @property
    def export_progress(self) -> str:
        """Checkpoint location that tracks which batches have been exported to a database."""
        return f"{self.root}/checkpoints/export"

    def stream_folder(self, stream_name: str) -> str:
        """Return the directory for the named stream's own tables."""
        return f"{self.root}/streams/{stream_name}"

    def schedule(self, stream_name: str, interval: timedelta | None = None) -> Schedule:
        """Return the named stream's checkpoint and trigger settings. Without ``interval``, it stops once caught up."""
        return Schedule(f"{self.root}/checkpoints/{stream_name}", interval)
