"""Marts built directly from staged reports, for analyses and replays that do not need a persisted detail layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from aerolake.functions.clock import RECENT_WINDOW, start_of_day
from aerolake.functions.regions import WORLD_REGIONS, Regions
from aerolake.plans.detail.facts import dedup_states, enrich_states
from aerolake.plans.marts import anomalies, runs, traffic
from aerolake.session import materialize
from aerolake.sources.dataset import Dataset


def load_recent_facts(dataset: Dataset, as_of: datetime) -> DataFrame:
    """Load the deduplicated facts in the lookback window of a live run at ``as_of``."""
    return runs.filter_recent_states(
        dedup_states(dataset.states, ingested_since=as_of - RECENT_WINDOW), as_of
    )


def prepare_rule_input(run_facts: DataFrame) -> DataFrame:
    """Materialize the anomaly rules' input columns so upstream deduplication runs only once."""
    return materialize(run_facts.select(*anomalies.RULE_INPUT_COLUMNS, "run_at"))


def load_latest_positions(dataset: Dataset, as_of: datetime) -> DataFrame:
    """Load and enrich the latest position of each aircraft that reported recently."""
    return enrich_states(
        traffic.latest_positions(load_recent_facts(dataset, as_of)), dataset.regions
    )


def build_airport_traffic(
    dataset: Dataset, as_of: datetime, since: datetime | None = None
) -> DataFrame:
    """Build the airport traffic mart. If ``since`` is set, only hours starting at or after it are complete."""
    return traffic.airport_traffic_hourly(
        dedup_states(dataset.states, happened_since=since), dataset.airports, as_of
    )


def build_airline_stats(
    dataset: Dataset, as_of: datetime, regions: Regions = WORLD_REGIONS
) -> DataFrame:
    """Build the airline stats mart for the date of ``as_of``."""
    facts = enrich_states(
        dedup_states(dataset.states, happened_since=start_of_day(as_of)), regions
    )
    return traffic.compute_airline_stats_daily(runs.filter_today_states(facts, as_of))


def replay_region_traffic(
    dataset: Dataset, first_run: datetime, last_run: datetime
) -> DataFrame:
    """Recompute the region mart rows for the scheduled runs from ``first_run`` through ``last_run``."""
    run_facts = runs.replay_recent(
        dedup_states(dataset.states, ingested_since=first_run - RECENT_WINDOW),
        first_run,
        last_run,
    )
    return traffic.compute_region_traffic(
        enrich_states(traffic.latest_positions(run_facts), dataset.regions)
    )


def replay_anomalies(
    dataset: Dataset, first_run: datetime, last_run: datetime
) -> DataFrame:
    """Recompute the anomaly mart rows for the scheduled runs from ``first_run`` through ``last_run``."""
    facts = dedup_states(dataset.states, ingested_since=first_run - RECENT_WINDOW)
    facts = materialize(facts.select(*anomalies.RULE_INPUT_COLUMNS, "ingestion_ts"))
    return anomalies.detect_flight_anomalies(
        runs.replay_recent(facts, first_run, last_run), dataset.airports
    )
