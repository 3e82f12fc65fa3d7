"""Selection of the input facts for each run of the mart job.

Each function returns one row per fact and run that includes it, tagged with ``run_at``. The marts group by that
column, so the same code handles a single live run or replays any number of past runs in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, sequence

from aerolake.functions import clock
from aerolake.functions.clock import RECENT_WINDOW, REFRESH_INTERVAL, instant


def filter_recent_states(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Select a live run's facts: those ingested since 15 minutes before ``as_of``, with no upper bound."""
    return _explode_runs(
        facts.filter(col("ingestion_ts") >= instant(as_of - RECENT_WINDOW)), [as_of]
    )


def filter_today_states(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Select a live run's facts: those with an event time since the start of its day, including future-dated ones."""
    return _explode_runs(
        facts.filter(clock.is_event_since(clock.start_of_day(as_of))), [as_of]
    )


def replay_recent(
    facts: DataFrame,
    first_run: datetime | None = None,
    last_run: datetime | None = None,
) -> DataFrame:
    """Select facts ingested in the 15 minutes up to each scheduled run from ``first_run`` through ``last_run``."""
    ingestion_ts = col("ingestion_ts")
    earliest_run = clock.first_refresh_time()
    latest_run = clock.floor_time(ingestion_ts + RECENT_WINDOW, REFRESH_INTERVAL)
    run_facts = facts.withColumn(
        "run_at", explode(sequence(earliest_run, latest_run, lit(REFRESH_INTERVAL)))
    )
    if first_run is not None:
        run_facts = run_facts.filter(
            (ingestion_ts >= instant(first_run - RECENT_WINDOW))
            & (col("run_at") >= instant(first_run))
        )
    if last_run is not None:
        run_facts = run_facts.filter(
            (ingestion_ts <= instant(last_run)) & (col("run_at") <= instant(last_run))
        )
    return run_facts


def replay_today(facts: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Select the facts ingested by each run time whose event time is at or after the start of that run's day."""
    run_at = col("run_at")
    is_since_midnight = clock.event_time() >= clock.floor_time(run_at, clock.DAY)
    return _explode_runs(facts, run_times).filter(
        is_since_midnight & (col("ingestion_ts") <= run_at)
    )


def _explode_runs(facts: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Add ``run_at`` via explode, even for one run: a literal would be optimized out of join and window keys."""
    return facts.withColumn("run_at", explode(array(*map(instant, run_times))))
