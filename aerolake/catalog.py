"""Registry of built-in queries by name. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from aerolake.plans import replays
from aerolake.plans.airports import queries as airports
from aerolake.plans.detail import queries as detail
from aerolake.plans.ingest import queries as ingest
from aerolake.plans.learning import queries as learning
from aerolake.plans.marts import queries as marts
from aerolake.plans.quality import queries as quality
from aerolake.plans.serving import queries as serving
from aerolake.plans.tracks import queries as tracks
from aerolake.plans.traffic import queries as traffic
from aerolake.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        ingest,
        detail,
        marts,
        replays,
        serving,
        streaming,
        airports,
        tracks,
        traffic,
        quality,
        learning,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
