"""Entry points that build marts from a directory of input tables and run dashboard, analytical and SQL queries."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from aerolake.functions.clock import HOUR
from aerolake.functions.sql import register_functions
from aerolake.operators.joins import union_batches
from aerolake.plans.lake import Lake
from aerolake.plans.marts import anomalies, staged, traffic
from aerolake.plans.marts.store import (
    AIRLINE_STATS,
    AIRPORT_TRAFFIC,
    ANOMALIES,
    FLIGHTS_CURRENT,
    REGION_TRAFFIC,
    MartBuilders,
    MartStore,
)
from aerolake.plans.serving import adhoc, dashboard, questions
from aerolake.plans.serving.dashboard import (
    ANOMALY_COUNT_LOOKBACK,
    ANOMALY_LIST_LOOKBACK,
    TOP_AIRPORTS_LOOKBACK,
)
from aerolake.session import materialize
from aerolake.sources.dataset import DEFAULT_AS_OF, Dataset

# Sample input for the SQL interface: two statements are rejected, one fails and two succeed.
SAMPLE_STATEMENTS = (
    "DROP TABLE mart_region_traffic_current",
    "WITH t AS (SELECT * FROM mart_region_traffic_current) INSERT INTO mart_region_traffic_current SELECT * FROM t",
    "SELECT nothing FROM nowhere",
    "SELECT airport_iata AS label, unique_aircraft AS n FROM mart_airport_traffic_hourly ORDER BY n DESC, label",
    "  with t as (select region as label, aircraft_count as n from mart_region_traffic_current)"
    " select * from t order by label",
)

RESULT_SCHEMA = pa.schema(
    {
        "statement_no": pa.int32(),
        "row_no": pa.int32(),
        "status": pa.string(),
        "label": pa.string(),
        "n": pa.int64(),
        "message": pa.string(),
    }
)

DISTANCES_BY_REGION_AND_AIRLINE_SQL = """
    SELECT region, airline_code, count(*) AS reports, avg(km) AS mean_km, max(km) AS max_km
    FROM (
        SELECT classify_region(latitude, longitude) AS region,
               airline_code(callsign) AS airline_code,
               haversine_km(latitude, longitude, 0, 0) AS km
        FROM {reports}
    )
    GROUP BY region, airline_code
"""


def hourly_traffic(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return hourly counts of aircraft near airports over the full history."""
    return dashboard.hourly_traffic(
        staged.build_airport_traffic(Dataset(spark, data_dir), as_of)
    )


def total_aircraft(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the aircraft total across regions after the last hour's runs, with and without stale counts."""
    mart = staged.replay_region_traffic(Dataset(spark, data_dir), as_of - HOUR, as_of)
    return dashboard.total_aircraft(mart, as_of)


def region_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank regions by aircraft count after the last hour's runs."""
    return dashboard.region_ranking(
        staged.replay_region_traffic(Dataset(spark, data_dir), as_of - HOUR, as_of)
    )


def anomaly_count(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the anomalies detected by the last hour's runs."""
    mart = staged.replay_anomalies(
        Dataset(spark, data_dir), as_of - ANOMALY_COUNT_LOOKBACK, as_of
    )
    return dashboard.anomaly_count(mart, as_of)


def anomalies_last_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return all anomalies detected by the last hour's runs."""
    mart = staged.replay_anomalies(
        Dataset(spark, data_dir), as_of - ANOMALY_COUNT_LOOKBACK, as_of
    )
    return dashboard.get_recent_anomalies(mart, as_of)


def latest_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 50 most recent anomalies from the last 24 hours."""
    mart = staged.replay_anomalies(
        Dataset(spark, data_dir), as_of - ANOMALY_LIST_LOOKBACK, as_of
    )
    return dashboard.latest_anomalies(mart, as_of)


def top_airports(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 15 busiest airports over the last six hours."""
    mart = staged.build_airport_traffic(
        Dataset(spark, data_dir), as_of, since=as_of - TOP_AIRPORTS_LOOKBACK
    )
    return dashboard.top_airports(mart, as_of)


def top_airlines(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return today's top 20 airlines by aircraft count."""
    dataset = Dataset(spark, data_dir)
    return dashboard.top_airlines(
        staged.build_airline_stats(dataset, as_of, dataset.regions), as_of
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write the marts with their recent runs, refresh all panels, and return their row counts and control totals."""
    dataset = Dataset(spark, data_dir)
    marts = _stored(
        spark,
        {
            AIRPORT_TRAFFIC: lambda: staged.build_airport_traffic(dataset, as_of),
            AIRLINE_STATS: lambda: staged.build_airline_stats(
                dataset, as_of, dataset.regions
            ),
            REGION_TRAFFIC: lambda: staged.replay_region_traffic(
                dataset, as_of - HOUR, as_of
            ),
            ANOMALIES: lambda: staged.replay_anomalies(
                dataset, as_of - ANOMALY_LIST_LOOKBACK, as_of
            ),
        },
    )
    control_totals = {
        "hourly_traffic": F.sum("aircraft"),
        "total_aircraft": F.sum("total"),
        "anomaly_count": F.sum("anomalies"),
        "top_airports": F.sum("aircraft_hours"),
        "region_ranking": F.sum("aircraft_count"),
        "top_airlines": F.sum("flight_count"),
        "latest_anomalies": count_distinct("icao24"),
    }
    summaries = (
        df.agg(
            lit(panel).alias("panel"),
            count("*").alias("row_count"),
            control_totals[panel].alias("total"),
        )
        for panel, df in dashboard.refresh_dashboard(marts, as_of).items()
    )
    return union_batches(*summaries).fillna(0)


def busiest_airport_now(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the airport with the most aircraft in the latest hour with traffic."""
    dataset = Dataset(spark, data_dir)
    last_hour = as_of.replace(minute=0, second=0, microsecond=0) - HOUR
    recent_df = materialize(
        questions.get_busiest_airport(
            staged.build_airport_traffic(dataset, as_of, since=last_hour), as_of
        )
    )
    # Fall back to a full history scan only if there has been no traffic since the start of the previous hour.
    return (
        questions.get_busiest_airport(
            staged.build_airport_traffic(dataset, as_of), as_of
        )
        if recent_df.isEmpty()
        else recent_df
    )


def aircraft_in_region(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    region: str = "Europe",
) -> DataFrame:
    """Count the aircraft currently in ``region``."""
    return questions.count_aircraft_in_region(
        staged.load_latest_positions(Dataset(spark, data_dir), as_of), region
    )


def top_airlines_named(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return today's top five airlines by aircraft count, with their names."""
    dataset = Dataset(spark, data_dir)
    return questions.get_top_airlines_with_names(
        staged.build_airline_stats(dataset, as_of), dataset.airlines, as_of
    )


def compare_airline_speed(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Compare today's average speeds for the named airlines, or for all airlines in the lookup table."""
    dataset = Dataset(spark, data_dir)
    return questions.compare_airline_speed(
        staged.build_airline_stats(dataset, as_of), dataset.airlines, as_of, names
    )


def airline_altitude(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    name: str | None = None,
) -> DataFrame:
    """Return today's average altitude for the named airline, or for each airline in the lookup table."""
    dataset = Dataset(spark, data_dir)
    return questions.get_airline_altitude(
        staged.build_airline_stats(dataset, as_of), dataset.airlines, as_of, name
    )


def list_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write and register the five marts, then return the columns, types, keys and row counts of their SQL views."""
    dataset = Dataset(spark, data_dir)
    positions = staged.load_latest_positions(dataset, as_of)
    builders = {
        FLIGHTS_CURRENT: lambda: traffic.build_flights_current(
            positions, dataset.table("aircraft_dim")
        ),
        AIRPORT_TRAFFIC: lambda: staged.build_airport_traffic(dataset, as_of),
        AIRLINE_STATS: lambda: staged.build_airline_stats(
            dataset, as_of, dataset.regions
        ),
        REGION_TRAFFIC: lambda: traffic.compute_region_traffic(positions),
        ANOMALIES: lambda: anomalies.detect_flight_anomalies(
            staged.prepare_rule_input(staged.load_recent_facts(dataset, as_of)),
            dataset.airports,
        ),
    }
    adhoc.register_mart_views(_stored(spark, builders))
    return adhoc.list_tables(spark)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    statements: Sequence[str] = SAMPLE_STATEMENTS,
) -> DataFrame:
    """Run statements that select ``label`` and ``n`` from the airport and region marts; return rows or errors."""
    dataset = Dataset(spark, data_dir)
    builders = {
        AIRPORT_TRAFFIC: lambda: staged.build_airport_traffic(dataset, as_of),
        REGION_TRAFFIC: lambda: traffic.compute_region_traffic(
            staged.load_latest_positions(dataset, as_of)
        ),
    }
    adhoc.register_mart_views(_stored(spark, builders), builders)
    results = []
    for statement_no, statement in enumerate(statements, start=1):
        response = json.loads(adhoc.run_sql(spark, statement))
        if isinstance(response, dict):
            results.append(
                {
                    "statement_no": statement_no,
                    "row_no": 0,
                    "status": "error",
                    "message": response["error"],
                }
            )
        else:
            results += [
                {"statement_no": statement_no, "row_no": n, "status": "ok", **row}
                for n, row in enumerate(response, 1)
            ]
    return spark.createDataFrame(pa.Table.from_pylist(results, RESULT_SCHEMA))


def sql_domain_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the airline, region and distance rules as SQL functions, and apply them to every staged report."""
    dataset = Dataset(spark, data_dir)
    register_functions(spark, dataset.regions)
    return spark.sql(DISTANCES_BY_REGION_AND_AIRLINE_SQL, reports=dataset.states)


def _stored(spark: SparkSession, builders: MartBuilders) -> MartStore:
    """Create a scratch mart store populated from ``builders``."""
    marts = Lake.scratch(spark).marts
    marts.upsert(builders)
    return marts
