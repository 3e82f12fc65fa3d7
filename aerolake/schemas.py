"""Explicit schemas for every layer. Types are never inferred from data, which prevents schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

Schema = dict[str, str]
"""Ordered mapping of column names to SQL types."""

SNAPSHOT_SCHEMA: Schema = {
    "snapshot_id": "bigint",
    "fetched_at": "timestamp",
    "body": "string",
}

# The fields of a state vector in a snapshot, in the order the feed sends them.
STATE_VECTOR_SCHEMA: Schema = {
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "time_position": "bigint",
    "last_contact": "bigint",
    "longitude": "double",
    "latitude": "double",
    "baro_altitude": "double",
    "on_ground": "boolean",
    "velocity": "double",
    "true_track": "double",
    "vertical_rate": "double",
    "sensors": "array<int>",
    "geo_altitude": "double",
    "squawk": "string",
    "spi": "boolean",
    "position_source": "int",
}

# A decoded report: a state vector without ``sensors``, plus the poll timestamp.
REPORT_SCHEMA: Schema = {
    name: dtype for name, dtype in STATE_VECTOR_SCHEMA.items() if name != "sensors"
} | {"ingestion_ts": "timestamp"}

# A report's source snapshot and its index within that snapshot. Null for reports from other publishers.
LINEAGE_SCHEMA: Schema = {"snapshot_id": "bigint", "vector_index": "int"}

MESSAGE_SCHEMA: Schema = {
    "msg_offset": "bigint",
    "msg_key": "string",
    "msg_value": "string",
    "sent_at": "timestamp",
}

# ``seq`` is the arrival sequence number and the final tie-breaker. Rows with the same ``seq`` are duplicates.
STATE_SCHEMA: Schema = {"seq": "bigint"} | REPORT_SCHEMA

STAGED_SCHEMA: Schema = STATE_SCHEMA | {"sent_at": "timestamp"} | LINEAGE_SCHEMA

BASE_FACT_SCHEMA: Schema = {
    "seq": "bigint",
    "icao24": "string",
    "callsign": "string",
    "time_position": "bigint",
    "longitude": "double",
    "latitude": "double",
    "baro_altitude": "double",
    "velocity": "double",
    "true_track": "double",
    "vertical_rate": "double",
    "on_ground": "boolean",
    "ingestion_ts": "timestamp",
}

FACT_SCHEMA: Schema = {
    name: dtype for name, dtype in BASE_FACT_SCHEMA.items() if name != "ingestion_ts"
} | {
    "airline_code": "string",
    "region": "string",
    "ingestion_ts": "timestamp",
}

# The event time comes first because Spark sorts fastest when the leading key column has high cardinality.
FACT_KEY = ("time_position", "icao24")

# Sort key that orders reports by arrival. For polls with the same timestamp, the higher ``snapshot_id`` is later.
ARRIVAL_ORDER = ("ingestion_ts", "snapshot_id", "seq")

AIRCRAFT_VERSION_SCHEMA: Schema = {
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "boolean",
}

AIRPORT_SCHEMA: Schema = {
    "iata": "string",
    "icao": "string",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
    "country": "string",
}

AIRLINE_SCHEMA: Schema = {"icao_code": "string", "airline_name": "string"}

REGION_BOX_SCHEMA: Schema = {
    "region": "string",
    "priority": "bigint",
    "lat_min": "double",
    "lat_max": "double",
    "lon_min": "double",
    "lon_max": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def get_arrival_order_columns(reports: DataFrame) -> list[str]:
    """Return the :data:`ARRIVAL_ORDER` columns present in ``reports``."""
    return [name for name in ARRIVAL_ORDER if name in reports.columns]


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the schema's columns, in order. Missing columns are filled with nulls."""
    existing_columns = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return conform_to_schema(spark.range(1), schema).filter("false")
