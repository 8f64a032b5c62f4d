"""Data lake table schemas, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# One record of the message source, before its payload is parsed.
ENVELOPE_SCHEMA: Schema = {
    "message_id": "bigint",
    "broker_time": "timestamp",
    "value": "binary",
}

# Vehicle telemetry payload. ``timestamp`` is in epoch seconds, from the vehicle's own clock.
MESSAGE_SCHEMA: Schema = {
    "vehicle_id": "string",
    "route_id": "string",
    "timestamp": "bigint",
    "lat": "double",
    "lon": "double",
    "speed_kmh": "int",
    "delay_seconds": "int",
    "occupancy": "int",
}
REQUIRED_FIELDS = ("vehicle_id", "route_id", "timestamp", "lat", "lon")

RAW_TELEMETRY_SCHEMA: Schema = {
    **MESSAGE_SCHEMA,
    "event_time": "timestamp",
    "delay_status": "string",
    "ingest_time": "timestamp",
    "ingest_date": "string",
    "ingest_hour": "string",
}

DELAY_FACTS_SCHEMA: Schema = {
    "vehicle_id": "string",
    "route_id": "string",
    "event_time": "timestamp",
    "service_date": "date",
    "service_hour": "int",
    "delay_seconds": "int",
    "delay_status": "string",
    "is_delayed": "int",
    "speed_kmh": "int",
    "occupancy": "int",
    "ingestion_ts": "timestamp",
}

ROUTE_PERFORMANCE_SCHEMA: Schema = {
    "route_id": "string",
    "service_date": "string",
    "service_hour": "string",
    "total_observations": "bigint",
    "avg_delay_seconds": "double",
    "avg_speed_kmh": "double",
    "avg_occupancy": "double",
    "pct_on_time": "double",
    "pct_severe_delay": "double",
}

# A snapshot is one publisher's schedule as downloaded on one day.
SNAPSHOT_SCHEMA: Schema = {"feed_id": "string", "ingestion_date": "date"}

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# The curated GTFS tables. Each comes from ``<table>.txt``, and its first column is its key.
GTFS_TABLES: Mapping[str, Schema] = {
    "routes": {
        "route_id": "string",
        "agency_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_type": "int",
    },
    "stops": {
        "stop_id": "string",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
    },
    "trips": {
        "trip_id": "string",
        "route_id": "string",
        "service_id": "string",
        "direction_id": "int",
    },
    "calendar": {
        "service_id": "string",
        **dict.fromkeys(WEEKDAYS, "boolean"),
        "start_date": "date",
        "end_date": "date",
    },
}
GTFS_FILES: Mapping[str, Schema] = {
    f"{table}.txt": schema for table, schema in GTFS_TABLES.items()
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
