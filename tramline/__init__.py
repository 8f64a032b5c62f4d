"""Public-transit telemetry and GTFS schedule analytics on Apache Spark."""

__version__ = "0.1.0"
