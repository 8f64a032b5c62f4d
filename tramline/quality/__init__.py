"""Data quality checks for the lake's inputs: messages, raw telemetry and schedule snapshots."""
