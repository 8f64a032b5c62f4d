"""Analysis of daily GTFS snapshots: change history, scheduled service and actual service delivery."""
