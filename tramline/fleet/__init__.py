"""Vehicle-level analytics: runs, utilization and peer comparisons."""
