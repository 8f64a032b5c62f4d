"""Structured Streaming jobs.

Every ``start_*`` function returns a running query. ``interval`` is the micro-batch trigger interval; with
``None`` the query processes all available data and stops. A checkpoint is tied to its output tables: to restart
from scratch, use new paths for both.

Vehicle reports can arrive days late, and these jobs never drop late data. That rules out watermarks, without which
Spark's state store would grow unbounded, so the jobs persist their state in the lake instead. Tables with one row
per report are append-only (``logs``). Aggregate tables, which scale with the number of routes and vehicles rather
than message volume, are updated by overwriting the partitions affected by each micro-batch (``tables``).
"""
