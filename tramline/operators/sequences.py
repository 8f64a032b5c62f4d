"""Time series windowing and sessionization for vehicles or any other key.

A *point* is a row with a ``timestamp`` in epoch seconds that is unique within its key. Partitioning a window
by key alone would put a hot key's entire history in one task. These operators partition by key and day instead,
which bounds partition size by the seconds in a day, while keeping results exact across day boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    get,
    greatest,
    lag,
    least,
    max_by,
    min_by,
    sequence,
    sort_array,
    timestamp_seconds,
    when,
)

from tramline.functions.geo import distance_m
from tramline.functions.timekeys import DAY, epoch_period_index
from tramline.operators.ranking import select_max_per_key

# A vehicle in service reports at least this often. A longer gap splits its track.
MAX_REPORT_GAP_SECONDS = 300
MAX_DRIVING_SPEED_KMH = 150

# Maps each column to the aggregate function used when merging spans, e.g. ``{"points": F.sum}``.
Combiners = Mapping[str, Callable[[str], Column]]


def deduplicate_vehicle_points(observations: DataFrame, *order_cols: str) -> DataFrame:
    """Keep one point per vehicle and second, resolving duplicates and conflicts by the highest ``order_cols``."""
    return select_max_per_key(observations, ["vehicle_id", "timestamp"], order_cols)


def with_time_window_columns(
    points: DataFrame,
    keys: Sequence[str],
    columns: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add columns computed over each key's points in time order.

    ``columns`` receives the ordered window. Points near midnight are replicated to the adjacent day, so the
    window always includes the points up to ``before`` seconds earlier and ``after`` seconds later. It may
    also include points outside that range, which the expressions must ignore.
    """
    timestamp = col("timestamp")
    days = sequence(
        epoch_period_index(timestamp - after, DAY),
        epoch_period_index(timestamp + before, DAY),
    )
    window = Window.partitionBy(*keys, "_day").orderBy("timestamp")
    return (
        points.withColumn("_day", explode(days))
        .withColumns(columns(window))
        .where(col("_day") == epoch_period_index(timestamp, DAY))
        .drop("_day")
    )


def find_session_starts(
    events: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Return each key's distinct timestamps with no earlier event within ``max_gap`` seconds. Duplicates are allowed.

    Timestamps are collected into a set per key and day, so a single shuffle both deduplicates and sorts them.
    """
    timestamp = col("timestamp")
    days = sequence(
        epoch_period_index(timestamp, DAY), epoch_period_index(timestamp + max_gap, DAY)
    )
    by_day = events.withColumn("_day", explode(days)).groupBy(*keys, "_day")
    daily_timestamps = by_day.agg(sort_array(collect_set(timestamp)).alias("_seconds"))

    def is_session_start(event_time: Column, index: Column) -> Column:
        follows_gap = (index == 0) | (event_time - get("_seconds", index - 1) > max_gap)
        return follows_gap & (epoch_period_index(event_time, DAY) == col("_day"))

    return daily_timestamps.select(
        *keys, explode(F.filter("_seconds", is_session_start)).alias("timestamp")
    )


def legs(
    points: DataFrame,
    lag_cols: Sequence[str],
    keys: Sequence[str] = ("vehicle_id",),
    max_gap: int = MAX_REPORT_GAP_SECONDS,
) -> DataFrame:
    """Return the points that have a previous point with the same key within ``max_gap`` seconds.

    Adds ``gap_seconds`` and, for each of ``lag_cols``, the previous point's value as ``previous_<column>``.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        previous = {
            f"previous_{column}": lag(column).over(window) for column in lag_cols
        }
        return {**previous, "gap_seconds": seconds_since_previous(window)}

    return with_time_window_columns(
        points, keys, build_lag_columns, before=max_gap
    ).where(col("gap_seconds") <= max_gap)


def build_driven_legs(points: DataFrame, lag_cols: Sequence[str] = ()) -> DataFrame:
    """Build :func:`legs` between positions, adding ``length_m`` and an ``is_jump`` flag for implausible speeds."""
    speed_kmh = col("length_m") / col("gap_seconds") * 3.6
    return (
        legs(points, ["lat", "lon", *lag_cols])
        .withColumn(
            "length_m", distance_m("previous_lat", "previous_lon", "lat", "lon")
        )
        .withColumn("is_jump", speed_kmh > MAX_DRIVING_SPEED_KMH)
    )


def seconds_since_previous(window: WindowSpec) -> Column:
    return col("timestamp") - lag("timestamp").over(window)


def sessionize(
    points: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    combiners: Combiners,
    constant_cols: Sequence[str] = (),
    opens: str | None = None,
) -> DataFrame:
    """Group each key's consecutive points into sessions, with gaps up to ``max_gap`` and equal ``constant_cols``.

    Returns the keys, ``constant_cols``, ``start_second``, ``end_second`` and the aggregated columns. Sessions are
    built per day, then the few near midnight are merged, so a session can span any number of days.
    A point where the ``opens`` column is true always starts a new session.
    """
    if opens:
        combiners = {**combiners, opens: earliest}
    timestamp = col("timestamp")
    spans = points.withColumns(
        {
            "start_second": timestamp,
            "end_second": timestamp,
            "_day": epoch_period_index(timestamp, DAY),
        }
    )

    def continues_session(window: WindowSpec) -> Column:
        condition = (col("start_second") - lag("end_second").over(window)) <= max_gap
        for column in constant_cols:
            condition &= col(column).eqNullSafe(lag(column).over(window))
        return condition & ~col(opens).eqNullSafe(True) if opens else condition

    def continues_from_earlier_day(window: WindowSpec) -> Column:
        return continues_session(window) & (lag("_day").over(window) < col("_day"))

    daily_sessions = _merge_consecutive_spans(
        spans, [*keys, "_day"], constant_cols, continues_session, combiners
    )
    day_start = col("_day") * DAY
    is_interior = (col("start_second") - max_gap >= day_start) & (
        col("end_second") + max_gap < day_start + DAY
    )
    # Sessions near midnight share their key's null ``_lane`` so they can be merged. The rest stay partitioned by day.
    bucketed_sessions = daily_sessions.withColumn(
        "_lane", when(is_interior, col("_day"))
    )
    return _merge_consecutive_spans(
        bucketed_sessions,
        [*keys, "_lane"],
        constant_cols,
        continues_from_earlier_day,
        combiners,
    ).drop("_lane")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, combiners: Combiners
) -> DataFrame:
    """Merge each key's spans that overlap or lie within ``max_gap``. The caller must bound the span count per key."""

    def is_within_gap(window: WindowSpec) -> Column:
        max_previous_end = F.max("end_second").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return col("start_second") - max_previous_end <= max_gap

    return _merge_consecutive_spans(spans, keys, (), is_within_gap, combiners)


def split_intervals_by_period(intervals: DataFrame, period_seconds: int) -> DataFrame:
    """Split each half-open interval [``from_second``, ``until_second``) into one row per clock ``period``."""
    start = col("from_second")
    end = col("until_second")
    periods = sequence(
        epoch_period_index(start, period_seconds),
        epoch_period_index(end - 1, period_seconds),
    )
    period_start = col("period") * period_seconds
    return intervals.withColumn("period", explode(periods)).withColumns(
        {
            "from_second": greatest(start, period_start),
            "until_second": least(end, period_start + period_seconds),
        }
    )


def earliest(column: str) -> Column:
    """Aggregate ``column`` to its value in the first span."""
    return min_by(column, "start_second")


def latest(column: str) -> Column:
    """Aggregate ``column`` to its value in the last span."""
    return max_by(column, "end_second")


def span_times() -> list[Column]:
    """Return a span's bounds as the timestamp columns ``start_time`` and ``end_time``."""
    return [
        timestamp_seconds(f"{bound}_second").alias(f"{bound}_time")
        for bound in ("start", "end")
    ]


def _merge_consecutive_spans(
    spans: DataFrame,
    keys: Sequence[str],
    constant_cols: Sequence[str],
    should_merge: Callable[[WindowSpec], Column],
    combiners: Combiners,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start_second")
    combiners = {"start_second": F.min, "end_second": F.max, **combiners}
    return (
        spans.withColumn("_opens", when(should_merge(window), 0).otherwise(1))
        .withColumn("_number", F.sum("_opens").over(window))
        .groupBy(*keys, "_number", *constant_cols)
        .agg(
            *(agg_func(column).alias(column) for column, agg_func in combiners.items())
        )
        .drop("_number")
    )
