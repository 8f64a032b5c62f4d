"""Scheduled travel times from each feed's busiest stop to all other stops.

The search runs one round per ride (Delling, Pajor and Werneck, "Round-based public transit routing", 2012), for all
feeds and dates at once. Each round boards only at stops whose arrival time improved in the previous round, so each
earliest arrival is paired with the fewest rides that achieve it. Data is partitioned by stop and by trip, never by
feed or date alone.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tramline.functions.timekeys import HOUR
from tramline.schedule.timetable import DATED_TRIP_KEY, FEED_DAY_KEY
from tramline.session import cached, shuffled, repartition_evenly
from tramline.sources.scratch import materialize, materialize_with_count

_DATED_STOP_KEY = [*FEED_DAY_KEY, "stop_id"]


def compute_journey_times(
    timetable: DataFrame, start_seconds: int = 7 * HOUR, transfer_seconds: int = 120
) -> DataFrame:
    """Compute ``travel_seconds`` since the start time and ``rides`` per feed, date and stop (null if unreachable).

    The origin is the stop with the most stop times. ``timetable`` is scanned twice, so it should be materialized.
    """
    stop_times = timetable.select(
        *DATED_TRIP_KEY, "stop_sequence", "stop_id", "departure_seconds"
    )
    # Cache a partitioned, sorted copy per join key, so stop times are shuffled only twice across all rounds.
    with cached(_repartition_and_sort(stop_times, _DATED_STOP_KEY)) as by_stop, cached(
        _repartition_and_sort(stop_times, DATED_TRIP_KEY)
    ) as by_trip:
        stops = materialize(by_stop.groupBy(*_DATED_STOP_KEY).count(), "dated-stops")
        origins = stops.groupBy(*FEED_DAY_KEY).agg(
            expr("min_by(stop_id, struct(-count, stop_id)) AS origin_stop_id")
        )
        origins = materialize(origins, "origins")
        seed_exprs = (
            "origin_stop_id AS stop_id",
            f"{start_seconds} AS arrival",
            "0 AS rides",
        )
        arrivals = _compute_earliest_arrivals(
            origins.selectExpr(*FEED_DAY_KEY, *seed_exprs),
            by_stop,
            by_trip,
            transfer_seconds,
        )

    travel_seconds = (
        (col("arrival") - start_seconds).cast("bigint").alias("travel_seconds")
    )
    all_stops = stops.join(shuffled(origins), FEED_DAY_KEY).join(
        shuffled(arrivals), _DATED_STOP_KEY, "left"
    )
    return all_stops.select(*_DATED_STOP_KEY, "origin_stop_id", travel_seconds, "rides")


def _repartition_and_sort(stop_times: DataFrame, keys: list[str]) -> DataFrame:
    return repartition_evenly(stop_times, *keys).sortWithinPartitions(*keys)


def _compute_earliest_arrivals(
    arrivals: DataFrame, by_stop: DataFrame, by_trip: DataFrame, transfer_seconds: int
) -> DataFrame:
    for rides in count(1):
        ready_time = col("arrival") + (transfer_seconds if rides > 1 else 0)
        frontier = arrivals.where(col("rides") == rides - 1).select(
            *_DATED_STOP_KEY, ready_time.alias("ready")
        )
        candidates = arrivals.union(
            _expand_frontier(frontier, by_stop, by_trip).withColumn("rides", lit(rides))
        )
        earliest = candidates.groupBy(*_DATED_STOP_KEY).agg(
            F.min(struct("arrival", "rides")).alias("best")
        )
        arrivals, improved_count = materialize_with_count(
            earliest.select(*_DATED_STOP_KEY, "best.*"),
            "reached",
            col("rides") == rides,
        )
        if not improved_count:
            return arrivals


def _expand_frontier(
    frontier: DataFrame, by_stop: DataFrame, by_trip: DataFrame
) -> DataFrame:
    """Return each stop's earliest arrival that follows a feasible boarding of the same trip in sequence and time."""
    can_board = col("departure_seconds") >= col("ready")
    boardings = by_stop.join(shuffled(frontier), _DATED_STOP_KEY).where(can_board)
    boarding_columns = [*DATED_TRIP_KEY, "stop_sequence", "departure_seconds"]
    boardings = boardings.select(
        *(col(name).alias(f"boarded_{name}") for name in boarding_columns)
    )
    join_conditions = [
        *(col(key) == col(f"boarded_{key}") for key in DATED_TRIP_KEY),
        expr(
            "stop_sequence > boarded_stop_sequence AND departure_seconds >= boarded_departure_seconds"
        ),
    ]
    reachable = by_trip.join(shuffled(boardings), join_conditions, "left_semi")
    return reachable.groupBy(*_DATED_STOP_KEY).agg(
        F.min("departure_seconds").alias("arrival")
    )
