"""Tests for the dated timetable, journey times and run-to-trip matching."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, count

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql_definition
from tests.rows import at, collect_dicts, make_df, report, second
from tramline.fleet.queries import chronic_delay_trips, vehicle_runs
from tramline.fleet.trips import summarize_trip_lateness
from tramline.functions.timekeys import DAY, HOUR
from tramline.schedule.queries import dated_timetable, timetable_journey_times
from tramline.schedule.timetable import build_timetable
from tramline.schemas import WEEKDAYS


def make_daily_timetable(
    spark,
    departures: dict[str, str],
    time_zones: dict[str, str | None],
    first_date: date,
    last_date: date,
):
    """Build a timetable in which every feed in ``time_zones`` has the same daily single-stop trips."""
    snapshots = [
        {"feed_id": feed, "ingestion_date": day, "line_no": 2}
        for feed in time_zones
        for day in {first_date, last_date}
    ]
    service = {
        "service_id": "daily",
        "start_date": "20240101",
        "end_date": "20991231",
        **dict.fromkeys(WEEKDAYS, "1"),
    }
    trip_rows = [
        {
            **snapshot,
            **service,
            "route_id": "route_1",
            "trip_id": trip,
            "departure_time": time,
        }
        for snapshot in snapshots
        for trip, time in departures.items()
    ]
    return build_timetable(
        make_df(spark, "feed_trips", trip_rows),
        make_df(spark, "feed_calendar", trip_rows),
        make_df(
            spark,
            "feed_stop_times",
            [{**row, "stop_id": "1", "stop_sequence": "0"} for row in trip_rows],
        ),
        make_df(
            spark,
            "feed_time_zones",
            [{"feed_id": feed, "time_zone": zone} for feed, zone in time_zones.items()],
        ),
    )


def test_stop_times_are_relative_to_noon_minus_12_hours_in_feed_time_zone(spark):
    # DST ends in North America on this date, so GTFS times are measured from 01:00 rather than midnight.
    day = date(2024, 11, 3)
    pacific_departure = "2024-11-03 08:30"
    expected = {
        "America/St_Johns": "2024-11-03 04:00",
        "Asia/Kolkata": "2024-11-02 19:00",
        "EST": "2024-11-03 05:30",
    }
    expected |= dict.fromkeys(
        [None, "town time", "america/toronto", "+01:00", "JST", "SystemV/EST5"],
        pacific_departure,
    )
    timetable_df = make_daily_timetable(
        spark, {"owl": "0:30:00"}, {str(zone): zone for zone in expected}, day, day
    )
    assert {
        row["feed_id"]: row["departs_at"] for row in collect_dicts(timetable_df)
    } == {str(z): at(t) for z, t in expected.items()}


@pytest.mark.concurrent
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_journey_times_match_brute_force_search(spark, data_dirs, data):
    trips_by_feed_date = defaultdict(lambda: defaultdict(list))
    expected = set()
    for stop_time in (
        run_sql_definition(dated_timetable, data_dirs[data])
        .sort_by("stop_sequence")
        .to_pylist()
    ):
        trips = trips_by_feed_date[stop_time["feed_id"], stop_time["service_date"]]
        trips[stop_time["trip_id"]].append(
            (stop_time["stop_id"], stop_time["departure_seconds"])
        )
    for feed_date, trips in trips_by_feed_date.items():
        stop_counts = Counter(
            stop for stop_times in trips.values() for stop, _ in stop_times
        )
        origin = min(stop_counts, key=lambda stop: (-stop_counts[stop], stop))
        all_rides = [
            ride
            for stop_times in trips.values()
            for ride in combinations(stop_times, 2)
        ]
        best = {origin: (7 * HOUR, 0)}
        for ride_count in count(1):
            previous_best = dict(best)
            for (from_stop, departs_at), (to_stop, arrives_at) in all_rides:
                if (
                    from_stop in previous_best
                    and previous_best[from_stop][0] + 120 * (from_stop != origin)
                    <= departs_at
                    <= arrives_at
                ):
                    best[to_stop] = min(
                        best.get(to_stop, (math.inf, 0)), (arrives_at, ride_count)
                    )
            if best == previous_best:
                break
        for stop in stop_counts:
            arrival, ride_count = best.get(stop, (None, None))
            expected.add(
                (*feed_date, stop, origin, arrival and arrival - 7 * HOUR, ride_count)
            )
    assert {None, 0, 1, 2} <= {row[-1] for row in expected}
    assert Counter(
        timetable_journey_times(spark, data_dirs[data]).collect()
    ) == Counter(expected)


def test_trip_lateness_identifies_late_trips_and_keeps_rare_ambiguous_and_unscheduled_departures(
    spark,
):
    departures = {
        "rush": "08:00:00",
        "next": "08:06:00",
        "owl": "24:10:00",
        "twin a": "12:00:00",
        "twin b": "12:00:00",
    }
    timetable_df = make_daily_timetable(
        spark, departures, {"metro": "UTC"}, date(2024, 10, 14), date(2024, 10, 27)
    )
    monday = second("2024-10-14")
    # (scheduled start, delay, number of days). The first run is equidistant from two departures.
    runs = [
        (8 * HOUR + 180, 400, 14),
        (24 * HOUR + 900, -20, 14),
        (12 * HOUR, 0, 2),
        (15 * HOUR + 60, 200, 14),
    ]
    rows = [
        report(
            vehicle_id=str(scheduled_start),
            timestamp=monday + day * DAY + scheduled_start + delay + offset,
            delay_seconds=delay,
        )
        for scheduled_start, delay, day_count in runs
        for day in range(day_count)
        for offset in (0, 60)
    ]
    result_df = summarize_trip_lateness(
        make_df(spark, "raw_telemetry", rows), timetable_df, time_zone="UTC"
    ).select(
        "scheduled_departure",
        "trip_id",
        "rival_trip_id",
        "late_days",
        "is_scheduled",
        "is_rare",
        "is_chronic",
    )
    assert sorted(result_df.collect()) == [
        ("08:00", "rush", None, 14, True, False, True),
        ("12:00", "twin a", "twin b", 0, True, True, False),
        ("15:00", None, None, 14, False, False, True),
        ("24:10", "owl", None, 0, True, False, False),
    ]


def test_sample_runs_are_counted_once_and_most_chronic_trips_are_scheduled(
    spark, sample_dir
):
    trips_df = chronic_delay_trips(spark, sample_dir)
    run_count_df = vehicle_runs(spark, sample_dir).agg(F.count("*").alias("runs"))
    assert_same_rows(trips_df.agg(F.sum("runs").alias("runs")), run_count_df)
    assert (
        trips_df.where("is_chronic AND is_scheduled").count()
        > trips_df.where("is_chronic").count() / 2
    )
