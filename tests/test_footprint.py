"""Test the broadcast, shuffle and write footprint of jobs using Spark's query plans and stage metrics."""

import re
import uuid
from contextlib import contextmanager
from datetime import date
from types import SimpleNamespace

import pytest

from tests.rows import at, make_envelopes, payload, report, second, write_data_folder
from tramline.catalog import get_all_queries
from tramline.operators.sequences import find_session_starts
from tramline.operators.telemetry import to_delay_facts
from tramline.plans.maintenance import repair_delay_facts
from tramline.sources.dataset import load_telemetry
from tramline.sources.parquet import append_table

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session that picks broadcast joins from file-size estimates only, ignoring AQE runtime statistics."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    return session


@contextmanager
def watched(spark):
    """Capture the block's physical ``plans`` and per-stage counts of ``tasks`` and rows ``shuffled`` and ``stored``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setJobGroup(job_group, job_group)
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    sql_store = spark._jsparkSession.sharedState().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Skipped stages may already have been evicted from the status store.
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(i)
        for i in stage_ids
        if tracker.getStageInfo(i)
    ]
    metrics.tasks = [stage.numCompleteTasks() for stage in stages]
    metrics.shuffled = [stage.shuffleWriteRecords() for stage in stages]
    metrics.stored = [stage.outputRecords() for stage in stages]
    recent_executions = sql_store.executionsList(
        max(sql_store.executionsCount() - 100, 0), 100
    )
    executions = (
        recent_executions.apply(index) for index in range(recent_executions.size())
    )
    metrics.plans = "".join(
        run.physicalPlanDescription()
        for run in executions
        if run.description() == job_group
    )


def measure_footprint(spark, query_name, data_dir):
    with watched(spark) as metrics:
        metrics.rows = QUERIES[query_name](spark, data_dir).toArrow().to_pylist()
    return metrics


def get_broadcast_join_keys(metrics) -> set[str]:
    """Return the join keys of the broadcast hash joins in the captured plans."""
    assert "Join" in metrics.plans
    join_keys = re.findall(
        r"\) BroadcastHashJoin.*\nLeft keys \[\d+\]: \[(.*)\]", metrics.plans
    )
    return {re.sub(r"#\d+L?", "", keys) for keys in join_keys}


def test_scheduled_trips_per_day_does_not_broadcast_schedules(spark, awkward_dir):
    assert not get_broadcast_join_keys(
        measure_footprint(spark, "scheduled_trips_per_day", awkward_dir)
    )


def test_scheduled_vs_observed_does_not_broadcast_schedules(spark, awkward_dir):
    assert not get_broadcast_join_keys(
        measure_footprint(spark, "scheduled_vs_observed", awkward_dir)
    )


def test_dated_timetable_broadcasts_only_feed_time_zones(spark, awkward_dir):
    assert get_broadcast_join_keys(
        measure_footprint(spark, "dated_timetable", awkward_dir)
    ) == {"feed_id"}


def test_chronic_delay_trips_does_not_broadcast_runs_or_trips(spark, awkward_dir):
    assert get_broadcast_join_keys(
        measure_footprint(spark, "chronic_delay_trips", awkward_dir)
    ) == {"feed_id"}


def test_segment_running_times_does_not_broadcast_stop_times_or_stops(
    spark, awkward_dir
):
    join_keys = get_broadcast_join_keys(
        measure_footprint(spark, "segment_running_times", awkward_dir)
    )
    # Both broadcast tables have one row per feed: its time zone and the date of its latest stops snapshot.
    assert join_keys == {"feed_id", "feed_id, ingestion_date"}


def test_journey_search_does_not_broadcast_stop_times_or_reached_stops(
    spark, awkward_dir
):
    assert get_broadcast_join_keys(
        measure_footprint(spark, "timetable_journey_times", awkward_dir)
    ) == {"feed_id"}


@pytest.fixture(scope="module")
def line(tmp_path_factory):
    """Write a synthetic dataset for a 3 km route with seven stops, served by 100 vehicles at a fixed headway."""
    start_ts = second("2024-10-14 08:00")
    ingestion_date = date(2024, 10, 14)
    reports = [
        report(
            vehicle_id=f"bus {bus}",
            timestamp=start_ts + 300 * bus + 10 * step,
            lat=49.25 + 0.0009 * step,
        )
        for bus in range(100)
        for step in range(31)
    ]
    base_stop = {
        "feed_id": "metro",
        "ingestion_date": ingestion_date,
        "stop_lon": "-123.1",
    }
    stops = [
        {
            **base_stop,
            "line_no": n,
            "stop_id": str(n),
            "stop_lat": f"{49.25 + 0.0045 * n:.4f}",
        }
        for n in range(7)
    ]
    tables = {
        "raw_telemetry": reports,
        "feed_stops": stops,
        "telemetry_messages": make_envelopes(map(payload, reports[:9])),
    }
    return SimpleNamespace(
        folder=write_data_folder(tmp_path_factory.mktemp("line"), **tables),
        reports=len(reports),
    )


def test_repair_shuffles_duplicated_facts_once(spark, line, tmp_path):
    duplicated_path = str(tmp_path / "damaged")
    repaired_path = str(tmp_path / "repaired")
    for run_date in ("2024-10-21", "2024-10-28", "2024-11-04"):
        append_table(
            to_delay_facts(load_telemetry(spark, line.folder), clock=at(run_date)),
            duplicated_path,
            ["service_date"],
        )
    with watched(spark) as metrics:
        repair_delay_facts(spark, duplicated_path, repaired_path)
    assert sum(metrics.stored) == line.reports
    assert sum(count > line.reports for count in metrics.shuffled) == 1


def test_shape_inference_shuffles_reports_at_most_three_times_and_writes_once(
    spark, line
):
    metrics = measure_footprint(spark, "route_shape_inference", line.folder)
    assert {row["stop_id"] for row in metrics.rows} == {None, *"0123456"}
    assert sum(count > line.reports / 2 for count in metrics.shuffled) <= 3
    assert sum(count > line.reports / 2 for count in metrics.stored) == 1


def test_arrival_prediction_adds_at_most_one_large_shuffle_and_no_candidate_arrays(
    spark, line
):
    metrics = measure_footprint(spark, "stop_arrival_prediction", line.folder)
    assert {row["status"] for row in metrics.rows} == {"PREDICTED"}
    assert sum(count > line.reports / 2 for count in metrics.shuffled) <= 4
    assert "_candidates" not in metrics.plans


def test_stop_headways_matches_reports_to_stops_before_shuffling(spark, line):
    metrics = measure_footprint(spark, "stop_headways", line.folder)
    assert [(row["headways"], row["avg_headway_seconds"]) for row in metrics.rows] == [
        (99, 300)
    ] * 7
    assert max(metrics.shuffled) < line.reports / 2


def test_stop_lookup_uses_shuffled_hash_join_above_broadcast_threshold(
    spark, line, monkeypatch
):
    monkeypatch.setattr("tramline.operators.spatial._BROADCAST_LISTS", 10)
    metrics = measure_footprint(spark, "stop_headways", line.folder)
    assert [(row["headways"], row["avg_headway_seconds"]) for row in metrics.rows] == [
        (99, 300)
    ] * 7
    assert re.search(
        r"\) ShuffledHashJoin.*\nLeft keys \[3\]: \[_cube_x", metrics.plans
    )
    assert not [keys for keys in get_broadcast_join_keys(metrics) if "_cube" in keys]


def test_find_session_starts_shuffles_once_and_handles_day_boundaries(spark):
    timestamps_by_key = {
        "a": [-1, 0, 0, 600, 1201, 86_399, 86_999],
        "b": [85_799, 86_400, 86_400],
        "c": [85_800, 86_400],
    }
    rows = [
        (key, ts) for key, timestamps in timestamps_by_key.items() for ts in timestamps
    ]
    with watched(spark) as metrics:
        actual = find_session_starts(
            spark.createDataFrame(rows, "key string, timestamp long"), ["key"], 600
        ).collect()
    assert sorted(actual) == [
        ("a", -1),
        ("a", 1201),
        ("a", 86_399),
        ("b", 85_799),
        ("b", 86_400),
        ("c", 85_800),
    ]
    assert sum(count > 0 for count in metrics.shuffled) == 1
