"""Tests for the telemetry build, incremental refresh and maintenance jobs."""

import os
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    at,
    list_data_files,
    append_parquet_file,
    collect_dicts,
    make_envelopes,
    make_df,
    payload,
    report,
    second,
)
from tramline.functions.delay import DelayRules
from tramline.operators.telemetry import roll_up, to_delay_facts
from tramline.plans import maintenance, periods, telemetry
from tramline.sources.lake import (
    Lake,
    read_delay_facts,
    read_lake_facts,
    read_raw_telemetry,
    read_reported_fields,
    read_route_performance,
)
from tramline.sources.messages import EARLIEST, KafkaTopic, MessageFolder
from tramline.streaming.ingest import start_ingest

# (route, time, speed, delay, occupancy) on both sides of each delay threshold and of hour and day boundaries.
READINGS = [
    ("route_1", "2024-01-01 08:00:00", 10, -1, 0),
    ("route_1", "2024-01-01 08:01:00", 20, 0, 10),
    ("route_1", "2024-01-01 08:02:00", 30, 59, 20),
    ("route_1", "2024-01-01 08:03:00", 40, 60, 30),
    ("route_1", "2024-01-01 08:04:00", 50, 61, 40),
    ("route_1", "2024-01-01 08:05:00", 60, 299, 50),
    ("route_1", "2024-01-01 08:06:00", 70, 300, None),
    ("route_1", "2024-01-01 08:07:00", None, 301, None),
    ("route_1", "2024-01-01 09:00:00", 80, 600, 5),
    ("route_2", "2024-01-01 23:59:59", None, None, None),
    ("route_2", "2024-01-02 00:00:00", 15, -60, 1),
    ("route_1", "2024-01-01 08:59:59", 0, None, 25),
]
*PROMPT, LATE = REPORTS = [
    report(
        route_id=route,
        timestamp=second(time),
        speed_kmh=speed,
        delay_seconds=delay,
        occupancy=occupancy,
    )
    for route, time, speed, delay, occupancy in READINGS
]
EXPECTED_ROLLUP = {
    ("route_1", "2024-01-01", "08", 9, 134.875, 35.0, 25.0, 4 / 9, 1 / 9),
    ("route_1", "2024-01-01", "09", 1, 600.0, 80.0, 5.0, 0.0, 1.0),
    ("route_2", "2024-01-01", "23", 1, None, None, None, 0.0, 0.0),
    ("route_2", "2024-01-02", "00", 1, -60.0, 15.0, 1.0, 1.0, 0.0),
}


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


def build(spark, lake, **options):
    telemetry.build_delay_facts(spark, lake.raw_telemetry, lake.delay_facts, **options)
    telemetry.build_route_performance(spark, lake.delay_facts, lake.route_performance)


def read_stored_rollup(spark, lake) -> set:
    rows = read_route_performance(spark, lake.route_performance).collect()
    assert len(rows) == len(set(rows))
    return set(rows)


def test_full_build_is_idempotent(spark, lake):
    append_parquet_file(lake.raw_telemetry, "raw_telemetry", REPORTS)
    build(spark, lake)
    build(spark, lake, rebalance=False)
    timestamps = [
        row.ingestion_ts for row in read_delay_facts(spark, lake.delay_facts).collect()
    ]
    assert timestamps[0] is not None and timestamps == timestamps[:1] * len(REPORTS)
    assert read_stored_rollup(spark, lake) == EXPECTED_ROLLUP


def test_facts_use_configured_thresholds_time_zone_and_clock(spark, lake):
    append_parquet_file(
        lake.raw_telemetry,
        "raw_telemetry",
        [report(timestamp=second("2024-01-01 07:00"), delay_seconds=20)],
    )
    build(
        spark,
        lake,
        rules=DelayRules(10, 20),
        time_zone="America/Vancouver",
        clock=at("2024-02-01"),
    )
    (fact,) = collect_dicts(read_delay_facts(spark, lake.delay_facts))
    assert (fact["service_date"], fact["service_hour"]) == (date(2023, 12, 31), 23)
    assert (fact["event_time"], fact["ingestion_ts"]) == (
        at("2024-01-01 07:00"),
        at("2024-02-01"),
    )
    assert (fact["delay_status"], fact["is_delayed"]) == ("SEVERE", 1)


def test_refresh_overwrites_only_late_data_partition_and_is_noop_without_new_data(
    spark, lake
):
    append_parquet_file(lake.raw_telemetry, "raw_telemetry", PROMPT)
    telemetry.refresh_lake(spark, lake)
    fact_files = list_data_files(lake.delay_facts)
    rollup_files = list_data_files(lake.route_performance)

    append_parquet_file(lake.raw_telemetry, "raw_telemetry", [LATE])
    telemetry.refresh_lake(spark, lake)
    assert read_stored_rollup(spark, lake) == EXPECTED_ROLLUP
    assert fact_files < list_data_files(lake.delay_facts)
    assert {
        file.parent.name
        for file in rollup_files & list_data_files(lake.route_performance)
    } == {"service_date=2024-01-02"}

    all_files = list_data_files(lake.root)
    telemetry.refresh_lake(spark, lake)
    assert list_data_files(lake.root) == all_files


def test_refresh_recovers_from_failure_between_facts_and_rollup(spark, lake):
    append_parquet_file(lake.raw_telemetry, "raw_telemetry", PROMPT)
    telemetry.refresh_lake(spark, lake)
    append_parquet_file(lake.raw_telemetry, "raw_telemetry", [LATE])
    telemetry.refresh_delay_facts(spark, lake)
    telemetry.refresh_lake(spark, lake)
    assert read_stored_rollup(spark, lake) == EXPECTED_ROLLUP


def test_failure_before_checkpoint_commit_does_not_duplicate_facts(spark, lake):
    append_parquet_file(lake.raw_telemetry, "raw_telemetry", REPORTS)
    telemetry.refresh_delay_facts(spark, lake)
    for commit_file in Path(lake.checkpoint("delay_facts"), "commits").iterdir():
        commit_file.unlink()
    telemetry.refresh_lake(spark, lake)
    assert read_stored_rollup(spark, lake) == EXPECTED_ROLLUP


def test_refresh_processes_raw_file_with_old_modification_time(spark, lake):
    append_parquet_file(lake.raw_telemetry, "raw_telemetry", PROMPT)
    telemetry.refresh_lake(spark, lake)
    os.utime(
        append_parquet_file(lake.raw_telemetry, "raw_telemetry", [LATE]),
        (second("2020-01-01"),) * 2,
    )
    telemetry.refresh_lake(spark, lake)
    assert read_stored_rollup(spark, lake) == EXPECTED_ROLLUP


def test_refresh_combines_messages_with_history_end_to_end(spark, tmp_path):
    lake = Lake(f"{tmp_path}/lake", f"{tmp_path}/history")
    source = MessageFolder(f"{tmp_path}/topic", EARLIEST)
    append_parquet_file(lake.history, "raw_telemetry", PROMPT[:5])
    for batch_index, reports in enumerate([[], PROMPT[5:], [LATE], []]):
        append_parquet_file(
            source.path,
            "telemetry_messages",
            make_envelopes(map(payload, reports), 100 * batch_index),
        )
        telemetry.refresh_lake(spark, lake, source)
    assert read_stored_rollup(spark, lake) == EXPECTED_ROLLUP


@pytest.mark.parametrize(
    "steps", [(build, telemetry.refresh_lake), (telemetry.refresh_lake, build)]
)
def test_mixing_full_build_and_incremental_refresh_raises(spark, lake, steps):
    append_parquet_file(lake.raw_telemetry, "raw_telemetry", REPORTS)
    steps[0](spark, lake)
    with pytest.raises(telemetry.MixedWriteModeError):
        steps[1](spark, lake)
    assert read_stored_rollup(spark, lake) == EXPECTED_ROLLUP


def test_restatement_deduplicates_only_within_date_range(spark, lake):
    originals = [
        report(timestamp=second(f"2024-10-{day} 23:59:59")) for day in (20, 21, 22)
    ]
    duplicates = [{**row, "ingest_time": at("2024-11-01")} for row in originals]
    append_parquet_file(
        lake.raw_telemetry,
        "raw_telemetry",
        [*originals, *duplicates, {**originals[1], "lat": 49.3}],
    )
    build(spark, lake)
    files_before = list_data_files(lake.route_performance)
    for _ in range(2):
        day = date(2024, 10, 21)
        maintenance.restate_route_performance(
            spark, lake.raw_telemetry, lake.route_performance, day, day
        )
    rollup_df = read_route_performance(
        spark, lake.route_performance, restated="boolean"
    ).orderBy("service_date")
    assert rollup_df.select("total_observations", "restated").collect() == [
        (2, None),
        (2, True),
        (2, None),
    ]
    assert len(files_before & list_data_files(lake.route_performance)) == 2


def test_compaction_preserves_data_and_splits_only_large_partitions(
    spark, lake, tmp_path
):
    source = MessageFolder(str(tmp_path / "topic"), EARLIEST)
    target = str(tmp_path / "compact")
    for batch_index, (hour, message_count) in enumerate(
        [("07", 2), ("07", 3), ("08", 5000), ("08", 5000)]
    ):
        append_parquet_file(
            source.path,
            "telemetry_messages",
            make_envelopes([payload(report())] * message_count, 10_000 * batch_index),
        )
        clock = at(f"2024-11-11 {hour}:00")
        start_ingest(
            spark,
            source,
            lake.raw_telemetry,
            lake.checkpoint("ingest"),
            None,
            clock=clock,
        ).awaitTermination()
    files_before = list_data_files(lake.raw_telemetry)

    stats_df = maintenance.compact_raw_telemetry(
        spark, lake.raw_telemetry, target, target_bytes=12_000
    )
    small_partition, large_partition = stats_df.orderBy("ingest_hour").collect()
    assert small_partition == ("2024-11-11", "07", 5, 0, 2, 1)
    assert large_partition.row_count == 10_000 and large_partition.files_after > 1
    assert_same_rows(
        *(
            read_raw_telemetry(spark, path, message_id="bigint")
            for path in (target, lake.raw_telemetry)
        )
    )
    assert list_data_files(lake.raw_telemetry) == files_before


def test_compaction_filters_by_date_range_and_skips_uncommitted_files(
    spark, lake, tmp_path
):
    source = MessageFolder(str(tmp_path / "topic"), EARLIEST)
    target = str(tmp_path / "compact")
    for day in (11, 12, 13):
        append_parquet_file(
            source.path, "telemetry_messages", make_envelopes([payload(report())], day)
        )
        clock = at(f"2024-11-{day} 07:00")
        start_ingest(
            spark,
            source,
            lake.raw_telemetry,
            lake.checkpoint("ingest"),
            None,
            clock=clock,
        ).awaitTermination()
    # Add a partially written orphan file to the selected date and corrupt the files for all other dates.
    for file in list_data_files(lake.raw_telemetry):
        (
            file.with_name("part-lost.parquet") if "2024-11-12" in str(file) else file
        ).write_bytes(b"PAR1")
    stats_df = maintenance.compact_raw_telemetry(
        spark, lake.raw_telemetry, target, *[date(2024, 11, 12)] * 2
    )
    assert stats_df.collect() == [("2024-11-12", "07", 1, 0, 1, 1)]


def test_refresh_after_compaction_ignores_closed_period_files_and_does_not_duplicate_facts(
    spark, tmp_path
):
    initial_lake = Lake(f"{tmp_path}/lake", f"{tmp_path}/history")
    topic = f"{tmp_path}/topic"
    append_parquet_file(initial_lake.history, "raw_telemetry", PROMPT[:3])
    append_parquet_file(
        topic, "telemetry_messages", make_envelopes(map(payload, PROMPT[3:7]))
    )
    lake = periods.rotate_lake_period(
        spark, initial_lake, MessageFolder(topic, EARLIEST)
    )
    append_parquet_file(
        topic, "telemetry_messages", make_envelopes(map(payload, PROMPT[7:]), 100)
    )
    lake = periods.compact_lake(
        spark, periods.rotate_lake_period(spark, lake, MessageFolder(topic))
    )
    assert (
        Lake.at(spark, initial_lake.root, initial_lake.history)
        == lake
        == Lake(initial_lake.root, initial_lake.history, 2, 2)
    )

    # Corrupt the closed periods' data files, logs and checkpoints to verify that they are no longer read.
    for closed_period in (initial_lake, Lake(initial_lake.root, period=1)):
        checkpoints = map(
            closed_period.period_checkpoint,
            ("ingest", "delay_facts", "route_performance"),
        )
        for directory in (
            closed_period.raw_telemetry,
            closed_period.delay_facts,
            *checkpoints,
        ):
            for file in filter(Path.is_file, Path(directory).rglob("*")):
                file.write_bytes(b"unreadable")
    append_parquet_file(
        topic, "telemetry_messages", make_envelopes([payload(LATE)], 200)
    )
    telemetry.refresh_lake(spark, lake, MessageFolder(topic, EARLIEST))
    assert read_stored_rollup(spark, lake) == EXPECTED_ROLLUP
    assert read_lake_facts(spark, lake).count() == len(REPORTS)
    assert read_reported_fields(spark, lake.all_raw_telemetry).count() == len(REPORTS)


def test_kafka_topic_resumes_from_last_committed_offsets_of_another_checkpoint(
    spark, tmp_path
):
    # Create a fake Spark checkpoint whose last batch was never committed.
    for log_name, batch_ids in {"offsets": (9, 10, 11), "commits": (9, 10)}.items():
        (tmp_path / log_name).mkdir()
        for batch_id in batch_ids:
            (tmp_path / log_name / str(batch_id)).write_text(
                f'v1\n{{}}\n{{"vehicles":{{"0":{batch_id}00}}}}'
            )
    topic = KafkaTopic("broker:9092", "vehicles").after(spark, str(tmp_path))
    assert topic.reader_options()["startingOffsets"] == '{"vehicles":{"0":1000}}'


def test_repair_preserves_source_duplicates_with_first_ingestion_timestamp(spark):
    counts_by_run = {
        "2024-10-21": {"repeated": 1, None: 1, "withdrawn": 2, "thinned": 3},
        "2024-10-28": {"repeated": 3, None: 1, "withdrawn": 1, "hot": 7},
        "2024-11-04": {"repeated": 4, None: 1, "thinned": 2, "hot": 100_009},
    }
    duplicated_df = to_delay_facts(make_df(spark, "raw_telemetry", []))
    for run_date, vehicle_counts in counts_by_run.items():
        rows = [
            report(vehicle_id=vehicle) for vehicle in Counter(vehicle_counts).elements()
        ]
        duplicated_df = duplicated_df.union(
            to_delay_facts(make_df(spark, "raw_telemetry", rows), clock=at(run_date))
        )
    repaired_df = (
        maintenance.drop_reappended_facts(duplicated_df)
        .groupBy("vehicle_id", "ingestion_ts")
        .count()
    )
    assert {
        (row["vehicle_id"], row["ingestion_ts"].day): row["count"]
        for row in collect_dicts(repaired_df)
    } == {
        ("repeated", 21): 1,
        ("repeated", 28): 2,
        ("repeated", 4): 1,
        (None, 21): 1,
        ("thinned", 21): 2,
        ("hot", 28): 7,
        ("hot", 4): 100_002,
    }


def test_reconciliation_reports_first_stale_layer(spark):
    def make_raw_df(*routes):
        return make_df(
            spark,
            "raw_telemetry",
            [report(route_id=route, timestamp=None) for route in routes],
        )

    facts_df = to_delay_facts(make_raw_df(None, "b"))
    rollup_df = roll_up(to_delay_facts(make_raw_df(None, "ghost")))
    statuses_df = maintenance.reconcile(
        make_raw_df(None, "a", "b"), facts_df, rollup_df
    ).select("route_id", "status")
    assert dict(statuses_df.collect()) == {
        None: "OK",
        "a": "FACTS_STALE",
        "b": "ROLLUP_STALE",
        "ghost": "ROLLUP_STALE",
    }
