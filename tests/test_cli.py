"""End-to-end tests for the data lake CLI."""

from collections import Counter

import pytest

from tests.rows import append_parquet_file, make_envelopes, payload, report, make_zip
from tests.test_schedule_jobs import FEED, MONDAY, write_feed_snapshot
from tramline.cli import LIVE_JOBS, main, parse_source
from tramline.plans.mart import read_mart
from tramline.plans.schedules import read_all_curated
from tramline.sources.lake import (
    Lake,
    read_delay_facts,
    read_raw_telemetry,
    read_route_performance,
)
from tramline.sources.messages import KafkaTopic, MessageFolder


def test_telemetry_commands(spark, tmp_path, capsys):
    lake = Lake(f"{tmp_path}/lake")
    topic = f"{tmp_path}/topic"
    append_parquet_file(
        topic,
        "telemetry_messages",
        make_envelopes([payload(report(delay_seconds=30))] * 2),
    )
    main(["ingest", lake.root, topic, "--start-at", "earliest", "--once"], spark)
    main(["refresh", lake.root, "--minor-seconds", "20"], spark)
    assert read_route_performance(spark, lake.route_performance).first()[3:] == (
        2,
        30,
        20,
        10,
        0,
        0,
    )

    main(["reconcile", lake.root], spark)
    assert "OK" in capsys.readouterr().out
    main(["restate", lake.root, "2024-10-14", "2024-10-14"], spark)
    assert (
        read_route_performance(spark, lake.route_performance).first().total_observations
        == 1
    )

    main(["compact", lake.root, f"{tmp_path}/compact"], spark)
    main(["repair", lake.root, f"{tmp_path}/repaired"], spark)
    assert read_raw_telemetry(spark, f"{tmp_path}/compact").count() == 2
    assert read_delay_facts(spark, f"{tmp_path}/repaired").count() == 2


@pytest.mark.concurrent
@pytest.mark.parametrize("table", LIVE_JOBS)
def test_live_command_skips_backlog_and_applies_custom_thresholds(
    spark, tmp_path_factory, table
):
    base_dir = tmp_path_factory.mktemp(table)
    lake = Lake(f"{base_dir}/lake")
    topic = f"{base_dir}/topic"
    append_parquet_file(lake.raw_telemetry, "raw_telemetry", [report()])
    write_feed_snapshot(lake.raw_schedules, "metro", MONDAY, FEED)
    # With the default thresholds, all of these reports would be classified as on time.
    command = [
        "live",
        lake.root,
        topic,
        table,
        "--once",
        "--minor-seconds",
        "1",
        "--severe-seconds",
        "2",
    ]
    for batch_index, vehicle_id in enumerate(["backlog", "live"]):
        reports = [
            report(
                vehicle_id=vehicle_id,
                route_id=vehicle_id,
                timestamp=n,
                delay_seconds=n * 4,
            )
            for n in range(6)
        ]
        append_parquet_file(
            topic,
            "telemetry_messages",
            make_envelopes(map(payload, reports), 10 * batch_index),
        )
        main(command, spark)
    output = str(spark.read.parquet(lake.analytics(f"live_{table}")).collect())
    assert "live" in output and "backlog" not in output
    assert "SEVERE" in output or "_status" not in output


def test_publish_builds_mart_from_upstream_job_outputs(spark, tmp_path):
    lake = Lake(f"{tmp_path}/lake")
    topic = f"{tmp_path}/topic"
    inbox = f"{tmp_path}/inbox"
    append_parquet_file(
        topic,
        "telemetry_messages",
        make_envelopes([payload(report(route_id="r1")), payload(report()), b"{}"]),
    )
    trips = FEED["trips.txt"] + "t1,r1,wk,0\nt1,r1,wk,1\nt2,r1,wk,0\n,r1,wk,0"
    write_feed_snapshot(
        inbox, "metro", MONDAY, {"gtfs.zip": make_zip({**FEED, "trips.txt": trips})}
    )
    write_feed_snapshot(inbox, "ferry", MONDAY, {"gtfs.zip": make_zip(FEED)})
    main(["ingest", lake.root, topic, "--start-at", "earliest", "--once"], spark)
    for command in (["refresh"], ["feeds", inbox], ["publish"], ["publish"]):
        main([command[0], lake.root, *command[1:]], spark)
    mart_df = read_mart(spark, lake).select(
        "route_id", "service_hour", "feed_id", "route_short_name", "listed_trips"
    )
    expected = [
        ("r1", 8, "metro", "007", 2),
        ("route_1", 8, None, None, None),
        (None,) * 5,
    ]
    assert Counter(mart_df.collect()) == Counter(expected)


def test_schedule_commands(spark, tmp_path):
    lake = Lake(f"{tmp_path}/lake")
    write_feed_snapshot(
        f"{tmp_path}/inbox", "metro", MONDAY, {"schedule.zip": make_zip(FEED)}
    )
    main(["feeds", lake.root, f"{tmp_path}/inbox"], spark)
    assert read_all_curated(spark, lake.schedules).count() == 4
    main(["watch-feeds", lake.root, f"{tmp_path}/inbox", "--once"], spark)
    (status,) = spark.read.parquet(lake.analytics("live_feeds")).collect()
    assert (status.feed_id, status.usable_date, status.is_stale) == (
        "metro",
        MONDAY,
        False,
    )


def test_report_command_writes_parquet_output(spark, tmp_path, sample_dir):
    main(
        ["report", "worst_routes_per_day", sample_dir, "--output", f"{tmp_path}/worst"],
        spark,
    )
    assert {row.place for row in spark.read.parquet(f"{tmp_path}/worst").collect()} == {
        1,
        2,
        3,
        4,
        5,
    }


def test_parses_source_uris():
    assert parse_source("kafka://a:9092,b:9092/vehicles") == KafkaTopic(
        "a:9092,b:9092", "vehicles"
    )
    assert parse_source("hdfs:///messages", "earliest") == MessageFolder(
        "hdfs:///messages", "earliest"
    )
    with pytest.raises(ValueError):
        parse_source("kafka://a:9092")
