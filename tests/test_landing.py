"""Tests for landing and listing large numbers of small files. All feeds are synthetic."""

import pytest

from tests.rows import make_envelopes, payload, report, write_data_folder, make_zip
from tests.test_footprint import watched
from tests.test_schedule_jobs import (
    FEED,
    MONDAY,
    TUESDAY,
    archives,
    write_feed_snapshot,
)
from tramline.plans import mart, schedules
from tramline.sources import feed_files, landing, storage
from tramline.sources.dataset import message_source
from tramline.sources.feed_files import FeedFiles
from tramline.sources.lake import Lake


def test_direct_task_writes_match_spark_writer_layout_and_bytes(
    spark, tmp_path, monkeypatch
):
    def land_and_read(root, members):
        feeds = ["", "metro", "../a b+c", "\t\"#%'*/:=?\\{[]}^"]
        archives_df = archives(
            spark,
            *((i, feed, MONDAY, make_zip(members)) for i, feed in enumerate(feeds)),
        )
        schedules.land_archives(archives_df, str(root))
        return sorted(
            (file.parent.relative_to(root), file.read_bytes())
            for file in root.rglob("part-*.txt")
        )

    direct_root = tmp_path / "by 100% tasks"
    updated_feed = {**FEED, "stops.txt": ""}
    land_and_read(direct_root, FEED)
    initial_files = set(direct_root.rglob("part-*.txt"))
    direct_output = land_and_read(direct_root, updated_feed)
    assert (
        len(initial_files) == 16
        and set(direct_root.rglob("part-*.txt")) == initial_files
    )
    monkeypatch.setattr(landing, "_arrow_folder", lambda spark, root: None)
    assert direct_output == land_and_read(tmp_path / "by writer", updated_feed)


def test_directory_listing_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    for i in range(25):
        write_feed_snapshot(str(tmp_path), f"feed {i}", MONDAY, FEED)
    client = spark.sparkContext._gateway._gateway_client
    responses = []
    original_send_command = client.send_command

    def spy_send_command(*args, **kwargs):
        response = original_send_command(*args, **kwargs)
        responses.append(response)
        return response

    monkeypatch.setattr(client, "send_command", spy_send_command)
    assert FeedFiles.in_folder(spark, str(tmp_path)).headers.count() == 100
    assert sum(f"{MONDAY}/stops.txt" in response for response in responses) == 1


def test_full_lake_build_avoids_per_file_landing_commits(spark, tmp_path):
    inbox_dir = str(tmp_path / "inbox")
    lake = Lake.scratch(spark)
    write_feed_snapshot(inbox_dir, "metro", MONDAY, {"1.zip": make_zip(FEED)})
    data_dir = write_data_folder(
        tmp_path, telemetry_messages=make_envelopes([payload(report(route_id="r1"))])
    )
    with watched(spark) as execution:
        mart.run_lake(spark, lake, message_source(data_dir), inbox_dir)
    assert mart.read_mart(spark, lake).select("route_id", "feed_id").collect() == [
        ("r1", "metro")
    ]
    assert "tramline-unwritten" in execution.plans and ", Text, " not in execution.plans


def test_unselected_snapshots_are_pruned_even_on_a_selected_date(spark, tmp_path):
    for feed in ("metro", "ferry"):
        for day in (MONDAY, TUESDAY):
            write_feed_snapshot(
                str(tmp_path), feed, day, {"stops.txt": f"stop_id\n{feed} {day}\n"}
            )
    snapshots_df = spark.createDataFrame(
        [("metro", MONDAY), ("ferry", TUESDAY)], "feed_id string, ingestion_date date"
    )
    files = FeedFiles.in_folder(spark, str(tmp_path))
    # Delete the file after listing so that any scan that opens it fails.
    (tmp_path / "metro" / f"ingestion_date={TUESDAY}" / "stops.txt").unlink()
    lines_df = files.of_snapshots(snapshots_df).lines
    assert sorted(row.line for row in lines_df.collect()) == [
        f"ferry {TUESDAY}",
        f"metro {MONDAY}",
    ]
    assert files.of_snapshots(snapshots_df.limit(0)).lines.isEmpty()


def test_task_count_does_not_grow_with_small_archive_count(
    spark, tmp_path, set_conf, monkeypatch
):
    set_conf("spark.sql.files.maxPartitionBytes", "4m")
    set_conf("spark.sql.shuffle.partitions", 2)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    inbox_dir = str(tmp_path / "inbox")
    write_feed_snapshot(
        inbox_dir,
        "metro",
        MONDAY,
        {f"{i}.zip": make_zip(FEED) for i in range(3 * num_tasks)},
    )
    original_csv_parts = schedules.csv_parts
    partition_counts = []

    def spy_csv_parts(archives_df, *args):
        partition_counts.append(archives_df.rdd.getNumPartitions())
        return original_csv_parts(archives_df, *args)

    monkeypatch.setattr(schedules, "csv_parts", spy_csv_parts)
    members_df, _ = schedules.ingest_feeds(
        spark, inbox_dir, str(tmp_path / "raw"), str(tmp_path / "curated")
    )
    assert partition_counts == [
        num_tasks
    ] and members_df.count() == 3 * num_tasks * len(FEED)


@pytest.mark.parametrize("arrow_reaches_store", [True, False])
def test_task_count_does_not_grow_with_feed_count(
    spark, tmp_path, set_conf, monkeypatch, arrow_reaches_store
):
    set_conf("spark.sql.files.maxPartitionBytes", "4m")
    set_conf("spark.sql.shuffle.partitions", 2)
    if not arrow_reaches_store:
        monkeypatch.setattr(
            storage, "full_uri", lambda spark, path: f"elsewhere://{path}"
        )
    num_feeds = 4 * spark.sparkContext.defaultParallelism + 33
    inbox_dir = str(tmp_path / "in")
    curated_dir = str(tmp_path / "out")
    for i in range(num_feeds):
        write_feed_snapshot(inbox_dir, f"feed {i}", MONDAY, {"1.zip": make_zip(FEED)})
    with watched(spark) as execution:
        schedules.ingest_feeds(spark, inbox_dir, str(tmp_path / "raw"), curated_dir)
    assert (
        schedules.read_curated(spark, curated_dir, "routes")
        .select("feed_id")
        .distinct()
        .count()
        == num_feeds
    )
    assert max(execution.tasks) < num_feeds
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
        == "10000"
    )


def test_curation_validates_all_snapshots_but_lists_only_selected_ones_for_scans(
    spark, tmp_path, monkeypatch
):
    raw_dir = str(tmp_path / "raw")
    curated_dir = str(tmp_path / "curated")
    write_feed_snapshot(raw_dir, "metro", MONDAY, {**FEED, "stops.txt": ""})
    write_feed_snapshot(raw_dir, "metro", TUESDAY, FEED)
    original_input_files = feed_files._input_files
    listed_paths = []

    def spy_input_files(scan_df):
        listed_paths.extend(original_input_files(scan_df))
        return original_input_files(scan_df)

    monkeypatch.setattr(feed_files, "_input_files", spy_input_files)
    errors_df = schedules.curate_schedules(spark, raw_dir, curated_dir)
    assert errors_df.select("ingestion_date", "file_name").collect() == [
        (MONDAY, "stops.txt")
    ]
    assert sorted(path.rpartition("=")[2] for path in listed_paths) == sorted(
        f"{TUESDAY}/{name}" for name in FEED
    )


def test_distributed_listing_finds_same_files_as_spark_scan(spark, tmp_path):
    root = str(tmp_path / "100% raw")
    visible_feeds = [
        "metro",
        "a b+c",
        "Zürich",
        "feed_id=50%25",
        "*",
        "[x]{y,z}?#",
        "_feed=1",
    ]
    for feed in (*visible_feeds, "_hidden", ".hidden"):
        write_feed_snapshot(
            root,
            feed,
            MONDAY,
            {"stops.txt": "stop_id\ns1\n", "trips.txt": "", "notes.txt": "note\n"},
        )
    partition_dir = (
        tmp_path
        / "100% raw"
        / "metro"
        / f"ingestion_date={TUESDAY}"
        / "file_name=stops.txt"
    )
    partition_dir.mkdir(parents=True)
    for name in (
        "part-0.txt",
        "part-1.txt",
        "_draft",
        ".draft",
        "part-2.txt._COPYING_",
    ):
        (partition_dir / name).write_text(f"stop_id\n{name}\n")

    scanned_files = FeedFiles.in_folder(spark, root)
    index = feed_files.index_folder(spark, root)
    assert isinstance(index, feed_files.FeedIndex)
    headers = [
        sorted(files.headers.drop("file_path").collect())
        for files in (scanned_files, index)
    ]
    assert headers[0] == headers[1]
    selected_files = index.of_snapshots(
        index.headers.select("feed_id", "ingestion_date")
    )
    records = [
        sorted(files.records("stops.txt", ["stop_id"]).collect())
        for files in (scanned_files, selected_files)
    ]
    assert records[0] == records[1] and len(records[1]) == len(visible_feeds) + 2
    assert (
        index.of_snapshots(index.headers.limit(0))
        .records("stops.txt", ["stop_id"])
        .isEmpty()
    )
