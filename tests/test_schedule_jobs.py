"""Tests for the schedule jobs, from archives to landed files to curated tables. All feeds and defects are synthetic."""

import hashlib
import os
import zipfile
from collections import Counter
from datetime import date
from io import BytesIO
from itertools import permutations
from pathlib import Path

import pytest

from tests import awkward, brute_force
from tests.rows import list_data_files, collect_dicts, make_df, make_zip
from tramline.plans import queries, schedules
from tramline.schedule.history import (
    upsert_stops,
    read_known_stops,
    detect_trip_changes,
)
from tramline.schemas import GTFS_FILES, WEEKDAYS
from tramline.sources import headers
from tramline.sources.archives import csv_parts, list_members, read_archives
from tramline.sources.feed_files import FeedFiles
from tramline.stages.queries import land_gtfs_snapshot, select_feed_members
from tramline.streaming.feeds import feed_status_table, start_feed_status_stream
from tramline.streaming.queries import stream_feed_arrivals

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 11, day) for day in (11, 12, 13))
FEED = {
    "routes.txt": '\ufeffROUTE_TYPE,route_id,agency_id,route_short_name,route_long_name\r\nbus,r1,"",007,"A ""B"", C"',
    "stops.txt": "\nstop_lon,stop_lat,zone_id,stop_id,stop_name\n-123.1, 49.25 ,Z1,001, Quay ,surplus\n\nn/a\n",
    "trips.txt": "trip_id,route_id,service_id,direction_id\n",
    "calendar.txt": f"service_id,{','.join(WEEKDAYS)},start_date,end_date\nwk,1,1,1,1,2,0,0,20240229,20250230\n",
}


@pytest.fixture
def raw(tmp_path):
    return str(tmp_path / "raw")


@pytest.fixture
def curated(tmp_path):
    return str(tmp_path / "curated")


@pytest.fixture(scope="module")
def downloads():
    """Return the edge-case archives ordered by ID, each with its members, or ``None`` if unreadable."""
    archive_rows = awkward.tables()["feed_archives"]
    return [
        (
            a["archive_id"],
            a["feed_id"],
            a["ingestion_date"],
            brute_force.unzip(a["content"]),
        )
        for a in archive_rows
    ]


def write_feed_snapshot(
    root: str, feed: str, day: date, files: dict[str, str | bytes]
) -> None:
    snapshot_dir = Path(root, feed, f"ingestion_date={day}")
    snapshot_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (snapshot_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def archives(spark, *rows):
    column_names = ("archive_id", "feed_id", "ingestion_date", "content")
    return make_df(
        spark, "feed_archives", [dict(zip(column_names, row)) for row in rows]
    )


def test_curation_parses_each_file_using_its_own_header(spark, raw, curated):
    write_feed_snapshot(raw, "metro", MONDAY, FEED)
    assert schedules.curate_schedules(spark, raw, curated).count() == 0
    expected = {
        "routes": [("metro", "r1", None, "007", 'A "B", C', None, MONDAY)],
        "stops": [
            ("metro", "001", " Quay ", 49.25, -123.1, MONDAY),
            ("metro", None, None, None, None, MONDAY),
        ],
        "trips": [],
        "calendar": [
            (
                "metro",
                "wk",
                *[True] * 4,
                None,
                False,
                False,
                date(2024, 2, 29),
                None,
                MONDAY,
            )
        ],
    }
    for table, rows in expected.items():
        assert Counter(
            schedules.read_curated(spark, curated, table).collect()
        ) == Counter(rows)


def test_curation_reports_incomplete_snapshot_and_keeps_latest_valid_one(
    spark, raw, curated, caplog
):
    write_feed_snapshot(raw, "metro", MONDAY, FEED)
    write_feed_snapshot(raw, "metro", TUESDAY, FEED)
    write_feed_snapshot(
        raw,
        "metro",
        WEDNESDAY,
        {**FEED, "stops.txt": "stop_name,stop_lon\n", "trips.txt": ""},
    )
    errors_df = schedules.curate_schedules(spark, raw, curated)
    assert f"2, listed in {curated}/{schedules.INCOMPLETE_SNAPSHOTS}" in caplog.text
    assert sorted(errors_df.collect()) == [
        ("metro", WEDNESDAY, "stops.txt", "MISSING_COLUMNS", "stop_id,stop_lat"),
        (
            "metro",
            WEDNESDAY,
            "trips.txt",
            "MISSING_COLUMNS",
            "direction_id,route_id,service_id,trip_id",
        ),
    ]
    assert {
        row.ingestion_date
        for row in schedules.read_all_curated(spark, curated).collect()
    } == {TUESDAY}

    schedules.curate_schedules(spark, raw, curated, up_to=MONDAY)
    assert {
        row.ingestion_date
        for row in schedules.read_all_curated(spark, curated).collect()
    } == {MONDAY}


def test_incremental_curation_reads_old_snapshots_only_when_needed(spark, raw, curated):
    def curate_wednesday():
        errors_df = schedules.curate_schedules(spark, raw, curated, new_since=WEDNESDAY)
        current_df = schedules.read_curated(spark, curated, "routes").select(
            "feed_id", "ingestion_date"
        )
        return dict(current_df.collect()), {
            row.ingestion_date for row in errors_df.collect()
        }

    write_feed_snapshot(raw, "metro", MONDAY, FEED)
    write_feed_snapshot(raw, "ferry", MONDAY, {"stops.txt": "faulty"})
    write_feed_snapshot(raw, "ferry", TUESDAY, FEED)
    assert curate_wednesday() == ({"metro": MONDAY, "ferry": TUESDAY}, {MONDAY})
    write_feed_snapshot(raw, "metro", WEDNESDAY, FEED)
    curate_wednesday()
    assert curate_wednesday() == ({"metro": WEDNESDAY, "ferry": TUESDAY}, set())
    write_feed_snapshot(raw, "metro", WEDNESDAY, {"stops.txt": "faulty"})
    assert curate_wednesday() == (
        {"metro": MONDAY, "ferry": TUESDAY},
        {MONDAY, WEDNESDAY},
    )


def test_single_feed_lake_supports_untyped_curation(spark, raw, curated):
    write_feed_snapshot(raw, "", MONDAY, FEED)
    schedules.curate_schedules(spark, raw, curated, typed=False)
    (service,) = schedules.read_curated(
        spark, curated, "calendar", typed=False
    ).collect()
    assert (service.feed_id, service.friday, service.start_date) == (
        "raw",
        "2",
        date(2024, 2, 29),
    )


def test_file_split_across_partitions_drops_only_its_header(spark, set_conf, raw):
    set_conf("spark.sql.files.maxPartitionBytes", 2000)
    lines = [f"{i},n{i}" if i % 50 else "stop_id,stop_name" for i in range(3000)]
    write_feed_snapshot(raw, "metro", MONDAY, {"stops.txt": "\n".join(lines)})
    files = FeedFiles.in_folder(spark, raw)
    assert files.lines.rdd.getNumPartitions() > 10
    records = files.records(
        "stops.txt", ["stop_id", "stop_name"], numbered=True
    ).collect()
    assert (
        sorted((row.line_no, f"{row.stop_id},{row.stop_name}") for row in records)
        == list(enumerate(lines, 1))[1:]
    )


def test_schedule_reports_run_on_landed_snapshots(spark, raw):
    write_feed_snapshot(
        raw, "metro", MONDAY, {"trips.txt": FEED["trips.txt"] + "t1,r1,wk,0"}
    )
    write_feed_snapshot(
        raw,
        "metro",
        TUESDAY,
        {"trips.txt": FEED["trips.txt"] + "t1,r9,wk,0\nt1,r2,wk,0"},
    )
    (change,) = detect_trip_changes(
        schedules.read_snapshot_history(spark, raw, "trips")
    ).collect()
    assert (change.change_type, change.old_route_id, change.new_route_id) == (
        "CHANGED",
        "r1",
        "r2",
    )


@pytest.mark.parametrize("arrow_reaches_the_store", [True, False])
def test_scan_skips_and_reports_files_with_missing_columns(
    spark, raw, curated, monkeypatch, arrow_reaches_the_store
):
    if not arrow_reaches_the_store:
        monkeypatch.setattr(headers, "_arrow_store", lambda paths: None)
    write_feed_snapshot(
        raw,
        "mé tro",
        MONDAY,
        {"stops.txt": "\ufeff \r\nstop_id,stop_name,stop_lat,stop_lon\r1,a,2,3"},
    )
    write_feed_snapshot(
        raw,
        "mé tro",
        TUESDAY,
        {"stops.txt": "stop_lon,stop_lat,stop_name,stop_id\n3,2,a,1"},
    )
    write_feed_snapshot(
        raw, "ferry", TUESDAY, {"stops.txt": "stop_id,stop_name,stop_lat\n1,a,2"}
    )
    write_feed_snapshot(raw, "empty", TUESDAY, {"stops.txt": ""})
    records_df, skipped_df = schedules.scan_snapshots(spark, raw, "stops.txt", curated)
    assert sorted(records_df.collect()) == [
        ("mé tro", day, "1", "a", "2", "3") for day in (MONDAY, TUESDAY)
    ]
    expected = {"ferry": ["stop_lon"], "empty": list(GTFS_FILES["stops.txt"])}
    assert dict(skipped_df.select("feed_id", "missing_columns").collect()) == expected


def test_error_reports_are_written_without_truncation(spark, tmp_path, raw, curated):
    inbox = str(tmp_path / "inbox")
    skipped_path = str(tmp_path / "skipped")
    for i in range(30):
        write_feed_snapshot(
            inbox,
            f"feed {i}",
            MONDAY,
            {"1.zip": make_zip(dict.fromkeys(FEED, "")), "2.zip": "<html>busy</html>"},
        )
    schedules.ingest_feeds(spark, inbox, raw, curated)
    schedules.scan_snapshots(spark, raw, "stops.txt", skipped_path)
    report_paths = (
        f"{raw}/{schedules.UNREADABLE_ARCHIVES}",
        f"{curated}/{schedules.INCOMPLETE_SNAPSHOTS}",
        skipped_path,
    )
    assert [
        spark.read.parquet(f"{path}/version=1").count() for path in report_paths
    ] == [30, 30 * 4, 30]


def test_snapshot_with_only_empty_files_is_reported(spark, raw, curated):
    write_feed_snapshot(
        raw, "metro", MONDAY, {"stops.txt": "", "trips.txt": "", "routes.txt": ""}
    )
    statuses = Counter(
        row.status for row in schedules.curate_schedules(spark, raw, curated).collect()
    )
    assert statuses == {"MISSING_COLUMNS": 3, "MISSING_FILE": 1}


def test_archives_with_same_mtime_cause_no_duplicates_or_job_failures(
    spark, tmp_path, raw, curated
):
    inbox = str(tmp_path / "inbox")
    updated_zip = make_zip({**FEED, "trips.txt": FEED["trips.txt"] + "t1,r1,wk,1"})
    write_feed_snapshot(
        inbox, "metro", MONDAY, {"am.zip": make_zip(FEED), "pm.zip": updated_zip}
    )
    write_feed_snapshot(
        inbox,
        "ferry",
        MONDAY,
        {"am.zip": make_zip(FEED), "pm.zip": "<html>busy</html>"},
    )
    for file in Path(inbox).rglob("*.zip"):
        os.utime(file, (1_700_000_000,) * 2)
    landing_df, _ = schedules.ingest_feeds(spark, inbox, raw, curated)
    assert [
        (row.feed_id, row.path[-6:])
        for row in landing_df.where("NOT readable").collect()
    ] == [("ferry", "pm.zip")]
    records = schedules.read_all_curated(spark, curated).collect()
    assert Counter(row.feed_id for row in records) == {"metro": 5, "ferry": 4}

    paths = str(tmp_path / "feeds"), str(tmp_path / "checkpoint")
    start_feed_status_stream(
        read_archives(spark, inbox, streaming=True), *paths, interval=None
    ).awaitTermination()
    status_df = (
        feed_status_table(paths[0])
        .read(spark)
        .select("feed_id", "archives", "unreadable", "is_stale")
    )
    assert sorted(status_df.collect()) == [
        ("ferry", 2, 1, False),
        ("metro", 2, 0, False),
    ]


def test_landing_skips_archive_with_corrupt_last_member_and_does_not_shuffle_archives(
    spark, raw
):
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("stops.txt", "stop_id\nfrom the damaged zip")
        archive.writestr("trips.txt", "trip_id\nintact")
    valid_zip = make_zip({"stops.txt": "stop_id\nold"})
    corrupt_zip = buffer.getvalue().replace(b"intact", b"broken")
    archives_df = archives(
        spark, (1, "metro", MONDAY, valid_zip), (2, "metro", MONDAY, corrupt_zip)
    )
    landing_df = schedules.land_archives(archives_df, raw).select(
        "archive_id", "readable", "file_name", "landed"
    )
    assert sorted(landing_df.collect()) == [
        (1, True, "stops.txt", True),
        (2, False, None, False),
    ]
    assert FeedFiles.in_folder(spark, raw).records(
        "stops.txt", ["stop_id"]
    ).collect() == [("metro", MONDAY, "old")]
    assert (
        "Exchange"
        not in csv_parts(archives_df, GTFS_FILES)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_large_member_is_split_into_parts_and_new_archive_overwrites_only_its_own_files(
    spark, raw
):
    def read_stop_ids():
        records = (
            FeedFiles.in_folder(spark, raw).records("stops.txt", ["stop_id"]).collect()
        )
        return sorted(row.stop_id for row in records if row[:2] == ("", TUESDAY))

    stop_ids = [f" é{i:04} " for i in range(500)]
    large_zip = make_zip(
        {**FEED, "stops.txt": "\r\n".join(["\ufeffstop_id", *stop_ids])}
    )
    schedules.land_archives(
        archives(spark, (1, "", MONDAY, make_zip(FEED)), (2, "", TUESDAY, large_zip)),
        raw,
        1000,
    )
    files_before = {file for file in list_data_files(raw) if file.suffix == ".txt"}
    assert len(files_before) > 8 and read_stop_ids() == stop_ids

    schedules.land_archives(
        archives(spark, (3, "", TUESDAY, make_zip({"stops.txt": "stop_id\nonly"}))), raw
    )
    assert len(files_before & list_data_files(raw)) == 7 and read_stop_ids() == ["only"]


def test_feed_ingest_reads_each_file_from_latest_archive_containing_it(
    spark, tmp_path, raw, curated
):
    inbox = str(tmp_path / "inbox")
    correction_zip = make_zip(
        {
            "trips.txt": FEED["trips.txt"] + "t1,r1,wk,1",
            "export/routes.txt": "",
            "Stops.TXT": "",
        }
    )
    write_feed_snapshot(
        inbox,
        "metro",
        MONDAY,
        {
            "9.zip": make_zip(FEED),
            "10.zip": correction_zip,
            "11.zip": make_zip(FEED)[:-30],
        },
    )
    for _ in range(2):
        landing_df, errors_df = schedules.ingest_feeds(spark, inbox, raw, curated)
        assert [
            row.archive_id for row in landing_df.where("NOT readable").collect()
        ] == [11]
        assert errors_df.count() == 0
        records = schedules.read_all_curated(spark, curated).collect()
        assert Counter(row.table_name for row in records) == {
            "routes": 1,
            "stops": 2,
            "trips": 1,
            "calendar": 1,
        }


def test_list_members_marks_corrupt_archive_unreadable_and_keeps_last_duplicate_member(
    spark,
):
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, pytest.warns(
        UserWarning, match="Duplicate name"
    ):
        archive.writestr("stops.txt", "first")
        archive.writestr("stops.txt", "the second")
    corrupt_zip = buffer.getvalue().replace(b"the second", b"the sec0nd")
    members_df = list_members(
        archives(
            spark,
            (1, "metro", MONDAY, buffer.getvalue()),
            (2, "metro", MONDAY, corrupt_zip),
        )
    )
    assert members_df.select("readable", "size_bytes").collect() == [
        (True, 10),
        (False, None),
    ]


def test_unpacking_lists_every_member(spark, awkward_dir, downloads):
    expected = [
        (*key, False, None, None, None, False)
        for *key, members in downloads
        if members is None
    ] + [
        (
            *key,
            True,
            name,
            len(content),
            hashlib.sha256(content).hexdigest(),
            name in GTFS_FILES,
        )
        for *key, members in downloads
        for name, content in (members or {}).items()
    ]
    assert Counter(
        queries.unpack_feed_archives(spark, awkward_dir).collect()
    ) == Counter(expected)
    expected_gtfs_members = [(*row[:3], *row[4:6]) for row in expected if row[-1]]
    assert Counter(select_feed_members(spark, awkward_dir).collect()) == Counter(
        expected_gtfs_members
    )


def test_landing_preserves_all_columns_and_records_of_latest_file_version(
    spark, awkward_dir, downloads
):
    landed_files = {}
    for archive_id, feed, day, members in downloads:
        for name in GTFS_FILES.keys() & (members or {}):
            header, *records = brute_force.parse_csv_rows(members[name]) or [None]
            landed_files[feed, day, name] = (
                archive_id,
                header and ",".join(sorted(header)),
                len(records),
            )
    expected = [(*file_key, *metadata) for file_key, metadata in landed_files.items()]
    assert Counter(
        queries.land_gtfs_snapshots(spark, awkward_dir).collect()
    ) == Counter(expected)

    latest_date_by_feed = {feed: day for _, feed, day, _ in downloads}
    landed_df = land_gtfs_snapshot(spark, awkward_dir).where("landed")
    actual = landed_df.select(
        "feed_id", "ingestion_date", "file_name", "archive_id"
    ).collect()
    assert sorted(actual) == sorted(
        row[:4] for row in expected if latest_date_by_feed[row[0]] == row[1]
    )


def test_feed_status_stream_finds_latest_usable_archive_per_feed(
    spark, awkward_dir, downloads
):
    expected = set()
    for feed in awkward.FEED_IDS:
        feed_archives = [
            (day, archive_id, members)
            for archive_id, name, day, members in downloads
            if name == feed
        ]
        unreadable_count = sum(members is None for *_, members in feed_archives)
        usable_archives = [
            (day, archive_id)
            for day, archive_id, members in feed_archives
            if set(members or {}) >= set(GTFS_FILES)
        ]
        latest_date = feed_archives[-1][0]
        latest_usable = max(usable_archives, default=(None, None))
        incomplete_count = len(feed_archives) - unreadable_count - len(usable_archives)
        expected.add(
            (
                feed,
                len(feed_archives),
                unreadable_count,
                incomplete_count,
                latest_date,
                *latest_usable,
                latest_usable[0] != latest_date,
            )
        )
    assert set(stream_feed_arrivals(spark, awkward_dir).collect()) == expected


def test_calendar_load_overwrites_only_its_own_date_partitions(spark, curated):
    def load_calendar(day, *service_ids):
        records = [
            {"feed_id": "metro", "ingestion_date": day, "service_id": service_id}
            for service_id in service_ids
        ]
        schedules.load_calendar_history(
            make_df(spark, "feed_calendar", records), curated
        )

    load_calendar(MONDAY, "wk", "wk", None)
    monday_files = list_data_files(curated)
    load_calendar(TUESDAY, "mistake")
    load_calendar(TUESDAY, "sat")
    calendar_rows = schedules.read_curated(spark, curated, "calendar").collect()
    assert Counter(row.service_id for row in calendar_rows) == {
        "wk": 2,
        None: 1,
        "sat": 1,
    }
    assert monday_files < list_data_files(curated)


@pytest.mark.parametrize("order", list(permutations([MONDAY, TUESDAY])))
def test_stop_upsert_is_order_independent_and_recovers_from_failed_run(
    spark, curated, order
):
    stops_by_date = {
        MONDAY: [
            ("metro", "01", "old"),
            ("metro", "1", "withdrawn"),
            ("ferry", "01", "pier"),
        ],
        TUESDAY: [
            ("metro", "01", "typo"),
            ("metro", "01", None),
            ("metro", "2", "new"),
            ("ferry", None, "no id"),
        ],
    }
    for day in (*order, order[0]):
        records = [
            {
                "feed_id": feed,
                "ingestion_date": day,
                "line_no": line_no,
                "stop_id": stop_id,
                "stop_name": name,
            }
            for line_no, (feed, stop_id, name) in enumerate(stops_by_date[day])
        ]
        upsert_stops(make_df(spark, "feed_stops", records), curated)
        Path(curated, "version=2").mkdir(exist_ok=True)
    stops = collect_dicts(read_known_stops(spark, curated).drop("stop_lat", "stop_lon"))
    assert {tuple(stop.values()) for stop in stops} == {
        ("metro", "01", None, MONDAY, TUESDAY, True),
        ("metro", "1", "withdrawn", MONDAY, MONDAY, False),
        ("metro", "2", "new", TUESDAY, TUESDAY, True),
        ("ferry", "01", "pier", MONDAY, MONDAY, False),
    }
