"""Tests that streaming results match batch results regardless of micro-batch boundaries or where a run fails."""

import random
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tests.compare import assert_same_rows, run_sql_definition
from tests.rows import (
    at,
    columns,
    list_data_files,
    append_parquet_file,
    collect_dicts,
    make_envelopes,
    payload,
    report,
    second,
    write_data_folder,
)
from tramline.functions.timekeys import DAY
from tramline.schemas import ENVELOPE_SCHEMA
from tramline.sources import parquet
from tramline.sources.dataset import TABLES, load, load_telemetry, table_path
from tramline.sources.lake import read_raw_telemetry
from tramline.sources.messages import (
    EARLIEST,
    KafkaTopic,
    MessageFolder,
    to_message_envelopes,
)
from tramline.streaming import (
    board,
    feeds,
    ingest,
    logs,
    queries,
    routes,
    transitions,
    vehicles,
)

MIDNIGHT = second("2024-11-12 00:00")

LIVE_TABLES = {
    queries.stream_dedup: (ingest.start_deduplication, ingest.deduplicated_table),
    queries.stream_route_performance: (routes.start_rollup, routes.rollup_table),
    queries.stream_disruption_alerts: (routes.start_alerts, routes.alert_table),
    queries.stream_baseline_deviation: (
        routes.start_deviations,
        routes.deviation_table,
    ),
    queries.stream_vehicle_state: (vehicles.start_vehicle_state, vehicles.state_table),
    queries.stream_vehicle_sessions: (vehicles.start_sessions, vehicles.session_table),
    queries.stream_status_changes: (
        transitions.start_status_changes,
        transitions.change_table,
    ),
    queries.stream_delay_recovery: (
        transitions.start_recoveries,
        transitions.recovery_table,
    ),
}

# Remaining successful writes under each directory. At zero, the next write completes and then raises an error.
FAILURE_COUNTDOWNS: dict[Path, int] = {}


@pytest.fixture(scope="module", autouse=True)
def failing_writes():
    original_write = parquet.replace_partitions

    def write_and_maybe_fail(df, path, partition_by):
        original_write(df, path, partition_by)
        for folder in Path(path).parents:
            if folder in FAILURE_COUNTDOWNS:
                FAILURE_COUNTDOWNS[folder] -= 1
                if FAILURE_COUNTDOWNS[folder] < 0:
                    raise OSError("made-up loss of the machine")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(parquet, "replace_partitions", write_and_maybe_fail)
        # Make the third batch of every test compact the directories of the previous two.
        patch.setattr(logs, "MERGE_EVERY", 2)
        patch.setattr(logs, "MAX_FOLDERS", 1)
        yield


class FakeTopic:
    """A file-backed message topic, with the output table and checkpoint of the job that consumes it."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.source = MessageFolder(str(folder / "topic"), EARLIEST)
        self.path = str(folder / "table")
        self.checkpoint = str(folder / "checkpoint")
        self.sent = 0
        Path(self.source.path).mkdir()

    def send(self, *reports: dict) -> None:
        append_parquet_file(
            self.source.path,
            "telemetry_messages",
            make_envelopes(map(payload, reports), self.sent),
        )
        self.sent += len(reports)

    def run(self, job, *args, **kwargs) -> StreamingQuery:
        query = job(
            self.spark, self.source, *args, self.path, self.checkpoint, None, **kwargs
        )
        query.awaitTermination()
        return query

    def run_through_crashes(self, job, *args) -> None:
        """Rerun the job until it succeeds, injecting a failure after its first write, then its second, and so on."""
        for allowed_writes in count():
            FAILURE_COUNTDOWNS[self.folder] = allowed_writes
            try:
                self.run(job, *args)
            except StreamingQueryException as error:
                assert "made-up loss" in str(error)
            else:
                assert allowed_writes > 0
                return
            finally:
                del FAILURE_COUNTDOWNS[self.folder]


@pytest.fixture
def topic(spark, tmp_path):
    return FakeTopic(spark, tmp_path)


def make_shuffled_batches(
    data_dir: str, table: str = "telemetry_messages", lots: int = 3
) -> list[list[dict]]:
    rows = pq.read_table(table_path(data_dir, table)).to_pylist()
    random.Random(5).shuffle(rows)
    return [rows[i::lots] for i in range(lots)]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "query",
    [
        queries.stream_dedup,
        queries.stream_status_changes,
        queries.stream_delay_recovery,
    ],
)
def test_results_are_independent_of_period_length(
    spark, tmp_path_factory, awkward_dir, query
):
    topic = FakeTopic(spark, tmp_path_factory.mktemp(query.__name__))
    job, table = LIVE_TABLES[query]
    for batch in make_shuffled_batches(awkward_dir, lots=2):
        append_parquet_file(topic.source.path, "telemetry_messages", batch)
        topic.run(job, period_seconds=3000)
    expected = run_sql_definition(query, awkward_dir)
    assert_same_rows(
        table(topic.path).read(spark).select(*expected.column_names), expected
    )


def test_quarantine_routes_each_message_exactly_once_and_preserves_rejected_payloads(
    spark, topic, awkward_dir
):
    quarantine_path = f"{topic.path}-quarantine"
    for batch in make_shuffled_batches(awkward_dir, lots=2):
        append_parquet_file(topic.source.path, "telemetry_messages", batch)
        topic.run_through_crashes(ingest.start_quarantine, quarantine_path)
    accepted_df = ingest.accepted_table(topic.path).read(spark)
    rejected_df = ingest.quarantine_table(quarantine_path).read(spark)
    messages_df = load(spark, awkward_dir, "telemetry_messages")
    assert_same_rows(
        accepted_df.select("message_id").union(rejected_df.select("message_id")),
        messages_df.select("message_id"),
    )
    assert_same_rows(
        rejected_df.select(*ENVELOPE_SCHEMA),
        messages_df.join(accepted_df, "message_id", "left_anti"),
    )


def test_route_is_removed_from_board_when_it_has_no_vehicles(spark, topic, empty_dir):
    job_args = (
        load_telemetry(spark, empty_dir),
        load(spark, empty_dir, "feed_routes"),
        f"{topic.path}-quarantine",
    )
    for offset, route in enumerate(["route_1", "route_2"]):
        topic.send(report(timestamp=MIDNIGHT + offset, route_id=route))
        topic.run(board.start_route_board, *job_args)
        assert [
            row.route_id for row in board.read_board(spark, topic.path).collect()
        ] == [route]


def test_enrichment_resumes_from_checkpoint(spark, topic, awkward_dir):
    for batch in make_shuffled_batches(awkward_dir, lots=2):
        append_parquet_file(topic.source.path, "telemetry_messages", batch)
        topic.run(ingest.start_enrichment, load(spark, awkward_dir, "feed_routes"))
    actual_df = parquet.read_table(spark, topic.path, ingest.ENRICHED_SCHEMA)
    assert_same_rows(
        actual_df, run_sql_definition(queries.stream_route_enrichment, awkward_dir)
    )


def test_feed_status_stream_counts_each_archive_exactly_once(spark, topic, awkward_dir):
    def start_stream(session, source, *args):
        return feeds.start_feed_status_stream(
            parquet.stream_table(session, source.path, TABLES["feed_archives"]), *args
        )

    for batch in make_shuffled_batches(awkward_dir, "feed_archives"):
        append_parquet_file(topic.source.path, "feed_archives", batch)
        topic.run_through_crashes(start_stream)
    actual_df = (
        feeds.feed_status_table(topic.path)
        .read(spark)
        .select(*feeds.FEED_STATUS_SCHEMA)
    )
    assert_same_rows(actual_df, queries.stream_feed_arrivals(spark, awkward_dir))


def test_ingest_adds_ingest_time_and_hides_uncommitted_files(spark, topic):
    start_time = datetime.now(UTC).replace(microsecond=0)
    topic.send(report(), report())
    topic.run(ingest.start_ingest, labels={"run_no": 1})
    (committed_file,) = list_data_files(topic.path)
    committed_file.with_name("part-of-a-lost-batch.parquet").write_bytes(
        committed_file.read_bytes()
    )
    topic.send(report())
    for run_no in (2, 3):
        topic.run(ingest.start_ingest, labels={"run_no": run_no})

    rows = collect_dicts(
        read_raw_telemetry(spark, topic.path, message_id="bigint", run_no="int")
    )
    assert sorted((row["message_id"], row["run_no"]) for row in rows) == [
        (0, 1),
        (1, 1),
        (2, 2),
    ]
    for row in rows:
        assert start_time <= row["ingest_time"] <= datetime.now(UTC)
        assert (
            f"{row['ingest_time']:%Y-%m-%d %H}"
            == f"{row['ingest_date']} {row['ingest_hour']}"
        )


@pytest.mark.parametrize("backlog", [0, 2])
def test_starting_from_latest_skips_backlog_only_on_first_run(spark, topic, backlog):
    topic.source = MessageFolder(topic.source.path, batch_bytes=1)
    for _ in range(backlog):
        topic.send(report())
    topic.run(ingest.start_capture)
    topic.send(report())
    topic.send(report())
    topic.run(ingest.start_capture)
    captured_rows = parquet.read_table(spark, topic.path, ENVELOPE_SCHEMA).collect()
    assert sorted(row.message_id for row in captured_rows) == [backlog, backlog + 1]


def test_single_run_processes_backlog_in_multiple_batches(spark, topic):
    topic.source = MessageFolder(topic.source.path, EARLIEST, batch_bytes=1)
    for delay in (10, 20, 90):
        topic.send(report(delay_seconds=delay))
    topic.run(routes.start_rollup)
    (hourly_row,) = routes.rollup_table(topic.path).read(spark).collect()
    assert (hourly_row.total_observations, hourly_row.avg_delay_seconds) == (3, 40)
    assert Path(topic.checkpoint, "commits", "2").exists()


def test_batch_overwrites_only_affected_date_partitions(topic):
    topic.send(
        report(timestamp=MIDNIGHT - 1),
        report(timestamp=MIDNIGHT),
        report(timestamp=None),
    )
    topic.run(routes.start_rollup)
    files_before = list_data_files(topic.path)
    topic.send(report(timestamp=MIDNIGHT - 2), report(timestamp=None))
    topic.run(routes.start_rollup)
    assert {
        file.parent.name for file in files_before & list_data_files(topic.path)
    } == {"service_date=2024-11-12"}


def test_later_messages_retract_alert(spark, topic):
    topic.send(*[report(delay_seconds=400)] * 5)
    topic.run(routes.start_alerts)
    assert routes.alert_table(topic.path).read(spark).count() == 3
    topic.send(*[report(delay_seconds=None)] * 6)
    topic.run(routes.start_alerts)
    assert routes.alert_table(topic.path).read(spark).count() == 0


def test_late_message_merges_sessions_across_midnight(spark, topic):
    topic.send(report(timestamp=MIDNIGHT - 1800), report(timestamp=MIDNIGHT + 1800))
    topic.run(vehicles.start_sessions)
    assert vehicles.session_table(topic.path).read(spark).count() == 2
    topic.send(report(timestamp=MIDNIGHT, delay_seconds=30))
    topic.run(vehicles.start_sessions)
    (session,) = collect_dicts(
        vehicles.session_table(topic.path).read(spark).select(*vehicles.SESSION_SCHEMA)
    )
    assert list(session.values()) == [
        "bus",
        at("2024-11-11 23:30"),
        at("2024-11-12 00:30"),
        3,
        10.0,
        30,
    ]


def test_late_message_moves_status_change_days_earlier(spark, topic):
    topic.send(
        report(timestamp=MIDNIGHT),
        report(timestamp=MIDNIGHT + 9 * DAY, delay_seconds=400),
    )
    topic.run(transitions.start_status_changes)
    topic.send(report(timestamp=MIDNIGHT + 4 * DAY, delay_seconds=500))
    topic.run(transitions.start_status_changes)
    (change,) = collect_dicts(
        transitions.change_table(topic.path)
        .read(spark)
        .select(*transitions.STATUS_CHANGE_SCHEMA)
    )
    assert list(change.values()) == [
        "bus",
        at("2024-11-16"),
        at("2024-11-12"),
        "route_1",
        "ON_TIME",
        "SEVERE",
        500,
    ]


def test_status_changes_handle_small_out_of_order_batches(spark, topic):
    rng = random.Random(3)
    offset_seconds = [0, 1, 2, 1800, 3599, 3600, 3 * 3600, DAY - 1, DAY, 3 * DAY]
    reports = [
        report(
            vehicle_id=f"v{rng.randrange(40)}",
            timestamp=MIDNIGHT + rng.choice(offset_seconds),
            delay_seconds=rng.choice([0, 100, 400]),
        )
        for _ in range(300)
    ]
    topic.source = MessageFolder(topic.source.path, EARLIEST, batch_bytes=1)
    for start in range(0, len(reports), 60):
        topic.send(*reports[start : start + 60])
    topic.run(transitions.start_status_changes)
    data_dir = write_data_folder(
        topic.folder, telemetry_messages=make_envelopes(map(payload, reports))
    )
    actual_df = (
        transitions.change_table(topic.path)
        .read(spark)
        .select(*transitions.STATUS_CHANGE_SCHEMA)
    )
    assert_same_rows(
        actual_df, run_sql_definition(queries.stream_status_changes, data_dir)
    )


def test_next_day_recovery_updates_existing_record(spark, topic):
    for offset, delay, expected in [
        (-1, 400, None),
        (3599, 0, 3600),
        (10, 60, 11),
        (DAY, 0, 11),
    ]:
        topic.send(report(timestamp=MIDNIGHT + offset, delay_seconds=delay))
        topic.run(transitions.start_recoveries)
        (row,) = transitions.recovery_table(topic.path).read(spark).collect()
        assert row.recovery_seconds == expected


def test_kafka_message_ids_are_unique_across_partitions(spark):
    records_df = columns(
        spark,
        partition=[0, 0, 1],
        offset=[7, 8, 7],
        timestamp=[at("2024-11-11")] * 3,
        value=[b""] * 3,
    )
    messages_df = to_message_envelopes(
        records_df.withColumn("partition", col("partition").cast("int"))
    )
    assert dict(messages_df.dtypes) == ENVELOPE_SCHEMA
    assert [row.message_id for row in messages_df.collect()] == [7, 8, 2**48 + 7]


def test_kafka_topic_defaults_to_latest_and_rejects_invalid_starting_offsets():
    assert (
        KafkaTopic("broker:9092", "vehicles").reader_options()["startingOffsets"]
        == "latest"
    )
    with pytest.raises(ValueError):
        KafkaTopic("broker:9092", "vehicles", "yesterday")


def test_extra_kafka_options_are_passed_to_connector_but_omitted_from_repr():
    # The password is a dummy value.
    options = {"kafka.security.protocol": "SSL", "kafka.ssl.key.password": "made-up"}
    topic = KafkaTopic("broker:9092", "vehicles", options=options)
    assert (
        options.items() <= topic.reader_options().items()
        and options.items() <= topic.writer_options().items()
    )
    assert "made-up" not in repr(topic)
