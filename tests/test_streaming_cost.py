"""What a small micro-batch reads and writes does not grow with what is stored."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import columns, list_data_files, report
from tests.test_streaming import MIDNIGHT, FakeTopic
from tramline.functions.timekeys import HOUR
from tramline.sources import parquet
from tramline.streaming import ingest, logs, transitions
from tramline.streaming.logs import EventLog

JOBS = [
    ingest.start_deduplication,
    transitions.start_status_changes,
    transitions.start_recoveries,
]


def count_input_records(spark, query) -> int:
    """The input records of all jobs of a query's run, from Spark's own metrics."""
    context = spark.sparkContext
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(query.runId)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("job", JOBS)
def test_ten_messages_in_order_cost_the_same_after_ten_times_the_history(
    spark, tmp_path_factory, job
):
    def fleet(second: int) -> list[dict]:
        delays = [(second // 300 + number) % 3 * 200 for number in range(10)]
        return [
            report(vehicle_id=f"v{n}", timestamp=second, delay_seconds=delay)
            for n, delay in enumerate(delays)
        ]

    def cost_after(hours: int) -> tuple[int, int]:
        topic = FakeTopic(spark, tmp_path_factory.mktemp(f"{job.__name__}-{hours}"))
        topic.send(
            *(
                row
                for second in range(MIDNIGHT - hours * HOUR, MIDNIGHT + 1800, 300)
                for row in fleet(second)
            )
        )
        topic.run(job)
        before = list_data_files(topic.folder)
        topic.send(*fleet(MIDNIGHT + 1800))
        read = count_input_records(spark, topic.run(job))
        return read, sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(topic.folder) - before
        )

    (read, written), (later_read, later_written) = cost_after(3), cost_after(30)
    assert 10 <= later_read <= 1.2 * read and 0 < later_written == written <= 50


def test_merging_the_folders_of_a_period_survives_a_crash_and_keeps_the_last_revisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "MERGE_EVERY", 3)
    monkeypatch.setattr(logs, "MAX_FOLDERS", 1)
    schema = {"timestamp": "bigint", "value": "string", "withdrawn": "boolean"}
    log = EventLog(str(tmp_path), schema, period_seconds=10, key=("timestamp",))
    batches = [
        ([1, 2, 3, 15], "first", False),
        ([2], "second", False),
        ([3], "third", True),
    ]
    for batch_id, (seconds, value, withdrawn) in enumerate(batches):
        rows = columns(
            spark,
            timestamp=seconds,
            value=[value] * len(seconds),
            withdrawn=[withdrawn] * len(seconds),
        )
        log.merge_batches(rows, batch_id)
        log.append(rows, batch_id)

    write = parquet.replace_table

    def lose_the_period(rows, path, partition_by):
        write(rows.limit(0) if "period=" in path else rows, path, partition_by)

    with monkeypatch.context() as patch:
        patch.setattr(parquet, "replace_table", lose_the_period)
        log.merge_batches(rows, 3)
    log.merge_batches(rows, 3)
    assert sorted(log.read(spark).drop("withdrawn").collect()) == [
        (1, "first"),
        (2, "second"),
        (15, "first"),
    ]
    assert [
        folder.name for folder in Path(tmp_path, "period=0").glob("batch_id=*")
    ] == ["batch_id=2"]
