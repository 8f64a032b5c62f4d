"""Physical plan checks for the properties that job performance on a large cluster depends on."""

import re

import pytest

from tramline.catalog import get_package_queries
from tramline.fleet.queries import vehicle_runs
from tramline.operators.telemetry import parse_messages, roll_up, to_delay_facts
from tramline.plans.queries import delay_facts
from tramline.quality.schedules import check_snapshots
from tramline.routes.queries import route_trends, worst_routes_per_day
from tramline.sources.dataset import load
from tramline.sources.feed_files import FeedFiles
from tramline.sources.parquet import partition_filter

REPORT_QUERIES = {
    name: query
    for package in ("quality", "schedule", "routes", "fleet", "network")
    for name, query in get_package_queries(package).items()
}


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with automatic broadcast joins disabled, to simulate very large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.concurrent
@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_broadcasts_cartesian_products_and_single_partition_shuffles(
    spark, awkward_dir, name
):
    plan = get_executed_plan(REPORT_QUERIES[name](spark, awkward_dir))
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)
    # All inputs must be file-backed so that they survive executor loss.
    assert not re.search("ExistingRDD|InMemoryTableScan", plan)
    # Only single-row partial aggregates may be shuffled to a single partition.
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys?=\[\], functions=\[partial_", child_node)


def test_delay_facts_parse_messages_once_without_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        to_delay_facts(parse_messages(load(spark, sample_dir, "telemetry_messages")))
    )
    assert plan.count("from_json") == 1 and "Exchange" not in plan


def test_rollup_shuffles_once_and_prunes_partitions_and_columns(spark, sample_dir):
    plan = get_executed_plan(
        roll_up(
            delay_facts(spark, sample_dir).where(
                partition_filter("service_date", {"2024-10-21", None})
            )
        )
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"PartitionFilters: \[[^]]*2024-10-21", plan)
    assert "vehicle_id" not in plan and "event_time" not in plan


def test_time_and_key_filters_are_pushed_down(spark, sample_dir):
    plan = get_executed_plan(route_trends(spark, sample_dir))
    assert "GreaterThanOrEqual(timestamp" in plan and "IsNotNull(route_id)" in plan
    assert (
        "ReadSchema: struct<route_id:string,timestamp:bigint,delay_seconds:int>" in plan
    )


def test_daily_ranking_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(worst_routes_per_day(spark, sample_dir)),
    )


def test_vehicle_runs_never_partitions_by_vehicle_id_alone(spark, sample_dir):
    assert not re.search(
        r"hashpartitioning\(vehicle_id#\d+, \d+\)",
        get_executed_plan(vehicle_runs(spark, sample_dir)),
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("stop_punctuality", 1, 5),
        ("vehicle_runs", 1, 3),
        # Both sides of the join start with the same scan and shuffle, which are executed only once.
        ("vehicle_bunching", 2, 6),
        # These two read a histogram of the raw rows that they have already materialized.
        ("chronic_delay_vehicles", 0, 8),
        ("ingest_lag_profile", 0, 9),
    ],
)
def test_raw_telemetry_scan_and_shuffle_counts(
    spark, sample_dir, name, scans, shuffles
):
    plan = get_executed_plan(REPORT_QUERIES[name](spark, sample_dir))
    assert plan.count("raw_telemetry.parquet") == scans
    assert len(re.findall(r"\bExchange", plan)) <= shuffles


def test_bunching_join_reuses_one_scan_for_both_sides(spark, sample_dir):
    df = REPORT_QUERIES["vehicle_bunching"](spark, sample_dir)
    df.collect()
    final_plan = get_executed_plan(df).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("raw_telemetry.parquet") == 1
        and "ReusedExchange" in final_plan
    )


def test_snapshot_check_uses_one_shuffle_and_no_join(spark, sample_dir):
    plan = get_executed_plan(
        check_snapshots(
            FeedFiles.in_table(load(spark, sample_dir, "feed_files")).headers
        )
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan
