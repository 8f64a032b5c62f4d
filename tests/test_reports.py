"""Report tests for cases the SQL definitions do not cover: many tasks, non-default parameters and written output."""

from datetime import UTC, datetime

from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, run_sql_definition
from tests.rows import collect_dicts, make_df, report, second
from tramline.functions.timekeys import DAY, HOUR
from tramline.models.regression import fit_delay_regression
from tramline.network import connections
from tramline.network.queries import interchange_travel_times
from tramline.quality.equipment import detect_outages
from tramline.quality.queries import ingest_outages
from tramline.quality.telemetry import validate_telemetry
from tramline.routes import distributions
from tramline.routes.queries import route_delay_comovement
from tramline.routes.trends import fit_trend_lines
from tramline.sources.dataset import load, load_telemetry


def test_constant_column_has_zero_variance_when_moments_are_merged_across_tasks(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    # Each task has 49 rows, and 1 / 49 * 49 is not exactly 1 in floating point.
    telemetry = spark.range(0, 49 * 8, numPartitions=8).selectExpr(
        "'route_1' AS route_id",
        f"{second('2024-01-01')} + id * {DAY} AS timestamp",
        "timestamp_seconds(timestamp) AS ingest_time",
        "1 AS delay_seconds",
        "int(id % 80) AS speed_kmh",
        "1 AS occupancy",
    )
    assert distributions.compute_sensor_correlations(telemetry).first()[2:] == (
        None,
        None,
        None,
    )
    assert fit_trend_lines(telemetry).first().r_squared is None
    fit = fit_delay_regression(telemetry).collect()
    assert [(round(row.coefficient, 9), row.r_squared) for row in fit] == [
        (1, None)
    ] + [(0, None)] * 5


def test_route_correlations_are_independent_of_block_size(spark, awkward_dir):
    telemetry = load_telemetry(spark, awkward_dir)
    routes = load(spark, awkward_dir, "feed_routes")
    correlations_df = distributions.compute_route_delay_correlations(
        telemetry, routes, routes_per_block=2
    )
    assert_same_rows(
        correlations_df, run_sql_definition(route_delay_comovement, awkward_dir)
    )


def test_travel_times_are_independent_of_region_size(spark, sample_dir):
    travel_times_df = connections.compute_interchange_travel_times(
        load_telemetry(spark, sample_dir), region_cells=3
    )
    assert_same_rows(
        travel_times_df, run_sql_definition(interchange_travel_times, sample_dir)
    )


def test_validation_writes_rows_unchanged_and_lists_all_rule_violations(
    spark, tmp_path
):
    valid_rows = [
        report(),
        report(),
        report(route_id="", speed_kmh=None, occupancy=None),
    ]
    invalid_rows = [report(vehicle_id=None, lat=0.0, lon=0.0, occupancy=51)]
    validate_telemetry(
        make_df(spark, "raw_telemetry", valid_rows + invalid_rows),
        f"{tmp_path}/clean",
        f"{tmp_path}/quarantine",
    )
    broken_rules = lit(["null_vehicle_id", "bad_position", "bad_occupancy"])
    expected = make_df(spark, "raw_telemetry", invalid_rows).withColumn(
        "broken_rules", broken_rules
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/clean"),
        make_df(spark, "raw_telemetry", valid_rows),
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").collect() == expected.collect()


def test_ingest_gap_is_an_outage_only_if_the_fleet_catches_up_together(spark):
    def make_report(vehicle_id: str, event_ts: int, ingest_ts: int) -> dict:
        return report(
            vehicle_id=vehicle_id,
            timestamp=event_ts,
            ingest_time=datetime.fromtimestamp(ingest_ts, UTC),
        )

    on_time_rows = [
        make_report("prompt", hour * HOUR, hour * HOUR) for hour in range(4)
    ]
    outage_rows = [make_report(vehicle_id, 1800, HOUR) for vehicle_id in "abc"]
    single_vehicle_rows = [
        make_report("a", HOUR + 60 * minute, 2 * HOUR) for minute in range(5, 55)
    ]
    staggered_rows = [
        make_report(vehicle_id, 2 * HOUR + 1800, day * DAY)
        for day, vehicle_id in enumerate("abc", 1)
    ]
    outages_df = detect_outages(
        make_df(
            spark,
            "raw_telemetry",
            on_time_rows + outage_rows + single_vehicle_rows + staggered_rows,
        )
    )
    expected = [
        (3, 3, 3, "OUTAGE"),
        (50, 1, 1, "LATE_UPLOAD"),
        (3, 3, 0, "LATE_UPLOAD"),
    ]
    assert [row[2:] for row in outages_df.orderBy("start_time").collect()] == expected


def test_sample_data_has_one_outage(spark, sample_dir):
    (outage,) = collect_dicts(
        ingest_outages(spark, sample_dir).where("kind = 'OUTAGE'")
    )
    assert (outage["start_time"].day, outage["end_time"].day) == (23, 24)
