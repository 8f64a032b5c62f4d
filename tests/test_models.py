"""Tests for models and estimators: exact results against brute force, approximate ones against accuracy bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, unix_date, unix_seconds, when

from tests.compare import assert_same_rows, run_sql_definition
from tests.rows import make_df, report, second
from tramline.functions.measures import MEASURES
from tramline.functions.timekeys import (
    DAY,
    FIRST_SECOND,
    HOUR,
    LAST_SECOND,
    epoch_second,
)
from tramline.models import queries
from tramline.models.early_warning import early_warnings
from tramline.models.forecast import backtest_delay_forecast, compute_forecast_errors
from tramline.models.occupancy import impute_occupancy
from tramline.models.profiles import ClusteringError, cluster_route_profiles
from tramline.models.queries import SPLIT_DATE
from tramline.models.regression import fit_delay_regression
from tramline.routes import sketches
from tramline.routes.queries import approx_active_vehicles, approx_delay_quantiles
from tramline.sources.dataset import load_telemetry, table_path

SPLIT_EPOCH_SECOND = epoch_second(SPLIT_DATE)


def on_sample_and_awkward_data(test):
    return pytest.mark.concurrent(
        pytest.mark.parametrize("data", ["sample", "awkward"])(test)
    )


def load_rows_with_time_features(data_dir: str, *required_cols: str) -> pd.DataFrame:
    pdf = pd.read_parquet(table_path(data_dir, "raw_telemetry")).dropna(
        subset=list(required_cols)
    )
    pdf = pdf[pdf["timestamp"].between(FIRST_SECOND, LAST_SECOND)].astype(
        {"timestamp": "int64"}
    )
    return pdf.assign(
        hour=pdf["timestamp"] // HOUR % 24, weekday=(pdf["timestamp"] // DAY + 3) % 7
    )


def perturb_column(telemetry_df, column: str, since: int):
    """Replace ``column`` with different but still valid values from epoch second ``since`` onwards."""
    # Reflect delays around the severe threshold so that every label flips.
    reflected = when(col(column).between(0, 50), 50 - col(column)).otherwise(
        col(column)
    )
    perturbed = 601 - col(column) if column == "delay_seconds" else reflected
    return telemetry_df.withColumn(
        column, when(col("timestamp") >= since, perturbed).otherwise(col(column))
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@on_sample_and_awkward_data
def test_attribution_matches_row_level_backfitting(spark, data_dirs, data):
    data_dir = data_dirs[data]
    pdf = load_rows_with_time_features(
        data_dir, "vehicle_id", "route_id", "delay_seconds"
    )
    levels = {
        "ROUTE": pdf["route_id"],
        "VEHICLE": pdf["vehicle_id"],
        "HOUR": pdf["hour"].map("{:02}".format),
    }
    mean = pdf["delay_seconds"].mean()
    effects = dict.fromkeys(levels, 0)
    expected = {("MEAN", "ALL"): (len(pdf), mean)}
    for factor in list(levels) * 10:
        residuals = (
            pdf["delay_seconds"] - mean - sum(effects[f] for f in levels if f != factor)
        ).groupby(levels[factor])
        fitted = residuals.sum() / (residuals.size() + 10)
        effects[factor] = levels[factor].map(fitted)
        expected |= {
            (factor, level): (size, fitted[level])
            for level, size in residuals.size().items()
        }

    actual = queries.delay_attribution(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for factor, level, *stats in actual:
        assert tuple(stats) == pytest.approx(
            expected[factor, level], rel=1e-9, abs=1e-7
        )


@on_sample_and_awkward_data
def test_regression_matches_row_level_least_squares(spark, data_dirs, data):
    data_dir = data_dirs[data]
    pdf = load_rows_with_time_features(data_dir, "delay_seconds").query(
        "0 <= speed_kmh <= 80 and 0 <= occupancy <= 50"
    )
    angle = 2 * np.pi * pdf["hour"] / 24
    design_matrix = pdf[["speed_kmh", "occupancy"]].assign(
        intercept=1,
        weekend=(pdf["weekday"] >= 5) * 1,
        hour_sin=np.sin(angle),
        hour_cos=np.cos(angle),
    )
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        design_matrix, pdf["delay_seconds"]
    )
    r_squared = 1 - residual_sum_squares / (pdf["delay_seconds"].var(ddof=0) * len(pdf))
    actual = {
        term: tuple(stats)
        for term, *stats in queries.delay_driver_regression(spark, data_dir).collect()
    }
    assert actual == {
        term: pytest.approx((value, len(pdf), r_squared))
        for term, value in zip(design_matrix, coefficients)
    }


@pytest.mark.concurrent
@pytest.mark.parametrize(("slope", "r_squared"), [(3, pytest.approx(1)), (0, None)])
def test_regression_with_collinear_and_constant_terms(spark, slope, r_squared):
    rows = [
        report(speed_kmh=value, occupancy=value, delay_seconds=7 + slope * value)
        for value in range(20)
    ]
    fit = {
        row.term: row
        for row in fit_delay_regression(make_df(spark, "raw_telemetry", rows)).collect()
    }
    assert fit["speed_kmh"].coefficient + fit["occupancy"].coefficient == pytest.approx(
        slope
    )
    assert (fit["intercept"].coefficient, fit["intercept"].r_squared) == (
        pytest.approx(7),
        r_squared,
    )


@on_sample_and_awkward_data
def test_forecast_returns_every_holdout_sample_with_baseline(spark, data_dirs, data):
    data_dir = data_dirs[data]
    pdf = load_rows_with_time_features(data_dir, "route_id", "delay_seconds")
    hourly_pdf = pdf.groupby(["route_id", pdf["timestamp"] // HOUR * HOUR])[
        "delay_seconds"
    ].agg(["size", "mean"])
    samples_pdf = hourly_pdf[hourly_pdf["size"] >= 5].reset_index()
    train_pdf = samples_pdf[samples_pdf["timestamp"] < SPLIT_EPOCH_SECOND]
    test_pdf = samples_pdf[samples_pdf["timestamp"] >= SPLIT_EPOCH_SECOND]
    baseline = (
        test_pdf["route_id"]
        .map(train_pdf.groupby("route_id")["mean"].mean())
        .fillna(train_pdf["mean"].mean())
    )

    forecast_pdf = (
        queries.route_delay_forecast(spark, data_dir)
        .orderBy("route_id", "hour_start")
        .toPandas()
    )
    assert np.allclose(forecast_pdf["actual_delay"], test_pdf["mean"]) and np.allclose(
        forecast_pdf["baseline_delay"], baseline
    )
    assert np.isfinite(forecast_pdf["predicted_delay"]).all()


def test_forecast_beats_route_mean_on_holdout_week(spark, sample_dir):
    errors = compute_forecast_errors(queries.route_delay_forecast(spark, sample_dir))
    assert errors.model < errors.baseline


def test_early_warning_labels_every_holdout_sample(spark, awkward_dir):
    pdf = load_rows_with_time_features(awkward_dir, "vehicle_id", "delay_seconds")
    max_delays = (
        pdf.groupby(["vehicle_id", "timestamp"])["delay_seconds"].max().to_dict()
    )
    expected = [
        (
            vehicle,
            timestamp,
            delay,
            any(
                max_delays.get((vehicle, timestamp + offset), 0) > 300
                for offset in range(1, 901)
            ),
        )
        for (vehicle, timestamp), delay in max_delays.items()
        if timestamp >= SPLIT_EPOCH_SECOND and delay <= 300
    ]
    warnings_df = queries.severe_delay_early_warning(spark, awkward_dir)
    actual = warnings_df.withColumn("event_time", unix_seconds("event_time")).collect()
    assert sorted(row[:-1] for row in actual) == sorted(expected)
    assert all(0 <= row.risk <= 1 for row in actual)


def test_early_warning_is_calibrated_and_meets_delay_baseline_auc(spark, sample_dir):
    warnings_pdf = queries.severe_delay_early_warning(spark, sample_dir).toPandas()
    labels = warnings_pdf["turned_severe"]
    assert (
        area_under_roc(warnings_pdf["risk"], labels)
        >= area_under_roc(warnings_pdf["delay_seconds"], labels) - 0.005
    )
    assert warnings_pdf["risk"].mean() == pytest.approx(labels.mean(), abs=0.02)


@on_sample_and_awkward_data
def test_imputation_returns_all_non_training_rows(spark, data_dirs, data):
    data_dir = data_dirs[data]
    pdf = load_rows_with_time_features(data_dir)
    is_valid = pdf["occupancy"].between(0, 50)
    imputed_pdf = (
        queries.occupancy_imputation(spark, data_dir).drop("event_time").toPandas()
    )
    expected = {
        "TEST": (is_valid & (pdf["timestamp"] >= SPLIT_EPOCH_SECOND)).sum(),
        "IMPUTED": (~is_valid).sum(),
    }
    assert imputed_pdf["role"].value_counts().to_dict() == expected
    assert imputed_pdf["estimated_occupancy"].between(0, 50).all()


def test_imputation_beats_route_mean_on_holdout_week(spark, sample_dir):
    train_pdf = load_rows_with_time_features(sample_dir).query(
        f"0 <= occupancy <= 50 and timestamp < {SPLIT_EPOCH_SECOND}"
    )
    test_pdf = (
        queries.occupancy_imputation(spark, sample_dir)
        .where("role = 'TEST'")
        .toPandas()
    )
    baseline = (
        test_pdf["route_id"]
        .map(train_pdf.groupby("route_id")["occupancy"].mean())
        .fillna(train_pdf["occupancy"].mean())
    )
    mae = (test_pdf["estimated_occupancy"] - test_pdf["occupancy"]).abs().mean()
    assert mae < 0.9 * (baseline - test_pdf["occupancy"]).abs().mean()


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("predict", "column", "since", "kept"),
    [
        (
            backtest_delay_forecast,
            "delay_seconds",
            SPLIT_EPOCH_SECOND,
            ["route_id", "hour_start", "predicted_delay"],
        ),
        (
            impute_occupancy,
            "occupancy",
            SPLIT_EPOCH_SECOND,
            ["route_id", "event_time", "estimated_occupancy"],
        ),
        (
            early_warnings,
            "delay_seconds",
            SPLIT_EPOCH_SECOND + 600,
            ["vehicle_id", "event_time", "risk"],
        ),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, sample_dir, predict, column, since, kept
):
    telemetry_df = load_telemetry(spark, sample_dir)
    result_dfs = [
        predict(df, SPLIT_DATE).select(*kept)
        for df in (telemetry_df, perturb_column(telemetry_df, column, since))
    ]
    if since > SPLIT_EPOCH_SECOND:
        result_dfs = [df.where(unix_seconds("event_time") < since) for df in result_dfs]
    assert not result_dfs[0].isEmpty()
    assert_same_rows(*result_dfs)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "predict", [backtest_delay_forecast, impute_occupancy, early_warnings]
)
def test_predictions_are_finite_without_training_data(spark, predict):
    rows = [report(timestamp=SPLIT_EPOCH_SECOND + offset) for offset in range(6)]
    predictions = predict(make_df(spark, "raw_telemetry", rows), SPLIT_DATE).collect()
    assert predictions and np.isfinite([row[-1] for row in predictions]).all()


@on_sample_and_awkward_data
def test_every_route_is_assigned_to_nearest_centroid(spark, data_dirs, data):
    data_dir = data_dirs[data]
    clusters_pdf = queries.route_profile_clusters(spark, data_dir).toPandas()
    features = clusters_pdf[list(MEASURES)]

    telemetry = pd.read_parquet(table_path(data_dir, "raw_telemetry"))
    telemetry = telemetry.assign(
        on_time=telemetry["delay_seconds"] <= 60,
        severe=telemetry["delay_seconds"] > 300,
    ).groupby("route_id")
    profiles = telemetry[
        ["delay_seconds", "speed_kmh", "occupancy", "on_time", "severe"]
    ].mean()
    profiles = profiles[telemetry.size() >= 100].dropna()
    assert sorted(clusters_pdf["route_id"]) == sorted(profiles.index)
    assert np.allclose(features, profiles.loc[clusters_pdf["route_id"]])

    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(clusters_pdf["cluster"]).mean()
    squared_distances = (
        (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == clusters_pdf["cluster"]).all()
    assert (
        squared_distances.min(axis=1).sum() <= 0.75 * (z_scores.to_numpy() ** 2).sum()
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("speeds", [[20], [20, 20, 30], [20] * 30 + [21, 22, 80]])
def test_few_distinct_profiles_get_one_cluster_each(spark, speeds):
    rows = [report(route_id=f"r{i}", speed_kmh=speed) for i, speed in enumerate(speeds)]
    actual = cluster_route_profiles(
        make_df(spark, "raw_telemetry", rows), min_observations=1
    ).collect()
    assert len({(row.avg_speed_kmh, row.cluster) for row in actual}) == len(set(speeds))
    assert len({row.cluster for row in actual}) == len(set(speeds))


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("tramline.models.profiles._MAX_ITERATIONS", 1)
    monkeypatch.setattr("tramline.models.profiles._MAX_ATTEMPTS", 1)
    rows = [report(route_id=f"r{speed}", speed_kmh=speed) for speed in range(30)]
    with pytest.raises(ClusteringError):
        cluster_route_profiles(
            make_df(spark, "raw_telemetry", rows), min_observations=1
        )


@on_sample_and_awkward_data
def test_approx_vehicle_counts_are_exact_at_low_cardinality(spark, data_dirs, data):
    data_dir = data_dirs[data]
    assert_same_rows(
        approx_active_vehicles(spark, data_dir),
        run_sql_definition(approx_active_vehicles, data_dir),
    )


def test_sketches_deduplicate_large_fleet_across_days_and_routes(spark, tmp_path):
    telemetry_df = spark.range(600_000).selectExpr(
        "string(id % 200003) AS vehicle_id",
        "string(id % 2) AS route_id",
        f"{second('2024-10-14 00:00')} + id AS timestamp",
    )
    sketches.store_vehicle_sketches(telemetry_df, str(tmp_path))
    (network_total,) = (
        sketches.estimate_weekly_active_vehicles(spark, str(tmp_path))
        .where("route_id IS NULL")
        .collect()
    )
    assert (network_total.observations, network_total.approx_vehicles) == (
        600_000,
        pytest.approx(200_003, rel=0.03),
    )


@on_sample_and_awkward_data
def test_approx_quantiles_are_within_rank_error_bound(spark, data_dirs, data):
    data_dir = data_dirs[data]
    pdf = load_rows_with_time_features(data_dir, "route_id", "delay_seconds")
    pdf["monday"] = pdf["timestamp"] // DAY - pdf["weekday"]
    groups = dict(iter(pdf.groupby(["monday", "route_id"]))) | {
        (day, None): group for day, group in pdf.groupby("monday")
    }
    actual = (
        approx_delay_quantiles(spark, data_dir)
        .withColumn("week_start", unix_date("week_start"))
        .collect()
    )
    assert len(actual) == len(groups)
    for week_start, route, observations, *estimates in actual:
        delays = groups[week_start, route]["delay_seconds"]
        assert observations == len(delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                (delays < estimate).mean() - 0.001
                <= quantile
                <= (delays <= estimate).mean() + 0.001
            )
