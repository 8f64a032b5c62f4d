"""K-means clustering of routes by their performance measures."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct, when

from tramline.functions.measures import MEASURES, measure_aggregates, varies
from tramline.functions.readings import has_values
from tramline.sources.scratch import materialize_with_count

_MAX_ATTEMPTS, _MAX_ITERATIONS = 5, 500


class ClusteringError(RuntimeError):
    """Raised when every k-means attempt fails to converge or leaves a cluster empty."""


def cluster_route_profiles(
    telemetry: DataFrame,
    num_clusters: int = 4,
    min_observations: int = 100,
    seed: int = 1,
) -> DataFrame:
    """Return the all-time measures and zero-based ``cluster`` of each route with enough observations.

    The measures are standardised first, so that durations and ratios are weighted equally.
    """
    profiles, route_count = materialize_with_count(
        telemetry.where(has_values("route_id"))
        .groupBy("route_id")
        .agg(*measure_aggregates())
        .where((col("total_observations") >= min_observations) & has_values(*MEASURES)),
        "profiles",
    )
    if not route_count:
        return profiles.withColumn("cluster", lit(0))
    with_features = profiles.withColumn(
        "features", array_to_vector(_standardise_features(profiles))
    )
    return (
        _fit_kmeans(with_features, num_clusters, seed)
        .transform(with_features)
        .drop("features")
    )


def _standardise_features(profiles: DataFrame) -> Column:
    aggregates = [
        struct(avg(name), when(varies(name), stddev_pop(name))) for name in MEASURES
    ]
    moments = profiles.agg(*aggregates).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(MEASURES, moments)
    ]
    return array(*z_scores)


def _fit_kmeans(profiles: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if it does not converge or a poor initialisation leaves a cluster empty."""
    # The default block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=num_clusters,
        solver="row",
        tol=1e-9,
        maxIter=_MAX_ITERATIONS,
        predictionCol="cluster",
    )
    for attempt in range(_MAX_ATTEMPTS):
        model = (
            kmeans.setSeed(seed + attempt).setInitSteps(2 + 2 * attempt).fit(profiles)
        )
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        is_complete = (
            num_nonempty == num_clusters
            or num_nonempty == profiles.select(*MEASURES).distinct().count()
        )
        if is_complete and model.summary.numIter < _MAX_ITERATIONS:
            return model
    raise ClusteringError(
        f"{_MAX_ATTEMPTS} starts gave no {num_clusters} settled groups; try another seed or fewer groups"
    )
