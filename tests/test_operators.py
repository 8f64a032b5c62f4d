"""Tests for the shared operators against brute-force references, on inputs that force partitioning and iteration."""

import math
import random
from itertools import combinations, groupby, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests import brute_force
from tests.rows import columns
from tramline.functions.timekeys import DAY
from tramline.operators.clusters import with_clusters
from tramline.operators.components import with_components
from tramline.operators.hops import compute_hop_counts
from tramline.operators.paths import find_shortest_paths
from tramline.operators.ranking import exact_percentiles, with_dense_rank
from tramline.operators.sequences import (
    split_intervals_by_period,
    legs,
    merge_spans,
    sessionize,
)
from tramline.operators.spatial import (
    huddle,
    join_within_radius,
    join_nearest_within_radius,
)


@pytest.fixture
def chance():
    return random.Random(3)


def table(spark, names, rows):
    return columns(spark, **dict(zip(names.split(), map(list, zip(*rows)))))


def generate_positions(rng, count, stddev=0.002):
    """Generate random positions near a mid-latitude location, the antimeridian and both poles."""
    positions = []
    for _ in range(count):
        lat_offset = rng.gauss(0, stddev)
        lon_offset = rng.gauss(0, stddev)
        random_lon = rng.uniform(-180, 180)
        candidates = [
            (49 + lat_offset, 8 + lon_offset),
            (lat_offset, lon_offset % 360 - 180),
            (90 - abs(lat_offset), random_lon),
        ]
        positions.append(rng.choice([*candidates, (abs(lat_offset) - 90, random_lon)]))
    return positions


def test_percentiles_are_exact_across_value_buckets(spark, chance):
    samples = {
        "wide": [chance.randint(-(2**31), 2**31) for _ in range(700)] + [5] * 300,
        None: list(range(1, 101)),
        "single": [7],
    }
    rows = [
        (key, value) for key, values in samples.items() for value in [*values, None]
    ] + [("unknown", None)]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    actual = exact_percentiles(
        table(spark, "key value", rows), ["key"], "value", percentiles
    ).collect()
    expected = {
        key: [
            sorted(values)[math.ceil(percentile * len(values) / 100) - 1]
            for percentile in percentiles.values()
        ]
        for key, values in samples.items()
    }
    assert {key: values for key, *values in actual} == {
        **expected,
        "unknown": [None] * 4,
    }


def test_dense_rank_is_global(spark, chance):
    shares = [0.0, 1.0, 1.0, *(chance.randint(0, 200) / 200 for _ in range(150))]
    distinct_desc = sorted(set(shares), reverse=True)
    ranked = with_dense_rank(columns(spark, share=shares), "share", "place").collect()
    assert sorted(ranked) == sorted(
        (share, distinct_desc.index(share) + 1) for share in shares
    )


def test_legs_spanning_midnight_are_emitted_once(spark):
    timestamps = [
        -301,
        -1,
        0,
        300,
        601,
        DAY - 300,
        DAY,
        3 * DAY - 1,
        3 * DAY + 299,
        3 * DAY + 600,
    ]
    points_df = columns(spark, vehicle_id=["v"] * len(timestamps), timestamp=timestamps)
    actual = (
        legs(points_df, ["timestamp"])
        .select("previous_timestamp", "timestamp")
        .collect()
    )
    assert sorted(actual) == [(a, b) for a, b in pairwise(timestamps) if b - a <= 300]


def test_sessions_span_days_and_do_not_merge_across_a_short_session(spark, chance):
    tracks = {
        "tireless": [(ts, "a") for ts in range(-DAY, 3 * DAY, 300)],
        "interrupted": [
            (ts, "b" if ts == DAY // 2 else "a") for ts in range(0, DAY, 100)
        ],
        "flickering": [
            (ts, chance.choice(["a", "a", None]))
            for ts in range(DAY - 900, DAY + 900, 20)
        ],
    }
    points_df = table(
        spark,
        "key timestamp label",
        [(key, *point) for key, track in tracks.items() for point in track],
    )
    sessions_df = sessionize(
        points_df.withColumn("points", lit(1)),
        ["key"],
        300,
        {"points": F.sum},
        ["label"],
    )
    expected = set()
    for key, track in tracks.items():
        for label, session in groupby(track, key=lambda point: point[1]):
            timestamps = [ts for ts, _ in session]
            expected.add((key, label, timestamps[0], timestamps[-1], len(timestamps)))
    assert (
        set(
            sessions_df.select(
                "key", "label", "start_second", "end_second", "points"
            ).collect()
        )
        == expected
    )


def test_nested_spans_merge_into_enclosing_span(spark):
    spans = [
        ("v", 0, 1000),
        ("v", 10, 20),
        ("v", 500, 510),
        ("v", 1100, 1100),
        ("v", 1201, 1300),
    ]
    merged_df = merge_spans(
        table(spark, "key start_second end_second", spans), ["key"], 100, {}
    )
    assert sorted(merged_df.collect()) == [("v", 0, 1100), ("v", 1201, 1300)]


def test_splitting_by_period_emits_no_empty_intervals(spark):
    split_df = split_intervals_by_period(
        columns(spark, from_second=[-5, 30], until_second=[20, 31]), 10
    )
    assert split_df.collect() == [(-5, 0, -1), (0, 10, 0), (10, 20, 1), (30, 31, 3)]


@pytest.mark.parametrize("cube_m", [None, 1500])
def test_distance_join_finds_each_pair_once(spark, chance, cube_m):
    positions = list(enumerate(generate_positions(chance, 300)))
    rows = [(point_id, *position) for point_id, position in positions]
    pairs_df = join_within_radius(
        table(spark, "a lat lon", rows),
        table(spark, "b other_lat other_lon", rows),
        150,
        (),
        cube_m,
    )
    expected = [
        (a, b)
        for (a, pos_a), (b, pos_b) in product(positions, positions)
        if brute_force.distance_metres(pos_a, pos_b) <= 150
    ]
    assert sorted(pairs_df.select("a", "b").collect()) == expected


@pytest.mark.concurrent
@pytest.mark.parametrize("shortlist", [1000, 8, 1])
def test_nearest_join_handles_sparse_and_dense_areas_and_breaks_ties_by_lowest_label(
    spark, chance, shortlist
):
    targets = generate_positions(chance, 60) * 3 + generate_positions(
        chance, 300, 0.00005
    )
    points = (
        generate_positions(chance, 300) + generate_positions(chance, 200, 0.0002) * 2
    )
    targets_df = table(
        spark,
        "label lat lon",
        [(label, *position) for label, position in enumerate(targets)],
    )
    actual = join_nearest_within_radius(
        table(spark, "lat lon", points), targets_df, 100, ["label"], shortlist=shortlist
    ).collect()
    nearest = [
        (
            point,
            *min(
                (brute_force.distance_metres(point, target), i)
                for i, target in enumerate(targets)
            ),
        )
        for point in points
    ]
    assert sorted(actual) == sorted(
        (*point, label) for point, distance_m, label in nearest if distance_m <= 100
    )


def test_points_in_same_grid_cell_are_within_radius(spark, chance):
    rows = (
        table(spark, "lat lon", generate_positions(chance, 3000, 0.001))
        .withColumn("huddle", huddle(100))
        .collect()
    )
    cells = brute_force.group_by_label(((lat, lon), key) for lat, lon, key in rows)
    assert (
        70
        < max(
            brute_force.distance_metres(a, b)
            for members in cells
            for a, b in combinations(members, 2)
        )
        <= 100
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("cheap_comparisons", [1024, 1])
def test_clusters_match_connected_components_of_radius_graph(
    spark, chance, cheap_comparisons
):
    positions = generate_positions(chance, 400, 0.003)
    positions += positions[:1] * 50
    points_df = table(
        spark,
        "number lat lon",
        [(point_id, *position) for point_id, position in enumerate(positions)],
    )
    actual = (
        with_clusters(points_df, 100, cheap_comparisons)
        .select("number", "cluster")
        .collect()
    )
    point_ids = range(len(positions))
    edges = [
        (a, b)
        for a, b in combinations(point_ids, 2)
        if brute_force.distance_metres(positions[a], positions[b]) <= 100
    ]
    assert brute_force.group_by_label(actual) == brute_force.find_components(
        point_ids, edges
    )


@pytest.mark.parametrize("name", [int, str])
def test_connected_components_with_small_arrow_batches(spark, set_conf, chance, name):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    nodes = [name(node_id) for node_id in chance.sample(range(2**62), 700)]
    chain = pairwise(nodes[:300])
    star = ((nodes[300], leaf) for leaf in nodes[301:500])
    edges = [
        *chain,
        *star,
        *(tuple(chance.choices(nodes[500:], k=2)) for _ in range(90)),
    ]
    actual = with_components(
        columns(spark, node=nodes), "node", table(spark, "a b", edges)
    ).collect()
    assert brute_force.group_by_label(actual) == brute_force.find_components(
        nodes, edges
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("crowd", [0, 30])
def test_hop_counts_for_chain_ring_and_high_degree_hub(spark, crowd):
    hubs = [
        *pairwise(range(11 if crowd else 70)),
        *pairwise([*range(100, 111), 100]),
        (0, *range(200, 200 + crowd)),
    ]
    memberships_df = table(
        spark,
        "node hub",
        [(node, hub) for hub, nodes in enumerate(hubs) for node in nodes],
    )
    neighbours = brute_force.build_adjacency(
        pair for nodes in hubs for pair in combinations(nodes, 2)
    )
    expected = [
        (a, b, hops)
        for a in neighbours
        for b, hops in brute_force.hop_distances(a, neighbours).items()
        if hops
    ]
    assert sorted(compute_hop_counts(memberships_df).collect()) == sorted(expected)


def test_shortest_paths_across_regions_break_ties_by_fewest_hops(spark, chance):
    edges = [
        (a, (a + chance.randint(-9, 9)) % 120, chance.randint(0, 4))
        for a in range(120)
        for _ in range(3)
    ]
    best_by_node = {0: (0, 0), 60: (0, 0), 999: (0, 0)}
    origins_df = table(
        spark, "node region", [(node, node // 20) for node in best_by_node]
    )
    edges_with_regions = [(a, b, cost, a // 20, b // 20) for a, b, cost in edges]
    actual = find_shortest_paths(
        origins_df,
        table(spark, "node next_node cost region next_region", edges_with_regions),
    ).collect()
    for _, (a, b, cost) in product(range(120), edges):
        if a in best_by_node:
            best_by_node[b] = min(
                best_by_node.get(b, (math.inf,)),
                (best_by_node[a][0] + cost, best_by_node[a][1] + 1),
            )
    assert sorted(actual) == sorted(
        (node, *cost_and_hops) for node, cost_and_hops in best_by_node.items()
    )
