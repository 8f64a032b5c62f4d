"""Tests for the keyed nearest-neighbour join against a brute-force reference."""

import random

import pytest

from tests import brute_force
from tests.test_operators import generate_positions, table
from tramline.operators.nearest import join_nearest_by_key


@pytest.mark.parametrize("points_per_lane", [10_000, 40])
def test_both_endpoints_match_nearest_target_by_key_for_any_bucket_count(
    spark, points_per_lane
):
    rng = random.Random(5)
    positions_by_key = {
        "busy": generate_positions(rng, 100) * 2,
        "quiet": generate_positions(rng, 50),
        "unused": generate_positions(rng, 5),
    }
    targets = [
        (key, label, *position)
        for key, positions in positions_by_key.items()
        for label, position in enumerate(positions)
    ]
    keys = ["busy"] * 900 + ["quiet"] * 30 + ["unknown", None]
    legs = [
        (key, *a, *b)
        for key, a, b in zip(
            keys, generate_positions(rng, len(keys)), generate_positions(rng, len(keys))
        )
    ] * 2

    def find_nearest_label(key, point):
        candidates = [
            (brute_force.distance_metres(point, position), label)
            for label, position in enumerate(positions_by_key.get(key, []))
        ]
        return min(candidates)[1] if candidates and min(candidates)[0] <= 100 else None

    input_dfs = table(spark, "key lat lon from_lat from_lon", legs), table(
        spark, "key label lat lon", targets[::-1]
    )
    actual = join_nearest_by_key(
        *input_dfs, 100, ["label"], ["key"], ["", "from_"], points_per_lane
    ).collect()
    expected = [
        (
            *leg,
            find_nearest_label(leg[0], leg[1:3]),
            find_nearest_label(leg[0], leg[3:]),
        )
        for leg in legs
    ]
    assert actual and sorted(actual) == sorted(
        row for row in expected if None not in row
    )
