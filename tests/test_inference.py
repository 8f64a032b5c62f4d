"""Tests for route shape inference and arrival prediction on synthetic routes with known ground truth.

The main line runs 3 km east and then 2 km north, crossing the antimeridian, with a stop every 500 m. Vehicles
travel at 10 m/s for the first 3 km and at 4 m/s after that.
"""

import math
import random
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pytest

from tests.rows import columns, collect_dicts, make_df, report, second
from tramline.functions.timekeys import DAY, HOUR
from tramline.models.arrivals import ArrivalModel
from tramline.network.shapes import build_route_shapes

METRES_PER_DEGREE = math.radians(6_371_000)
START_LON = 179.99
MONDAY = second("2024-10-14 00:00")


@dataclass(frozen=True)
class RoutePolyline:
    """A polyline with complex vertices (metres east + metres north * 1j), traversed in reverse if ``backwards``."""

    corners: tuple[complex, ...]
    backwards: bool = False

    @property
    def marks(self) -> np.ndarray:
        return np.cumsum([0, *(abs(b - a) for a, b in pairwise(self.corners))])

    @property
    def seconds(self) -> int:
        return int(300 + (self.marks[-1] - 3000) / 4)

    def spot(self, distance_m: float) -> complex:
        return complex(np.interp(distance_m, self.marks, self.corners))

    def calls(self) -> dict[str, float]:
        """Map each stop ID to its travel time in seconds from the start of the trip, in stop order."""
        distances = np.arange(0, self.marks[-1] + 1, 500)
        times = np.interp(distances, [0, 3000, self.marks[-1]], [0, 300, self.seconds])
        times = self.seconds - times if self.backwards else times
        return {
            str(self.spot(distance_m)): time
            for time, distance_m in sorted(zip(times, distances))
        }

    def run(
        self, rng: random.Random, start: int, layover: int = 0, **fields
    ) -> list[dict]:
        rows = []
        for elapsed in [
            0,
            *range(rng.randint(1, 40), self.seconds + layover, 40),
            self.seconds + layover,
        ]:
            forward_seconds = self.seconds - elapsed if self.backwards else elapsed
            distance_m = np.interp(
                forward_seconds, [0, 300, self.seconds], [0, 3000, self.marks[-1]]
            )
            gps_noise = complex(
                rng.gauss(0, 5), rng.gauss(0, 5) - (9000 if rng.random() < 0.01 else 0)
            )
            rows.append(
                report(
                    timestamp=start + elapsed,
                    **position(self.spot(distance_m) + gps_noise),
                    **fields,
                )
            )
        return rows


OUT, BACK = (
    RoutePolyline((0, 3000, 3000 + 2000j), backwards) for backwards in (False, True)
)
BRANCH_OUT, BRANCH_BACK = (
    RoutePolyline((0, 3000, 3000 - 1000j), backwards) for backwards in (False, True)
)
CIRCLE = RoutePolyline((0, 3000, 3000 + 1000j, 1000j, 0))
# Route ID -> (polylines driven in order, layover in seconds). Vehicles keep reporting during layovers.
ROUTES = {
    "short layovers": ([OUT, BACK], 120),
    "no rest": ([OUT, BACK], 0),
    "branching": ([OUT, BACK, OUT, BACK, BRANCH_OUT, BRANCH_BACK], 120),
    "circle": ([CIRCLE], 120),
    "endless circle": ([CIRCLE], 0),
}


def position(point: complex) -> dict:
    lon_offset = point.real / METRES_PER_DEGREE
    return {
        "lat": 1 + point.imag / METRES_PER_DEGREE,
        "lon": (START_LON + lon_offset + 180) % 360 - 180,
    }


def distance_to_line_metres(line: RoutePolyline, lat: float, lon: float) -> float:
    point = complex((lon - START_LON + 180) % 360 - 180, lat - 1) * METRES_PER_DEGREE
    return abs(
        np.interp(np.arange(line.marks[-1] + 1), line.marks, line.corners) - point
    ).min()


@pytest.fixture(scope="module")
def history(spark):
    """Build telemetry with over 30 hours of continuous service on each of ``ROUTES`` and hourly ``route_1`` trips."""
    rng, rows = random.Random(1), []
    for route, (lines, layover) in ROUTES.items():
        start = MONDAY
        for line in lines * (144 // len(lines)):
            rows += line.run(rng, start, layover, vehicle_id=route, route_id=route)
            start += line.seconds + layover + 1
    for i, line in enumerate([OUT, BACK] * 30):
        trip_rows = line.run(rng, MONDAY + i * HOUR, vehicle_id=f"v{i % 3}")
        rows += trip_rows[: rng.randint(2, 15)] if i % 4 == 0 else trip_rows
    edge_case_rows = [
        report(lat=0.0, lon=0.0),
        report(route_id=None),
        report(route_id="seen once"),
        *rows[:50],
    ]
    return make_df(spark, "raw_telemetry", rows + edge_case_rows)


@pytest.fixture(scope="module")
def stops(spark):
    positions = {
        name: position(complex(name) + 6 - 6j)
        for line in (OUT, BRANCH_OUT, CIRCLE)
        for name in line.calls()
    }
    positions |= {
        "side street": position(1200 + 90j),
        "second bay": position(1506 + 8j),
    }
    lat, lon = (
        [coords[axis] for coords in positions.values()] for axis in ("lat", "lon")
    )
    return columns(
        spark,
        feed_id=["metro"] * len(positions),
        stop_id=list(positions),
        stop_name=list(positions),
        lat=lat,
        lon=lon,
    )


def test_infers_length_and_stop_order_for_each_direction_and_branch(history, stops):
    shapes = defaultdict(list)
    for point in (
        build_route_shapes(history, stops)
        .orderBy("point_sequence", "stop_sequence")
        .collect()
    ):
        shapes[point.route_id, point.variant].append(point)

    expected = {route: set(lines) for route, (lines, _) in ROUTES.items()} | {
        "route_1": {OUT, BACK}
    }
    assert set(shapes) == {
        (route, i + 1) for route, lines in expected.items() for i in range(len(lines))
    }
    for (route, _), points in shapes.items():
        stop_points = [point for point in points if point.stop_id]
        assert [stop.stop_sequence for stop in stop_points] == list(
            range(1, len(stop_points) + 1)
        )
        stop_ids = [stop.stop_id for stop in stop_points]
        stop_ids.remove("second bay")
        # A loop route's terminal may be listed first or last; a loop without a layover has no terminal.
        shifts = {"circle": (0, -1), "endless circle": range(len(stop_ids))}.get(
            route, (0,)
        )
        rotations = [stop_ids[shift:] + stop_ids[:shift] for shift in shifts]
        (line,) = [line for line in expected[route] if list(line.calls()) in rotations]
        expected[route].remove(line)
        assert points[-1].distance_m == pytest.approx(line.marks[-1], rel=0.03)
        assert (
            max(distance_to_line_metres(line, point.lat, point.lon) for point in points)
            < 25
        )


def test_each_active_vehicle_has_predicted_arrivals_or_reason_code(
    spark, history, stops
):
    rng = random.Random(2)
    start = MONDAY + 30 * DAY + 100
    trips = [
        (route, line)
        for route in ("route_1", "short layovers", "no rest")
        for line in (OUT, BACK)
    ]
    trips += [("branching", BRANCH_OUT), ("branching", BRANCH_BACK)]
    live_rows = []
    for i, (route, line) in enumerate(trips):
        live_rows += line.run(rng, start, vehicle_id=str(i), route_id=route)
    unpredictable_cases = {
        "NO_PATH": {"route_id": "unknown"},
        "OFF_PATH": position(1000 + 500j),
        "NO_POSITION": {"lat": None},
    }
    live_rows += [
        report(vehicle_id=status, timestamp=start, **fields)
        for status, fields in unpredictable_cases.items()
    ]
    predictions = collect_dicts(
        ArrivalModel.fit(history, stops).predict(
            make_df(spark, "raw_telemetry", live_rows), refresh_seconds=100
        )
    )

    expected_keys = {
        (row["vehicle_id"], math.ceil(row["timestamp"] / 100) * 100)
        for row in live_rows
    }
    assert {
        (row["vehicle_id"], row["as_of"].timestamp()) for row in predictions
    } == expected_keys
    assert all(row["reported_at"] <= row["as_of"] for row in predictions)
    assert all(
        row["status"] == row["vehicle_id"]
        for row in predictions
        if row["vehicle_id"] in unpredictable_cases
    )
    for i, (route, line) in enumerate(trips):
        vehicle_predictions = [
            row
            for row in predictions
            if row["vehicle_id"] == str(i)
            and row["stop_id"] not in (None, "second bay")
        ]
        travel_times = line.calls()
        assert {row["stop_id"] for row in vehicle_predictions} >= set(
            list(travel_times)[2:]
        )
        for row in vehicle_predictions:
            if row["stop_id"] in travel_times:
                assert row["predicted_arrival"].timestamp() == pytest.approx(
                    start + travel_times[row["stop_id"]], abs=20
                )
            else:
                assert (line, row["likelihood"]) == (
                    BRANCH_OUT,
                    pytest.approx(2 / 3, abs=0.05),
                )
    assert "NO_STOP_AHEAD" in {row["status"] for row in predictions}
