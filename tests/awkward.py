"""A small synthetic data lake of edge cases. All ids, names and corrupt payloads are fictitious.

The telemetry spans midnight, a DST transition and the Unix epoch, and crosses a pole and the antimeridian.
Reporting gaps and delays fall exactly on the thresholds or are off by one. One skewed route holds a third
of the rows, one row has 100 duplicates, and every nullable field contains some nulls.
"""

import csv
import io
import math
import random
from datetime import date, timedelta
from itertools import zip_longest

from tests.rows import at, payload, report, second, make_zip
from tramline.functions.timekeys import DAY, FIRST_SECOND, LAST_SECOND
from tramline.schemas import GTFS_TABLES, MESSAGE_SCHEMA, WEEKDAYS

# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
ROUTE_IDS = [
    "route_1",
    "route_2",
    "route_3",
    "ROUTE_1",
    "route_1 ",
    "",
    "\uffed",
    "\U0001f68c",
]
FEED_IDS = ["metro", "a b+c/d=%41", "_énord", "007"]
TIME_ZONES = ["UTC", "America/St_Johns", "town time"]
ORIGIN_COORDINATES = [
    (49.25, -123.1),
    (-16.8, 179.994),
    (89.9915, 0.0),
    (-0.004, -0.004),
]
GAP_SECONDS = (
    [30] * 20
    + [45] * 10
    + [0, 1, 299, 300, 301, 600, 601, 900, 901, 1800, 1801, 3600, 3601]
)
DELAYS = [-61, -1, 0, 59, 60, 61, 120, 299, 300, 301, 600, 601]
INVALID_VALUES = {
    "timestamp": [
        0,
        -1,
        FIRST_SECOND - 1,
        LAST_SECOND + 1,
        1_730_000_000_000,
        2**63 - 1,
        -(2**63),
    ],
    "lat": [0.0, 90.0, -90.0, 90.1, 1e300],
    "lon": [0.0, 180.0, -180.0, -180.1, 17.5],
    "speed_kmh": [-1, 80, 81, 255, 2**31 - 1],
    "delay_seconds": [7200, -3600, 2**31 - 1, -(2**31)],
    "occupancy": [-1, 0, 50, 51, 255],
}
BAD_PAYLOADS = [
    None,
    b"",
    b" \r\n\t",
    b"{}",
    b"null",
    b"7",
    b"modem restart",
    b"\x9f\xc3\x28",
    b'{"vehicle_id": "v\xff", "timestamp": 5}',
    b'[{"vehicle_id": "v0", "timestamp": 5}]',
    b'{"vehicle_id": "v0", "timestamp": 5, "lat": 1.',
    b'{"timestamp": 5, "vehicle_id": {"cut":',
    b'{"vehicle_id": 9, "route_id": true, "timestamp": 5, "lat": 1, "lon": 2}',
    b'{"vehicle_id": "v0", "timestamp": "5", "lat": "NaN", "speed_kmh": 7.0, "occupancy": 3000000000}',
    b'{"vehicle_id": "v0", "timestamp": 6, "delay_seconds": {"delay_seconds": 1}, "lon": [2], "speed_kmh": 4}',
    b'{\n"Vehicle_Id": "v0", "_flaw": "x", "": 1e2, "\'q": "\'", "note": "a \\"b\\" \\\\", "doors": false\n}',
]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    schedules = {f"feed_{table}": [] for table in GTFS_TABLES}
    files, archives = [], []
    for feed_id, origin in zip(FEED_IDS, ORIGIN_COORDINATES):
        for day in sorted(rng.sample(range(24), 8)):
            snapshot = {
                "feed_id": feed_id,
                "ingestion_date": date(2024, 10, 18) + timedelta(day),
            }
            members = {}
            for table in GTFS_TABLES:
                if rng.random() < 0.07:
                    continue
                records = _generate_gtfs_records(rng, table, origin)
                schedules[f"feed_{table}"] += [
                    {**snapshot, "line_no": i, **row}
                    for i, row in enumerate(records, 2)
                ]
                members[f"{table}.txt"] = _generate_csv_text(rng, table, records)
            for name, content in members.items():
                path = f"{FEED_IDS.index(feed_id)}/ingestion_date={snapshot['ingestion_date']}/{name}"
                files.append(
                    {
                        "file_path": path,
                        **snapshot,
                        "file_name": name,
                        "content": content,
                    }
                )
            for content in _generate_downloads(rng, members):
                archives.append(
                    {
                        "archive_id": 2**60 + len(archives),
                        **snapshot,
                        "content": content,
                    }
                )
    return {
        "raw_telemetry": [
            *_generate_telemetry(rng, range(22)),
            report(lat=math.nan),
            report(lon=-math.inf),
        ],
        "telemetry_messages": _generate_messages(rng),
        **schedules,
        "feed_files": files,
        "feed_archives": archives,
        "feed_stop_times": _generate_stop_times(rng),
        "feed_time_zones": [
            {"feed_id": feed_id, "time_zone": zone}
            for feed_id, zone in zip(FEED_IDS, TIME_ZONES)
        ],
    }


def _generate_stop_times(rng: random.Random) -> list[dict]:
    """Generate stop times: around midnight for the first feed, to match the telemetry, and mornings for the rest."""
    rows = []
    for feed_id, zone in zip_longest(FEED_IDS, TIME_ZONES):
        start_times = (
            [85_500, 85_800, 86_100, 86_400]
            if zone == "UTC"
            else [25_199, 25_200, 25_560, 26_000]
        )
        for day in [-2, *sorted(rng.sample(range(30), 4))]:
            stop_times = [
                row
                for trip in [*range(17), 3, 99]
                for row in _generate_trip_stop_times(
                    rng, f"t{trip}", rng.choice(start_times)
                )
            ]
            rng.shuffle(stop_times)
            snapshot = {
                "feed_id": feed_id,
                "ingestion_date": date(2024, 10, 18) + timedelta(day),
            }
            rows += [
                {**snapshot, "line_no": line_no, **row}
                for line_no, row in enumerate(stop_times, 2)
            ]
    return rows


def _generate_trip_stop_times(
    rng: random.Random, trip_id: str, departure_secs: int
) -> list[dict]:
    stop_times = []
    first_stop = rng.choice([0, 1, 1, 3])
    for stop_index in range(rng.randint(1, 10)):
        width = rng.randint(1, 2)
        departure_time = f"{departure_secs // 3600:0{width}}:{departure_secs // 60 % 60:02}:{departure_secs % 60:02}"
        fields = [
            trip_id,
            f"{first_stop + 2 * stop_index:03}",
            f"{5 * stop_index:0{width}}",
            departure_time,
        ]
        if rng.random() < 0.1:
            fields[rng.randrange(4)] = rng.choice(
                [None, "2b", "12:61:00", " 7:00:00", "1234567890"]
            )
        stop_times.append(
            dict(zip(("trip_id", "stop_id", "stop_sequence", "departure_time"), fields))
        )
        departure_secs += rng.choice([120, 120, 119, 10, 0, -60])
    return stop_times


def _generate_telemetry(rng: random.Random, days: range) -> list[dict]:
    midnights = [second("2024-10-19 00:00") + day * DAY for day in days]
    start_times = [
        *midnights,
        second("2024-11-03 09:00"),
        0,
        second("1582-10-10 00:00"),
        second("0001-01-03 00:00"),
    ]
    rows = []
    for start in start_times:
        # Limit ingest times to a few distinct hours on either side of midnight to keep partitioned copies small.
        ingest_time = at("1970-01-01") + timedelta(
            seconds=start if start in midnights else midnights[0]
        )
        for vehicle_index in range(8):
            for row in _generate_vehicle_reports(
                rng, vehicle_index, start - rng.choice([60, 300, 900])
            ):
                rows.append(
                    {
                        **row,
                        "ingest_time": ingest_time
                        + timedelta(seconds=rng.choice([-0.5, 0, 1800.25])),
                    }
                )
    rows += (
        [rows[5]] * 100
        + rng.sample(rows, 50)
        + [report(**dict.fromkeys(MESSAGE_SCHEMA))] * 3
    )
    rng.shuffle(rows)
    return rows


def _generate_vehicle_reports(
    rng: random.Random, vehicle_index: int, timestamp: int
) -> list[dict]:
    """Generate telemetry reports for one vehicle along a path shared with another vehicle."""
    routes = [
        ROUTE_IDS[vehicle_index],
        "route_1" if vehicle_index < 5 else ROUTE_IDS[vehicle_index - 1],
    ]
    route = rng.choice(routes)
    delay = rng.choice(DELAYS)
    speed = 20
    step = 0
    rows = []
    for _ in range(rng.randint(1, 45)):
        timestamp += rng.choice(GAP_SECONDS)
        route = rng.choice(routes) if rng.random() < 0.1 else route
        delay = rng.choice(DELAYS) if rng.random() < 0.2 else delay
        speed = rng.choice([0, 0, 14, 15, 45]) if rng.random() < 0.3 else speed
        step = (step + (speed > 0)) % 16
        lat, lon = _generate_position(rng, ORIGIN_COORDINATES[vehicle_index % 4], step)
        row = dict(
            zip(
                MESSAGE_SCHEMA,
                (
                    f"v{vehicle_index}" if vehicle_index else "",
                    route,
                    timestamp,
                    lat,
                    lon,
                    speed,
                    delay,
                ),
            )
        )
        row["occupancy"] = rng.choice([0, 5, 39, 40])
        for field in MESSAGE_SCHEMA:
            if rng.random() < 0.02:
                row[field] = rng.choice(
                    [None, None, None, *INVALID_VALUES.get(field, [])]
                )
        rows.append(row)
    return rows


def _generate_position(
    rng: random.Random, origin: tuple[float, float], step: float
) -> tuple[float, float]:
    lat = origin[0] + step * 0.0008 + rng.gauss(0, 0.0002)
    lon = origin[1] + step * 0.0011 + rng.gauss(0, 0.0002)
    if lat > 90:
        lat, lon = 180 - lat, lon + 180
    return lat, (lon + 180) % 360 - 180


def _generate_gtfs_records(
    rng: random.Random, table: str, origin: tuple[float, float]
) -> list[dict]:
    def perturb(value, *edge_cases):
        return value if rng.random() < 0.88 else rng.choice([None, *edge_cases])

    def generate_fields(index: int) -> list[str | None]:
        if table == "routes":
            name = perturb(' A "B", C ', "Émile")
            return [
                perturb(ROUTE_IDS[index]),
                perturb("agency"),
                "007",
                name,
                perturb(f"{index % 3}", "bus", " 3 ", "3.0"),
            ]
        if table == "stops":
            lat, lon = _generate_position(rng, origin, index * 0.7)
            latitude = perturb(
                f"{lat:.6f}", "n/a", "12,5", "NaN", "12f", "95", f" {lat:.6f} "
            )
            return [
                perturb(f"{index:03}", "1"),
                perturb("Quay", '"'),
                latitude,
                perturb(f"{lon:.6f}"),
            ]
        if table == "trips":
            service_id = perturb(f"s{index % 5}", "S1")
            return [
                perturb(f"t{index}"),
                perturb(ROUTE_IDS[index % 6], "lost"),
                service_id,
                perturb("1", "0", "north"),
            ]
        flags = [
            perturb(str((index + 5) >> day % 3 & 1), "2", " 1")
            for day in range(len(WEEKDAYS))
        ]
        start = perturb("20241020", "2024-10-01", "20241101")
        end = perturb("20991231", "20250230", "20241019")
        return [perturb(f"s{index}"), *flags, start, end]

    size = {"routes": 7, "stops": 22, "trips": 18, "calendar": 5}[table]
    indices = [
        index
        for index in range(size)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2]))
    ]
    return [dict(zip(GTFS_TABLES[table], generate_fields(index))) for index in indices]


def _generate_csv_text(rng: random.Random, table: str, records: list[dict]) -> str:
    if rng.random() < 0.05:
        return rng.choice(["", "\ufeff", "\r\n\r\n"])
    header = rng.sample(
        [*GTFS_TABLES[table], "extra"], len(GTFS_TABLES[table]) + (rng.random() > 0.05)
    )
    lines = [[name.upper() if rng.random() < 0.1 else name for name in header]]
    for record in records if rng.random() > 0.05 else []:
        fields = [record.get(name) for name in header]
        lines.append(
            rng.choice(
                [fields] * 12 + [fields[:-1], [*fields, "surplus"], [], lines[0]]
            )
        )
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(lines)
    return rng.choice(["", "\ufeff", line_end]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_end])
    )


def _generate_downloads(rng: random.Random, members: dict[str, str]) -> list[bytes]:
    extra_members = {
        "old/": "",
        "old/routes.txt": "route_id\n",
        "Stops.TXT": "x",
        "../notés.txt": "y" * 9000,
    }
    full_zip = make_zip({**members, **extra_members})
    bad_downloads = [
        full_zip[:-40],
        b"<html>busy</html>",
        b"",
        make_zip({}),
        make_zip({"stops.txt": "stop_id\n1\n"}),
    ]
    return rng.choice(
        [
            [full_zip],
            [full_zip],
            [full_zip, rng.choice(bad_downloads)],
            [rng.choice(bad_downloads)],
        ]
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    payloads = [
        *map(payload, _generate_telemetry(rng, range(23, 26))),
        *BAD_PAYLOADS * 2,
    ]
    message_ids = rng.sample(range(2**40), len(payloads))
    return [
        {
            "message_id": message_id,
            "broker_time": at("2024-11-11") + timedelta(hours=message_id % 72),
            "value": value,
        }
        for message_id, value in sorted(zip(message_ids, payloads))
    ]
