"""Tests for column expressions using hand-picked values."""

import json
import math
from datetime import date

import pytest
from pyspark.sql.functions import col, transform

from tests.rows import at, columns, collect_dicts, make_envelopes, make_df, report
from tramline.functions import gtfs, timekeys
from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules
from tramline.operators.telemetry import (
    encode_messages,
    parse_messages,
    with_message_fields,
)
from tramline.schemas import MESSAGE_SCHEMA
from tramline.sources.snapshot_paths import parse_path_keys


def evaluate(spark, column_fn, values):
    return [
        row["out"]
        for row in collect_dicts(
            columns(spark, x=list(values)).select(column_fn(col("x")).alias("out"))
        )
    ]


def test_delay_statuses_and_flags_differ_at_thresholds(spark):
    expected = [
        (None, "ON_TIME", "EARLY", 0, 0, 0),
        (-1, "ON_TIME", "EARLY", 0, 1, 0),
        (0, "ON_TIME", "ON_TIME", 0, 1, 0),
        (59, "ON_TIME", "ON_TIME", 0, 1, 0),
        (60, "ON_TIME", "MINOR", 1, 1, 0),
        (61, "MINOR", "MINOR", 1, 0, 0),
        (299, "MINOR", "MINOR", 1, 0, 0),
        (300, "MINOR", "SEVERE", 1, 0, 0),
        (301, "SEVERE", "SEVERE", 1, 0, 1),
    ]
    rules = DEFAULT_DELAY_RULES
    label_cols = (
        rules.live_status(),
        rules.fact_status(),
        rules.delayed_flag(),
        rules.on_time_flag(),
        rules.severe_flag(),
    )
    assert (
        columns(spark, delay_seconds=[row[0] for row in expected])
        .select("*", *label_cols)
        .collect()
        == expected
    )


def test_delay_rules_reject_out_of_order_thresholds():
    with pytest.raises(ValueError):
        DelayRules(minor_seconds=400)


def test_event_time_is_null_outside_years_1_to_9999(spark):
    first = timekeys.FIRST_SECOND
    last = timekeys.LAST_SECOND
    timestamps = evaluate(
        spark,
        timekeys.event_time,
        [first - 1, first, -1, last, last + 1, 2**63 - 1, None],
    )
    assert timestamps == [
        None,
        at("0001-01-01"),
        at("1969-12-31 23:59:59"),
        at("9999-12-31 23:59:59"),
        *[None] * 3,
    ]


def test_local_time_keys_handle_dst_transitions(spark):
    zone = "America/Vancouver"
    timestamps = [
        at("2024-01-01 07:00"),
        at("2024-11-03 08:30"),
        at("2024-11-03 09:30"),
        at("2024-03-10 10:00"),
    ]
    assert evaluate(spark, lambda x: timekeys.service_hour(x, zone), timestamps) == [
        23,
        1,
        1,
        3,
    ]
    assert evaluate(
        spark, lambda x: timekeys.service_date(x, zone), timestamps[:1]
    ) == [date(2023, 12, 31)]


# Synthetic payloads, most of them intentionally invalid.
REQUIRED_FIELDS_JSON = (
    '"vehicle_id": "v", "route_id": "r", "timestamp": 5, "lat": 1, "lon": 2.5'
)
PARSED_FIELDS = {
    "vehicle_id": "v",
    "route_id": "r",
    "timestamp": 5,
    "lat": 1.0,
    "lon": 2.5,
}
PAYLOADS = [
    ("{%s}" % REQUIRED_FIELDS_JSON, PARSED_FIELDS, "OK", None),
    (
        '{%s, "extra": {"speed_kmh": 9}, "Occupancy": 3, "_flaw": "x"}'
        % REQUIRED_FIELDS_JSON,
        PARSED_FIELDS,
        "OK",
        None,
    ),
    (
        '{"speed_kmh": "7", %s, "occupancy": 3000000000}' % REQUIRED_FIELDS_JSON,
        PARSED_FIELDS,
        "BAD_TYPE",
        "occupancy,speed_kmh",
    ),
    (
        '{"delay_seconds": 7.0, "lat": "NaN", "route_id": 9}',
        {"route_id": "9"},
        "BAD_TYPE",
        "delay_seconds,lat",
    ),
    ('{"timestamp": 99999999999999999999}', {}, "BAD_TYPE", "timestamp"),
    (
        '{"vehicle_id": "", "lat": null}',
        {"vehicle_id": ""},
        "MISSING_REQUIRED",
        "lat,lon,route_id,timestamp",
    ),
    ("{" + REQUIRED_FIELDS_JSON, {}, "MALFORMED", None),
    ('{"lat": 1, "vehicle_id": {"cut":', {}, "MALFORMED", None),
    ("[{%s}]" % REQUIRED_FIELDS_JSON, {}, "MALFORMED", None),
    ("null", {}, "MALFORMED", None),
    (" \t\r\n", {}, "EMPTY", None),
    (None, {}, "EMPTY", None),
]


def test_number_in_string_field_preserves_original_text(spark):
    numbers = ["7", "7.1", "7.10", "1e3", "1E+3", "-0", "-0.50", "1e999", "9" * 30]
    route_id_by_payload = {
        **{f'{{"route_id" :\n{number} , "lat": 7.10}}': number for number in numbers},
        '{"route_id": "\\"route_id\\": 7.10}"}': '"route_id": 7.10}',
        '{"extra": {"route_id": 7.10}, "route_id": "r"}': "r",
        # Quoting must not turn a malformed number into valid JSON.
        **{
            f'{{"route_id": {malformed}}}': None
            for malformed in ("07", "7.", "1e", "7.1.0")
        },
    }
    messages_df = make_df(
        spark,
        "telemetry_messages",
        make_envelopes(map(str.encode, route_id_by_payload)),
    )
    assert [
        row["route_id"] for row in collect_dicts(parse_messages(messages_df))
    ] == list(route_id_by_payload.values())


def test_encoding_round_trips_all_fields_in_schema_order(spark):
    rows = [
        report(
            vehicle_id='"é" \\ \n\U0001f68c',
            route_id="",
            lat=0.1 + 0.2,
            lon=5e-324,
            timestamp=-(2**63),
        ),
        report(**dict.fromkeys(MESSAGE_SCHEMA)),
    ]
    decoded_df = with_message_fields(
        encode_messages(make_df(spark, "raw_telemetry", rows))
    )
    for source, row in zip(rows, collect_dicts(decoded_df), strict=True):
        fields = [(name, source[name]) for name in MESSAGE_SCHEMA]
        assert list(json.loads(row.pop("value")).items()) == fields
        assert list(row.items()) == fields


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            gtfs.parse_integer,
            {" 3 ": 3, "007": 7, "3.0": None, "bus": None, "3000000000": None},
        ),
        (
            gtfs.parse_decimal,
            {" -1.5 ": -1.5, "1e2": 100.0, "12,5": None, "NaN": None, "12f": None},
        ),
        (gtfs.parse_flag, {"1": True, "0": False, "2": None, " 1": None, "true": None}),
        (
            gtfs.parse_date,
            {
                "20240229": date(2024, 2, 29),
                "20250230": None,
                "2024-10-01": None,
                "00000101": None,
            },
        ),
    ],
)
def test_invalid_gtfs_values_parse_to_null(spark, parse, cases):
    assert evaluate(spark, parse, cases) == list(cases.values())


def test_csv_parsing_preserves_field_text(spark):
    fields_by_line = {
        'a,"A ""B"", C", d ,007': ["a", 'A "B", C', " d ", "007"],
        ',"","""",': [None, None, '"', None],
        '5" disk,back\\slash': ['5" disk', "back\\slash"],
        '"%s"' % ('x""' * 50_000): ['x"' * 50_000],
    }
    fields = evaluate(
        spark,
        lambda line: transform(gtfs.split_record(line), gtfs.field_value),
        fields_by_line,
    )
    assert fields == list(fields_by_line.values())


def test_snapshot_keys_are_parsed_from_both_directory_layouts(spark):
    day = date(2024, 11, 11)
    keys_by_path = {
        "s3a://lake/raw/metro/ingestion_date=2024-11-11/stops.txt": (
            "metro",
            day,
            "stops.txt",
        ),
        "file:/x/feed_id=a%20b+%252Fc/ingestion_date=2024-11-11/file_name=trips.txt/part-0.txt": (
            "a b+/c",
            day,
            "trips.txt",
        ),
    }
    assert columns(spark, uri=list(keys_by_path)).select(
        *parse_path_keys(col("uri")).values()
    ).collect() == list(keys_by_path.values())
    assert evaluate(
        spark,
        lambda uri: parse_path_keys(uri)["ingestion_date"],
        ["file:/x/2024-11-11/stops.txt"],
    ) == [None]
