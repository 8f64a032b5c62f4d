"""Helpers for building small test tables from dictionaries."""

import io
import json
import uuid
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tramline.schemas import MESSAGE_SCHEMA
from tramline.sources.dataset import TABLES, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def second(iso_timestamp: str) -> int:
    return int(at(iso_timestamp).timestamp())


def report(**fields) -> dict:
    """Build a raw telemetry row, overriding the defaults with ``fields``."""
    return {
        "vehicle_id": "bus",
        "route_id": "route_1",
        "timestamp": second("2024-10-14 08:00"),
        "lat": 49.25,
        "lon": -123.1,
        "speed_kmh": 20,
        "delay_seconds": 0,
        "occupancy": 10,
        "ingest_time": at("2024-10-14 08:00:10"),
        **fields,
    }


def payload(fields: Mapping) -> bytes:
    return json.dumps({name: fields[name] for name in MESSAGE_SCHEMA}).encode()


def make_envelopes(payloads: Iterable[bytes | None], first_id: int = 0) -> list[dict]:
    broker_time = at("2024-11-11 12:00")
    return [
        {"message_id": i, "broker_time": broker_time, "value": value}
        for i, value in enumerate(payloads, first_id)
    ]


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def to_arrow(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in TABLES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table_name, rows))


def columns(spark: SparkSession, **values) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, using Arrow so timestamps do not depend on the local time zone."""
    return df.toArrow().to_pylist()


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    for table_name, rows in tables.items():
        pq.write_table(to_arrow(table_name, rows), table_path(folder, table_name))
    return str(folder)


def append_parquet_file(
    folder: str | Path, table_name: str, rows: Iterable[Mapping]
) -> Path:
    """Write rows to a new Parquet file in ``folder`` and return its path."""
    file_path = Path(folder, f"{uuid.uuid4().hex}.parquet")
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table_name, rows), file_path)
    return file_path


def list_data_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("part-*"))
