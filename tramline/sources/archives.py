"""Read schedule zip archives and extract them on the executors.

An archive is a row with ``archive_id``, ``feed_id``, ``ingestion_date`` and ``content``, plus ``path`` if it was read
from a file. Zip files are not splittable, so the archive is the unit of parallelism and is extracted by the task
that reads it. Members are decompressed as streams rather than loaded whole, and their names are only
compared, never used as paths.
"""

import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Collection, Iterator
from functools import partial
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_extract, unix_millis

from tramline.schemas import SNAPSHOT_SCHEMA, to_ddl
from tramline.session import listing_in_few_tasks, register_pickle_by_value
from tramline.sources.parquet import MAX_FILE_AGE, MAX_BATCH_BYTES
from tramline.sources.snapshot_paths import parse_path_keys

register_pickle_by_value(__name__)

ARCHIVE_KEY_SCHEMA = {"archive_id": "bigint", **SNAPSHOT_SCHEMA}
PART_BYTES = 32 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MEMBER_SCHEMA = {
    "readable": "boolean",
    "member": "string",
    "size_bytes": "bigint",
    "sha256": "string",
}
_PART_SCHEMA = {
    "readable": "boolean",
    "file_name": "string",
    "is_whole": "boolean",
    "content": "binary",
}
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# Exceptions that ``zipfile`` raises for truncated, corrupt and encrypted archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_archives(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """The archives at ``<feed>/ingestion_date=<date>/<name>.zip``, or a stream of them as they arrive.

    A name that is a number is the ``archive_id``. Other downloads get the time at which they were stored. Ids
    can thus be equal, and then the ``path`` tells downloads apart and orders them.
    """
    stream_reader = spark.readStream.options(
        maxFileAge=MAX_FILE_AGE, maxBytesPerTrigger=MAX_BATCH_BYTES
    )
    reader = stream_reader if streaming else spark.read
    with listing_in_few_tasks(spark):
        files = reader.load(
            root,
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            recursiveFileLookup=True,
            pathGlobFilter="*.zip",
        )
    id_from_name = regexp_extract("path", r"/(\d+)\.zip$", 1).try_cast("bigint")
    archive_id = coalesce(id_from_name, unix_millis("modificationTime"))
    return (
        files.withColumns(
            {**parse_path_keys(col("_metadata.file_path")), "archive_id": archive_id}
        )
        .where("ingestion_date IS NOT NULL")
        .select(*ARCHIVE_KEY_SCHEMA, "path", "content")
    )


def get_archive_key_schema(df: DataFrame) -> dict[str, str]:
    """Return the schema of the key columns that identify a download, for archives or their extracted contents."""
    return (
        {**ARCHIVE_KEY_SCHEMA, "path": "string"}
        if "path" in df.columns
        else ARCHIVE_KEY_SCHEMA
    )


def list_members(archives: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Return one row per file in each archive, with the ``size_bytes`` and ``sha256`` of its decompressed content.

    If ``only`` is given, other members are skipped without being decompressed. An archive with no listed members
    still yields one row with a null ``member``; ``readable`` is false if that is because it is corrupt.
    """
    key_schema = get_archive_key_schema(archives)
    schema = {**key_schema, **_MEMBER_SCHEMA}
    list_func = partial(
        _iter_member_batches,
        columns=list(schema),
        only=None if only is None else frozenset(only),
    )
    return archives.select(*key_schema, "content").mapInPandas(
        list_func, to_ddl(schema)
    )


def csv_parts(
    archives: DataFrame, names: Collection[str], part_bytes: int = PART_BYTES
) -> DataFrame:
    """Decompress the named members of each archive once and split them into CSV parts of bounded size.

    Every part ends on a record boundary and repeats the member's header, so part order does not matter. Corruption
    may be detected only after some parts are emitted, so each archive ends with a status row that has a null
    ``file_name`` and indicates whether the archive was ``readable``.
    """
    key_schema = get_archive_key_schema(archives)
    schema = {**key_schema, **_PART_SCHEMA}
    split_func = partial(
        _iter_part_batches,
        columns=list(schema),
        names=frozenset(names),
        part_bytes=part_bytes,
    )
    return archives.select(*key_schema, "content").mapInPandas(
        split_func, to_ddl(schema)
    )


def _iter_member_batches(
    batches: Iterator[pd.DataFrame], columns: list[str], only: frozenset[str] | None
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (*key, *member)
            for *key, content in batch.itertuples(index=False)
            for member in _describe_members(content, only)
        ]
        yield pd.DataFrame(rows, columns=columns, dtype=object)


def _describe_members(content: bytes, only: frozenset[str] | None) -> list[tuple]:
    member_rows = []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            last_entry_by_name = {
                entry.filename: entry
                for entry in archive.infolist()
                if not entry.is_dir()
            }
            for name, entry in last_entry_by_name.items():
                if only is None or name in only:
                    with archive.open(entry) as member:
                        digest = hashlib.file_digest(member, "sha256").hexdigest()
                        member_rows.append((True, name, member.tell(), digest))
    except _CORRUPT_ARCHIVE_ERRORS:
        return [(False, None, None, None)]
    return member_rows or [(True, None, None, None)]


def _iter_part_batches(
    batches: Iterator[pd.DataFrame],
    columns: list[str],
    names: frozenset[str],
    part_bytes: int,
) -> Iterator[pd.DataFrame]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for *key, content in batch.itertuples(index=False):
            for *metadata, part in _split_archive(content, names, part_bytes):
                rows.append((*key, *metadata, part))
                buffered_bytes += len(part)
                if buffered_bytes >= part_bytes:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def _split_archive(
    content: bytes, names: frozenset[str], part_bytes: int
) -> Iterator[tuple]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for name in sorted(names.intersection(archive.namelist())):
                with archive.open(name) as member:
                    yield from (
                        (True, name, *part)
                        for part in _split_member(member, part_bytes)
                    )
    except _CORRUPT_ARCHIVE_ERRORS:
        yield False, None, False, b""
    else:
        yield True, None, False, b""


def _split_member(
    member: zipfile.ZipExtFile, part_bytes: int
) -> Iterator[tuple[bool, bytes]]:
    """Yield ``(is_whole, part)`` pairs, where ``is_whole`` means the member fits in a single part.

    An empty member yields one part. The writer adds the trailing newline.
    """
    lines = (line.removeprefix(_BYTE_ORDER_MARK) for line in member)
    header = next((line for line in lines if line.strip()), b"")
    for part_index in count():
        part = (header + member.read(part_bytes) + member.readline()).removesuffix(
            b"\n"
        )
        is_last = not member.peek(1)
        yield is_last and part_index == 0, part
        if is_last:
            return
