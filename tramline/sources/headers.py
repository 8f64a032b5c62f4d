"""Read the header line of many text files in parallel."""

import io
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, monotonically_increasing_id

from tramline.session import register_pickle_by_value, repartition_evenly
from tramline.sources import storage

register_pickle_by_value(__name__)

NON_BLANK_PATTERN = r"[^\x00-\x20]"

_FILES_PER_TASK = 2000
# Matches the hidden files and directories that Spark scans ignore.
_HIDDEN_PATH_PATTERN = re.compile(r"/(?:_[^/=]*|\.[^/]*|[^/]*\._COPYING_)(?:/|\Z)")
_URI_SAFE_CHARS = "/!$&'()*+,:;=@"


def read_first_lines(
    spark: SparkSession,
    root: str | list[str],
    files: Iterable[str],
    choose: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``choose`` to a ``file_path`` listing of ``files`` and add each file's first non-blank ``line``.

    ``files`` is the listing of ``root``, required because Spark scans skip zero-byte files. If Arrow can access the
    file system, tasks open each file and read only that line. Otherwise Spark has to scan the selected files.
    """
    # Normalize URIs to match the format of ``_metadata.file_path``.
    paths = [path.replace(":///", ":/", 1) for path in files]
    files_df = choose(
        spark.createDataFrame(pa.table({"file_path": pa.array(paths, pa.string())}))
    )

    if arrow_location := _arrow_store(paths):
        repartitioned_df = files_df.repartition(
            len(paths) // _FILES_PER_TASK + 1, "file_path"
        )
        return repartitioned_df.mapInArrow(
            partial(_read_first_line_batches, *arrow_location),
            f"{files_df.schema.toDDL()}, line string",
        )

    text_df = spark.read.text(root, recursiveFileLookup=True)
    first_blocks_df = text_df.where("_metadata.file_block_start = 0").selectExpr(
        "_metadata.file_path", "value AS line"
    )
    # A single task reads each block in order, so the lowest row ID identifies the first line.
    lines_df = choose(first_blocks_df).where(col("line").rlike(NON_BLANK_PATTERN))
    lines_df = lines_df.withColumn("place", monotonically_increasing_id())
    return files_df.join(
        lines_df.groupBy("file_path").agg(min_by("line", "place").alias("line")),
        "file_path",
        "left",
    )


def discover_first_lines(
    spark: SparkSession, root: str, choose: Callable[[DataFrame], DataFrame]
) -> DataFrame | None:
    """Like :func:`read_first_lines`, but list the files under ``root`` on the executors.

    Return None if Arrow cannot access the file system.
    """
    if not (arrow_location := storage.resolve_arrow_path(spark, root)):
        return None
    store, base = arrow_location
    uri = storage.full_uri(spark, root).rstrip("/")
    child_paths = pa.array(
        [child.path for child in store.get_file_info(fs.FileSelector(base))],
        pa.string(),
    )
    children_df = repartition_evenly(
        spark.createDataFrame(pa.table({"child": child_paths})), "child"
    )
    files_df = choose(
        children_df.mapInArrow(
            partial(_list_files, store, base, uri), "file_path string"
        )
    )
    read_batches = partial(
        _read_first_line_batches, store, unquote(uri).removesuffix(base)
    )
    return files_df.mapInArrow(read_batches, f"{files_df.schema.toDDL()}, line string")


def _list_files(
    store: fs.FileSystem, base: str, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for child in store.get_file_info(batch["child"].to_pylist()):
            selector = fs.FileSelector(child.path, allow_not_found=True, recursive=True)
            entries = (
                store.get_file_info(selector)
                if child.type == fs.FileType.Directory
                else [child]
            )
            relative_paths = (
                entry.path.removeprefix(base) for entry in entries if entry.is_file
            )
            if file_uris := [
                uri + quote(path, _URI_SAFE_CHARS)
                for path in relative_paths
                if not _HIDDEN_PATH_PATTERN.search(path)
            ]:
                yield pa.record_batch({"file_path": file_uris})


def _arrow_store(paths: list[str]) -> tuple[fs.FileSystem, str] | None:
    """Return the Arrow file system and the URI prefix to strip, or None if Arrow cannot access the first path."""
    if not paths:
        return None
    try:
        file_system, arrow_path = fs.FileSystem.from_uri(paths[0])
        is_accessible = file_system.get_file_info(arrow_path).is_file
    except (pa.ArrowException, OSError):
        return None
    return (
        (file_system, unquote(paths[0]).removesuffix(arrow_path))
        if is_accessible
        else None
    )


def _read_first_line_batches(
    store: fs.FileSystem, prefix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_first_line(path: str) -> str | None:
        with store.open_input_stream(unquote(path).removeprefix(prefix)) as file:
            lines = io.TextIOWrapper(file, "utf-8-sig", "replace")
            return next(
                (
                    line.rstrip("\n")
                    for line in lines
                    if re.search(NON_BLANK_PATTERN, line)
                ),
                None,
            )

    for batch in batches:
        yield batch.append_column(
            "line",
            pa.array(map(read_first_line, batch["file_path"].to_pylist()), pa.string()),
        )
