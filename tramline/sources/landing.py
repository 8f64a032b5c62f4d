"""Write large numbers of small CSV files to date-partitioned schedule directories.

Spark's writer creates a staging directory for every file, then commits them sequentially in a single thread. If
Arrow can access the file system, tasks write each file directly to its destination instead.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tramline.session import register_pickle_by_value
from tramline.sources import storage
from tramline.sources.feed_files import FILE_KEY
from tramline.sources.scratch import materialize_with_count

register_pickle_by_value(__name__)

_PART_FILE_NAME = "part-00000.txt"
# Match Spark's escaping and null placeholder for partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_feed_files(parts: DataFrame, root: str) -> None:
    """Overwrite only the feed files that appear in ``parts``.

    Each part's ``content`` is a complete CSV file, and ``is_whole`` marks single-part files. Writing or replacing a
    multipart file falls back to Spark's dynamic partition overwrite, which replaces entire directories.
    """
    if arrow_location := _arrow_folder(parts.sparkSession, root):
        key_schema = parts.select(*FILE_KEY).schema
        unwritten_df = parts.select(*FILE_KEY, "is_whole", "content").mapInArrow(
            partial(_write_whole_files, *arrow_location), key_schema
        )
        unwritten_df, unwritten_count = materialize_with_count(
            unwritten_df, "unwritten"
        )
        if not unwritten_count:
            return
        parts = parts.join(unwritten_df, list(FILE_KEY), "left_semi")
    writer = parts.select(*FILE_KEY, col("content").cast("string")).write.partitionBy(
        *FILE_KEY
    )
    writer.options(maxRecordsPerFile=1, partitionOverwriteMode="dynamic").mode(
        "overwrite"
    ).text(root)


def _arrow_folder(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str] | None:
    """Create ``root`` via Spark and return its Arrow file system and path, or None if Arrow cannot access it."""
    storage.make_dirs(spark, root)
    return storage.resolve_arrow_path(spark, root)


def _write_whole_files(
    store: fs.FileSystem, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write single-part files with Arrow and yield the keys of any skipped parts."""

    def try_write_part(part: dict) -> bool:
        partition_dir = "/".join(
            [root, *(_partition_dir_name(key, part[key]) for key in FILE_KEY)]
        )
        existing_names = (
            file.base_name
            for file in store.get_file_info(
                fs.FileSelector(partition_dir, allow_not_found=True)
            )
        )
        if not part["is_whole"] or any(
            name != _PART_FILE_NAME and not name.startswith("_")
            for name in existing_names
        ):
            return False
        store.create_dir(partition_dir)
        # The underscore prefix hides the file from Spark scans until it is fully written.
        temp_path = f"{partition_dir}/_{uuid.uuid4().hex}"
        with store.open_output_stream(temp_path, compression=None) as file:
            file.write(part["content"] + b"\n")
        store.move(temp_path, f"{partition_dir}/{_PART_FILE_NAME}")
        return True

    for batch in batches:
        unwritten_mask = [
            not try_write_part(*batch.slice(index, 1).to_pylist())
            for index in range(len(batch))
        ]
        yield batch.select(FILE_KEY).filter(pa.array(unwritten_mask, pa.bool_()))


def _partition_dir_name(key: str, value: object) -> str:
    escaped_value = (
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
        if value
        else _DEFAULT_PARTITION
    )
    return f"{key}={escaped_value}"
