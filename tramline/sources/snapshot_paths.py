"""The paths of dated schedule folders: ``<feed>/ingestion_date=<date>/<name>``.

``<name>`` is a file, or a folder of part files as Spark writes it. The feed and the name may be spelled as
partitions, ``feed_id=<feed>`` and ``file_name=<name>``. In a lake of one feed, which has no feed folders,
the folder above the dates lends the feed its name. Files with the same keys count as parts of one, so each
snapshot must be stored in one spelling only.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
)

_DATE_PARTITION_PREFIX = "/ingestion_date="
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parse_path_keys(uri: Column) -> dict[str, Column]:
    """Extract ``feed_id``, ``ingestion_date`` and ``file_name`` from a URI. The date is null for non-snapshot paths.

    Filters on date and file name are re-evaluated for every line of a file, so those two expressions avoid regexes.
    """
    feed_dir = substring_index(feed_root(uri), "/", -1)
    path_suffix = substring_index(uri, _DATE_PARTITION_PREFIX, -1)
    name_segment = substring_index(substring_index(path_suffix, "/", 2), "/", -1)
    return {
        # Decode twice: the ID is escaped in the directory name, which is escaped again in the URI.
        "feed_id": _unescape(
            _unescape(
                regexp_replace(feed_dir, f"^feed_id=({_DEFAULT_PARTITION}$)?", "")
            )
        ),
        "ingestion_date": substring_index(path_suffix, "/", 1).try_cast("date"),
        "file_name": substring_index(name_segment, "file_name=", -1),
    }


def feed_root(uri: Column) -> Column:
    """Return the file's feed directory (the parent of the date partitions), without URL decoding."""
    return substring_index(uri, _DATE_PARTITION_PREFIX, 1)


def snapshot_root(uri: Column) -> Column:
    """Return the date partition directory containing the file, without URL decoding."""
    return regexp_extract(uri, f"^.*{_DATE_PARTITION_PREFIX}[^/]*", 0)


def _unescape(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
