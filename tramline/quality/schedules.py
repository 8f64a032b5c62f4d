"""Completeness and key integrity checks for GTFS schedule snapshots."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    create_map,
    every,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from tramline.functions.measures import sum_columns
from tramline.schemas import GTFS_FILES, SNAPSHOT_SCHEMA
from tramline.sources.feed_files import FILE_KEY, FeedFiles, missing_columns


def check_snapshots(headers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Validate file ``headers``, returning one row per snapshot for each of the four required files.

    ``status`` is MISSING_FILE, MISSING_COLUMNS or OK, and ``snapshot_complete`` is true when all four are OK.
    ``extra_aggs`` are additional aggregates over a file's parts. The only shuffle is by feed, and a feed's
    file count is bounded by the number of snapshot dates.
    """
    map_args = (
        lit(item)
        for name, schema in GTFS_FILES.items()
        for item in (name, sorted(schema))
    )
    required = try_element_at(create_map(*map_args), "file_name")
    expected = headers.select(
        *SNAPSHOT_SCHEMA, explode(lit(list(GTFS_FILES))).alias("file_name")
    )
    present = headers.where(required.isNotNull()).withColumn(
        "lacks", array_join(missing_columns(required), ",")
    )
    by_feed = expected.unionByName(present, allowMissingColumns=True).repartition(
        "feed_id"
    )
    files = by_feed.groupBy(*FILE_KEY).agg(F.max("lacks").alias("lacks"), *extra_aggs)

    missing = col("lacks")
    status = (
        when(missing.isNull(), "MISSING_FILE")
        .when(missing != "", "MISSING_COLUMNS")
        .otherwise("OK")
    )
    return files.select(
        *FILE_KEY,
        status.alias("status"),
        when(missing != "", missing).alias("missing_columns"),
        *files.drop(*FILE_KEY, "lacks").columns,
        every(status == "OK")
        .over(Window.partitionBy(*SNAPSHOT_SCHEMA))
        .alias("snapshot_complete"),
    )


def validate_snapshots(files: FeedFiles) -> DataFrame:
    """Run :func:`check_snapshots`, adding each file's ``record_count`` and ``ragged_count``."""
    return check_snapshots(
        files.profiles(), *sum_columns("record_count", "ragged_count")
    )


def find_integrity_violations(
    routes: DataFrame, stops: DataFrame, trips: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find null keys, duplicate keys, orphaned trips and routes without trips in each snapshot.

    A single aggregation counts how often each id occurs as a primary key and as a foreign key in trips.
    Every rule can be evaluated from those two counts, so no joins are needed.
    """

    def unpivot_keys(df: DataFrame, *key_specs: tuple[str, str, bool]) -> DataFrame:
        stack_args = ", ".join(
            f"'{table}', {column}, {is_primary}"
            for table, column, is_primary in key_specs
        )
        return df.selectExpr(
            *SNAPSHOT_SCHEMA,
            f"stack({len(key_specs)}, {stack_args}) AS (target, id, is_key)",
        )

    key_occurrences = [
        unpivot_keys(routes, ("routes", "route_id", True)),
        unpivot_keys(stops, ("stops", "stop_id", True)),
        unpivot_keys(calendar, ("calendar", "service_id", True)),
        unpivot_keys(
            trips,
            ("trips", "trip_id", True),
            ("routes", "route_id", False),
            ("calendar", "service_id", False),
        ),
    ]
    counts = (
        reduce(DataFrame.union, key_occurrences)
        .groupBy(*SNAPSHOT_SCHEMA, "target", "id")
        .agg(expr("count_if(is_key) AS listed"), expr("count_if(NOT is_key) AS used"))
    )
    target = col("target")
    pk_count = col("listed")
    fk_count = col("used")
    has_id = col("id").isNotNull()
    is_orphaned = ~has_id | (pk_count == 0)
    findings = array(
        _build_finding("NULL_KEY", target, ~has_id, pk_count),
        _build_finding("DUPLICATE_KEY", target, has_id & (pk_count > 1), pk_count),
        _build_finding(
            "UNKNOWN_ROUTE", "trips", (target == "routes") & is_orphaned, fk_count
        ),
        _build_finding(
            "UNKNOWN_SERVICE", "trips", (target == "calendar") & is_orphaned, fk_count
        ),
        _build_finding(
            "NO_TRIPS",
            "routes",
            (target == "routes") & has_id & (fk_count == 0),
            pk_count,
        ),
    )
    return counts.select(*SNAPSHOT_SCHEMA, inline(findings)).where("records > 0")


def _build_finding(
    rule: str, table: Column | str, is_violated: Column, record_count: Column
) -> Column:
    return struct(
        lit(table).alias("table_name"),
        lit(rule).alias("rule"),
        col("id").alias("offending_id"),
        when(is_violated, record_count).alias("records"),
    )
