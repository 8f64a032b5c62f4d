"""Run data lake jobs and reports manually or from a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tramline.catalog import get_all_queries
from tramline.functions.delay import DEFAULT_DELAY_RULES, DelayRules
from tramline.functions.timekeys import UTC
from tramline.operators.telemetry import encode_messages
from tramline.plans import maintenance, mart, periods, schedules, telemetry
from tramline.session import build_session
from tramline.sources.archives import read_archives
from tramline.sources.lake import (
    Lake,
    read_lake_facts,
    read_reported_fields,
    read_route_performance,
)
from tramline.sources.messages import (
    EARLIEST,
    LATEST,
    KafkaTopic,
    MessageFolder,
    MessageSource,
)
from tramline.sources.parquet import create_table
from tramline.streaming import board, feeds, ingest, routes, transitions, vehicles
from tramline.streaming.runner import DEFAULT_INTERVAL

Options = argparse.Namespace

# Maps each live table to its streaming job and the job's lake dependencies, besides the message source.
LIVE_JOBS = {
    "messages": (ingest.start_capture,),
    "accepted_telemetry": (ingest.start_quarantine, "quarantine"),
    "distinct_telemetry": (ingest.start_deduplication,),
    "enriched_telemetry": (ingest.start_enrichment, "routes"),
    "route_performance": (routes.start_rollup,),
    "disruption_alerts": (routes.start_alerts,),
    "baseline_deviation": (routes.start_deviations, "history"),
    "route_board": (board.start_route_board, "history", "routes", "quarantine"),
    "vehicle_state": (vehicles.start_vehicle_state,),
    "vehicle_sessions": (vehicles.start_sessions,),
    "status_changes": (transitions.start_status_changes,),
    "delay_recovery": (transitions.start_recoveries,),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tramline").setLevel(logging.INFO)
    spark = spark or build_session(f"tramline {options.command}")
    if "root" in options:
        options.lake = Lake.at(spark, options.root, options.history)
    options.run(spark, options)


def parse_source(
    uri: str,
    starting_position: str = LATEST,
    kafka_options: Mapping[str, str] | None = None,
) -> MessageSource:
    """Parse ``kafka://<servers>/<topic>`` as a Kafka source and any other value as a Parquet directory."""
    if not uri.startswith("kafka://"):
        return MessageFolder(uri, starting_position)
    servers, _, topic = uri.removeprefix("kafka://").partition("/")
    if not servers or not topic:
        raise ValueError(f"expected kafka://<servers>/<topic>, got {uri!r}")
    return KafkaTopic(servers, topic, starting_position, options=kafka_options or {})


def _ingest(spark: SparkSession, options: Options) -> None:
    """Stream messages into raw telemetry."""
    query = telemetry.start_lake_ingest(
        spark,
        options.lake,
        _build_source(options),
        options.interval,
        _build_delay_rules(options),
    )
    query.awaitTermination()


def _live(spark: SparkSession, options: Options) -> None:
    """Update a live table from the message stream."""
    lake = options.lake
    table_name = f"live_{options.table}"
    job, *dependencies = LIVE_JOBS[options.table]
    providers = {
        "history": lambda: read_reported_fields(spark, lake.all_raw_telemetry),
        "routes": lambda: schedules.read_snapshot_history(
            spark, lake.raw_schedules, "routes"
        ),
        "quarantine": lambda: lake.analytics(f"{table_name}_quarantine"),
    }
    job_args = (
        *(providers[name]() for name in dependencies),
        lake.analytics(table_name),
        lake.checkpoint(table_name),
        options.interval,
    )
    job_kwargs = (
        {"rules": _build_delay_rules(options)}
        if "rules" in inspect.signature(job).parameters
        else {}
    )
    job(spark, _build_source(options), *job_args, **job_kwargs).awaitTermination()


def _refresh(spark: SparkSession, options: Options) -> None:
    """Append new raw telemetry to the fact table and overwrite the affected rollup partitions."""
    source = _build_source(options) if options.source else None
    telemetry.refresh_lake(
        spark, options.lake, source, _build_delay_rules(options), options.time_zone
    )


def _roll(spark: SparkSession, options: Options) -> None:
    """Close the lake's current period and open the next. Ingestion must not run concurrently."""
    periods.rotate_lake_period(
        spark,
        options.lake,
        _build_source(options),
        _build_delay_rules(options),
        options.time_zone,
    )


def _compact_periods(spark: SparkSession, options: Options) -> None:
    """Compact closed periods and switch reads to the compacted copies."""
    periods.compact_lake(spark, options.lake)


def _rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild the fact and rollup tables from all raw telemetry. Not supported for incrementally refreshed lakes."""
    lake = options.lake
    rules = _build_delay_rules(options)
    if lake.period:
        raise telemetry.MixedWriteModeError(
            f"{lake.root} is kept by refreshes; build into a new lake"
        )
    paths = lake.all_raw_telemetry, lake.delay_facts
    telemetry.build_delay_facts(
        spark, *paths, rules, options.time_zone, rebalance=options.rebalance
    )
    telemetry.build_route_performance(
        spark, lake.delay_facts, lake.route_performance, rules
    )


def _restate(spark: SparkSession, options: Options) -> None:
    """Recompute the rollup for a date range, deduplicating resent messages."""
    paths = options.lake.all_raw_telemetry, options.lake.route_performance
    date_range = options.first_date, options.last_date
    maintenance.restate_route_performance(
        spark, *paths, *date_range, _build_delay_rules(options), options.time_zone
    )


def _reconcile(spark: SparkSession, options: Options) -> None:
    """Reconcile the raw telemetry, fact and rollup tables and show route-day counts by status."""
    lake = options.lake
    raw_df = read_reported_fields(spark, lake.all_raw_telemetry)
    derived_dfs = read_lake_facts(spark, lake), read_route_performance(
        spark, lake.route_performance
    )
    maintenance.reconcile(raw_df, *derived_dfs, options.time_zone).groupBy(
        "status"
    ).count().show()


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact the current period's raw telemetry into fewer, larger files in a new directory."""
    date_range = options.first_date, options.last_date
    stats_df = maintenance.compact_raw_telemetry(
        spark, options.lake.raw_telemetry, options.target, *date_range
    )
    stats_df.groupBy().sum("row_count", "files_before", "files_after").show()


def _repair(spark: SparkSession, options: Options) -> None:
    """Copy the fact table to a new directory, dropping duplicates from job runs that re-appended history."""
    maintenance.repair_delay_facts(spark, options.lake.delay_facts, options.target)


def _replay(spark: SparkSession, options: Options) -> None:
    """Replay all raw telemetry to a Kafka topic."""
    payloads_df = encode_messages(
        read_reported_fields(spark, options.lake.all_raw_telemetry)
    )
    KafkaTopic(
        options.servers, options.topic, options=dict(options.kafka_option)
    ).publish(payloads_df)


def _feeds(spark: SparkSession, options: Options) -> None:
    """Ingest downloaded schedule archives and build the curated tables."""
    schedules.ingest_feeds(
        spark,
        options.archives,
        options.lake.raw_schedules,
        options.lake.schedules,
        options.since,
    )


def _watch_feeds(spark: SparkSession, options: Options) -> None:
    """Maintain a live table of the latest usable download for each feed."""
    paths = options.lake.analytics("live_feeds"), options.lake.checkpoint("live_feeds")
    archives_df = read_archives(spark, options.archives, streaming=True)
    feeds.start_feed_status_stream(
        archives_df, *paths, options.interval
    ).awaitTermination()


def _curate(spark: SparkSession, options: Options) -> None:
    """Rebuild the curated schedule tables from the ingested snapshots."""
    schedules.curate_schedules(
        spark, options.lake.raw_schedules, options.lake.schedules, options.up_to
    )


def _publish(spark: SparkSession, options: Options) -> None:
    """Rebuild the dashboard table from the stored rollup and the curated schedules."""
    mart.publish_mart(spark, options.lake)


def _report(spark: SparkSession, options: Options) -> None:
    """Run a query over a data directory and show the first rows or write the full result."""
    result_df = get_all_queries()[options.query](spark, options.data_dir)
    if options.output:
        create_table(result_df, options.output)
    else:
        result_df.show(truncate=False)


def _build_source(options: Options) -> MessageSource:
    return parse_source(options.source, options.start_at, dict(options.kafka_option))


def _build_delay_rules(options: Options) -> DelayRules:
    return DelayRules(options.minor_seconds, options.severe_seconds)


def _build_parser() -> argparse.ArgumentParser:
    source_help = "kafka://<servers>/<topic>, or a folder of messages"
    lake, source, kafka, archives, trigger, rules, time_zone = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    kafka.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    position = argparse.ArgumentParser(add_help=False, parents=[kafka])
    lake.add_argument("root", metavar="lake", help="the lake's root folder")
    lake.add_argument(
        "--history",
        help="the lake's folder of raw telemetry from before the ingest, if it has one",
    )
    source.add_argument("source", help=source_help)
    position.add_argument(
        "--start-at",
        choices=(LATEST, EARLIEST),
        default=LATEST,
        help="on the first start only",
    )
    archives.add_argument(
        "archives", help="a folder of <feed>/ingestion_date=<date>/<name>.zip"
    )
    trigger.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="between micro-batches"
    )
    trigger.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="stop when caught up",
    )
    rules.add_argument(
        "--minor-seconds", type=int, default=DEFAULT_DELAY_RULES.minor_seconds
    )
    rules.add_argument(
        "--severe-seconds", type=int, default=DEFAULT_DELAY_RULES.severe_seconds
    )
    time_zone.add_argument(
        "--time-zone", default=UTC, help="of service dates and hours"
    )

    parser = argparse.ArgumentParser(prog="tramline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=inspect.getdoc(handler),
            description=inspect.getdoc(handler),
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ingest", _ingest, lake, source, position, trigger, rules)
    add_command("live", _live, lake, source, position, trigger, rules).add_argument(
        "table", choices=LIVE_JOBS
    )
    refresh_parser = add_command("refresh", _refresh, lake, position, rules, time_zone)
    refresh_parser.add_argument(
        "--source", help=f"first ingest what waits in {source_help}"
    )
    rebuild_parser = add_command("rebuild", _rebuild, lake, rules, time_zone)
    rebuild_parser.add_argument(
        "--no-shuffle",
        dest="rebalance",
        action="store_false",
        help="at the price of more files",
    )

    restate_parser = add_command("restate", _restate, lake, rules, time_zone)
    restate_parser.add_argument("first_date", type=date.fromisoformat)
    restate_parser.add_argument("last_date", type=date.fromisoformat)
    add_command("reconcile", _reconcile, lake, time_zone)
    add_command("roll", _roll, lake, source, position, rules, time_zone)
    add_command("compact-periods", _compact_periods, lake)
    compact_parser = add_command("compact", _compact, lake)
    compact_parser.add_argument("target", help="a folder that does not exist yet")
    compact_parser.add_argument(
        "--first-date", type=date.fromisoformat, default=date.min, help="of arrival"
    )
    compact_parser.add_argument(
        "--last-date", type=date.fromisoformat, default=date.max, help="of arrival"
    )
    add_command("repair", _repair, lake).add_argument(
        "target", help="a folder that does not exist yet"
    )
    replay_parser = add_command("replay", _replay, lake, kafka)
    replay_parser.add_argument("servers")
    replay_parser.add_argument("topic")

    feeds_parser = add_command("feeds", _feeds, lake, archives)
    feeds_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the first date with downloads that are new",
    )
    add_command("watch-feeds", _watch_feeds, lake, archives, trigger)
    add_command("curate", _curate, lake).add_argument(
        "--up-to", type=date.fromisoformat, default=date.max
    )
    add_command("publish", _publish, lake)

    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "query", choices=get_all_queries(), metavar="query", help="one of: %(choices)s"
    )
    report_parser.add_argument("data_dir")
    report_parser.add_argument("--output", help="a folder that does not exist yet")
    return parser
