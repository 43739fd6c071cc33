"""Command-line interface for the warehouse maintenance jobs and named queries."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklane import catalog
from docklane.audits.trips import rejected_records
from docklane.functions.clock import timestamp_literal
from docklane.models.dictionary import data_dictionary
from docklane.models.expectations import CHECKS, check_relations
from docklane.models.stations import feed_stations, stage_station_info
from docklane.models.trips import DEFAULT_RULES, TripRules
from docklane.models.views import StoredViews, Views, register_sql_views
from docklane.operators.rows import union_all
from docklane.plans import (
    build,
    corrections,
    history,
    loads,
    merges,
    polls,
    refresh,
    reload,
    repair,
)
from docklane.session import cluster_session, local_session
from docklane.sources import archives
from docklane.sources.raw import ARRIVAL_COLUMNS, read_raw
from docklane.sources.responses import read_feed_responses, read_weather_responses
from docklane.sources.trip_files import has_trip_files
from docklane.sources.weather import weather_rows
from docklane.storage.scratch import run_scratch
from docklane.storage.table import TARGET_FILE_BYTES, Table
from docklane.storage.warehouse import Warehouse
from docklane.streaming.availability import CityAvailability
from docklane.streaming.job import StreamJob
from docklane.streaming.monitors import EmptyAlerts, StationSilences, StatusChanges
from docklane.streaming.readings import (
    FeedMessageStream,
    StationLatestStream,
    StatusParseStream,
)
from docklane.streaming.trips import HourlyTripsStream

Action = Callable[[SparkSession, Namespace], None]

_STREAMS = {
    "feed-messages": FeedMessageStream,
    "status-parse": StatusParseStream,
    "status-changes": StatusChanges,
    "station-latest": StationLatestStream,
    "city-availability": CityAvailability,
    "empty-alerts": EmptyAlerts,
    "station-silences": StationSilences,
    "trips-hourly": HourlyTripsStream,
}

_OPTIONS = {
    "query": {
        "metavar": "QUERY",
        "choices": catalog.get_named_queries(),
        "help": "see 'list'",
    },
    "report": {
        "metavar": "REPORT",
        "choices": catalog.get_report_queries(),
        "help": "see 'list'",
    },
    "stream": {"choices": _STREAMS},
    "statement": {
        "help": "Spark SQL over views such as staging_trips and marts_demand_weather"
    },
    "--warehouse": {"required": True, "help": "root folder of the stored tables"},
    "--data": {
        "required": True,
        "help": "folder of the raw tables, each as <name>.parquet",
    },
    "--responses": {"help": "folder of saved responses, as <feed or city>/<name>.json"},
    "--output": {
        "help": "new folder for the result as Parquet; without it some rows are shown"
    },
    "--outbox": {
        "required": True,
        "help": "folder for this run's messages and fetch report",
    },
    "--archives": {"required": True, "help": "folder of the monthly zip archives"},
    "--first-month": {
        "type": int,
        "default": archives.FIRST_MONTH,
        "metavar": "YYYYMM",
    },
    "--last-month": {"type": int, "default": archives.LAST_MONTH, "metavar": "YYYYMM"},
    "--first-day": {
        "type": date.fromisoformat,
        "default": DEFAULT_RULES.first_day,
        "help": "first start date of trips in scope (default: %(default)s)",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "default": DEFAULT_RULES.last_day,
        "help": "last start date of trips in scope (default: %(default)s)",
    },
    "--input": {"help": "folder or glob of CSV files, if not the landing folder"},
    "--only-day": {
        "type": date.fromisoformat,
        "help": "use only the trips of this start date, and store the models in samples/<date>",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "date of the run, if not today (UTC)",
    },
    "--lookback-days": {"type": int, "default": refresh.LOOKBACK_DAYS},
    "--since": {
        "type": datetime.fromisoformat,
        "help": "take only the rows that arrived from this time on (UTC)",
    },
    "--inbox": {
        "required": True,
        "help": "folder in which Parquet files of raw rows arrive",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--batch-bytes": {
        "type": int,
        "help": "most input per micro-batch, if not all that is new",
    },
    "--finish": {
        "action": "store_true",
        "help": "the input ends here: settle its last minutes",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the file size to aim at",
    },
}


class _Command(NamedTuple):
    action: Action
    options: Sequence[str]
    one_of: Sequence[str]


_COMMANDS: dict[str, _Command] = {}
_INPUT_OPTIONS = ("--data", "--responses")
_DATE_RANGE_OPTIONS = ("--first-day", "--last-day")
_TRIGGER_OPTIONS = ("--every", "--batch-bytes", "--finish")


def _command(
    name: str, *options: str, one_of: Sequence[str] = ()
) -> Callable[[Action], Action]:
    def register(action: Action) -> Action:
        _COMMANDS[name] = _Command(action, options, one_of)
        return action

    return register


def _read_raw_input(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    """Read a raw table or saved responses, filtering on arrival time if ``--since`` is set."""
    if responses_dir := getattr(args, "responses", None):
        reader = (
            read_weather_responses
            if table == "weather_payloads"
            else read_feed_responses
        )
        df = reader(spark, responses_dir)
    elif warehouse_root := getattr(args, "warehouse", None):
        df = StoredViews(Warehouse(spark, warehouse_root), args.data).raw(table)
    else:
        df = read_raw(spark, args.data, table)
    since = getattr(args, "since", None)
    return (
        df.filter(F.col(ARRIVAL_COLUMNS[table]) >= timestamp_literal(since))
        if since
        else df
    )


def _rules(args: Namespace) -> TripRules:
    return TripRules(first_day=args.first_day, last_day=args.last_day)


def _require_tables(*tables: Table) -> None:
    for table in tables:
        if not table.is_built():
            raise SystemExit(f"{table.path} has not been built yet")


def _require_trips(warehouse: Warehouse) -> None:
    if not warehouse.has_trips():
        _require_tables(warehouse.trips)


@_command("run", "query", "--data", "--output")
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a named query directly on the raw tables."""
    _write_or_show(
        catalog.get_named_queries()[args.query](spark, args.data), args.output
    )


@_command("report", "report", "--warehouse", "--data", "--output")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Run an audit, report, network analysis or ML model on the stored tables."""
    views = StoredViews(Warehouse(spark, args.warehouse), args.data)
    _write_or_show(catalog.get_report_queries()[args.report](spark, views), args.output)


@_command("sql", "statement", "--warehouse", "--data", "--output")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the models in all three layers."""
    register_sql_views(
        StoredViews(Warehouse(spark, args.warehouse), args.data).models()
    )
    _write_or_show(spark.sql(args.statement), args.output)


@_command("describe", "--warehouse", "--data", "--output")
def _describe(spark: SparkSession, args: Namespace) -> None:
    """List the columns of all models with their descriptions, declared checks and nulls."""
    register_sql_views(
        StoredViews(Warehouse(spark, args.warehouse), args.data).models()
    )
    _write_or_show(data_dictionary(spark), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


@_command("land-archives", "--warehouse", "--archives", "--first-month", "--last-month")
def _land_archives(spark: SparkSession, args: Namespace) -> None:
    """Unpack monthly trip archives into the landing folder."""
    zip_files = archives.read_archive_folder(spark, args.archives)
    landing_dir = Warehouse(spark, args.warehouse).landing_dir
    archives.land_archives(zip_files, landing_dir, args.first_month, args.last_month)


@_command("load-trip-files", "--warehouse", "--input", *_DATE_RANGE_OPTIONS)
def _load_trip_files(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the trip table from landed CSV files."""
    warehouse = Warehouse(spark, args.warehouse)
    input_path = args.input or warehouse.landing_dir
    if not has_trip_files(spark, input_path):
        raise SystemExit(
            f"{input_path} holds no trips/<folder>/<name>.csv; nothing was replaced"
        )
    loads.load_trip_files(warehouse, input_path, _rules(args))


@_command("load-trips", "--warehouse", "--data", *_DATE_RANGE_OPTIONS)
def _load_trips(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the trip table from raw records, and the quarantine with the rejected ones."""
    warehouse = Warehouse(spark, args.warehouse)
    records = _read_raw_input(spark, args, "raw_trips")
    loads.load_trips(warehouse, records, _rules(args))
    warehouse.quarantine.replace(rejected_records(records, _rules(args)))


@_command("load-stations", "--warehouse", one_of=_INPUT_OPTIONS)
def _load_stations(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the station table from the latest feed responses."""
    responses = _read_raw_input(spark, args, "station_feeds")
    loads.load_station_info(Warehouse(spark, args.warehouse), responses)


@_command("load-weather", "--warehouse", one_of=_INPUT_OPTIONS)
def _load_weather(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the weather table from responses; later builds use it instead of raw_weather."""
    responses = _read_raw_input(spark, args, "weather_payloads")
    loads.load_weather(Warehouse(spark, args.warehouse), responses)


@_command("reload", "--warehouse", "--data", *_DATE_RANGE_OPTIONS)
def _reload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the trip, station and weather tables; exit with status 1 if any load fails."""
    raw_reader = Views(spark, args.data).raw
    results = reload.reload_raw_tables(
        Warehouse(spark, args.warehouse), raw_reader, _rules(args)
    )
    if failed_tables := [result.relation for result in results if result.error]:
        raise SystemExit(f"Failed loads: {', '.join(failed_tables)}")


@_command("publish-status", "--outbox", "--since", one_of=_INPUT_OPTIONS)
def _publish_status(spark: SparkSession, args: Namespace) -> None:
    """Split status feed responses into one JSON message per station."""
    loads.publish_status_messages(
        _read_raw_input(spark, args, "status_feeds"), args.outbox
    )


@_command("publish-polls", "--warehouse", "--since", one_of=_INPUT_OPTIONS)
def _publish_polls(spark: SparkSession, args: Namespace) -> None:
    """Append status feed responses to the raw message table, and store its change history."""
    existing_messages = (
        read_raw(spark, args.data, "status_messages") if args.data else None
    )
    responses = _read_raw_input(spark, args, "status_feeds")
    polls.polls_to_status_changes(
        Warehouse(spark, args.warehouse), responses, existing_messages
    )


@_command("compact-messages", "--warehouse", "--file-bytes")
def _compact_messages(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files created by appends to the raw message table."""
    Warehouse(spark, args.warehouse).status_messages.compact(args.file_bytes)


@_command("build", "--warehouse", "--data", "--only-day")
def _build(spark: SparkSession, args: Namespace) -> None:
    """Build and check all models from the loaded tables."""
    warehouse = Warehouse(spark, args.warehouse)
    _require_trips(warehouse)
    day = args.only_day
    target = Warehouse(spark, f"{warehouse.root}/samples/{day}") if day else warehouse
    summary = build.build_warehouse(target, StoredViews(warehouse, args.data), day)
    summary.orderBy("layer", "relation").show(truncate=False)


@_command("check", "--warehouse", "--data")
def _check(spark: SparkSession, args: Namespace) -> None:
    """Run the data quality checks on the stored tables; exit with status 1 if any fails."""
    warehouse = Warehouse(spark, args.warehouse)
    results = check_relations(StoredViews(warehouse, args.data).models(CHECKS))
    stored_results = warehouse.check_results.replace(results).read()
    stored_results.orderBy("passed", "relation", "column_name").show(truncate=False)
    if failed_count := stored_results.filter("not passed").count():
        raise SystemExit(f"Failed checks: {failed_count}")


@_command("refresh", "--warehouse", "--data", "--as-of", "--lookback-days")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh hourly activity and both marts over the lookback window."""
    warehouse = Warehouse(spark, args.warehouse)
    _require_trips(warehouse)
    views = StoredViews(warehouse, args.data)
    as_of = args.as_of or datetime.now(UTC).date()
    refresh.refresh_marts(
        warehouse, views.trips, views.stage_weather, as_of, args.lookback_days
    )


@_command("repair", "--warehouse", "--data", "--since", *_DATE_RANGE_OPTIONS)
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill the hourly tables for dates affected by late trips; load the trips first."""
    warehouse = Warehouse(spark, args.warehouse)
    _require_trips(warehouse)
    _require_tables(warehouse.demand_weather)
    views = StoredViews(warehouse, args.data)
    late_records = _read_raw_input(spark, args, "raw_trips")
    affected_days = repair.find_affected_days(
        views.raw("raw_trips"), late_records, _rules(args)
    )
    report = repair.repair_marts(
        warehouse, views.trips, views.stage_weather, affected_days
    )
    report.orderBy("activity_date").show(len(affected_days))


@_command("merge-trips", "--warehouse", "--data", "--since", *_DATE_RANGE_OPTIONS)
def _merge_trips(spark: SparkSession, args: Namespace) -> None:
    """Upsert trip records by ride id; later builds, refreshes and repairs use the corrections."""
    records = _read_raw_input(spark, args, "raw_trips")
    merges.merge_trips(Warehouse(spark, args.warehouse), records, _rules(args))


@_command("merge-weather", "--warehouse", "--since", one_of=_INPUT_OPTIONS)
def _merge_weather(spark: SparkSession, args: Namespace) -> None:
    """Upsert weather responses by city and hour; later builds and refreshes use the revisions."""
    updates = weather_rows(_read_raw_input(spark, args, "weather_payloads"))
    merges.merge_weather(Warehouse(spark, args.warehouse), updates)


@_command("correct", "--warehouse", "--data", "--since", *_DATE_RANGE_OPTIONS)
def _correct(spark: SparkSession, args: Namespace) -> None:
    """Upsert trips and weather, and propagate all changes to the marts regardless of age."""
    warehouse = Warehouse(spark, args.warehouse)
    weather_inputs = [weather_rows(_read_raw_input(spark, args, "weather_payloads"))]
    if not corrections.has_run(warehouse):
        weather_inputs.append(StoredViews(warehouse, args.data).unrevised_weather)
    records = _read_raw_input(spark, args, "raw_trips")
    corrections.apply_corrections(
        warehouse, records, union_all(weather_inputs), _rules(args)
    )


@_command("extend-history", "--warehouse", "--data", "--since")
def _extend_history(spark: SparkSession, args: Namespace) -> None:
    """Apply new status messages to the stored change history."""
    messages = _read_raw_input(spark, args, "status_messages")
    history.extend_status_history(Warehouse(spark, args.warehouse), messages)


def _create_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    job_class = _STREAMS[args.stream]
    job_dir = f"{args.warehouse}/streams/{args.stream}"
    if job_class is HourlyTripsStream:
        return HourlyTripsStream(spark, job_dir, _rules(args))
    if job_class is CityAvailability:
        station_table = Warehouse(spark, args.warehouse).station_info
        _require_tables(station_table)
        return CityAvailability(
            spark,
            job_dir,
            lambda: feed_stations(stage_station_info(station_table.read())),
        )
    return job_class(spark, job_dir)


@_command(
    "stream",
    "stream",
    "--warehouse",
    "--inbox",
    *_TRIGGER_OPTIONS,
    *_DATE_RANGE_OPTIONS,
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job from its checkpoint, until it catches up or on a trigger interval."""
    job = _create_stream_job(spark, args)
    if args.batch_bytes and job.needs_arrival_order:
        raise SystemExit(
            f"{args.stream} takes whole deliveries, so --batch-bytes does not apply"
        )
    job.start(
        job.read_inbox(args.inbox, args.batch_bytes), args.every
    ).awaitTermination()
    if args.finish:
        job.finish()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="docklane", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine only"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (action, options, one_of) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if one_of:
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for option in one_of:
                exclusive_group.add_argument(option, help=_OPTIONS[option]["help"])
    return parser


def _list_queries() -> None:
    for area in catalog.AREAS:
        print(f"{area} (also for 'report')" if area in catalog.REPORT_AREAS else area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:28} {query.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("docklane").setLevel(logging.INFO)
    spark = local_session(args.local) if args.local else cluster_session()
    with run_scratch(spark):
        _COMMANDS[args.command].action(spark, args)
