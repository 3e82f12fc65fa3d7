"""Command-line interface with one subcommand per job, for manual runs or an external scheduler.

Results are written to stdout as JSON Lines, and progress is logged to stderr.
"""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from aerolake import schemas
from aerolake.catalog import QUERIES
from aerolake.functions.clock import HOUR, REFRESH_INTERVAL, utc
from aerolake.functions.parsing import json_object
from aerolake.functions.regions import WORLD_REGIONS, Regions
from aerolake.functions.sql import register_functions
from aerolake.plans import cycle
from aerolake.plans.detail import refresh as detail_job
from aerolake.plans.detail import retention
from aerolake.plans.ingest.snapshots import bootstrap_snapshots
from aerolake.plans.lake import Lake
from aerolake.plans.marts import refresh as mart_job
from aerolake.plans.marts.export import export_marts, open_target
from aerolake.plans.marts.store import MartStore
from aerolake.plans.serving import adhoc
from aerolake.plans.serving.dashboard import refresh_dashboard
from aerolake.session import build_session
from aerolake.sources import lookups
from aerolake.sources.batch_table import Batch
from aerolake.sources.foreign_files import read_external_files
from aerolake.sources.snapshots import read_snapshots
from aerolake.sources.topics import Topic, open_topic
from aerolake.streaming.closed_hours import write_closed_hours
from aerolake.streaming.contact import ContactPeriods
from aerolake.streaming.current_marts import CurrentMarts
from aerolake.streaming.detail import DetailTables, FirstArrivals, LatestPositions
from aerolake.streaming.ingest import (
    FLUSH_INTERVAL,
    alert_on_low_altitude,
    land_messages,
    publish_snapshots,
)
from aerolake.streaming.revised import AirlineDays, AirportHours, RegionWindows
from aerolake.streaming.schedule import Schedule

Job = Callable[[SparkSession, Namespace], int | None]

STREAMS = (
    "detail",
    "current-marts",
    "first-arrivals",
    "latest-positions",
    "airport-hours",
    "closed-hours",
    "airline-days",
    "region-windows",
    "contact-periods",
)

ARGUMENTS = {
    "lake": {"help": "the root folder of the stored tables"},
    "marts": {"help": "the folder of the marts, usually LAKE/marts"},
    "snapshots": {"help": "the folder of landed polls"},
    "tree": {"help": "a folder of Parquet files with reports"},
    "history": {"help": "a folder of Parquet files with aircraft versions"},
    "target": {
        "help": "the JDBC address of the database, or a folder for files that it loads"
    },
    "text": {"help": "one reading query in Spark SQL"},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": list(QUERIES),
        "metavar": "query",
        "help": "a name that the command 'queries' lists",
    },
    "tables": {"help": "the folder of input tables"},
    "--staging": {"help": "the location of staging, if not below the lake"},
    "--detail": {
        "help": "the location of the facts and the aircraft history, if not below the lake"
    },
    "--marts": {"help": "the location of the marts, if not below the lake"},
    "--topic": {"help": "kafka://host:port/name or a folder (default: LAKE/topic)"},
    "--airports": {"required": True, "help": "the airport list as CSV"},
    "--regions": {"help": "region boxes as CSV (default: six world regions)"},
    "--as-of": {
        "type": utc,
        "help": "the time of the run as ISO-8601, UTC without an offset (default: now)",
    },
    "--raw": {
        "action": "store_true",
        "help": "each file is one saved response instead of Parquet",
    },
    "--once": {"action": "store_true", "help": "work off the backlog and stop"},
    "--all-hours": {
        "action": "store_true",
        "help": "count every hour of the airport mart again",
    },
    "--skip-detail": {
        "action": "store_true",
        "help": "leave the facts and history to the stream that keeps them",
    },
    "--retention-hours": {"type": float, "default": retention.STAGING_RETENTION / HOUR},
    "--max-rows": {"type": int, "default": adhoc.MAX_ROWS},
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a JDBC option of Spark",
    },
    "--text-type": {
        "help": "the database's type for text columns, if not the default of its dialect"
    },
    "--output": {"help": "write Parquet to this new folder instead of printing"},
}

LAKE_ARGUMENTS = ("lake", "--staging", "--detail", "--marts")

COMMANDS: dict[Job, Sequence[str]] = {}


def register_command(*arguments: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand of the same name, with the given :data:`ARGUMENTS`."""

    def register(job: Job) -> Job:
        COMMANDS[job] = arguments
        return job

    return register


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    parser = ArgumentParser(
        prog="aerolake", description="Aircraft position reports on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for job, arguments in COMMANDS.items():
        subcommand = subcommands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        for name in arguments:
            subcommand.add_argument(name, **ARGUMENTS[name])
        subcommand.set_defaults(job=job)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aerolake").setLevel(logging.INFO)
    return args.job(build_session(), args) or 0


@register_command("snapshots", *LAKE_ARGUMENTS, "--raw")
def bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Run a one-time load of landed snapshots directly into staging."""
    snapshots = read_snapshots(spark, args.snapshots, raw=args.raw)
    _print_rows_written(
        bootstrap_snapshots(snapshots, _build_lake(spark, args).staging)
    )


@register_command("snapshots", *LAKE_ARGUMENTS, "--topic", "--raw", "--once")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming snapshots to the raw topic, one message per report."""
    snapshots = read_snapshots(spark, args.snapshots, streaming=True, raw=args.raw)
    lake = _build_lake(spark, args)
    publish_snapshots(
        snapshots, _resolve_topic(lake, args), _build_schedule(lake, args, "publish")
    ).awaitTermination()


@register_command(*LAKE_ARGUMENTS, "--topic", "--once")
def land(spark: SparkSession, args: Namespace) -> None:
    """Consume the raw topic into staging and quarantine invalid messages."""
    lake = _build_lake(spark, args)
    messages = _resolve_topic(lake, args).read_stream(spark)
    land_messages(
        messages, lake.staging, lake.quarantine, _build_schedule(lake, args, "land")
    ).awaitTermination()


@register_command(*LAKE_ARGUMENTS, "--airports", "--topic", "--once")
def alert(spark: SparkSession, args: Namespace) -> None:
    """Generate low-altitude alerts from the raw topic and write them to LAKE/streams/alerts."""
    lake = _build_lake(spark, args)
    airports = lookups.read_airports(spark, args.airports)
    messages = _resolve_topic(lake, args).read_stream(spark)
    schedule = _build_schedule(lake, args, "alerts")
    alert_on_low_altitude(
        messages, airports, lake.stream_folder("alerts"), schedule
    ).awaitTermination()


@register_command("tree", *LAKE_ARGUMENTS)
def import_staging(spark: SparkSession, args: Namespace) -> None:
    """Append externally written files to staging, tolerating drift in column types."""
    _print_rows_written(
        _build_lake(spark, args).staging.append(
            read_external_files(spark, args.tree).rows
        )
    )


@register_command("tree", "history", *LAKE_ARGUMENTS, "--regions")
def import_detail(spark: SparkSession, args: Namespace) -> None:
    """Import the fact table and aircraft history from another system. Fails if any file is unreadable."""
    facts = read_external_files(
        spark, args.tree, schemas.BASE_FACT_SCHEMA, strict=True
    ).rows
    history = read_external_files(
        spark, args.history, schemas.AIRCRAFT_VERSION_SCHEMA, strict=True
    ).rows
    detail_job.import_detail(
        _build_lake(spark, args), facts, history, _load_regions(spark, args)
    )


@register_command(*LAKE_ARGUMENTS, "--as-of", "--regions")
def refresh_detail(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the fact table and aircraft history from staging."""
    _print_rows_written(
        detail_job.refresh_detail(
            _build_lake(spark, args), _resolve_as_of(args), _load_regions(spark, args)
        )
    )


@register_command(*LAKE_ARGUMENTS, "--airports", "--as-of", "--all-hours")
def refresh_marts(spark: SparkSession, args: Namespace) -> None:
    """Compute the five marts and upsert them."""
    airports = lookups.read_airports(spark, args.airports)
    print(
        json.dumps(
            mart_job.refresh_marts(
                _build_lake(spark, args), airports, _resolve_as_of(args), args.all_hours
            )
        )
    )


@register_command(*LAKE_ARGUMENTS, "--airports", "--as-of", "--regions")
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run one refresh cycle: the detail job and then the mart job, each retried once on failure."""
    airports = lookups.read_airports(spark, args.airports)
    print(
        json.dumps(
            cycle.run_cycle(
                _build_lake(spark, args),
                airports,
                _resolve_as_of(args),
                _load_regions(spark, args),
            )
        )
    )


@register_command(
    "snapshots", *LAKE_ARGUMENTS, "--airports", "--as-of", "--regions", "--raw"
)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Process new snapshots end to end, from ingestion to the marts."""
    snapshots = read_snapshots(spark, args.snapshots, streaming=True, raw=args.raw)
    airports = lookups.read_airports(spark, args.airports)
    regions = _load_regions(spark, args)
    print(
        json.dumps(
            cycle.run_from_snapshots(
                _build_lake(spark, args),
                snapshots,
                airports,
                _resolve_as_of(args),
                regions,
            )
        )
    )


@register_command("stream", *LAKE_ARGUMENTS, "--airports", "--regions", "--once")
def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over staging. Stream-specific tables are stored in LAKE/streams/STREAM."""
    lake = _build_lake(spark, args)
    airports = lookups.read_airports(spark, args.airports)
    regions = _load_regions(spark, args)
    reports = lake.staging.read_stream()
    folder = lake.stream_folder(args.stream)
    schedule = _build_schedule(lake, args, args.stream, REFRESH_INTERVAL)
    stream_launchers = {
        "detail": lambda: DetailTables(lake, regions).start(reports, schedule),
        "current-marts": lambda: CurrentMarts(lake, folder, airports, regions).start(
            reports, schedule
        ),
        "first-arrivals": lambda: FirstArrivals(spark, folder).start(reports, schedule),
        "latest-positions": lambda: LatestPositions(spark, folder).start(
            reports, schedule
        ),
        "airport-hours": lambda: AirportHours(spark, folder, airports).start(
            reports, schedule
        ),
        "closed-hours": lambda: write_closed_hours(reports, airports, folder, schedule),
        "airline-days": lambda: AirlineDays(spark, folder, regions).start(
            reports, schedule
        ),
        "region-windows": lambda: RegionWindows(spark, folder, regions).start(
            reports, schedule
        ),
        "contact-periods": lambda: ContactPeriods(spark, folder).start(
            reports, schedule
        ),
    }
    stream_launchers[args.stream]().awaitTermination()


@register_command(*LAKE_ARGUMENTS, "--skip-detail")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files and drop superseded mart rows."""
    print(
        json.dumps(
            cycle.compact_lake(_build_lake(spark, args), detail=not args.skip_detail)
        )
    )


@register_command(*LAKE_ARGUMENTS, "--as-of", "--retention-hours")
def expire_staging(spark: SparkSession, args: Namespace) -> None:
    """Remove staged reports past the retention period whose keys are already in the fact table."""
    rows_removed = retention.expire_staging(
        _build_lake(spark, args), _resolve_as_of(args), args.retention_hours * HOUR
    )
    print(json.dumps({"rows_removed": rows_removed}))


@register_command(*LAKE_ARGUMENTS, "--airports")
def audit(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the airport mart against the full fact table and list missing, extra or mismatched keys."""
    audit_df = mart_job.audit_airport_mart(
        _build_lake(spark, args), lookups.read_airports(spark, args.airports)
    )
    _write_or_print(audit_df.filter("status <> 'equal'"))


@register_command(*LAKE_ARGUMENTS)
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders superseded by compaction and expiry."""
    print(json.dumps(cycle.superseded_folders(_build_lake(spark, args))))


@register_command(*LAKE_ARGUMENTS)
def sizes(spark: SparkSession, args: Namespace) -> None:
    """Print row counts for the detail tables and the marts."""
    _write_or_print(cycle.table_sizes(_build_lake(spark, args)))


@register_command(*LAKE_ARGUMENTS, "target", "--option", "--text-type")
def export(spark: SparkSession, args: Namespace) -> None:
    """Incrementally export the marts to a database."""
    lake = _build_lake(spark, args)
    options = dict(option.split("=", 1) for option in args.option)
    target = open_target(args.target, options, args.text_type)
    print(json.dumps(export_marts(lake.marts, target, lake.export_progress)))


@register_command("marts", "--as-of", "--output")
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Output the data for all seven dashboard panels."""
    for panel, df in refresh_dashboard(
        MartStore(spark, args.marts), _resolve_as_of(args)
    ).items():
        _write_or_print(
            df.selectExpr(f"'{panel}' AS panel", "*"),
            args.output and f"{args.output}/{panel}",
        )


@register_command("marts")
def tables(spark: SparkSession, args: Namespace) -> None:
    """Describe the mart views available to SQL queries."""
    adhoc.register_mart_views(MartStore(spark, args.marts))
    _write_or_print(adhoc.list_tables(spark))


@register_command("marts", "text", "--max-rows", "--regions")
def sql(spark: SparkSession, args: Namespace) -> int:
    """Run a read-only SQL query against the marts and print its rows or an error."""
    adhoc.register_mart_views(MartStore(spark, args.marts))
    adhoc.register_mart_views(MartStore(spark, args.marts), database=adhoc.DATABASE)
    register_functions(spark, _load_regions(spark, args))
    response = adhoc.run_sql(spark, args.text, args.max_rows)
    print(response)
    return 0 if response.startswith("[") else 1


@register_command()
def queries(spark: SparkSession, args: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(
            json.dumps(
                {"query": name, "purpose": inspect.getdoc(query_fn).partition("\n")[0]}
            )
        )


@register_command("query", "tables", "--as-of", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over a folder of input tables."""
    query_fn = QUERIES[args.query]
    accepts_as_of = "as_of" in inspect.signature(query_fn).parameters
    _write_or_print(
        query_fn(
            spark,
            args.tables,
            **({"as_of": _resolve_as_of(args)} if accepts_as_of else {}),
        ),
        args.output,
    )


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.staging, args.detail, args.marts)


def _resolve_topic(lake: Lake, args: Namespace) -> Topic:
    return open_topic(args.topic) if args.topic else lake.topic


def _build_schedule(
    lake: Lake, args: Namespace, stream: str, interval: timedelta = FLUSH_INTERVAL
) -> Schedule:
    return lake.schedule(stream, None if args.once else interval)


def _resolve_as_of(args: Namespace) -> datetime:
    return args.as_of or datetime.now(timezone.utc).replace(microsecond=0)


def _load_regions(spark: SparkSession, args: Namespace) -> Regions:
    return lookups.read_regions(spark, args.regions) if args.regions else WORLD_REGIONS


def _print_rows_written(batch: Batch | None) -> None:
    print(json.dumps({"rows_written": batch.rows if batch else 0}))


def _write_or_print(df: DataFrame, output_path: str | None = None) -> None:
    """Write Parquet to ``output_path`` if given; otherwise print JSON Lines, fetching one partition at a time."""
    if output_path:
        df.write.parquet(output_path)
        return
    for (line,) in df.select(json_object("*")).toLocalIterator():
        print(line)
