"""Parsing the command line and turning findings into an exit status."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from batchgate.cli import commands
from batchgate.clock import DEFAULT_LOOKBACK_DAYS, GateClock, parse_batch_date
from batchgate.errors import JobFailure
from batchgate.operators.bursts import MIN_INTERVAL_SECONDS, QUIET_SECONDS
from batchgate.plans.trips import DATASETS
from batchgate.queries.registry import QUERIES
from batchgate.schemas import FAILED, SUCCESS, TRIPS
from batchgate.session import get_session
from batchgate.storage.namespace import DEFAULT_BUCKETS

logger = logging.getLogger("batchgate")

ArgumentAdder = Callable[[ArgumentParser], object]


def batch_date(text: str) -> str:
    return parse_batch_date(text).isoformat()


def day_count(text: str) -> int:
    return GateClock.now(int(text)).lookback_days


def instant(text: str) -> datetime:
    return GateClock(datetime.fromisoformat(text)).as_of


def _namespace(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--catalog", default="spark_catalog")
    parser.add_argument(
        "--schema", "--ops-schema", required=required, help="holds the job's tables"
    )
    parser.add_argument(
        "--location", help="the schema's folder, if the catalog does not know it"
    )
    parser.add_argument(
        "--data-dir", help="read inputs from <table>.parquet here, not the schema"
    )
    parser.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help="per date, in new tables"
    )


def _clock(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=instant, help="an instant such as 2024-03-01T23:30Z"
    )
    parser.add_argument(
        "--lookback-days", type=day_count, default=DEFAULT_LOOKBACK_DAYS
    )


def _manifest(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--silver-job-ids",
        metavar="JSON",
        help="gate the built-in sales and inventory jobs with these ids, not the manifest table",
    )


def _load(parser: ArgumentParser) -> None:
    parser.add_argument("--job-name", required=True)
    parser.add_argument("--table-name", required=True)
    parser.add_argument("--batch-date", type=batch_date, required=True)
    parser.add_argument("--run-id")


def _dates(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch-date", type=batch_date, nargs="+", action="extend", required=True
    )


def _pace(parser: ArgumentParser) -> None:
    parser.add_argument("--interval-seconds", type=float, default=MIN_INTERVAL_SECONDS)
    parser.add_argument(
        "--until-drained", action="store_true", help="stop when no input is left"
    )


def _inbox(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inbox",
        nargs="?",
        const="",
        help="the folder that bronze jobs report to, by default the schema's",
    )


def _building(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--build",
        action="store_true",
        help="gate the built-in sales and inventory jobs and build them here",
    )


def _source(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="the folder in which Parquet files appear"
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="batchgate", description="Ledger-driven batch processing on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add(
        command: Callable[[commands.Context], None], *options: ArgumentAdder
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        subparser = subparsers.add_parser(name, help=text, description=text)
        subparser.set_defaults(command=command, build=False)
        for add_options in options:
            add_options(subparser)
        return subparser

    gating = (_namespace, _clock, _manifest, _building)

    add(commands.create_ledgers, _namespace)
    add(commands.import_ledgers, _namespace).add_argument("export_dir")
    record = add(commands.record, _namespace, _load, _inbox)
    record.add_argument("--status", choices=(SUCCESS, FAILED), required=True)
    record.add_argument("--row-count", type=int)
    record.add_argument("--source-version", type=int)
    add(commands.merge_log, _namespace)
    add(commands.repair_ledger, _namespace)
    add(commands.compact, _namespace).add_argument(
        "table", choices=commands.APPENDED_TABLES
    )

    add(commands.ingest_landed, _namespace, _inbox)
    add(commands.ingest_folder, _namespace, _load, _inbox).add_argument("folder")
    add(commands.ingest_and_gate, *gating)
    imported = add(commands.import_file, _namespace)
    imported.add_argument("file")
    imported.add_argument("--table", required=True)
    imported.add_argument(
        "--columns", help="names and types, such as 'id bigint, name string'"
    )

    add(commands.run_gate, *gating)
    add(commands.check_ids, _namespace, _manifest)
    add(commands.check_sla, _namespace, _clock, _manifest)
    add(commands.backfill, *gating)
    add(commands.catch_up, *gating).add_argument("--runs", type=int, required=True)

    add(commands.build, _namespace, _dates).add_argument(
        "table", choices=("sales", "inventory")
    )
    add(commands.build_ready, _namespace, _clock)
    add(commands.upsert_orders, _namespace, _dates)

    refresh = add(commands.refresh_trips, _namespace)
    refresh.add_argument("--table", help="the qualified name of the source")
    refresh.add_argument("--dataset", nargs="+", choices=DATASETS, default=DATASETS)
    add(commands.add_trips, _namespace).add_argument("--delivery", required=True)
    preview = add(commands.preview)
    preview.add_argument("--catalog", required=True)
    preview.add_argument("--schema", required=True)
    preview.add_argument(
        "--table", default=TRIPS.name, help="a bare or a qualified name"
    )

    watch = add(commands.watch, *gating, _inbox, _pace)
    watch.add_argument(
        "--debounce", action="store_true", help="wait for quiet before each gate run"
    )
    watch.add_argument("--quiet-seconds", type=float, default=QUIET_SECONDS)
    calls = add(commands.stream_calls, _namespace, _inbox, _pace)
    calls.add_argument(
        "--into", choices=("ledger", "bursts", "outcomes"), required=True
    )
    alerts = add(commands.stream_alerts, _namespace, _manifest, _inbox, _pace)
    alerts.add_argument("--first-date", type=batch_date, required=True)
    add(commands.stream_landed, _namespace, _source, _pace)
    add(commands.stream_trips, _namespace, _source, _pace)

    query = add(commands.query, partial(_namespace, required=False), _clock)
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    query.add_argument(
        "--output", help="write the whole result to this new folder as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The status is 1 if it ended with a finding that someone should look at."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command is commands.watch and args.debounce and args.until_drained:
        parser.error(
            "--debounce waits on the clock and cannot be combined with --until-drained"
        )
    if args.command is commands.query and not (args.schema or args.data_dir):
        parser.error("query needs --schema, --data-dir or both")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.command(commands.Context(get_session(), args))
    except JobFailure as failure:
        for line in (str(failure), *getattr(failure, "__notes__", ())):
            logger.error("%s", line)
        return 1
    return 0
