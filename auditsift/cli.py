"""The command line: ``python -m auditsift <command>``."""

import argparse
import sys
import time
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from auditsift.catalog import discover_queries
from auditsift.hunts.base import SqlHunt
from auditsift.hunts.pack import FAILED, DEFAULT_HUNTS
from auditsift.maintenance.declared_table import DeclaredTable
from auditsift.maintenance.late_deliveries import merge_listed_files
from auditsift.maintenance.retention import RETENTION_DAYS, expire_days, register_table
from auditsift.plans.backfill import FindingsStore, backfill
from auditsift.plans.daily import Outcome, run_day
from auditsift.plans.end_to_end import process_logs
from auditsift.plans.sql_folder import run_folder
from auditsift.session import session_builder
from auditsift.sinks.tables import event_table
from auditsift.sources.days import from_dt, kilobytes_by_day, on_day, today
from auditsift.sources.decode import select_all_events, decode
from auditsift.sources.layout import LogScope, listed_kilobytes
from auditsift.sources.log_files import list_files, read_listed_files
from auditsift.sources.view import run_sql
from auditsift.streaming import detectors
from auditsift.streaming.feed import append_to_table, run_available_now, stream_events
from auditsift.streaming.ingest import FILES_PER_BATCH, Ingest
from auditsift.streaming.refresh import DayRefreshJob
from auditsift.workspace import checkpoint, exists

_DETECTORS = {
    "findings": lambda stream, **_: detectors.stateless_findings(stream),
    "bursts": detectors.discovery_bursts,
    "grants": detectors.quick_grants,
    "trails": detectors.unrestored_trails,
    "sessions": detectors.activity_sessions,
}
_BATCH_INTERVAL_SECONDS = 60


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return args.command(args) or 0


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or session_builder(args.cores).getOrCreate()


def _require_existing_folder(args: argparse.Namespace, folder: str) -> str:
    """A mistyped folder must not pass for a day on which nothing happened."""
    if not exists(_get_spark_session(args), folder):
        sys.exit(f"There is no folder {folder}")
    return folder


def _read_event_table(args: argparse.Namespace) -> DataFrame:
    return event_table(_require_existing_folder(args, args.events)).read(
        _get_spark_session(args)
    )


def _resolve_scope(args: argparse.Namespace, table_path: str) -> LogScope:
    """The folders that the options choose. What they leave open is as the table declares it."""
    spark = _get_spark_session(args)
    declared = DeclaredTable(table_path)
    default = (
        declared.scope(spark)
        if declared.table.policy(spark).first_dt or args.first_day
        else LogScope()
    )
    return LogScope(
        args.regions or default.regions,
        args.first_day or default.first_dt,
        args.last_day or default.last_dt,
    )


def _load_file_listing(args: argparse.Namespace, table_path: str) -> DataFrame:
    spark = _get_spark_session(args)
    root = _require_existing_folder(args, args.logs)
    if args.listing and (args.regions or args.first_day or args.last_day):
        sys.exit("--listing names the files, so it can't go with regions or days")
    return (
        spark.read.parquet(args.listing)
        if args.listing
        else list_files(spark, root, _resolve_scope(args, table_path))
    )


def _load_hunt_input(args: argparse.Namespace) -> tuple[DataFrame, str, int]:
    """The events, the day, and the kilobytes of that day's files."""
    dt = args.day or today()
    if args.logs:
        listing = list_files(
            _get_spark_session(args),
            _require_existing_folder(args, args.logs),
            LogScope(args.regions, dt, dt),
        )
        return (
            checkpoint(
                select_all_events(decode(read_listed_files(listing, args.logs)))
            ),
            dt,
            listed_kilobytes(listing, dt),
        )
    events = _read_event_table(args)
    events = events.filter(events.region.isin(args.regions)) if args.regions else events
    return events, dt, kilobytes_by_day(on_day(events, dt)).get(dt, 0)


def _report_outcomes(outcomes: list[Outcome]) -> int:
    print(*outcomes, sep="\n")
    return int(any(outcome.status == FAILED for outcome in outcomes))


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


def _hunt(args: argparse.Namespace) -> int:
    """Run every hunt for one day and save a CSV report for each."""
    events, dt, input_kb = _load_hunt_input(args)
    own = [
        SqlHunt(path.stem, "custom", path.read_text(encoding="utf-8"))
        for path in args.sql
    ]
    return _report_outcomes(
        run_day(events, args.out, dt, [*DEFAULT_HUNTS, *own], input_kb).outcomes
    )


def _folder(args: argparse.Namespace) -> int:
    """Run every SQL file of a folder for one day and save a CSV report for each."""
    events, dt, input_kb = _load_hunt_input(args)
    return _report_outcomes(run_folder(events, args.sql, args.out, dt, input_kb))


def _declare(args: argparse.Namespace) -> None:
    """Store an event table's regions, first day and retention with it, for all later commands."""
    DeclaredTable(args.events).declare(
        _get_spark_session(args), args.regions, args.first_day, args.keep_days
    )


def _process(args: argparse.Namespace) -> None:
    """Take log files to a quarantine, an event table and reports, replacing the days they cover."""
    counts = process_logs(
        read_listed_files(_load_file_listing(args, f"{args.out}/events"), args.logs),
        args.out,
    )
    for row in counts.orderBy("dt", "hunt").toLocalIterator():
        print(
            f"{row.dt} {row.hunt}: {row.finding_count} findings, {row.serious_count} serious"
        )


def _merge(args: argparse.Namespace) -> None:
    """Add new and late log files to an event table."""
    inserted = merge_listed_files(
        _load_file_listing(args, args.events), args.logs, event_table(args.events)
    )
    print(f"{inserted.count()} events inserted")


def _backfill(args: argparse.Namespace) -> None:
    """Store the findings of all days that aren't complete yet."""
    days = backfill(_read_event_table(args), FindingsStore(args.store), redo=args.redo)
    print("hunted:", *days)


def _expire(args: argparse.Namespace) -> None:
    """Take the days beyond the retention out of an event table, for every reader and for good."""
    spark = _get_spark_session(args)
    table = event_table(_require_existing_folder(args, args.events))
    last_dt = args.last_day or (today() if table.policy(spark).keep_days else None)
    print("expired:", *expire_days(spark, table, args.keep_days, last_dt))
    if args.name:
        register_table(spark, table, args.name)


def _sql(args: argparse.Namespace) -> None:
    """Run an SQL file in which audit_log is the event table and :dt the day."""
    events = _read_event_table(args)
    _write_or_show(
        run_sql(events, args.file.read_text(encoding="utf-8"), args.day), args
    )


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    spark = _get_spark_session(args)
    lateness = {} if args.lateness is None else {"lateness_seconds": args.lateness}
    if args.job == "ingest":
        _run_ingest_loop(
            args, Ingest(args.out, files_per_batch=args.files_per_batch, **lateness)
        )
    elif args.once:
        run_available_now(spark, _build_stream_writer(args, lateness))
    else:
        writer = _build_stream_writer(args, lateness).trigger(
            processingTime=f"{_BATCH_INTERVAL_SECONDS} seconds"
        )
        writer.start().awaitTermination()


def _run_ingest_loop(args: argparse.Namespace, ingest: Ingest) -> None:
    while True:
        ingest.load(
            _get_spark_session(args),
            _require_existing_folder(args, args.source),
            _resolve_scope(args, ingest.events.path),
        )
        if args.once:
            return
        time.sleep(_BATCH_INTERVAL_SECONDS)


def _build_stream_writer(
    args: argparse.Namespace, lateness: dict[str, int]
) -> DataStreamWriter:
    events = stream_events(_get_spark_session(args), args.source)
    if args.job == "refresh":
        return DayRefreshJob(args.out).writer(events)
    return append_to_table(
        _DETECTORS[args.job](events, **lateness),
        f"{args.out}/table",
        f"{args.out}/checkpoint",
    )


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    _write_or_show(
        discover_queries()[args.name](_get_spark_session(args), args.data), args
    )


def _list(args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:28} {query.__doc__.splitlines()[0]}")


def _day(text: str) -> str:
    if from_dt(text) is None:
        raise argparse.ArgumentTypeError(f"{text!r} is not a date written yyyy/MM/dd")
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="auditsift", description="Threat hunting over cloud audit logs."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine alone, with that many cores"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], parents=shared, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(command=run)
        return added

    events, logs, folders, one_day, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    events.add_argument("--events", required=True, help="folder of the event table")
    logs.add_argument(
        "--logs", required=True, help="folder that the log files are delivered under"
    )
    logs.add_argument(
        "--listing", help="Parquet storage listing that names the files to read"
    )
    folders.add_argument(
        "--regions", nargs="+", help="default: as the table declares, else all"
    )
    folders.add_argument(
        "--first-day", type=_day, help="default: as the table declares, else none"
    )
    folders.add_argument(
        "--last-day", type=_day, help="default: today in UTC if there is a first day"
    )
    result.add_argument(
        "--out", help="save the result as a new Parquet folder instead of showing it"
    )
    result.add_argument("--rows", type=int, default=20, help="how many rows to show")

    one_day.add_argument(
        "day", nargs="?", type=_day, help="yyyy/MM/dd; default: today in UTC"
    )
    source = one_day.add_mutually_exclusive_group(required=True)
    source.add_argument("--logs", help="folder that the log files are delivered under")
    source.add_argument("--events", help="folder of the event table")
    one_day.add_argument("--regions", nargs="+", help="default: all")
    one_day.add_argument("--out", required=True, help="folder of the reports")

    command(_hunt, one_day).add_argument(
        "--sql", nargs="+", type=Path, default=[], help="further hunts, as SQL files"
    )
    command(_folder, one_day).add_argument(
        "--sql", required=True, type=Path, help="folder of SQL files"
    )
    command(_process, logs, folders).add_argument(
        "--out", required=True, help="folder for all three outputs"
    )
    command(_merge, logs, folders, events)

    declare = command(_declare, events)
    declare.add_argument("--regions", nargs="+", help="default: all")
    declare.add_argument("--first-day", required=True, type=_day)
    declare.add_argument("--keep-days", type=int, default=RETENTION_DAYS)

    history = command(_backfill, events)
    history.add_argument(
        "--store", required=True, help="folder of the findings and of the progress log"
    )
    history.add_argument(
        "--redo", nargs="+", type=_day, default=[], help="complete days to hunt again"
    )

    expire = command(_expire, events)
    expire.add_argument(
        "--name", help="also publish the remaining days in the catalog under this name"
    )
    expire.add_argument(
        "--keep-days",
        type=int,
        help=f"default: as the table declares, else {RETENTION_DAYS}",
    )
    expire.add_argument(
        "--last-day",
        type=_day,
        help="default: today for a declared table, else its latest day",
    )

    sql = command(_sql, events, result)
    sql.add_argument("file", type=Path)
    sql.add_argument("--day", type=_day, help="default: today in UTC")

    stream = command(_stream, folders)
    stream.add_argument("job", choices=["ingest", "refresh", *_DETECTORS])
    stream.add_argument(
        "--source",
        required=True,
        help="log folder for ingest, folder of Parquet events otherwise",
    )
    stream.add_argument(
        "--out", required=True, help="folder of the job's tables and checkpoint"
    )
    stream.add_argument(
        "--lateness",
        type=int,
        help="seconds to wait for late events; default: the job's own",
    )
    stream.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, help="for ingest"
    )
    stream.add_argument("--once", action="store_true", help="stop when caught up")

    query = command(_query, result)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    command(_list)
    return parser
