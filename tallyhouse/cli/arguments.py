"""Command-line argument parsing, and validation that does not require Spark."""

import inspect
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import date
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from tallyhouse.cli import commands
from tallyhouse.functions.instants import UTC
from tallyhouse.plans.ingest import STATUS_FOLDER
from tallyhouse.plans.upkeep import FULL_DETAIL_RETENTION
from tallyhouse.queries import get_named_queries
from tallyhouse.schemas import INPUT_TABLES, REPORT_SOURCES
from tallyhouse.sources.locations import resolve_bucket_uri, resolve_input_uri
from tallyhouse.sources.tables import get_table_paths
from tallyhouse.streaming.jobs import STREAMING_JOBS


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Return validated arguments, with the ``command`` to run and its ``input`` or ``tables``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "landed", None) and args.firm is None:
        parser.error("--landed needs --firm, the firm whose responses these are.")
    if "local" in args:
        try:
            args.input = resolve_input_uri(args.local, args.bucket, args.key)
        except (FileNotFoundError, ValueError) as error:
            parser.error(str(error))
    if "data" in args:
        path_overrides = {
            table: path for table in INPUT_TABLES if (path := getattr(args, table))
        }
        args.tables = (get_table_paths(args.data) if args.data else {}) | path_overrides
        if not args.tables:
            parser.error("Name --data or the path of each table that the job reads.")
    return args


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyhouse",
        fromfile_prefix_chars="@",
        epilog="Options can be kept in a file, one per line, and given as @file.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        sub.add_argument("--endpoint", help="endpoint of an S3-compatible object store")
        sub.add_argument("--region", help="region of the object store")
        for add_options in option_groups:
            add_options(sub)
        return sub

    sub = add_command(
        "ingest", commands.ingest_responses, _add_responses_args, _add_bucket_arg
    )
    sub.add_argument(
        "--strict", action="store_true", help="fail if any response is refused"
    )

    sub = add_command(
        "compact", commands.compact, _add_bucket_arg, _add_single_file_arg
    )
    sub.add_argument(
        "--folders", nargs="+", type=_parse_non_empty, default=[STATUS_FOLDER]
    )

    add_command(
        "report",
        commands.export_csv,
        _add_input_args,
        _report,
        _add_closing_arg,
        _add_out_arg,
        _add_single_file_arg,
    )
    add_command(
        "sheet",
        commands.export_sheet,
        _add_input_args,
        _report,
        _add_closing_arg,
        _add_target_arg,
    )
    add_command(
        "firm-reports",
        commands.export_firm_reports,
        _add_input_args,
        _report,
        _add_out_arg,
    )
    add_command(
        "raw",
        commands.export_raw,
        _add_input_args,
        _add_today_arg,
        _add_out_arg,
        _add_single_file_arg,
    )
    add_command(
        "daily",
        commands.daily,
        _add_responses_args,
        _add_bucket_arg,
        _report,
        _add_out_arg,
        _add_target_arg,
    )

    sub = add_command(
        "add-arrivals",
        commands.add_arrivals,
        _add_input_args,
        _add_arrivals_arg,
        _add_target_arg,
    )
    sub.add_argument(
        "--keep-corrected", action="store_true", help="only add, replace nothing"
    )

    add_command(
        "update-report",
        commands.update_report,
        _add_input_args,
        _add_arrivals_arg,
        _report,
        _add_target_arg,
    )
    add_command("quarantine", commands.quarantine, _add_input_args, _add_target_arg)
    add_command("dedupe", commands.dedupe, _add_input_args, _add_target_arg)

    sub = add_command(
        "thin", commands.thin, _add_input_args, _add_today_arg, _add_target_arg
    )
    sub.add_argument(
        "--keep-days",
        type=int,
        default=FULL_DETAIL_RETENTION.days,
        help="days left whole",
    )

    add_command("audit-bucket", commands.audit_bucket, _add_bucket_arg, _add_target_arg)
    add_command("named-files", commands.named_files, _add_bucket_arg, _folder, _report)
    add_command(
        "repair",
        commands.repair_bucket,
        _add_responses_args,
        _add_bucket_arg,
        _add_target_arg,
    )

    sub = add_command(
        "erase", commands.erase, _add_bucket_arg, _folder, _add_target_arg
    )
    sub.add_argument(
        "--table", required=True, type=_parse_non_empty, help="the stored history"
    )
    sub.add_argument(
        "--before", required=True, type=date.fromisoformat, help="the cut-off day"
    )

    sub = add_command("stream", commands.stream, _add_data_args, _add_target_arg)
    sub.add_argument("job", choices=STREAMING_JOBS)
    sub.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    sub.add_argument(
        "--bytes-per-batch", type=int, help="input size of one micro-batch"
    )

    queries = get_named_queries()
    sub = add_command(
        "query", commands.query, _add_data_args, _add_today_arg, _add_target_arg
    )
    sub.add_argument("name", choices=queries, metavar="name", help="one of those below")
    sub.formatter_class = RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(fn)}" for name, fn in queries.items()
    )

    add_command("versions", commands.versions, _add_target_arg)
    return parser


def _add_responses_args(sub: ArgumentParser) -> None:
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--responses", type=_parse_non_empty, help="table of raw responses"
    )
    source.add_argument(
        "--landed", type=_parse_non_empty, help="folder of response bodies as *.json"
    )
    sub.add_argument("--firm", type=int, help="the firm that --landed belongs to")
    _folder(sub)


def _folder(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--folder",
        type=_parse_non_empty,
        default=STATUS_FOLDER,
        help="the lake in the bucket",
    )


def _add_input_args(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--local", help="local Parquet input; wins over the bucket and must exist"
    )
    sub.add_argument("--bucket", help="bucket name, URI or path")
    sub.add_argument("--key", help="the table or Parquet object in the bucket")
    sub.add_argument(
        "--loose-files", action="store_true", help="the input is not compacted yet"
    )


def _report(sub: ArgumentParser) -> None:
    _add_today_arg(sub)
    sub.add_argument(
        "--zone",
        type=_parse_time_zone,
        default=UTC,
        help="the zone in which days begin",
    )
    sub.add_argument(
        "--sources", nargs="+", default=REPORT_SOURCES, help="the counters to show"
    )
    sub.add_argument(
        "--zero-fill", action="store_true", help="show missing counters as 0"
    )


def _add_closing_arg(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--closing", action="store_true", help="show last snapshots, a day later"
    )


def _add_single_file_arg(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--single-file", action="store_true", help="one file; for small outputs"
    )


def _add_today_arg(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--today", type=date.fromisoformat, help="run date; by default the clock's"
    )


def _add_bucket_arg(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--bucket",
        required=True,
        type=_parse_bucket_uri,
        help="bucket name, URI or path",
    )


def _add_arrivals_arg(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--arrivals",
        required=True,
        type=_parse_non_empty,
        help="the delivered snapshots",
    )


def _add_data_args(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--data", type=_parse_non_empty, help="folder of <table>.parquet inputs"
    )
    for table in INPUT_TABLES:
        option = f"--{table.replace('_', '-')}"
        sub.add_argument(
            option,
            type=_parse_non_empty,
            metavar="PATH",
            help="this table, if it is elsewhere",
        )


def _add_out_arg(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--out",
        required=True,
        type=_parse_non_empty,
        help="folder for dated CSV exports",
    )


def _add_target_arg(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--target", required=True, type=_parse_non_empty, help="folder of the output"
    )


def _parse_non_empty(value: str) -> str:
    """Reject blank values, since an unset shell variable expands to an empty string."""
    if not value.strip():
        raise ArgumentTypeError("must not be empty")
    return value


def _parse_bucket_uri(value: str) -> str:
    return resolve_bucket_uri(_parse_non_empty(value))


def _parse_time_zone(value: str) -> str:
    try:
        return ZoneInfo(value).key
    except ZoneInfoNotFoundError:
        raise ArgumentTypeError(f"unknown time zone {value}") from None
