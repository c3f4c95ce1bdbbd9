"""Command-line entry point: ``python -m tallyhouse <command>``.

Arguments are validated before Spark starts, and each command prints its receipts as JSON lines.
"""

import json
from collections.abc import Sequence

from tallyhouse.cli.arguments import parse_arguments
from tallyhouse.session import scratch_space, start_session
from tallyhouse.sinks.versions import ConcurrentWriteError
from tallyhouse.sources.locations import build_object_store_conf


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    spark = start_session(
        "tallyhouse", build_object_store_conf(args.endpoint, args.region)
    )
    try:
        with scratch_space(spark):
            for receipt in args.command(spark, args):
                print(json.dumps(receipt, default=str))
    except (ConcurrentWriteError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"tallyhouse: {error}") from error
