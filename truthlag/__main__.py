"""Command-line interface for running the monitor, a batch job or a built-in query."""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from truthlag import config
from truthlag.config import (
    BackfillConfig,
    ConfigError,
    MonitorConfig,
    ReplayConfig,
    SendConfig,
    SessionConfig,
)
from truthlag.jobs.backfill import backfill
from truthlag.jobs.intake import send_files
from truthlag.plans.catalogue import queries
from truthlag.session import build_session
from truthlag.streaming.monitor import Monitor


def run_monitor(arguments: argparse.Namespace) -> None:
    """Score the sample stream, join it to its labels, and publish confusion matrices and metrics."""
    settings = config.load(MonitorConfig, arguments.config)
    with Monitor(build_session(settings.session), settings) as monitor:
        if arguments.close_until:
            monitor.close_windows(arguments.close_until.isoformat())
        elif arguments.once:
            monitor.run_once()
        else:
            monitor.run()


def run_backfill(arguments: argparse.Namespace) -> None:
    """Recompute outcomes, confusion matrices and metrics from stored messages."""
    settings = config.load(BackfillConfig, arguments.config)
    summary_df = backfill(build_session(settings.session), settings)
    summary_df.orderBy("width_minutes", "window_start", ascending=False).show(
        truncate=False
    )


def run_send(arguments: argparse.Namespace) -> None:
    """Send labelled CSV files to the monitor as sample and label messages."""
    settings = config.load(SendConfig, arguments.config)
    sent_df = send_files(build_session(settings.session), settings)
    print(f"sent {sent_df.count()} samples and as many labels")


def run_query(arguments: argparse.Namespace) -> None:
    """Run a built-in query on the tables in a data directory."""
    query, options = queries()[arguments.name], {}
    if arguments.config:
        options["config_file"] = arguments.config
    if arguments.replay:
        options["replay"] = config.load(ReplayConfig, arguments.replay)
    if options.keys() - inspect.signature(query).parameters.keys():
        raise ConfigError(f"{arguments.name} takes no such settings")
    spark = build_session(SessionConfig(master=arguments.master))
    result_df = query(spark, arguments.data_dir, **options)
    if arguments.output:
        result_df.write.save(arguments.output, arguments.format)
    else:
        result_df.show(truncate=40)


def list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("truthlag", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    monitor_parser = add_command("monitor", run_monitor)
    for job_parser in (
        monitor_parser,
        add_command("backfill", run_backfill),
        add_command("send", run_send),
    ):
        job_parser.add_argument("config", help="JSON file with the job's settings")
    monitor_parser.add_argument(
        "--once", action="store_true", help="work off what has arrived, then stop"
    )
    monitor_parser.add_argument(
        "--close-until",
        metavar="TIME",
        type=datetime.fromisoformat,
        help="like --once, and also publish the windows that end by 'YYYY-MM-DD HH:MM:SS' UTC",
    )

    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "name", choices=queries(), metavar="name", help="as shown by 'list'"
    )
    query_parser.add_argument("data_dir", help="folder of the stored tables")
    query_parser.add_argument(
        "--config", help="JSON file to use instead of the query's own settings"
    )
    query_parser.add_argument(
        "--replay", help="JSON file that says how to slice a streaming query"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    query_parser.add_argument(
        "--format", default="parquet", help="format of the output"
    )
    query_parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit names one"
    )
    add_command("list", list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.run(arguments)
    except ConfigError as error:
        parser.error(str(error))


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("truthlag").setLevel(logging.INFO)
    signal.signal(signal.SIGTERM, lambda signum, _: sys.exit(128 + signum))
    main()
