"""The command line: list and run the ready-made jobs, or follow a live topic."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hotleg.plans import (
    control,
    incidents,
    ingest,
    models,
    reports,
    scoring,
    sensors,
    streams,
    trends,
)
from hotleg.session import build_session
from hotleg.sources.tables import write_table
from hotleg.sources.topics import STARTING_OFFSETS, open_topic
from hotleg.streaming.alerts import trend_alerts
from hotleg.streaming.control import build_safety_controller_job
from hotleg.streaming.jobs import run_concurrently
from hotleg.streaming.monitor import MODES, run_monitor
from hotleg.streaming.operator_log import build_operator_log_job

_JOB_MODULES = (
    ingest,
    scoring,
    trends,
    control,
    incidents,
    reports,
    sensors,
    models,
    streams,
)


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in :mod:`hotleg.plans`, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hotleg", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job",
        choices=get_available_jobs(),
        metavar="job",
        help="a name from 'hotleg list'",
    )
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "--out", help="the folder for what the job stores, or else for its result"
    )

    stream_parser = argparse.ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "topic", type=open_topic, help="kafka://servers/name, or a folder"
    )
    stream_parser.add_argument(
        "out", help="the folder for tables and checkpoints; reuse it to resume"
    )
    stream_parser.add_argument(
        "--start",
        choices=STARTING_OFFSETS,
        default="latest",
        help="where to join the topic",
    )
    stream_parser.add_argument(
        "--catch-up", action="store_true", help="stop at the topic's present end"
    )
    add_command("monitor", _monitor, stream_parser).add_argument(
        "--mode", choices=MODES, default="stream"
    )
    add_command("alerts", _alerts, stream_parser)
    add_command("log", _log, stream_parser)
    add_command("controller", _controller, stream_parser).add_argument(
        "commands", type=open_topic, help="the topic to publish to"
    )
    return parser


def _list(args: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in get_available_jobs().items():
        print(f"{name:34}{job.__doc__.splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a job over stored tables and show the first rows of its result."""
    spark = build_session(args.job)
    job = get_available_jobs()[args.job]
    if "out_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.data_dir, args.out)
    elif args.out:
        result_df = write_table(job(spark, args.data_dir), args.out)
    else:
        result_df = job(spark, args.data_dir)
    result_df.show(truncate=False)


def _monitor(args: argparse.Namespace) -> None:
    """Show a topic's readings, or score them and keep their window statistics."""
    run_monitor(
        build_session("monitor"),
        args.topic,
        args.out,
        args.mode,
        args.start,
        **_trigger_options(args),
    )


def _alerts(args: argparse.Namespace) -> None:
    """Run the trend analyser on a topic."""
    messages_df = args.topic.subscribe(build_session("alerts"), args.out, args.start)
    run_concurrently(
        [trend_alerts(messages_df, args.out).shown()], **_trigger_options(args)
    )


def _controller(args: argparse.Namespace) -> None:
    """Run the safety controller on a topic."""
    messages_df = args.topic.subscribe(
        build_session("controller"), args.out, args.start
    )
    run_concurrently(
        [build_safety_controller_job(messages_df, args.out, args.commands).shown()],
        **_trigger_options(args),
    )


def _log(args: argparse.Namespace) -> None:
    """Follow a topic with one log of all scores, alerts and commands."""
    messages_df = args.topic.subscribe(build_session("log"), args.out, args.start)
    run_concurrently(
        [build_operator_log_job(messages_df, args.out).shown()],
        **_trigger_options(args),
    )


def _trigger_options(args: argparse.Namespace) -> dict[str, bool]:
    return {"availableNow": True} if args.catch_up else {}
