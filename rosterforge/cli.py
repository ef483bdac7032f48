"""The command line: `python -m rosterforge COMMAND`. It ends with status 1 if a job or a check fails."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date

from rosterforge import commands
from rosterforge.config import DEFAULT_POLICY
from rosterforge.errors import ConfigError, IntegrityError
from rosterforge.queries.catalog import all_queries
from rosterforge.session import build_session
from rosterforge.sinks.warehouse import UNIFIED_FOLDERS

log = logging.getLogger("rosterforge")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", filename=args.log_file
    )
    log.setLevel(logging.INFO)
    try:
        args.command(build_session(args.master), args)
    except (ConfigError, IntegrityError) as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("The job broke off")
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """One subcommand for each function of `commands`, described by its docstring."""
    parser = ArgumentParser(
        prog="rosterforge", description="Vendors' eligibility files in, members out."
    )
    subcommands = parser.add_subparsers(metavar="COMMAND", required=True)

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        description = inspect.getdoc(command)
        options = subcommands.add_parser(
            command.__name__, help=description, description=description
        )
        options.set_defaults(command=command)
        for add_options in (*option_groups, _common):
            add_options(options)
        return options

    add(commands.load, _delivery, _resume, _warehouse, _feeds)
    add(
        commands.deliver,
        _delivery,
        _resume,
        _warehouse,
        _feeds,
        _policy,
        _unified_format,
    )
    onboard = add(commands.onboard, _delivery, _warehouse, _feeds, _policy)
    onboard.add_argument(
        "--vendor", required=True, help="the new vendor, which --feeds must configure"
    )

    add(commands.silver, _warehouse, _stored_feeds, _stored_run)
    add(commands.audit, _warehouse, _stored_feeds, _stored_run, _output)

    add(commands.validate, _warehouse, _checked_runs)
    add(
        commands.release,
        _warehouse,
        _stored_feeds,
        _checked_runs,
        _policy,
        _unified_format,
    )
    publish = add(
        commands.publish,
        _warehouse,
        _stored_feeds,
        _stored_run,
        _policy,
        _unified_format,
    )
    publish.add_argument("product", choices=commands.PUBLISHERS)
    verdicts = add(
        commands.verdicts, _warehouse, _stored_feeds, _policy, _unified_format, _output
    )
    verdicts.add_argument(
        "--reviews", required=True, metavar="TABLE", help="a Parquet table of reviews"
    )
    add(commands.merge, _warehouse, _unified_format)

    add(commands.replay, _warehouse, _feeds, _stored_run, _output)
    add(commands.restate, _warehouse, _feeds, _output)
    add(commands.repair, _warehouse, _stored_run)
    add(commands.compact, _warehouse, _stored_run)
    retract = add(
        commands.retract, _warehouse, _stored_feeds, _policy, _unified_format, _output
    )
    retract.add_argument(
        "--files",
        required=True,
        metavar="TABLE",
        help="a Parquet table of the load_run_id, source_vendor and source_file to take out",
    )
    promote = add(commands.promote, _warehouse)
    promote.add_argument(
        "--field", required=True, help="the field, exactly as vendors name it"
    )
    promote.add_argument("--column", required=True, help="the name of the new column")

    watch = add(
        commands.watch, _input, _warehouse, _feeds, _policy, _unified_format, _streaming
    )
    watch.add_argument(
        "--publish",
        action="store_true",
        help="also validate the run and publish its members",
    )
    watch.add_argument(
        "--run-id", required=True, help="the run under which files are loaded"
    )
    stream = add(commands.stream, _warehouse, _stored_feeds, _policy, _streaming)
    stream.add_argument("table", choices=commands.STREAMED_TABLES)

    query = add(commands.query, _output)
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--tables",
        required=True,
        metavar="DIR",
        help="a warehouse or a folder of tables",
    )
    return parser


def _common(options: ArgumentParser) -> None:
    options.add_argument(
        "--master", help="the Spark master (default: as submitted, or this machine)"
    )
    options.add_argument(
        "--log-file", metavar="FILE", help="log to this file instead of the terminal"
    )
    options.add_argument(
        "--show", type=int, default=50, metavar="N", help="rows to print of a report"
    )


def _input(options: ArgumentParser) -> None:
    options.add_argument(
        "--input", required=True, metavar="DIR", help="the folder of vendors' files"
    )


def _delivery(options: ArgumentParser) -> None:
    _input(options)
    options.add_argument(
        "--expected",
        metavar="TABLE",
        help="a Parquet table of the source_file and source_vendor to load (default: by the feeds' patterns)",
    )
    options.add_argument(
        "--run-id", help="the run to make or redo (default: a new one)"
    )
    options.add_argument(
        "--allow-empty", action="store_true", help="let a file without records succeed"
    )


def _resume(options: ArgumentParser) -> None:
    options.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that this run has finished",
    )


def _warehouse(options: ArgumentParser) -> None:
    options.add_argument(
        "--warehouse", required=True, metavar="DIR", help="the folder of stored tables"
    )


def _feeds(options: ArgumentParser) -> None:
    options.add_argument(
        "--feeds",
        required=True,
        metavar="DIR",
        help="the feed configuration: YAML files or Parquet tables",
    )


def _stored_feeds(options: ArgumentParser) -> None:
    options.add_argument(
        "--feeds",
        metavar="DIR",
        help="the feed configuration (default: the latest run's)",
    )


def _stored_run(options: ArgumentParser) -> None:
    options.add_argument("--run-id", help="the run to work on (default: all)")


def _checked_runs(options: ArgumentParser) -> None:
    runs = options.add_mutually_exclusive_group()
    runs.add_argument("--run-id", help="the run to check (default: the latest)")
    runs.add_argument("--all-runs", action="store_true", help="check every run")


def _policy(options: ArgumentParser) -> None:
    options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=DEFAULT_POLICY.as_of,
        metavar="YYYY-MM-DD",
        help="the day on which ages are taken (default: %(default)s)",
    )
    options.add_argument(
        "--min-age",
        type=int,
        default=DEFAULT_POLICY.min_age,
        help="default: %(default)s",
    )


def _unified_format(options: ArgumentParser) -> None:
    options.add_argument(
        "--format",
        choices=UNIFIED_FOLDERS,
        default="parquet",
        help="of the unified table",
    )


def _output(options: ArgumentParser) -> None:
    options.add_argument(
        "--output",
        metavar="DIR",
        help="also write all rows as Parquet to this new folder",
    )


def _streaming(options: ArgumentParser) -> None:
    options.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '5 minutes'"
    )
