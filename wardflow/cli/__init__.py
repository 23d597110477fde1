"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from wardflow.cli.commands import COMMANDS
from wardflow.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardflow", description="Batch and streaming jobs over hospital admissions."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (command, option_groups) in COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardflow").setLevel(logging.INFO)
    args.command(
        build_session(f"wardflow {args.job}", args.master, dict(args.conf)), args
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
