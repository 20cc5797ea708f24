"""Ad click and impression metrics on Spark."""

import argparse
import logging
from collections.abc import Sequence

from clickledger.cli.commands import COMMANDS
from clickledger.plans.catalog import all_queries
from clickledger.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (command, arg_specs) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for arg_name, kwargs in arg_specs.items():
            subparser.add_argument(arg_name, **kwargs)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    if args.command == "query" and args.name not in all_queries():
        parser.error(
            f"there is no query {args.name!r}; the 'queries' command lists them"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickledger").setLevel(logging.INFO)
    command, _ = COMMANDS[args.command]
    command(build_session(args.master), args)
