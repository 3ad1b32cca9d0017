"""Command-line interface: ``python -m shelfledger <command>``."""

import argparse
import logging
from collections.abc import Sequence

import shelfledger
from shelfledger.cli import feeds, layers, reports


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shelfledger", description=shelfledger.__doc__
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for module in (layers, reports, feeds):
        module.add_commands(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(shelfledger.__name__).setLevel(logging.INFO)
    options.run(options)
