"""Find hot sensors in sharded streams and busy zones in pickup data."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from hotzones.cli import batch, streams


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Cluster settings come from `spark-submit` or `spark-defaults.conf`."""
    parser = argparse.ArgumentParser(prog="hotzones", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    streams.add_commands(subparsers)
    batch.add_commands(subparsers)
    args = parser.parse_args(argv)
    args.command(args)
