"""What all commands share."""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AddOption = Callable[..., argparse.Action]


def session(name: str) -> SparkSession:
    """Get the session that the command runs in."""
    return SparkSession.builder.appName(name).getOrCreate()


def add_command(
    commands, name: str, action: Callable[[argparse.Namespace], None], description: str
) -> AddOption:
    """Declare a command, and return the function that adds its options."""
    parser = commands.add_parser(name, help=description, description=description)
    parser.set_defaults(command=action)
    return parser.add_argument


def add_result_options(add: AddOption) -> None:
    """Add the options that `deliver` reads."""
    add(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    add("--rows", type=int, default=20, help="rows to show (default: %(default)s)")


def deliver(result: DataFrame, args: argparse.Namespace) -> None:
    """Write a result, or show its first rows."""
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)
