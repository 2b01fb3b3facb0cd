"""Batch subcommands: the clustering job, the predefined queries and the smoke test."""

from __future__ import annotations

from argparse import Namespace

from hotzones.cli.common import (
    add_command,
    add_result_options,
    deliver,
    get_spark_session,
)
from hotzones.functions.fields import ANY_TIME, ISO_TIME
from hotzones.jobs.smoke import incremented_range
from hotzones.jobs.trip_clustering import (
    REPORTS,
    ClusteringSettings,
    cluster_trip_files,
)
from hotzones.plans.catalog import all_queries


def add_commands(subparsers) -> None:
    """Register the batch subcommands."""
    add_arg = add_command(
        subparsers,
        "cluster",
        _run_clustering,
        "Fits zones to pickups and reports demand.",
    )
    add_arg("input", help="folder of headerless *.csv files: dt,lat,lon,base")
    add_arg("output", help="shared folder for the runs and the model")
    default_settings = ClusteringSettings()
    for name, help_text in [
        ("zones", "number of centers"),
        ("iterations", "most k-means iterations"),
        ("train_percent", "share of the pickups that the zones are fitted to"),
        ("seed", "seed of the split and the fit"),
    ]:
        flag = f"--{name.replace('_', '-')}"
        default = getattr(default_settings, name)
        add_arg(
            flag, type=int, default=default, help=f"{help_text} (default: {default})"
        )
    add_arg(
        "--month-first",
        action="store_true",
        help="also read times such as 7/18/2024 7:47:00",
    )
    add_arg(
        "--truncate",
        action="store_true",
        help="cut times to dates, coordinates to whole degrees",
    )

    add_command(subparsers, "list", _list_queries, "Lists the ready-made queries.")
    add_arg = add_command(
        subparsers, "query", _run_query, "Runs a ready-made query over a data folder."
    )
    add_arg(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names from 'list'",
    )
    add_arg("data", help="folder that holds <table>.parquet")
    add_result_options(add_arg)

    add_command(
        subparsers,
        "smoke",
        _run_smoke_test,
        "Prints 2 to 100, to see that Spark works.",
    )


def _run_clustering(args: Namespace) -> None:
    spark = get_spark_session("trip-clustering")
    settings = ClusteringSettings(
        zones=args.zones,
        iterations=args.iterations,
        train_percent=args.train_percent,
        seed=args.seed,
        time_formats=ANY_TIME if args.month_first else (ISO_TIME,),
        truncate=args.truncate,
    )
    run = cluster_trip_files(spark, args.input, args.output, settings)
    print(
        f"Wrote {run.folder}; {run.quarantine.count()} lines are in quarantine.\ncenters"
    )
    run.centers.table(spark).show(args.zones)
    for name in REPORTS:
        print(name)
        run.report(name).show()


def _list_queries(args: Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:30}{query.purpose}")


def _run_query(args: Namespace) -> None:
    deliver(all_queries()[args.name].run(get_spark_session(args.name), args.data), args)


def _run_smoke_test(args: Namespace) -> None:
    for row in incremented_range(get_spark_session("smoke")).collect():
        print(row.value)
