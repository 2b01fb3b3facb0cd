"""Subcommands for running each streaming job and for querying a monitor's tables with SQL."""

from __future__ import annotations

import dataclasses
from argparse import ArgumentTypeError, Namespace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hotzones.cli.common import (
    AddOption,
    add_command,
    add_result_options,
    deliver,
    get_spark_session,
)
from hotzones.defaults import BATCH_INTERVAL, HOT_VIEW, RETENTION
from hotzones.functions.fields import ANY_TIME
from hotzones.operators.centers import Centers
from hotzones.operators.decoding import decode_records
from hotzones.operators.pickups import parse_pickups
from hotzones.operators.windows import SlidingWindows
from hotzones.schemas import DELIVERIES_SCHEMA, POSITIONS_SCHEMA, with_seq_type
from hotzones.sinks.versions import load_kmeans
from hotzones.sources.records import RecordSource, union_streams
from hotzones.sources.trip_files import stream_trip_files
from hotzones.streaming import (
    alerts,
    archive,
    deliveries,
    history,
    leaderboard,
    records,
    spans,
    statements,
    summaries,
    trips,
)
from hotzones.streaming.job import StreamJob
from hotzones.streaming.monitor import SensorMonitorJob
from hotzones.streaming.positions import StartPoint


class _RecordsInput:
    """Input source for jobs that consume raw records."""

    def add_options(self, add_arg: AddOption) -> None:
        key_value_kwargs = {"action": "append", "default": [], "type": _parse_key_value}
        add_arg(
            "--format",
            default="parquet",
            help="file format or connector (default: %(default)s)",
        )
        add_arg(
            "--path",
            action="append",
            help="folder or glob to watch; several are merged",
        )
        add_arg(
            "--option",
            **key_value_kwargs,
            metavar="NAME=VALUE",
            help="option of the connector",
        )
        add_arg(
            "--column",
            **key_value_kwargs,
            metavar="NAME=SQL",
            help="how to get a column of the records",
        )

    def open(self, spark: SparkSession, args: Namespace) -> DataFrame:
        long_seq = "long_seq" in args and args.long_seq
        sources = [
            RecordSource(
                args.format, path, dict(args.option), dict(args.column), long_seq
            )
            for path in args.path or [None]
        ]
        return union_streams(*[source.read(spark) for source in sources])


class _ReadingsInput(_RecordsInput):
    """Input source for jobs that consume decoded readings."""

    def add_options(self, add_arg: AddOption) -> None:
        super().add_options(add_arg)
        add_arg(
            "--drop-invalid",
            action="store_true",
            help="skip invalid payloads instead of failing",
        )

    def open(self, spark: SparkSession, args: Namespace) -> DataFrame:
        return decode_records(
            super().open(spark, args), "drop" if args.drop_invalid else "fail"
        )


class _DeliveriesInput:
    """Input source for jobs that consume typed deliveries with long sequence numbers."""

    def add_options(self, add_arg: AddOption) -> None:
        add_arg(
            "--path", required=True, help="folder or glob of Parquet files to watch"
        )

    def open(self, spark: SparkSession, args: Namespace) -> DataFrame:
        return spark.readStream.schema(DELIVERIES_SCHEMA).parquet(args.path)


class _TripFilesInput:
    """Input source for jobs that consume raw text from pickup files."""

    def add_options(self, add_arg: AddOption) -> None:
        add_arg(
            "--path",
            required=True,
            help="folder to watch for *.csv files: dt,lat,lon,base",
        )
        add_arg("--files-per-batch", type=int, help="most files in a micro-batch")

    def open(self, spark: SparkSession, args: Namespace) -> DataFrame:
        return stream_trip_files(spark, args.path, args.files_per_batch)


class _PickupsInput(_TripFilesInput):
    """Input source for jobs that consume parsed pickups."""

    def open(self, spark: SparkSession, args: Namespace) -> DataFrame:
        return parse_pickups(super().open(spark, args), ANY_TIME)


JOBS = {
    "monitor": (SensorMonitorJob, _RecordsInput()),
    "alerts": (alerts.AlertJob, _RecordsInput()),
    "land": (archive.LandingJob, _RecordsInput()),
    "land-deliveries": (deliveries.DeliveryLandingJob, _DeliveriesInput()),
    "deduplicate": (records.DeduplicationJob, _RecordsInput()),
    "heavy-keys": (records.HeavyHittersJob, _RecordsInput()),
    "history": (history.HistoryJob, _ReadingsInput()),
    "bounded-history": (history.BoundedHistoryJob, _ReadingsInput()),
    "rankings": (leaderboard.RevisedRankingsJob, _ReadingsInput()),
    "final-rankings": (leaderboard.FinalRankingsJob, _ReadingsInput()),
    "heartbeat": (summaries.HeartbeatJob, _ReadingsInput()),
    "sensor-states": (summaries.SensorStateJob, _ReadingsInput()),
    "window-stats": (summaries.WindowStatsJob, _ReadingsInput()),
    "minute-rollup": (summaries.MinuteRollupJob, _ReadingsInput()),
    "hot-sensor-counts": (summaries.HotSensorCountJob, _ReadingsInput()),
    "episodes": (spans.HotEpisodesJob, _ReadingsInput()),
    "silences": (spans.SensorSilencesJob, _ReadingsInput()),
    "throttled-alerts": (alerts.ThrottledAlertJob, _ReadingsInput()),
    "batch-sql": (statements.BatchQueryJob, _ReadingsInput()),
    "window-sql": (statements.WindowQueryJob, _ReadingsInput()),
    "load-trips": (trips.TripLoadJob, _TripFilesInput()),
    "score-trips": (trips.TripScoringJob, _TripFilesInput()),
    "hourly-demand": (trips.HourlyDemandJob, _PickupsInput()),
    "busiest-zones": (trips.BusiestZonesJob, _PickupsInput()),
}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value


# Job fields that map directly to a CLI option of the same name: field -> (type, help text).
_PLAIN_SETTINGS = {
    "threshold": (int, "readings above it are hot"),
    "places": (int, "length of a ranking"),
    "shown": (int, "length of a ranking's short form"),
    "delay": (_parse_seconds, "seconds that a window waits for stragglers"),
    "keep": (_parse_seconds, "seconds of readings kept open to queries"),
    "batch": (_parse_seconds, "seconds in a batch interval"),
    "grace": (int, "micro-batches for which expired files stay, for running questions"),
    "gap": (_parse_seconds, "longest pause, in seconds, that does not count"),
    "wait": (_parse_seconds, "least seconds between two alerts of a sensor"),
    "allowed_lateness": (
        _parse_seconds,
        "drop what is more seconds late; without it nothing is dropped",
    ),
    "max_jump": (
        _parse_seconds,
        "set aside stray readings that are more seconds ahead of the stream",
    ),
    "share": (float, "share of the records that makes a key heavy"),
    "error": (float, "greatest error of a count, as a share of the records"),
    "statement": (str, f"SQL on the view {HOT_VIEW}"),
    "wall_clock": (bool, "time records by when they are read"),
    "long_seq": (bool, "sequence numbers are decimal text of any length"),
    "echo": (bool, "print the newest ranking after every micro-batch"),
}


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""
    for name, (job_cls, source) in JOBS.items():
        description = job_cls.__doc__.splitlines()[0].replace("`", "")
        add_arg = add_command(
            subparsers, name, partial(_run, job_cls, source), description
        )
        _add_job_identity_options(add_arg)
        source.add_options(add_arg)
        for field in dataclasses.fields(job_cls):
            _add_setting_option(add_arg, field)
        _add_typed_option(
            add_arg,
            "--every",
            _parse_seconds,
            "seconds between micro-batches",
            BATCH_INTERVAL,
        )
        add_arg(
            "--catch-up",
            action="store_true",
            help="handle what is there, close windows and end",
        )

    add_arg = add_command(
        subparsers, "ask", _query_job, "Runs SQL on a job's tables, also while it runs."
    )
    _add_job_identity_options(add_arg)
    views = "rankings, headlines, heartbeat, quarantine and positions"
    add_arg(
        "statement",
        help=f"SQL on the view recent_readings, and for a monitor on {views}",
    )
    add_arg(
        "--job", choices=["monitor", "history", "bounded-history"], default="monitor"
    )
    add_arg("--long-seq", action="store_true", help="the monitor runs with this option")
    _add_typed_option(
        add_arg, "--keep", _parse_seconds, "seconds in recent_readings", RETENTION
    )
    add_result_options(add_arg)


def _add_job_identity_options(add_arg: AddOption) -> None:
    add_arg("app_name", help="a job continues where the last one of this name stopped")
    add_arg("root", help="shared folder; checkpoint and tables lie in root/app_name")


def _add_typed_option(
    add_arg: AddOption, flag: str, kind, help_text: str, default
) -> None:
    if kind is bool:
        add_arg(flag, action="store_true", help=help_text)
    elif default is None or default is dataclasses.MISSING:
        add_arg(flag, type=kind, required=default is not None, help=help_text)
    else:
        display_default = default.total_seconds() if kind is _parse_seconds else default
        add_arg(
            flag,
            type=kind,
            default=default,
            help=f"{help_text} (default: {display_default:g})",
        )


def _add_setting_option(add_arg: AddOption, field: dataclasses.Field) -> None:
    if field.name in _PLAIN_SETTINGS:
        flag = f"--{field.name.replace('_', '-')}"
        _add_typed_option(add_arg, flag, *_PLAIN_SETTINGS[field.name], field.default)
    elif field.name == "windows":
        _add_typed_option(
            add_arg,
            "--window",
            _parse_seconds,
            "seconds in a window",
            field.default.length,
        )
        _add_typed_option(
            add_arg,
            "--slide",
            _parse_seconds,
            "seconds between windows",
            field.default.slide,
        )
    elif field.name == "centers":
        add_arg(
            "--model",
            required=True,
            help="the folder 'model' that the command 'cluster' wrote",
        )
    elif field.name == "start_point":
        add_arg(
            "--from-tip",
            action="store_true",
            help="skip what arrived before the first start",
        )
        add_arg(
            "--positions",
            help="table of saved read positions; other shards start at the tip",
        )


def _parse_job_settings(spark: SparkSession, args: Namespace) -> dict[str, object]:
    """Convert the options added by `_add_setting_option` to job constructor arguments."""
    settings = {name: getattr(args, name) for name in _PLAIN_SETTINGS if name in args}
    if "window" in args:
        settings["windows"] = SlidingWindows(args.window, args.slide)
    if "model" in args:
        settings["centers"] = Centers.of_model(load_kmeans(spark, args.model))
    if "positions" in args and (args.positions or args.from_tip):
        reader = spark.read.schema(with_seq_type(POSITIONS_SCHEMA, args.long_seq))
        positions_df = reader.parquet(args.positions) if args.positions else None
        settings["start_point"] = StartPoint(positions_df)
    return settings


def _run(
    kind: type[StreamJob],
    source: _RecordsInput | _DeliveriesInput | _TripFilesInput,
    args: Namespace,
) -> None:
    spark = get_spark_session(args.app_name)
    job = kind(spark, args.root, args.app_name, **_parse_job_settings(spark, args))
    stream_df = source.open(spark, args)
    if args.catch_up:
        job.catch_up(stream_df)
        job.finish()
        job.read().show()
    else:
        job.start(stream_df, args.every).awaitTermination()


def _query_job(args: Namespace) -> None:
    job_args = get_spark_session("ask"), args.root, args.app_name
    if args.job == "monitor":
        monitor = SensorMonitorJob(*job_args, keep=args.keep, long_seq=args.long_seq)
        deliver(monitor.sql(args.statement), args)
    else:
        job_cls, _ = JOBS[args.job]
        deliver(job_cls(*job_args).sql(args.statement, args.keep), args)
