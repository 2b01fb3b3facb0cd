"""Tests for the CLI commands, run in the shared test SparkSession."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from hotzones.cli import main
from hotzones.cli.streams import JOBS
from hotzones.operators.windows import SlidingWindows
from hotzones.plans import monitoring
from hotzones.plans.catalog import all_queries
from hotzones.schemas import RECORDS_SCHEMA
from hotzones.streaming.job import StreamJob
from hotzones.streaming.monitor import SensorMonitorJob
from hotzones.streaming.trips import TripScoringJob
from tests import awkward_data
from tests.support import assert_matches_sql, at, collect_rows, write_parquet


def test_smoke_prints_2_to_100(spark, capsys):
    main(["smoke"])
    assert capsys.readouterr().out.split() == [str(n) for n in range(2, 101)]


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *all_queries()
    ]


def test_query_writes_result(spark, sample_dir, tmp_path):
    main(
        ["query", "hottest_readings", sample_dir, "--output", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_monitor_unions_input_paths(spark, awkward_dir, tmp_path, capsys):
    args = ["monitor", "app", str(tmp_path), "--catch-up", "--echo"]
    for part in range(2):
        rows = awkward_data.TABLES["sensor_records"][part::2]
        write_parquet(
            tmp_path / f"site-{part}" / "records.parquet", rows, RECORDS_SCHEMA
        )
        args += ["--path", str(tmp_path / f"site-{part}")]
    main(args)
    assert "has_more" in capsys.readouterr().out
    rankings_df = SensorMonitorJob(spark, str(tmp_path), "app").read()
    assert_matches_sql(rankings_df, monitoring.SENSOR_MONITOR_SQL, awkward_dir)


def test_cluster_prints_centers_and_reports(spark, tmp_path, capsys):
    lines = [f"7/18/2024 7:47:00,{i % 2},0,B\n" for i in range(40)]
    (tmp_path / "pickups.csv").write_text("".join([*lines, "no pickup\n"]))
    main(
        [
            "cluster",
            str(tmp_path),
            str(tmp_path / "output"),
            "--zones",
            "2",
            "--month-first",
        ]
    )
    stdout = capsys.readouterr().out
    assert "1 lines are in quarantine" in stdout and "sql_by_hour" in stdout
    assert "NULL" not in stdout

    model_args = ["--model", str(tmp_path / "output/model")]
    main(
        [
            "score-trips",
            "scorer",
            str(tmp_path),
            "--path",
            str(tmp_path),
            *model_args,
            "--catch-up",
        ]
    )
    counts_df = (
        TripScoringJob(spark, str(tmp_path), "scorer", None)
        .read()
        .groupBy("prediction")
        .count()
    )
    assert sorted(collect_rows(counts_df)) == [(0, 20), (1, 20)]


def test_monitor_resumes_from_exported_offsets(spark, tmp_path):
    def run_monitor(root: str, *options: str) -> set[int]:
        main(
            [
                "monitor",
                "app",
                root,
                "--path",
                f"{tmp_path}/inbox",
                "--catch-up",
                *options,
            ]
        )
        return {
            seq
            for (seq,) in collect_rows(
                SensorMonitorJob(spark, root, "app").read().select("seq")
            )
        }

    write_parquet(
        tmp_path / "inbox/1.parquet",
        [(1, "a", at(0), "k", b"s,120,OK")],
        RECORDS_SCHEMA,
    )
    assert run_monitor(f"{tmp_path}/old") == {1}
    main(
        [
            "ask",
            "app",
            f"{tmp_path}/old",
            "TABLE positions",
            "--output",
            f"{tmp_path}/positions",
        ]
    )
    write_parquet(
        tmp_path / "inbox/2.parquet",
        [(2, "a", at(1), "k", b"s,120,OK")],
        RECORDS_SCHEMA,
    )
    assert run_monitor(f"{tmp_path}/new", "--positions", f"{tmp_path}/positions") == {2}


def test_invalid_payload_fails_job_unless_drop_invalid_is_set(spark, tmp_path, capsys):
    rows = [(1, "a", at(0), "k", b"kiln,120,OK"), (2, "a", at(0), "k", b"kiln,warm,OK")]
    write_parquet(tmp_path / "inbox/1.parquet", rows, RECORDS_SCHEMA)
    args = [
        "episodes",
        "app",
        str(tmp_path),
        "--path",
        f"{tmp_path}/inbox",
        "--catch-up",
    ]
    with pytest.raises(StreamingQueryException, match="invalid payload"):
        main(args)
    main([*args, "--drop-invalid"])
    assert "kiln" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", [name for name in JOBS if hasattr(JOBS[name][0], "threshold")]
)
def test_options_are_passed_to_job(spark, tmp_path, monkeypatch, name):
    started_jobs = []
    monkeypatch.setattr(
        StreamJob, "catch_up", lambda job, stream_df: started_jobs.append(job)
    )
    job_class, _ = JOBS[name]
    args = [name, "app", str(tmp_path), "--path", str(tmp_path), "--threshold", "7"]
    args += ["--window", "9", "--slide", "3"] if hasattr(job_class, "windows") else []
    args += ["--statement", "TABLE hot_sensors"] if name.endswith("-sql") else []
    monkeypatch.setattr(job_class, "read", lambda job: spark.range(0))
    main([*args, "--catch-up"])
    [job] = started_jobs
    windows = SlidingWindows(timedelta(seconds=9), timedelta(seconds=3))
    assert (type(job), job.threshold, getattr(job, "windows", windows)) == (
        job_class,
        7,
        windows,
    )


def test_malformed_option_reports_expected_format(capsys):
    with pytest.raises(SystemExit):
        main(["monitor", "app", "folder", "--option", "subscribe"])
    assert "NAME=VALUE" in capsys.readouterr().err
