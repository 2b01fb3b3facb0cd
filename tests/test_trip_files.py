"""Tests for trip file ingestion and end-to-end tests for the clustering job."""

import json
import math
import os
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from hotzones.jobs.trip_clustering import (
    REPORTS,
    ClusteringSettings,
    cluster_trip_files,
)
from hotzones.operators.centers import Centers
from hotzones.operators.pickups import (
    find_invalid_lines,
    parse_pickups,
    find_duplicate_files,
)
from hotzones.plans import trip_files
from hotzones.sinks.versions import load_kmeans
from hotzones.sources.tables import create_local_df
from hotzones.sources.trip_files import (
    TEXT_FIELDS_SCHEMA,
    read_trip_files,
    restore_trip_files,
    stream_trip_files,
)
from hotzones.streaming.trips import TripLoadJob, TripScoringJob
from tests import awkward_data, geometry
from tests.support import assert_same_rows, collect_rows, run_sql

HAS_COORDINATES_FILTER = "WHERE lat IS NOT NULL AND lon IS NOT NULL"
SPECIAL_CHAR_FILENAMES = (
    "plain.csv",
    "week[1].csv",
    "{a,b}*?.csv",
    "x=1#2.csv",
    "50% + more.csv",
    "%41.csv",
)


@pytest.fixture
def uploads(tmp_path) -> Path:
    """Write the synthetic trip_lines table as CSV files and return their directory."""
    upload_dir = tmp_path / "up [loads].csv"
    upload_dir.mkdir()
    for file_name, _, line in awkward_data.TABLES["trip_lines"]:
        with open(upload_dir / file_name.lstrip("_"), "a", encoding="utf-8") as file:
            file.write(line + "\r\n")
    return upload_dir


def assert_train_split_ratio(train_count: int, total_count: int):
    assert abs(train_count - 0.7 * total_count) <= 5 * math.sqrt(0.21 * total_count)


def test_invalid_lines_report_first_validation_error(spark):
    invalid_df = find_invalid_lines(
        create_local_df(spark, zip(awkward_data.LINES), "line string")
    )
    assert collect_rows(invalid_df) == [
        item for item in awkward_data.LINES.items() if item[1]
    ]


def test_rounds_to_whole_degrees_using_exact_decimal_value(spark):
    expected = {
        "36.5": 37,
        "-41.5": -42,
        "0.49999999999999999999999999999999999999999": 0,
        " +.5 ": 1,
        "-0.04": 0,
        "1e-999999999": 0,
        "0e99": 0,
        "9999999999.4": 9999999999,
        "9999999999.5": None,
        "1e10": None,
        "1e999999999": None,
    }
    raw_df = create_local_df(
        spark, [(None, text, None, text) for text in expected], TEXT_FIELDS_SCHEMA
    )
    actual = dict(
        collect_rows(parse_pickups(raw_df, truncate=True).select("base", "lat"))
    )
    assert actual == {
        text: n if n is None else Decimal(n) for text, n in expected.items()
    }


def test_csv_files_match_archived_lines(spark, awkward_dir, uploads):
    raw_df = read_trip_files(spark, str(uploads))
    assert_same_rows(
        parse_pickups(raw_df), run_sql(trip_files.TRIPS_CSV_LOAD_SQL, awkward_dir)
    )
    file_names = {name for (name,) in collect_rows(raw_df.select("file_name"))}
    assert file_names == {
        "week-1.csv",
        "week 2 + 100%.csv",
        "week-2-resent.csv",
        awkward_data.LONG_FILE_NAME,
    }


def test_stream_loads_only_completed_files_exactly_once(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    model = Centers.of({0: (0.0, 0.0), 1: (36.0, -41.0)})

    def restart_jobs():
        root = str(tmp_path)
        jobs = TripLoadJob(spark, root, "load"), TripScoringJob(
            spark, root, "score", model
        )
        for job in jobs:
            job.catch_up(stream_trip_files(spark, str(upload_dir)))
        return jobs

    (upload_dir / "a.csv").write_text("2024-06-30 23:59:59,36.5,-41.5,B\nsoon,1,1,B\n")
    (upload_dir / "b.csv.tmp").write_text("7/1/2024 0:00:00,36.5,-41.5,\n")
    loader, scorer = restart_jobs()
    assert (loader.read().count(), scorer.read().count()) == (1, 2)

    (upload_dir / "b.csv.tmp").rename(upload_dir / "b.csv")
    (upload_dir / "c.csv").write_text(
        "2024-06-01 00:00:00,36.5,-41.5,B\n2024-06-01 00:00:00,x,1,B\n"
    )
    restart_jobs()
    loader, scorer = restart_jobs()
    june, july = date(2024, 6, 1), date(2024, 7, 1)
    assert_same_rows(
        loader.read().select("file_name", "pickup_month"),
        [("a.csv", june), ("b.csv", july), ("c.csv", june)],
    )
    assert_same_rows(
        loader.quarantine().select("file_name", "fields.dt", "fields.lat", "reason"),
        [
            ("a.csv", "soon", "1", "bad_time"),
            ("c.csv", "2024-06-01 00:00:00", "x", "bad_lat"),
        ],
    )
    assert len(list(tmp_path.glob("load/trips/outcome=accepted/pickup_month=*"))) == 2
    assert_same_rows(scorer.read().select("prediction"), [(0,), (1,), (1,), (1,)])
    assert collect_rows(scorer.quarantine().select("file_name", "reason")) == [
        ("c.csv", "bad_lat")
    ]


def test_stream_loads_file_with_old_modification_time(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    loader = TripLoadJob(spark, str(tmp_path), "load")
    for file_name, mtime in (
        ("new.csv", 1_700_000_000),
        ("from-backup.csv", 1_000_000_000),
    ):
        (upload_dir / file_name).write_text("2024-06-30 23:59:59,36.5,-41.5,B\n")
        os.utime(upload_dir / file_name, (mtime, mtime))
        loader.catch_up(stream_trip_files(spark, str(upload_dir)))
    assert_same_rows(
        loader.read().select("file_name"), [("new.csv",), ("from-backup.csv",)]
    )


def test_glob_characters_in_file_names_do_not_cause_duplicates(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for file_name in SPECIAL_CHAR_FILENAMES:
        (upload_dir / file_name).write_text("2024-06-30 23:59:59,36.5,-41.5,B\n")
    loader = TripLoadJob(spark, str(tmp_path), "load")
    loader.catch_up(stream_trip_files(spark, str(upload_dir)))
    assert_same_rows(
        loader.read().select("file_name"), list(zip(SPECIAL_CHAR_FILENAMES))
    )


def test_restore_preserves_file_names(spark, tmp_path):
    lines_df = create_local_df(
        spark, zip(SPECIAL_CHAR_FILENAMES, "abcdef"), "file_name string, line string"
    )
    restore_trip_files(lines_df, str(tmp_path / "uploads"))
    restored_df = read_trip_files(spark, str(tmp_path / "uploads"))
    assert_same_rows(restored_df.select("file_name", "dt"), lines_df)


def test_duplicate_file_detection_compares_line_multisets(spark):
    contents = {"a": "xxy", "b": "yxx", "c": "xyy", "d": "xy", "e": "xxy", "f": "zzy"}
    lines = [(file_name, line) for file_name, text in contents.items() for line in text]
    duplicates_df = find_duplicate_files(
        create_local_df(spark, lines, "file_name string, line string")
    )
    assert_same_rows(duplicates_df, [("b", "a", 3), ("e", "a", 3)])


def test_clustering_query_scores_all_trips_with_coordinates(spark, data_dir):
    rows = collect_rows(trip_files.trip_clustering(spark, data_dir))
    expected = run_sql(
        f"FROM ({trip_files.TRIPS_CSV_LOAD_SQL}) {HAS_COORDINATES_FILTER}", data_dir
    )
    assert_same_rows([row[:4] for row in rows], expected)
    train_points = [row[1:3] for row in rows if row[4] == "train"]
    assert_train_split_ratio(len(train_points), len(rows))
    centers = [center for _, *center in sorted({row[5:] for row in rows})]
    assert (
        len(centers) == 10
        and geometry.unexplained_variance_ratio(train_points, centers) <= 1 / 3
    )
    nearest_cluster_ids = geometry.nearest([row[1:3] for row in rows], centers)
    assert [row[5] for row in rows] == nearest_cluster_ids.tolist()


def test_truncated_query_counts_trips_by_rounded_coordinates(spark, data_dir):
    rows = collect_rows(trip_files.trip_clustering_truncated(spark, data_dir))
    counts_sql = f"SELECT lat, lon, count(*) FROM ({trip_files.TRIPS_TRUNCATED_SQL}) {HAS_COORDINATES_FILTER}"
    assert_same_rows(
        [row[:3] for row in rows], run_sql(f"{counts_sql} GROUP BY ALL", data_dir)
    )
    assert_train_split_ratio(sum(row[3] for row in rows), sum(row[2] for row in rows))
    centers = [row[5:] for row in rows]
    distances = geometry.squared_distances([row[:2] for row in rows], centers)
    assert distances.diagonal().tolist() == distances.min(axis=1).tolist()
    train_points = [row[:2] for row in rows for _ in range(row[3])]
    assert geometry.unexplained_variance_ratio(train_points, centers) <= 1 / 3


def test_clustering_job_writes_outputs_and_overwrites_on_rerun(
    spark, uploads, tmp_path
):
    output_dir = str(tmp_path / "output")
    run = cluster_trip_files(spark, str(uploads), output_dir)
    test_rows = collect_rows(
        run.scored.filter("split = 'test'").select("dt", "prediction")
    )
    slot_zone_counts = Counter(
        (dt and dt.month, dt and dt.day, dt and dt.hour, zone) for dt, zone in test_rows
    )
    assert_same_rows(
        run.report("by_slot_and_zone").drop("row_no"),
        [(*key, n) for key, n in slot_zone_counts.items()],
    )
    hour_zone_counts = [
        count for _, _, count, _ in collect_rows(run.report("by_hour_and_zone"))
    ]
    assert hour_zone_counts == sorted(hour_zone_counts, reverse=True)
    for report_name in REPORTS:
        report_df = run.report(report_name).drop("row_no")
        assert sum(row[-1] for row in collect_rows(report_df)) == len(test_rows)
    assert spark.table("scored_trips").count() == len(test_rows)
    input_count = read_trip_files(spark, str(uploads)).count()
    assert run.scored.count() + run.quarantine.count() == input_count

    part_files = Path(run.folder).glob("export/*.json")
    exported_rows = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    assert len(exported_rows) == len(test_rows)
    assert {tuple(row) for row in exported_rows} == {("dt", "base", "prediction")}
    assert Centers.of_model(load_kmeans(spark, f"{output_dir}/model")) == run.centers
    assert_same_rows(
        spark.read.parquet(f"{run.folder}/centers"), run.centers.table(spark)
    )

    truncated_run = cluster_trip_files(
        spark, str(uploads), output_dir, ClusteringSettings(truncate=True)
    )
    assert {hour for hour, _ in collect_rows(truncated_run.report("sql_by_hour"))} - {
        None
    } == {0}
    assert (
        Centers.of_model(load_kmeans(spark, f"{output_dir}/model"))
        == truncated_run.centers
    )
    assert truncated_run.centers != run.centers
