"""Tests for sink behavior under micro-batch replays, partial writes and compaction."""

import random
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql.functions import desc

from hotzones import files
from hotzones.runtime import SPARK_DEFAULTS, job_settings
from hotzones.sinks.batch_log import BatchLog
from hotzones.sinks.keyed_table import KeyedTable
from hotzones.sinks.versions import VersionedOutput
from hotzones.sources.tables import create_local_df
from hotzones.streaming.clock import StreamClock, BatchTimes
from tests.support import assert_same_rows, write_parquet

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


def test_rewriting_micro_batch_overwrites_previous_output(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path / "odd [name]-1"), SCHEMA)
    assert_same_rows(log.read(), [])
    log.write(rows(("a", 1)), 0)
    log.write(rows(("b", 2), ("c", 3)), 1)
    log.write(rows(("d", 4)), 1)
    assert_same_rows(log.read(), [("a", 1, 0), ("d", 4, 1)])
    assert_same_rows(log.read(before=1), [("a", 1, 0)])


def test_uncommitted_write_is_not_visible(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.write(rows(("a", 1)), 0)
    write_parquet(
        tmp_path / "batch1-abc/_bucket=0/part-0.parquet", [("half", 0)], SCHEMA
    )
    assert_same_rows(log.read(), [("a", 1, 0)])
    log.write(rows(("b", 2)), 1)
    assert_same_rows(log.read(), [("a", 1, 0), ("b", 2, 1)])


def test_compaction_deletes_only_files_from_same_writer(
    spark, tmp_path, rows, frequent_compaction
):
    BatchLog(spark, str(tmp_path), SCHEMA).write(rows(("k", 0)), 0)
    previous_run_paths = set(tmp_path.iterdir())
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    for batch_id in range(1, 9):
        log.write(
            rows(("k", batch_id)), batch_id, retain=lambda df: df.filter("value <> 3")
        )

    assert_same_rows(log.read(), [("k", n, n) for n in range(9) if n != 3])
    assert len({Path(path).parent for path in log.read().inputFiles()}) <= 3
    assert previous_run_paths <= set(tmp_path.iterdir())
    assert not list(tmp_path.glob("batch[123]-*"))


def test_buckets_are_read_and_compacted_independently(
    spark, tmp_path, rows, frequent_compaction
):
    log = BatchLog(spark, str(tmp_path), SCHEMA, bucket="value div 10")
    for batch_id, values in enumerate([(-15, 5, 25), (26,), (27,)]):
        log.write(rows(*[("k", value) for value in values]), batch_id)
    assert log.buckets() == {-1, 0, 2} and log.touched(2, margin=1) == {1, 2, 3}
    assert_same_rows(log.read(buckets={-1, 1}), [("k", -15, 0)])
    dir_prefixes = [
        Path(path).parts[-3].partition("-")[0] for path in log.read().inputFiles()
    ]
    assert (
        set(dir_prefixes) == {"batch0", "folded", "batch2"}
        and dir_prefixes.count("batch0") == 2
    )


def test_keyed_table_upserts_and_deletes_match_dict(
    spark, tmp_path, rows, frequent_compaction
):
    rng = random.Random(0)
    keys = [None, "", "a", "A", "b", "c"]
    expected = {}
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in range(10):
        deletes = [
            (key, expected.pop(key)) for key in rng.sample(keys, 2) if key in expected
        ]
        upserts = [(key, rng.randrange(100)) for key in rng.sample(keys, 2)]
        expected.update(upserts)
        for _ in range(2 if batch_id in (3, 4) else 1):
            table.upsert(rows(*upserts), batch_id, replacing=rows(*deletes))
        assert_same_rows(table.read(), list(expected.items()))


def test_upsert_keeps_preferred_row_over_newer_rows(
    spark, tmp_path, rows, frequent_compaction
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], prefer=[desc("value")])
    for batch_id, value in enumerate([None, 7, 3]):
        table.upsert(rows(("a", value)), batch_id)
    assert_same_rows(table.read(), [("a", 7)])


def test_failed_replace_keeps_previous_version(spark, tmp_path):
    versions = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.latest()
    with versions.replace() as path:
        files.write_text(spark, f"{path}/note", "first")
    with pytest.raises(RuntimeError), versions.replace() as path:
        files.write_text(spark, f"{path}/note", "broken")
        raise RuntimeError
    assert files.read_text(spark, f"{versions.latest()}/note") == "first"
    with versions.replace() as path:
        files.write_text(spark, f"{path}/note", "zületzt")
    assert files.read_text(spark, f"{versions.latest()}/note") == "zületzt"


def test_scratch_folder_is_created_in_checkpoint_dir_and_cleaned_up(spark):
    with files.new_scratch_folder(spark, "test") as folder:
        files.write_text(spark, f"{folder}/note", "")
        assert files.is_file(spark, f"{folder}/note")
    assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not files.is_file(spark, f"{folder}/note")


def test_job_with_lost_checkpoint_cannot_overwrite_existing_results(
    spark, tmp_path, rows
):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    for batch_id in range(3):
        log.write(rows(("old", batch_id)), batch_id)
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        log.write(rows(("new", 0)), 0)
    assert_same_rows(log.read(), [("old", n, n) for n in range(3)])


def test_stream_clock_bounds_file_count_and_replays_deterministically(spark, tmp_path):
    clock = StreamClock(spark, str(tmp_path))
    for batch_id in range(40):
        clock.record(clock.measure((0, 10 * batch_id), batch_id))
    assert len(list(tmp_path.glob("clock/batch-*"))) < 20
    restarted = StreamClock(spark, str(tmp_path))
    assert (
        restarted.measure((0, 390), 39)
        == restarted.last()
        == BatchTimes(39, 380, 390, 0)
    )
    assert restarted.measure(None, 40).now == restarted.measure((5, 5), 40).now == 390


def test_job_settings_respect_session_config_and_revert_on_exit(spark):
    conf_keys = [*SPARK_DEFAULTS, "spark.sql.shuffle.partitions"]
    original_values = [spark.conf.get(key, None) for key in conf_keys]
    with job_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert [spark.conf.get(key) for key in conf_keys] == [
            *SPARK_DEFAULTS.values(),
            "8",
        ]
    assert [spark.conf.get(key, None) for key in conf_keys] == original_values


def test_job_settings_persist_until_last_job_exits(spark):
    conf_key = next(iter(SPARK_DEFAULTS))
    first_job = ExitStack()
    second_job = ExitStack()
    for job in (first_job, second_job):
        job.enter_context(job_settings(spark))
    first_job.close()
    assert spark.conf.get(conf_key, None) == SPARK_DEFAULTS[conf_key]
    second_job.close()
    assert spark.conf.get(conf_key, None) is None
