"""Tests for record sources and for replaying stored tables as streams."""

from hotzones.plans import reading_streams
from hotzones.plans.inputs import installments
from hotzones.schemas import READINGS_SCHEMA, RECORDS_SCHEMA
from hotzones.sources.records import RecordSource, union_streams
from hotzones.sources.replay import split_by_stored_order, stream_table
from hotzones.sources.tables import read_table
from hotzones.streaming.archive import ArchiveJob
from tests import awkward_data
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_rows,
    write_parquet,
)


def test_connector_columns_are_mapped_to_record_schema(spark, tmp_path):
    source = RecordSource(
        format="rate-micro-batch",
        options={
            "rowsPerBatch": "2",
            "startTimestamp": str(int(at(0).timestamp() * 1000)),
        },
        columns={
            "seq": "value",
            "shard_id": "value % 2",
            "arrival_ts": "timestamp",
            "partition_key": "'key'",
            "data": "concat('s,', value, ',OK')",
        },
    )
    archive = ArchiveJob(spark, str(tmp_path), "archive", RECORDS_SCHEMA)
    archive.catch_up(source.read(spark))
    expected = [(0, "0", at(0), "key", b"s,0,OK"), (1, "1", at(0), "key", b"s,1,OK")]
    assert_same_rows(archive.read(), expected)


def test_union_streams_keeps_duplicates_and_discovers_new_shards(spark, tmp_path):
    early = (1, "a", at(0), "key", b"x")
    late = (1, "b", at(9), "key", b"y")
    write_parquet(tmp_path / "east/shard-a/1.parquet", [early, early], RECORDS_SCHEMA)
    write_parquet(tmp_path / "west/shard-a/1.parquet", [early], RECORDS_SCHEMA)
    sources = [
        RecordSource(path=f"{tmp_path}/{site}/shard-*") for site in ("east", "west")
    ]
    union_df = union_streams(*[source.read(spark) for source in sources])
    archive = ArchiveJob(spark, str(tmp_path), "archive", RECORDS_SCHEMA)
    archive.catch_up(union_df)
    write_parquet(tmp_path / "west/shard-b/1.parquet", [late], RECORDS_SCHEMA)
    archive.catch_up(union_df)
    assert_same_rows(archive.read(), [early, early, early, late])


def test_multi_file_table_is_streamed_in_place(spark, tmp_path):
    rows = awkward_data.TABLES["sensor_readings"]
    for part in range(6):
        write_parquet(
            tmp_path / f"sensor_readings.parquet/{part}.parquet",
            rows[part::6],
            READINGS_SCHEMA,
        )
    stream = stream_table(spark, str(tmp_path), "sensor_readings", min_batches=3)
    query = ArchiveJob(spark, str(tmp_path), "archive", READINGS_SCHEMA).catch_up(
        stream
    )
    assert len(query.recentProgress) == 3

    result = reading_streams.stream_minute_rollup(spark, str(tmp_path))
    assert_matches_sql(result, reading_streams.STREAM_MINUTE_ROLLUP_SQL, tmp_path)
    assert_same_rows(reading_streams.stream_resume(spark, str(tmp_path)), rows)


def test_splits_are_replayed_in_stored_order(spark, tmp_path):
    rows = [(seq, "shard", at(-seq), "s", 1, "OK") for seq in range(9)]
    for name, file_rows in (("b", rows[4:]), ("a", rows[:4])):
        write_parquet(
            tmp_path / f"sensor_readings.parquet/{name}.parquet",
            file_rows,
            READINGS_SCHEMA,
        )
    archive = ArchiveJob(spark, str(tmp_path), "archive", READINGS_SCHEMA)
    splits = split_by_stored_order(
        read_table(spark, str(tmp_path), "sensor_readings"), 3
    )
    with installments(splits) as feed:
        for split_index in feed.deliver():
            archive.catch_up(
                feed.stream_of(split_index) if split_index else feed.stream
            )
            assert sorted(collect_rows(archive.read())) == rows[: 3 * (split_index + 1)]
