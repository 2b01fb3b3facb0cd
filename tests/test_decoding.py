"""Tests for payload validation and the decoder's error-handling policies."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from hotzones.operators.decoding import decode_records, rejected_records
from hotzones.operators.readings import filter_hot_readings
from hotzones.schemas import RECORDS_SCHEMA
from hotzones.sources.tables import create_local_df
from tests.awkward_data import INT_MAX, INT_MIN, PAYLOADS
from tests.support import assert_same_rows, at, collect_rows, write_parquet


def as_records(payloads):
    return [
        (seq, "shard", at(0), "key", payload) for seq, payload in enumerate(payloads)
    ]


def decode_by_hand(payload: bytes):
    fields = payload.decode("utf-8", "replace").rstrip(",").split(",")
    if len(fields) == 3 and re.fullmatch("[+-]?[0-9]+", fields[1]):
        if INT_MIN <= int(fields[1]) <= INT_MAX:
            return fields[0], int(fields[1]), fields[2]
    return None


def test_invalid_records_include_reason_and_raw_payload(spark):
    records_df = create_local_df(spark, as_records(PAYLOADS), RECORDS_SCHEMA)
    invalid = [(payload, reason) for payload, reason in PAYLOADS.items() if reason]
    assert (
        collect_rows(rejected_records(records_df).select("data", "reason")) == invalid
    )
    decoded_df = decode_records(records_df, "keep")
    assert (
        collect_rows(decoded_df.filter("temperature IS NULL").select("data", "reason"))
        == invalid
    )
    assert decoded_df.count() == len(PAYLOADS)


# Generate fields biased toward UTF-8 lead and continuation bytes.
_TEXT = st.lists(
    st.sampled_from(b"a, \n\x00\x80\x8f\x9f\xa0\xbf\xc0\xc3\xe0\xe7\xed\xf0\xf4\xff")
)
_NUMBER = st.one_of(st.integers(2 * INT_MIN, 2 * INT_MAX).map(str), st.text("+-01 ."))
_PAYLOAD = st.tuples(_TEXT.map(bytes), _NUMBER.map(str.encode), _TEXT.map(bytes)).map(
    b",".join
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(_PAYLOAD, min_size=60, max_size=100))
def test_decoding_arbitrary_bytes_matches_python_reference(spark, payloads):
    readings_df = decode_records(
        create_local_df(spark, as_records(payloads), RECORDS_SCHEMA), "drop"
    )
    expected = [fields for fields in map(decode_by_hand, payloads) if fields]
    assert_same_rows(readings_df.select("sensor_id", "temperature", "status"), expected)


@pytest.mark.parametrize("payload", [None, b"", b"s,cool,OK", b"s,2147483648,OK"])
def test_strict_validation_is_not_optimized_away(spark, tmp_path, payload):
    write_parquet(
        tmp_path / "records.parquet", as_records([b"s,120,OK", payload]), RECORDS_SCHEMA
    )
    readings_df = decode_records(spark.read.parquet(str(tmp_path)))
    for action in (
        readings_df.count,
        filter_hot_readings(readings_df).collect,
        readings_df.filter("seq = 0").collect,
    ):
        with pytest.raises(
            SparkRuntimeException, match=r"invalid payload .* in shard at seq 1"
        ):
            action()


def test_rejects_unknown_error_policy(spark):
    with pytest.raises(ValueError, match="on_error"):
        decode_records(create_local_df(spark, [], RECORDS_SCHEMA), "ignore")
