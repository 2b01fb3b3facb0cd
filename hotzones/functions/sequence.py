"""Encode arbitrary-length sequence numbers as string keys that sort in numeric order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, lpad, ltrim, substr, when

# Width of the length prefix, large enough for any Spark string.
_LENGTH_DIGITS = 10


def encode_sequence_key(text: Column) -> Column:
    """Strip leading zeros and add a length prefix. Return null unless `text` is a digit string."""
    digits = ltrim(text, lit("0"))
    length_prefix = lpad(length(digits).cast("string"), _LENGTH_DIGITS, "0")
    return when(text.rlike(r"\A[0-9]++\z"), concat(length_prefix, digits))


def decode_sequence_key(key: Column) -> Column:
    """Decode a key from `encode_sequence_key` back to its decimal string."""
    digits = substr(key, lit(_LENGTH_DIGITS + 1))
    return when(digits == "", "0").otherwise(digits)
