"""Parse the sensor payload in a record's `data` column: UTF-8 `sensor_id,temperature,status`.

Fields are neither quoted nor trimmed. Trailing empty fields are ignored, so `a,120,OK,,` has
three fields and `a,120,` has two. Invalid UTF-8 bytes are replaced with U+FFFD.

The expressions are SQL strings because streaming jobs rebuild them for every micro-batch, and a
string is sent to the JVM in a single call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HAS_THREE_FIELDS = r"string(data) RLIKE r'\A[^,]*+,[^,]*+,[^,]++,*+\z'"
_IS_WELL_FORMED = r"string(data) RLIKE r'\A[^,]*+,[+-]?[0-9]++,[^,]++,*+\z'"


def _field_sql(position: int) -> str:
    return f"substring_index(substring_index(string(data), ',', {position}), ',', -1)"


_FIELDS = {
    "sensor_id": f"make_valid_utf8({_field_sql(1)})",
    "temperature": f"try_cast({_field_sql(2)} AS int)",
    "status": f"make_valid_utf8({_field_sql(3)})",
}


def parse_payload_fields(condition: str = "true") -> dict[str, Column]:
    """Parse a valid payload into three typed columns, all null unless the SQL `condition` is true."""
    return {
        name: F.expr(f"IF({condition}, {expr}, NULL)") for name, expr in _FIELDS.items()
    }


def parse_valid_temperature() -> Column:
    """Return the payload's temperature, or null if the payload is invalid."""
    return F.expr(f"IF({_IS_WELL_FORMED}, {_FIELDS['temperature']}, NULL)")


def payload_error_reason() -> Column:
    """Return the reason a payload fails validation, or null if it is valid.

    The common case is checked first, so a valid payload needs only one regex match.
    """
    return F.expr(f"""CASE
        WHEN {_IS_WELL_FORMED} THEN IF({_FIELDS["temperature"]} IS NULL, 'overflow', NULL)
        WHEN data IS NULL THEN 'no_payload'
        WHEN {_HAS_THREE_FIELDS} THEN 'not_integer'
        ELSE 'field_count' END""")
