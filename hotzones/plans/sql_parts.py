"""DuckDB SQL fragments shared by the `_SQL` constants. They favor readability over speed."""

# Matches the longest prefix of a well-formed UTF-8 sequence, or else any single byte, in hex.
_UTF8_SEQUENCE_PATTERN = (
    "(?:C[2-9A-F]|D.)(?:[89AB].)?"
    "|E0(?:[AB].(?:[89AB].)?)?|ED(?:[89].(?:[89AB].)?)?|E.(?:[89AB].){0,2}"
    "|F0(?:[9AB].(?:[89AB].){0,2})?|F4(?:8.(?:[89AB].){0,2})?|F[1-3](?:[89AB].){0,3}"
    "|.."
)

DECODED_CTE = f"""
payloads AS (
    SELECT *, string_split(rtrim(coalesce(try(decode(data)), decode(unhex(array_to_string(
        list_transform(regexp_extract_all(hex(data), '{_UTF8_SEQUENCE_PATTERN}'),
                       lambda unit: if(try(decode(unhex(unit))) IS NULL, 'EFBFBD', unit)),
        '')))), ','), ',') AS fields
    FROM sensor_records
), checked AS (
    SELECT *, CASE
        WHEN data IS NULL THEN 'no_payload'
        WHEN len(fields) <> 3 THEN 'field_count'
        WHEN NOT regexp_full_match(fields[2], '[+-]?[0-9]+') THEN 'not_integer'
        WHEN try_cast(fields[2] AS INTEGER) IS NULL THEN 'overflow' END AS reason
    FROM payloads
), decoded AS (
    SELECT seq, shard_id, arrival_ts, fields[1] AS sensor_id,
           try_cast(fields[2] AS INTEGER) AS temperature, fields[3] AS status
    FROM checked WHERE reason IS NULL
)"""

CSV_LINES_CTE = """
csv_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(ltrim(line, chr(65279)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM trip_lines WHERE file_name LIKE '%.csv' AND trim(ltrim(line, chr(65279)), ' ') <> ''
)"""

_NUMBER_PATTERN = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"
_ISO_TIME_PATTERN = "'[0-9]{4}(-[0-9][0-9]){2} [0-9][0-9](:[0-9][0-9]){2}'"
_MONTH_FIRST_TIME_PATTERN = "'([0-9][0-9]?/){2}[0-9]{4} [0-9][0-9]?(:[0-9][0-9]){2}'"

PARSED_LINES_CTE = f"""{CSV_LINES_CTE}, numbers AS (
    SELECT *, list_transform(fields, lambda field: if(
        regexp_full_match(field, {_NUMBER_PATTERN}) AND isfinite(try_cast(field AS DOUBLE)), field, NULL
    )) AS numbers
    FROM csv_lines
), parsed AS (
    SELECT *, numbers[2]::DOUBLE AS lat, numbers[3]::DOUBLE AS lon, fields[4] AS base,
        if(regexp_full_match(fields[1], {_ISO_TIME_PATTERN}),
           try_strptime(fields[1], '%Y-%m-%d %H:%M:%S'), NULL) AS dt,
        if(regexp_full_match(fields[1], {_MONTH_FIRST_TIME_PATTERN}),
           try_strptime(fields[1], '%m/%d/%Y %H:%M:%S'), NULL) AS month_first_dt
    FROM numbers
)"""

LOCATED_CTE = """
located AS (
    SELECT trip_id, make_timestamp(epoch_us(dt)) AS dt, lat, lon, base
    FROM trips WHERE isfinite(lat) AND isfinite(lon)
)"""

READING_SELECT_LIST = "seq, shard_id, arrival_ts, sensor_id, temperature, status"
HOT_READINGS_SUBQUERY = "(SELECT * FROM sensor_readings WHERE temperature > 100)"
HOTTEST_FIRST = "temperature DESC, arrival_ts, shard_id, seq"


def floor_time(ts: str, seconds: int) -> str:
    """Build an expression that rounds `ts` down to a multiple of `seconds`."""
    return f"time_bucket(INTERVAL {seconds} SECOND, make_timestamp(epoch_us({ts})))"


def explode_windows_sql(
    relation: str, ts: str = "arrival_ts", length: int = 20, slide: int = 2
) -> str:
    """Build a subquery that explodes each row of `relation` into its sliding windows."""
    return f"""(
    SELECT window_start + INTERVAL {length} SECOND AS window_end, * FROM (
        SELECT {floor_time(ts, slide)} - to_seconds(unnest(range(0, {length}, {slide})))
               AS window_start, *
        FROM {relation})
)"""


def top_five_sql(relation: str) -> str:
    """Build a query for the five hottest readings in `relation` per sliding window."""
    return f"""
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY {HOTTEST_FIRST})::INTEGER AS rank,
       {READING_SELECT_LIST}
FROM {explode_windows_sql(relation)}
QUALIFY rank <= 5"""


def nearest(points: str, centers: str) -> str:
    """Build a subquery that assigns `points` to their nearest center per model in `centers`."""
    return f"""(
    SELECT * EXCLUDE (best), best.* FROM (
        SELECT * EXCLUDE (models), unnest(list_transform(models, lambda model: list_min(
            list_transform(model, lambda c: {{
                cost: (lat - c.lat) * (lat - c.lat) + (lon - c.lon) * (lon - c.lon),
                prediction: c.cluster_no, model_name: c.model_name}})))) AS best
        FROM (
            SELECT *, (SELECT list(model) FROM (
                SELECT list(c) AS model FROM {centers} c GROUP BY model_name)) AS models
            FROM {points}))
)"""


def saved_centers_sql(model_name: str) -> str:
    """Build a subquery that selects the cluster centers of one saved model."""
    return f"(SELECT * FROM saved_centers WHERE model_name = '{model_name}')"


SCORED_CTE = (
    f"{LOCATED_CTE}, scored AS {nearest('located', saved_centers_sql('current'))}"
)
SCORED_BY_ALL_MODELS_CTE = (
    f"{LOCATED_CTE}, scored AS {nearest('located', 'saved_centers')}"
)
