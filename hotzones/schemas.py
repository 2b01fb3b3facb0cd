"""Explicit input schemas. The library never infers a schema from data."""

RECORDS_SCHEMA = "seq bigint, shard_id string, arrival_ts timestamp, partition_key string, data binary"
READINGS_SCHEMA = (
    "seq bigint, shard_id string, arrival_ts timestamp, "
    "sensor_id string, temperature int, status string"
)
DELIVERIES_SCHEMA = (
    "delivery_no bigint, batch_ts timestamp, shard_id string, source_seq string, "
    "arrival_ts timestamp, sensor_id string, temperature int, status string"
)
POSITIONS_SCHEMA = "app_name string, shard_id string, seq bigint"
PICKUPS_SCHEMA = "dt timestamp, lat double, lon double, base string"
TRUNCATED_PICKUPS_SCHEMA = "dt date, lat decimal(10,0), lon decimal(10,0), base string"
CENTERS_SCHEMA = "cluster_no int, lat double, lon double"

TABLE_SCHEMAS = {
    "sensor_records": RECORDS_SCHEMA,
    "sensor_readings": READINGS_SCHEMA,
    "sensor_deliveries": DELIVERIES_SCHEMA,
    "read_positions": POSITIONS_SCHEMA,
    "trip_lines": "file_name string, line_no bigint, line string",
    "trips": f"trip_id bigint, {PICKUPS_SCHEMA}",
    "saved_centers": f"model_name string, {CENTERS_SCHEMA}",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

RECORD_COLUMNS = ("seq", "shard_id", "arrival_ts", "partition_key", "data")
READING_COLUMNS = (
    "seq",
    "shard_id",
    "arrival_ts",
    "sensor_id",
    "temperature",
    "status",
)
PICKUP_COLUMNS = ("dt", "lat", "lon", "base")
COORDINATES = ("lat", "lon")

# Deliveries that tie on these three columns are duplicates, so this sort order is deterministic.
ARRIVAL_ORDER = ("arrival_ts", "shard_id", "seq")

# Replay order for stored rows: by file name, then by row index within the file.
DELIVERY_ORDER = ("file_path", "row_index")


def with_seq_type(schema: str, long_seq: bool) -> str:
    """Change `seq` to a string in `schema` if `long_seq` (see `sequence.encode_sequence_key`)."""
    return schema.replace("seq bigint", "seq string") if long_seq else schema
