"""Small test tables covering many edge cases. All data, including corrupt text, is synthetic."""

from __future__ import annotations

import random
from datetime import timedelta

from tests.support import at

NAN, INF = float("nan"), float("inf")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Synthetic payloads mapped to their expected rejection reason, or None if valid.
PAYLOADS = {
    b"s1,101,OK": None,
    b"s2,100,OK": None,
    b"s3,-5,OK": None,
    b"s4,+0120,WARN": None,
    b",130,OK": None,
    b"s5,140,OK,,": None,
    b"s6,150,OK\n": None,
    b"s7,150, ": None,
    b'"s8",000000000000000000000000000150,"100%s"': None,
    b"s9,2147483647,FAIL": None,
    b"s10,-2147483648,FAIL": None,
    b"\xffs\xe7\x82,160,\xf0\x9f\x94": None,
    None: "no_payload",
    b"": "field_count",
    b",,,": "field_count",
    b"s,150,": "field_count",
    b"s,150": "field_count",
    b"s,150,OK,x": "field_count",
    b"s,150,OK,\n": "field_count",
    b"s,150,,OK": "field_count",
    b'"a,b",150,OK': "field_count",
    b"\x01\xfe\x02\xff": "field_count",
    b"s, 150,OK": "not_integer",
    b"s,150\n,OK": "not_integer",
    b"s,101.5,OK": "not_integer",
    b"s,,OK": "not_integer",
    b"s,-,OK": "not_integer",
    "s,١٥٠,OK".encode(): "not_integer",
    b"s,2147483648,OK": "overflow",
    b"s,-" + b"9" * 50 + b",OK": "overflow",
}

# Synthetic CSV lines mapped to their first validation error, or None for valid pickups.
LINES = {
    "2024-03-05 17:45:00,36.729,-41.9422,B01": None,
    "2024-03-10 02:30:00,36.5,-41.5,B02 ": None,
    "2024-02-29 23:59:59,36.49,-41.49,": None,
    "\ufeff2024-03-05 17:45:00,36.6,-41.6,B01": None,
    "3/5/2024 8:03:00,36.7,-42.0,B00": None,
    "03/05/2024 08:03:00,36.7,-42.0,B00": None,
    '"2024-03-05 17:45:00","36.6","-41.6","B01, annex"': None,
    '2024-03-05 17:45:00,36.6,-41.6,"the ""old"" depot"': None,
    '2024-03-05 17:45:00,36.6,-41.6,""': None,
    "2024-03-05 17:45:00, +3.66e1 , -41. ,Dépôt\\": None,
    "2024-03-05 17:45:00,36.49999999999999999999,-41.50000000000000000001,NULL": None,
    "2024-03-05 17:45:00,36.6,-41.6": "field_count",
    "2024-03-05 17:45:00,36.6,-41.6,B01,": "field_count",
    "2024-03-05 17:45:00,36.6,-41.6,B01,spare": "field_count",
    "2024-03-05 17:45:00,36.6,-41.6,B01" + "," * 30_000: "field_count",
    '2024-03-05 17:45:00,36.6,-41.6,"B,01"' + "," * 200_001: "field_count",
    "," * 200_001: "field_count",
    "# export interrupted": "field_count",
    "\t": "field_count",
    " \x00\x1f\x0b": "field_count",
    ",,,": "bad_time",
    "when,latitude,longitude,dispatcher": "bad_time",
    "2023-02-29 08:00:00,36.6,-41.6,B01": "bad_time",
    "2024-03-05 24:00:00,36.6,-41.6,B01": "bad_time",
    "2024-03-05 23:59:60,36.6,-41.6,B01": "bad_time",
    "2024-03-05T08:00:00,36.6,-41.6,B01": "bad_time",
    "2024-03-05,36.6,-41.6,B01": "bad_time",
    "2024-03-051,36.6,-41.6,B01": "bad_time",
    "2024-3-5 08:00:00,36.6,-41.6,B01": "bad_time",
    " 2024-03-05 08:00:00,36.6,-41.6,B01": "bad_time",
    "2024-03-05 08:00:00.5,36.6,-41.6,B01": "bad_time",
    "2024-03-05 09:00:00,NaN,-41.6,B01": "bad_lat",
    "2024-03-05 09:00:00,36.6f,-41.6,B01": "bad_lat",
    "2024-03-05 09:00:00,0x24,-41.6,B01": "bad_lat",
    "2024-03-05 09:00:00,1e999,-41.6,B01": "bad_lat",
    '2024-03-05 09:00:00,"36,6","-41,6",B01': "bad_lat",
    "2024-03-05 09:00:00,36.6,-Infinity,B01": "bad_lon",
    "2024-03-05 09:00:00,36.6,,B01": "bad_lon",
}

LONG_FILE_NAME = "w" * 246 + ".csv"

_SENSORS = ["busy"] * 4 + ["", "BUSY", "busy ", "sé", "sé", "\U0001f525", "Ａ", None]
_SHARDS = ["shard-0", "shard-0", "shard-1", "shard-2", "shard/3:x", ""]
_MIDNIGHT_OFFSET_SECONDS = timedelta(days=60).total_seconds()
_HOTSPOTS = [(36.2 + 0.15 * i, -41.8 + 0.3 * j) for i in range(4) for j in range(2)]


def _generate_deliveries(rng: random.Random, make_values) -> list[tuple]:
    """Generate bursts near midnight with window-boundary, tied, duplicate and out-of-order rows."""
    rows, seconds = [], _MIDNIGHT_OFFSET_SECONDS - 900
    for i in range(400):
        seconds += rng.choices(
            [0, 1e-6, 1, 2, 20, 60, 120, 121], [20, 2, 12, 8, 3, 1, 1, 0.5]
        )[0]
        seq, shard, values = 2**60 + 3 * i, rng.choice(_SHARDS), make_values()
        delays = rng.choices([[0], [0, 0], [0, 30], [200]], [20, 2, 1, 1])[0]
        rows += [(seq, shard, at(seconds + delay), *values) for delay in delays]
    return rows


def _readings(rng: random.Random) -> list[tuple]:
    temperatures = [
        None,
        INT_MIN,
        INT_MAX,
        20,
        99,
        100,
        100,
        101,
        101,
        120,
        120,
        120,
        135,
    ]
    statuses = ["OK", "OK", "ok", "", None, "line\nbreak", "x" * 5000]
    return _generate_deliveries(
        rng,
        lambda: (rng.choice(_SENSORS), rng.choice(temperatures), rng.choice(statuses)),
    )


def _records(rng: random.Random) -> list[tuple]:
    edge_case_payloads = list(PAYLOADS)

    def make_key_and_payload() -> tuple:
        key = rng.choice(_SENSORS[:-1])
        if edge_case_payloads and rng.random() < 0.12:
            return key, edge_case_payloads.pop()
        return key, f"{key},{rng.choice([90, 100, 101, 120, 120])},OK".encode()

    rows = _generate_deliveries(rng, make_key_and_payload)
    assert not edge_case_payloads
    return [
        *rows,
        (rows[0][0], "flawless", at(_MIDNIGHT_OFFSET_SECONDS), "k", b"k,130,OK"),
    ]


def _generate_batched_deliveries(rng: random.Random) -> list[tuple]:
    valid_seqs = [
        "0",
        "000",
        "9",
        "10",
        "9" * 40,
        "1" + "0" * 40,
        "00" + "9" * 39,
        "7" * 300,
    ]
    invalid_seqs = [None, "", " 1", "1\n", "+1", "1.0", "1e3", "١", "word"]
    rows = []
    for i, (_, shard, timestamp, *values) in enumerate(_readings(rng)):
        is_valid = shard and rng.random() < 0.7
        source_seq = rng.choice(valid_seqs[: 1 + i // 50] if is_valid else invalid_seqs)
        rows.append((2**40 + i, at(i // 8 * 2), shard, source_seq, timestamp, *values))
    return rows


def _generate_point(rng: random.Random) -> tuple[float, float]:
    return tuple(round(rng.gauss(x, 0.02), 4) for x in rng.choice(_HOTSPOTS))


def _generate_trips(rng: random.Random) -> list[tuple]:
    edge_case_points = [
        (None, -41.5),
        (NAN, -41.5),
        (36.5, -INF),
        (36.5, -41.5),
        (38.0, -39.0),
    ]
    bases = ["B1"] * 8 + ["B2"] * 4 + ["b1", "B1 ", "", None, '"Dépôt",\n' * 50]
    rows = []
    for i in range(900):
        point = (36.31, -41.27) if i % 3 == 0 else _generate_point(rng)
        point = rng.choice(edge_case_points) if rng.random() < 0.05 else point
        seconds = 3600 * rng.randrange(-24 * 40, 24 * 75, 5) + rng.choice(
            [0, -1e-6, 600, 1234]
        )
        timestamp = rng.choices(
            [at(seconds), at(seconds - 365 * 86400), None], [100, 1, 4]
        )[0]
        rows.append((2**40 + i, timestamp, *point, rng.choice(bases)))
    return [*rows, (-1, at(0), 36.4, -41.4, "alone")]


def _generate_trip_lines(rng: random.Random) -> list[tuple]:
    valid_lines = [
        "{:%Y-%m-%d %H:%M:%S},{},{},B01".format(
            at(rng.randrange(5_000_000)), *_generate_point(rng)
        )
        for _ in range(400)
    ]
    files = {
        "week-1.csv": [*valid_lines[:200], "", "   ", *LINES],
        "week 2 + 100%.csv": ["\ufeff" + valid_lines[200], *valid_lines[201:]],
        LONG_FILE_NAME: valid_lines[:3],
        "_week-2-resent.csv": valid_lines[200:260],
        "week-3.csv.tmp": valid_lines[:20],
        "WEEK-4.CSV": valid_lines[:20],
    }
    return [
        (name, i, line)
        for name, lines in files.items()
        for i, line in enumerate(lines, 1)
    ]


def _generate_centers(rng: random.Random) -> list[tuple]:
    models = {
        # (36.5, -41.5) is equidistant from the first two centers; the last cluster is empty.
        "current": [
            (36.5, -41.4375),
            (36.5, -41.5625),
            *_HOTSPOTS[:3],
            (38.0, -39.0),
            (80.0, 80.0),
        ],
        "previous": [(36.3, -41.3), (36.6, -41.7), (36.3, -41.3), (-80.0, 0.0)],
        "fine": [_generate_point(rng) for _ in range(60)] * 2,
    }
    return [
        (name, i, *point) for name in models for i, point in enumerate(models[name])
    ]


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    valid = [[rng.gauss(i % 5, 1) for _ in range(64)] for i in range(150)]
    invalid = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *[[x] + [1.0] * 63 for x in (None, NAN, INF)],
    ]
    return [
        (i, vector, None) for i, vector in enumerate([*valid, *valid[:10], *invalid])
    ]


TABLES = {
    "sensor_records": _records(random.Random(1)),
    "sensor_readings": _readings(random.Random(2)),
    "sensor_deliveries": _generate_batched_deliveries(random.Random(7)),
    "read_positions": [
        ("heat-monitor", "shard-0", 2**60 + 300),
        ("heat-monitor", "shard-1", None),
        ("heat-monitor", "", 2**62),
        ("heat-monitor", "gone", 5),
        ("archiver", "shard-0", 2**60 + 601),
        ("archiver", "shard-2", 0),
        ("idle", "gone", None),
    ],
    "trips": _generate_trips(random.Random(3)),
    "trip_lines": _generate_trip_lines(random.Random(4)),
    "saved_centers": _generate_centers(random.Random(5)),
    "embeddings": _generate_embeddings(random.Random(6)),
}
