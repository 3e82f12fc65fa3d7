"""Small synthetic input tables covering edge cases that commonly break pipelines.

The reports are skewed, with a third sharing one address, and many are exact duplicates. Timestamps fall on refresh and
hour boundaries and at the limits of the representable range. Coordinates include the poles and the antimeridian, and
some messages and feed snapshots are malformed.
"""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from aerolake import schemas
from aerolake.functions.clock import EPOCH, MAX_EPOCH_SECONDS
from aerolake.functions.regions import WORLD_REGIONS
from aerolake.functions.text import SHARED_ADDRESS
from aerolake.sources.dataset import TABLE_SCHEMAS
from tests.builders import make_arrow_table, at, epoch_seconds, version

AIRPORTS = [
    ("HUB", "XHUB", 'Hub "Central", Terminal 1', 52.0, 30.0, "Freedonia"),
    ("TWN", None, " Twin\\Field\nNorth ", 52.0, 30.0, None),
    ("ADJ", "XADJ", "Adjoining", 52.4, 30.3, "Freedonia"),
    ("CHN", "XCHN", "Adjoining", 53.1, 30.6, ""),
    ("BDR", "XBDR", "Frontière", 40.0, 45.0, "Sylvania"),
    ("EST", "XEST", "Date Line East", -17.0, 179.9, "Sylvania"),
    ("WST", "XWST", "Date Line West", -17.1, -179.8, "Sylvania"),
    ("POL", "XPOL", "Polar", 89.8, 10.0, None),
]
AIRLINES = [
    ("XAB", "Abé Air"),
    ("XAC", 'Air "C", Ltd'),
    ("XAD", "Abé Air"),
    ("IDL", "Idle Wings"),
]

CALLSIGNS = [
    "XAB1",
    "XAB22",
    " xac3\t",
    "\xa0XAD4",
    "UNL5",
    "ΩRO6",
    "N123",
    "XA",
    "",
    "  ",
    None,
    "XAB" + "9" * 300,
]
SQUAWKS = ["7700", "7700", "7500", "7600", "7000", " 7700", None]
COUNTRIES = ["Freedonia", "Freedonia", "Sylvania", "", None]
POSITION_TIMES = [
    None,
    0,
    -1,
    MAX_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS + 1,
    epoch_seconds("11:00") * 1000,
    epoch_seconds("00:00", "2024-03-01"),
]
POLL_TIMES = [
    None,
    *map(
        at,
        (
            "00:00",
            "10:45",
            "11:45",
            "11:44:59.999999",
            "11:50",
            "12:00",
            "12:00:00.000001",
            "12:02",
        ),
    ),
]
COORDINATES = [
    (0.0, 0.0),
    (0.0, 0.0),
    (90.0, 0.0),
    (-90.0, 0.0),
    (-17.0, 180.0),
    (52.25, 30.5),
    (None, 9.0),
    (None, None),
]
ALTITUDES = [None, -50.0, 0.0, 0.25, 300.0, 300.0, 499.75, 500.0, 9000.0, 99999.0]
TAXIING = {"on_ground": True, "velocity": 5.0}
EXTREME_VALUES = {
    "icao24": ["\N{AIRPLANE DEPARTURE}", " a00001", "a/b=c"],
    "callsign": ["\N{MATHEMATICAL BOLD CAPITAL A}BC1", "a\0b", "XAB\n"],
    "time_position": [-(2**63), 2**63 - 1, 2**53 + 1, -MAX_EPOCH_SECONDS],
    "longitude": [-180.0, 45.0],
    "ingestion_ts": [at("23:59:59.5", "1969-12-31"), at("10:00", "1900-03-01")],
}

# Deliberately corrupted or unusual documents.
EDGE_CASE_DOCUMENTS = [
    None,
    "",
    " \n",
    "{",
    '{"icao24": "a0"} {}',
    "[1]",
    '"text"',
    "null",
    "<html>503</html>",
    "{}",
]
EDGE_CASE_FIELDS = [
    {"icao24": None},
    {"icao24": ""},
    {"time_position": "soon"},
    {"time_position": "1706788000.9", "velocity": "fast"},
    {"ingestion_ts": "yesterday"},
    {"ingestion_ts": "2024-02-01T14:30:00+03:00"},
    {"ingestion_ts": "2024-02-30T00:00:00Z"},
    {
        "on_ground": None,
        "baro_altitude": "120",
        "latitude": 5,
        "longitude": 5,
        "unknown": [{"deep": 1}],
    },
]
EDGE_CASE_STATES = [
    None,
    [],
    7,
    "",
    {},
    [1],
    [["a1"], None],
    [["a1"], 5],
    [["a1"], ""],
    [{}, ["a1"]],
    [["a1", ["x"]]],
]
EDGE_CASE_ENVELOPES = [
    json.dumps({"states": states, "time": 0}) for states in EDGE_CASE_STATES
] + ['{"states": [["a1"]]']


def generate_tables(seed: int = 7) -> dict[str, list]:
    """Generate the rows of each input table, keyed by table name."""
    rng = Random(seed)
    flight_reports = [
        report
        for i in range(14)
        for report in _generate_daily_flights(rng, f"a{i:05x}")
    ]
    noise_reports = [
        _generate_random_report(rng, address)
        for address in [SHARED_ADDRESS] * 600 + ["a00001", "A00001", "", "b0"] * 15
    ]
    parked_reports = [
        _generate_random_report(rng, f"c{i:05x}")
        | {"latitude": 0.0, "longitude": 0.0, "ingestion_ts": at("11:58")}
        for i in range(30)
    ]
    taxiing_reports = [
        _generate_random_report(rng, f"e{i % 3:05x}")
        | {"latitude": -i / 300, "longitude": 20.0}
        | TAXIING
        for i in range(30)
    ]
    resent_reports = [
        row | {"velocity": 99.0, "ingestion_ts": rng.choice(POLL_TIMES)}
        for row in rng.sample(flight_reports, 80)
    ]
    states = [
        {"seq": seq} | row
        for seq, row in enumerate(
            flight_reports
            + noise_reports
            + parked_reports
            + taxiing_reports
            + resent_reports,
            start=-5,
        )
    ]
    stored_facts = [
        row | {"seq": row["seq"] - 10_000, "velocity": 1.0}
        for row in rng.sample(states, 300)
    ]
    states += rng.sample(states, 40) + [states[10]] * 150
    rng.shuffle(states)
    extreme_overrides = [
        {name: value} for name, values in EXTREME_VALUES.items() for value in values
    ]
    return {
        "flight_states": states
        + [
            flight_reports[7 * n] | override | {"seq": 2**62 + n}
            for n, override in enumerate(extreme_overrides)
        ],
        "approach_states": [
            row
            | {
                "squawk": SQUAWKS[row["seq"] % len(SQUAWKS)],
                "true_track": row["seq"] * 97.5 % 360,
            }
            for row in states
        ],
        "stored_facts": stored_facts + stored_facts[:20],
        "aircraft_dim": _generate_aircraft_history(rng),
        "state_messages": _make_messages(states[:300]),
        "feed_snapshots": _make_snapshots(states[:400]),
        "airports": AIRPORTS,
        "airlines": AIRLINES,
        "region_boxes": [
            (box.region, 10 * rank, *box[1:]) for rank, box in enumerate(WORLD_REGIONS)
        ][::-1],
    }


def write(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet, leaving those missing from ``tables`` empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_daily_flights(rng: Random, address: str) -> list[dict]:
    """Generate four trips of 14 points each, spanning from before midnight to around noon."""
    rows = []
    position_time = epoch_seconds("12:00") - rng.randrange(600)
    destination = rng.choice(AIRPORTS)
    for _ in range(4):
        origin = rng.choice(AIRPORTS)
        callsign = rng.choice(CALLSIGNS)
        longitude_delta = (origin[4] - destination[4] + 180) % 360 - 180
        for step in range(14):
            progress, on_ground = step / 13, step in (0, 13)
            altitude_factor = min(step, 13 - step)
            rows.append(
                {
                    "icao24": address,
                    "callsign": callsign,
                    "origin_country": "Freedonia",
                    "time_position": position_time,
                    "latitude": destination[3]
                    + progress * (origin[3] - destination[3])
                    + rng.uniform(-0.02, 0.02),
                    "longitude": (
                        destination[4]
                        + progress * longitude_delta
                        + rng.uniform(-0.02, 0.02)
                        + 180
                    )
                    % 360
                    - 180,
                    "baro_altitude": None if on_ground else 300.0 * altitude_factor**2,
                    "on_ground": on_ground,
                    "velocity": 40.0 * altitude_factor + rng.randrange(40) / 4,
                    "vertical_rate": step - 6.5,
                    "squawk": "0421",
                    "ingestion_ts": EPOCH
                    + timedelta(
                        seconds=position_time + rng.choice([2.5, 2.5, 2.5, 7, 60])
                    ),
                }
            )
            position_time -= rng.choice([60, 120, 120, 300, 300, 899, 900] * 4 + [901])
        position_time = position_time - rng.randrange(600, 20_000)
        destination = origin
    return rows


def _generate_random_report(rng: Random, address: str) -> dict:
    random_position = (rng.uniform(-90, 90), rng.uniform(-180, 180))
    latitude, longitude = rng.choice(
        [
            *COORDINATES,
            random_position,
            random_position,
            (rng.random() / 2, rng.random() / 2),
        ]
    )
    position_time = epoch_seconds("12:00") - rng.randrange(3 * 3600)
    return {
        "icao24": address,
        "callsign": rng.choice(CALLSIGNS),
        "origin_country": rng.choice(COUNTRIES),
        "time_position": rng.choice(POSITION_TIMES + [position_time] * 25),
        "latitude": latitude,
        "longitude": longitude,
        "baro_altitude": rng.choice(ALTITUDES),
        "on_ground": rng.random() < 0.1,
        "velocity": rng.choice(
            [None, 0.0, -1.0, 250.0, 250.0, rng.randrange(4000) / 4]
        ),
        "ingestion_ts": rng.choice(
            POLL_TIMES + [EPOCH + timedelta(seconds=position_time + 3)] * 12
        ),
    }


def _generate_aircraft_history(rng: Random) -> list[tuple]:
    start_times = [at("09:00") + timedelta(minutes=i) for i in range(150)]
    durations = [timedelta(minutes=minutes) for minutes in (0.5, 1, 9)]
    shared_address_versions = [
        version(
            SHARED_ADDRESS,
            rng.choice(CALLSIGNS[:3]),
            start,
            start + rng.choice(durations),
        )
        for start in start_times
    ]
    return shared_address_versions + [
        version(SHARED_ADDRESS, None, at("00:00", "2020-01-01")),
        version("a00000", "XAB1", at("01:00")),
        version("a00000", "XAB22", at("02:00"), country="Sylvania"),
        version("a00001", "", at("00:00", "2024-01-01"), at("03:00")),
        version("a00002", None, at("12:00"), country=None),
        version("d00000", "UNL5", at("05:00"), at("04:00")),
        version("d00001", "GONE1", at("05:00")),
        *(
            version(f"a{i:05x}", rng.choice(CALLSIGNS), at("06:00", "2024-01-31"))
            for i in range(3, 11)
        ),
    ]


def _make_messages(states: list[dict]) -> list[tuple]:
    reports = [
        {name: row.get(name) for name in schemas.REPORT_SCHEMA} for row in states
    ]
    reports += [reports[0] | override for override in EDGE_CASE_FIELDS]
    payloads = [
        json.dumps(report, default=lambda ts: ts.isoformat()) for report in reports
    ] + EDGE_CASE_DOCUMENTS
    start_time = at("08:00", "2024-01-31")
    return [
        (offset, None, payload, start_time + timedelta(minutes=2 * offset))
        for offset, payload in enumerate(payloads)
    ]


def _make_snapshots(states: list[dict]) -> list[tuple]:
    vectors = [
        [row.get(name) for name in schemas.STATE_VECTOR_SCHEMA] for row in states
    ]
    oversized_vector = [*vectors[0][:12], [7, 9], 1.5, "0007", True, 2, "?"]
    edge_case_vectors = [
        [],
        ["a00003", "        ", None, 1706788000.0],
        oversized_vector,
    ]
    batches = [vectors[start : start + 50] for start in range(0, len(vectors), 40)] + [
        edge_case_vectors
    ]
    bodies = [json.dumps({"time": 0, "states": batch}) for batch in batches]
    bodies += [bodies[0], bodies[0][:-9], *EDGE_CASE_DOCUMENTS, *EDGE_CASE_ENVELOPES]
    return [
        (i, at("10:58") + timedelta(minutes=i // 2), body)
        for i, body in enumerate(bodies)
    ]
