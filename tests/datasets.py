"""Synthetic test tables. Much of their text is deliberately malformed."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokehouse.schema import (
    COORDINATE_COLUMNS,
    FACT_COLUMNS,
    TIME_COLUMNS,
    TRIP_COLUMNS,
)

_LINE_COLUMNS = ("file_path", "line_no", "line_text")
COLUMNS = {
    "raw_trips": ("row_seq", "source_file", *TRIP_COLUMNS),
    "trips": FACT_COLUMNS,
    "stations": ("station_id", "station_name", "lat", "lng"),
    "members": ("member_casual", "member_type_id"),
    "rideable": ("rideable_type", "ride_type_id"),
    "slicer_choices": (
        "choice_id",
        "view_types",
        "member_casual",
        "rideable_type",
        "weekday_num",
        "start_hour",
    ),
    "dock_counts": ("count_id", "station_id", "counted_at", "docks", "bikes"),
    "inbox_lines": _LINE_COLUMNS,
    "export_fact_lines": _LINE_COLUMNS,
    "export_dim_lines": _LINE_COLUMNS,
}
_TYPES = {
    **dict.fromkeys(("row_seq", "line_no", "choice_id", "count_id"), pa.int64()),
    **dict.fromkeys(("rideable_type_id", "member_type_id", "ride_type_id"), pa.int64()),
    **dict.fromkeys(("weekday_num", "start_hour", "docks", "bikes"), pa.int32()),
    **dict.fromkeys((*TIME_COLUMNS, "counted_at"), pa.timestamp("us")),
    **dict.fromkeys(COORDINATE_COLUMNS, pa.float64()),
    **dict.fromkeys(("lat", "lng"), pa.decimal128(9, 4)),
    "view_types": pa.list_(pa.string()),
}

TRIP_HEADER = ",".join(TRIP_COLUMNS)
FACT_HEADER = ",".join(FACT_COLUMNS)


def build_arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = pa.schema(
        (column, _TYPES.get(column, pa.string())) for column in COLUMNS[name]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(COLUMNS[name], row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every table as Parquet; those missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True)
    for name in COLUMNS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def files_to_line_rows(files: dict[str, list[str | None]]) -> list[tuple]:
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines or [None], 1)
    ]


def format_csv_line(values, quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


# Timestamps near a DST gap, a DST overlap, month ends, a leap day and the Unix epoch.
_BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 2, 29, 23, 58),
    datetime(2024, 3, 31, 23, 59),
    datetime(1969, 12, 31, 23, 58),
    *(datetime(2024, 2, 3) + timedelta(weeks=week) for week in range(14)),
]
_OFFSETS_S = [0, 0, 0.9, 60, 120, 900, 900.000001, 1800, 3600, 86_400, 86_399.5]
_DURATIONS_S = [
    -30,
    0,
    59,
    59.2,
    60,
    60,
    120,
    120,
    300.5,
    900,
    1800,
    86_400,
    86_400.05,
    86_401,
    500_000,
]
_DIRTY_ID_FORMATS = [
    "{}",
    "{}",
    "{}",
    "{}.0",
    "{}.00__",
    " {}\t",
    "\u00a0{}_",
    "{}_.0",
    "{}.0.0",
    "{}.0.0.0",
    "{} _",
    "{}0",
]
_MISSING_ID_VALUES = [
    None,
    None,
    None,
    "",
    "nan",
    "None",
    "___",
    "nan.0",
    "nan_.0",
    "NaN",
    "-1",
]
_NAMES = [
    "Alder",
    "alder",
    "Alder ",
    'Birch "Old" Yard',
    "Cedar, North",
    "Élm",
    "E\u0301lm",
    "\uff21",
    "\U0001f6b2",
]
_EDGE_CASE_COORDINATES = [
    (None, None),
    (math.nan, math.nan),
    (None, 7),
    (0.0, 0.0),
    (-0.0, 0.0),
    (91, 7),
    (-45, -173),
]


def _generate_stations(rng: random.Random) -> list[tuple]:
    stations = [
        (
            f"{50 + i}.{i % 12:02d}",
            f"Dock {i % 26}",
            45 + rng.randrange(40) / 1e4,
            7 + rng.randrange(6) / 1e3,
        )
        for i in range(30)
    ]
    stations += [
        (f"N{i}", name, 45.01, 7.01 + i // 2 / 1e3) for i, name in enumerate(_NAMES)
    ]
    stations += [
        ("0813", "East", 10.0, 179.9998),
        ("813", "West", 10.0, -179.9998),
        ("P", "Pole", 89.9999, 20.0),
    ]
    return [
        (station_id, name, round(lat, 4), round(lng, 4))
        for station_id, name, lat, lng in stations
    ]


def _maybe_replace(rng: random.Random, probability: float, value, *replacements):
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_trip_times(rng: random.Random) -> dict:
    started_at = rng.choice(_BASE_TIMESTAMPS) + timedelta(
        seconds=rng.choice(_OFFSETS_S)
    )
    ended_at = started_at + timedelta(seconds=rng.choice(_DURATIONS_S))
    return {
        "started_at": _maybe_replace(rng, 0.04, started_at, None),
        "ended_at": _maybe_replace(rng, 0.04, ended_at, None),
    }


def _pick_station(rng: random.Random, stations: list[tuple]) -> tuple:
    return (
        stations[0]
        if rng.random() < 1 / 3
        else stations[int(len(stations) * rng.random() ** 1.5)]
    )


def _generate_raw_trip(
    rng: random.Random, stations: list[tuple], ride_id: str | None
) -> dict:
    trip = {
        "ride_id": ride_id,
        "rideable_type": rng.choice(
            ["classic_bike", "electric_bike", "electric_bike", "cargo_bike", "", None]
        ),
        "member_casual": rng.choice(
            ["casual", "member", "member", "member", "Member", "member ", None]
        ),
    }
    for side in ("start", "end"):
        station_id, name, lat, lng = _pick_station(rng, stations)
        station_id = _maybe_replace(
            rng,
            0.15,
            rng.choice(_DIRTY_ID_FORMATS).format(station_id),
            *_MISSING_ID_VALUES,
        )
        name = _maybe_replace(rng, 0.1, name, None, None, None, "", name.upper())
        station_id, name = _maybe_replace(rng, 0.2, (station_id, name), (None, None))
        lat += rng.choice([0, 0, 0, 0.00005, -0.00015, 0.0004, rng.gauss(0, 0.001)])
        lat, lng = _maybe_replace(
            rng, 0.12, (round(lat, 7), lng), *_EDGE_CASE_COORDINATES
        )
        trip |= {
            f"{side}_station_id": station_id,
            f"{side}_station_name": name,
            f"{side}_lat": lat,
            f"{side}_lng": lng,
        }
    return trip | _generate_trip_times(rng)


def _generate_landing_files(
    rng: random.Random, stations: list[tuple]
) -> dict[str, list]:
    def generate_csv_lines(
        prefix: str, count: int, columns=TRIP_COLUMNS, quoting=csv.QUOTE_MINIMAL
    ) -> list[str]:
        trips = [
            {"note": 'a, "b" ' * 2000}
            | _generate_raw_trip(rng, stations, f"{prefix}{i}")
            for i in range(count)
        ]
        return [
            format_csv_line(columns, quoting),
            *(
                format_csv_line([trip[name] for name in columns], quoting)
                for trip in trips
            ),
        ]

    edited_lines = generate_csv_lines("e", 20)
    return {
        "data/a.csv": generate_csv_lines("a", 80),
        "data/B [2] {x} 100%+.csv": generate_csv_lines(
            "b", 40, TRIP_COLUMNS[::-1], csv.QUOTE_ALL
        ),
        "data/_c.csv": generate_csv_lines("c", 10, ("note", *TRIP_COLUMNS, "ride_id")),
        "data/d.csv": [
            ("" if i else "\ufeff") + line + "\r"
            for i, line in enumerate(generate_csv_lines("d", 20))
        ],
        "data/é (edited).csv": [
            "",
            " \t",
            None,
            *edited_lines[:10],
            "\r",
            "\u00a0",
            'short,NA,2024-01-01 00:00:00,"null",#N/A N/A,50.00,Dock 1',
            "#long,,,,Dock\r2,52.02,Dock 3,<NA>,north,inf,1e1,7d,casual,surplus,fields",
            ",,,,,,,,,,,,",
            ",,,,,,,,,,,,",
            *edited_lines[10:],
        ],
        "data/header_only.csv": [TRIP_HEADER],
        "data/zero.csv": [],
        "data/blank.csv": ["", " "],
        "data/upper.csv": [TRIP_HEADER.upper(), "1,2"],
        "data/short.csv": [TRIP_HEADER.replace("end_lng", ", end_lng"), TRIP_HEADER],
        "data/other.CSV": generate_csv_lines("o", 2),
        "data/notes.txt": ["notes"],
        "data/folder.csv/inner.csv": generate_csv_lines("i", 2),
        "data/resent/r.csv": [
            *generate_csv_lines("r", 10),
            *generate_csv_lines("r", 10)[1:],
            "late,,2024-02-30 00:00:00,noon,A,1,B,2",
        ],
        "old/legacy.csv": ["tripduration,starttime", "1,2"],
    }


def _build_fact_files() -> dict[str, list]:
    valid_fields = [
        "r1",
        "0",
        "1",
        "2024-03-10 02:30:00",
        "2024-03-10 02:40:00.123456",
        "5329.10",
        "-1",
    ]
    invalid_values = {
        0: ["x" * 51, '"open', "a,b"],
        1: ["1.0", " 1", '""', "2147483648"],
        2: ["one", "\u0661"],
        3: [
            "2023-02-29 00:00:00",
            "2024-01-01",
            "2024-01-01T00:00:00",
            "2024-01-01 24:00:00",
            "0000-01-01 00:00:00",
        ],
        4: [
            "2024-01-01 00:00:00.1234567",
            "2024-01-01 00:00:60",
            "2024-01-01 00:00:00Z",
            '""',
        ],
        5: ["x" * 20 + " "],
        6: ["x" * 21],
    }
    valid_line = ",".join(valid_fields)
    invalid_lines = [
        ",".join([*valid_fields[:index], value, *valid_fields[index + 1 :]])
        for index in invalid_values
        for value in invalid_values[index]
    ]
    return {
        "cleaned_df.csv": [
            None,
            FACT_HEADER,
            valid_line,
            None,
            valid_line,
            valid_line + "\r",
        ],
        "cleaned_df_sparse.csv": [
            FACT_HEADER,
            ",,,,,,",
            '"",+007,-2147483648,,," a ",""',
        ],
        "cleaned_df [quoted].csv": [
            "",
            format_csv_line(
                ['a "b", c', *valid_fields[1:6], "\U0001f6b2" * 20], csv.QUOTE_ALL
            ),
        ],
        "cleaned_df_headless.csv": [valid_line, valid_line],
        "cleaned_df_parts/1.csv": [FACT_HEADER, valid_line],
        "cleaned_df_header_only.csv": [FACT_HEADER],
        "cleaned_df_zero.csv": [],
        "cleaned_df_bad.csv": [
            FACT_HEADER,
            valid_line,
            *invalid_lines,
            invalid_lines[0],
        ],
        "cleaned_df_blank_line.csv": [FACT_HEADER, valid_line, ""],
        "Cleaned_df.csv": [FACT_HEADER, "bad"],
        "cleaned_df.csv.bak": [FACT_HEADER, valid_line],
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate low-cardinality, skewed tables (one station has a third of the trips) to force ties and duplicates."""
    rng = random.Random(seed)
    all_stations = _generate_stations(rng)
    edge_case_ride_ids = (None, "", "r1", "t2", "x" * 51)
    raw_trips = [
        _generate_raw_trip(
            rng, all_stations, _maybe_replace(rng, 0.1, f"r{i}", *edge_case_ride_ids)
        )
        for i in range(700)
    ]
    raw_trips += rng.sample(raw_trips, 40)
    raw_trips = [
        trip | {"row_seq": 3 * i - 50, "source_file": f"{int(math.sqrt(i) / 5)}.csv"}
        for i, trip in enumerate(raw_trips)
    ]
    trips = [
        {
            "ride_id": _maybe_replace(
                rng,
                0.1,
                f"t{i}",
                *edge_case_ride_ids,
                "#a",
                ' a,"b"',
                f"a\n{FACT_HEADER}\n\r",
            ),
            "rideable_type_id": rng.choice([0, 0, 1, 1, 9, None]),
            "member_type_id": rng.choice([0, 0, 1, 1, 1, 2, 9, None]),
            "start_station_id": _maybe_replace(
                rng, 0.08, _pick_station(rng, all_stations)[0], "-1", "-1", "orphan", ""
            ),
            "end_station_id": _maybe_replace(
                rng, 0.08, _pick_station(rng, all_stations)[0], "-1", "-1", "lost"
            ),
        }
        | _generate_trip_times(rng)
        for i in range(900)
    ]
    trips += rng.sample(trips, 60)
    stations = [
        (*station[:2], Decimal(str(station[2])), Decimal(str(station[3])))
        for station in all_stations[:3] + all_stations[5:]
    ]
    stations += [
        ("U1", "Unused", None, None),
        ("U2", "Dock 1", Decimal(0), Decimal(0)),
        ("U3", "", None, Decimal(7)),
    ]
    view_types = [
        None,
        [],
        ["Top 10 Busy"],
        ["Top 10 Busy", None, "Top 10 Busy"],
        ["Bottom 10 Busy"],
        ["top 10 busy"],
    ]
    view_types += [["Top 10 Busy", "Bottom 10 Busy"], [None]]
    filter_values = (["member", "casual", "nobody"], ["classic_bike"], [6, 7], [0, 2])
    slicer_choices = [
        (
            i,
            view_types[i % len(view_types)],
            *(_maybe_replace(rng, 0.3, None, *values) for values in filter_values),
        )
        for i in range(24)
    ]
    dimension_files = {
        "member_df.csv": [
            "a,b",
            "member,+01\r",
            '"staff, ""on"" duty",2',
            '"",',
            "member,1",
        ],
        "rideable_df.csv": ["label,id", "classic_bike,0", "electric_bike,1.0"],
        "stations_df.csv": [
            "h",
            "0813, Alder ,45.00005,-7.00005",
            "2,,,",
            "3,Cedar,0,99999.99994",
        ],
        "other.csv": ["a", "b"],
    }
    dock_counts = [
        (
            i,
            trip["start_station_id"],
            trip["started_at"],
            rng.choice([0, 1, 2, 3, None]),
            rng.randrange(-1, 3),
        )
        for i, trip in enumerate(rng.choices(trips[:150], k=200))
    ]
    tables = {
        "raw_trips": raw_trips,
        "trips": trips,
        "stations": stations,
        "members": [("casual", 0), ("member", 1), ("Member", 2)],
        "rideable": [("classic_bike", 0), ("electric_bike", 1), ("tandem_bike", 5)],
        "slicer_choices": slicer_choices,
        "inbox_lines": files_to_line_rows(_generate_landing_files(rng, all_stations)),
        "export_fact_lines": files_to_line_rows(_build_fact_files()),
        "export_dim_lines": files_to_line_rows(dimension_files),
        "dock_counts": dock_counts,
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
