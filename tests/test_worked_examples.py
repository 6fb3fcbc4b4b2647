"""Check query results and schemas against hand-computed expectations on small synthetic datasets."""

import csv
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spokehouse.operators.usage import compute_measures_by
from spokehouse.queries.registry import discover_queries
from spokehouse.schema import COORDINATE_COLUMNS, TIME_COLUMNS
from tests import golden
from tests.datasets import FACT_HEADER, TRIP_HEADER, files_to_line_rows, write_tables
from tests.result_schemas import RESULT_SCHEMAS
from tests.support import assert_rows, table

MON, SUN = date(2024, 1, 29), date(2024, 2, 4)
JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
ALL = "All Stations"
TOP = "Top 10 Busy"
BOTTOM = "Bottom 10 Busy"


def at(day: date, *time_parts: int) -> datetime:
    return datetime.combine(day, time(*time_parts))


# Two station IDs share a name, one station is unused, and Monday and Sunday tie for the largest duration gap.
WAREHOUSE_TABLES = {
    "members": [("casual", 0), ("member", 1)],
    "rideable": [("classic", 0), ("tandem", 5)],
    "stations": [
        ("A", "Alder", 45, 7),
        ("A2", "Alder", None, None),
        ("B", "Birch", 46, 7),
        ("U", "Unused", 0, 0),
    ],
    "trips": [
        ("t1", 0, 1, at(MON, 8), at(MON, 8, 10), "A", "B"),
        ("t2", 0, 0, at(MON, 8, 5), at(MON, 8, 25), "A2", "B"),
        ("t3", 0, 1, at(SUN, 10), at(SUN, 10, 20), "B", "A"),
        ("t4", 0, 0, at(SUN, 10), at(SUN, 10, 30), "A", "A"),
        ("t5", 9, None, at(SUN, 11), at(SUN, 11, 0, 30), "-1", "X"),
    ],
    "slicer_choices": [
        {"choice_id": 1},
        {"choice_id": 2, "member_casual": "member"},
        {"choice_id": 3, "weekday_num": 7},
        {"choice_id": 4, "rideable_type": "tandem"},
    ],
}
# Each key is a query name, optionally followed by a SQL predicate that filters the rows to compare.
WAREHOUSE_EXPECTED = {
    "refresh_trip_model ride_id IN ('t2', 't5')": [
        (
            "t2",
            "casual",
            "classic",
            at(MON, 8, 5),
            at(MON, 8, 25),
            "A2",
            "Alder",
            "B",
            "Birch",
            8,
            "Monday",
            1,
            20.0,
        ),
        (
            "t5",
            None,
            None,
            at(SUN, 11),
            at(SUN, 11, 0, 30),
            "-1",
            None,
            "X",
            None,
            11,
            "Sunday",
            7,
            None,
        ),
    ],
    "usage_dashboard rolled_up IN (7, 15)": [
        (15, None, None, None, None, 5, 20.0, 0.4),
        (7, "member", None, None, None, 2, 15.0, 1.0),
        (7, "casual", None, None, None, 2, 25.0, 0.0),
        (7, None, None, None, None, 1, None, 0.0),
    ],
    "key_findings_report": [
        (5, 2, 15.0, 25.0, 2 / 3, "Monday", 10.0, "Alder", 3, 0.6, 4, 0.6)
    ],
    "headline_measures": [(5, 4, 20.0, 0.4, 0.4)],
    "slicer_card_measures": [
        (1, 5, 20.0, 2, 0.4),
        (2, 2, 15.0, 0, 0.0),
        (3, 3, 25.0, 1, 1 / 3),
        (4, 0, None, 0, 0.0),
    ],
    "rides_by_rider_type": [
        ("member", 2, 0.4, 15.0, 0.0),
        ("casual", 2, 0.4, 25.0, 2 / 3),
        (None, 1, 0.2, None, None),
    ],
    "rides_by_hour": [(8, 2, 15.0, 0.5), (10, 2, 25.0, 0.5), (11, 1, None, 0.0)],
    "weekday_duration_gap": [
        (1, "Monday", 20.0, 10.0, 10.0, True),
        (7, "Sunday", 30.0, 20.0, 10.0, True),
    ],
    "weekday_minutes_share": [
        (1, "member", "Monday", 10.0, 1 / 3, 1 / 8),
        (1, "casual", "Monday", 20.0, 2 / 3, 2 / 8),
        (7, "member", "Sunday", 20.0, 2 / 5, 2 / 8),
        (7, "casual", "Sunday", 30.0, 3 / 5, 3 / 8),
    ],
    "peak_hours member_casual = 'member' AND start_hour = 8": [
        ("member", "workday", 8, 1, 1.0, 1),
        ("member", "weekend", 8, 0, 0.0, 2),
    ],
    "daily_ridership_trend member_casual = 'member'": [
        ("member", MON, 1, 1 / 7, None, 1),
        ("member", SUN, 1, 2 / 7, None, 1),
    ],
    "duration_percentiles": [
        ("member", "classic", 2, 12.5, 15.0, 17.5, 19.0, 19.9),
        ("casual", "classic", 2, 22.5, 25.0, 27.5, 29.0, 29.9),
    ],
    "station_ride_share": [
        ("Alder", 3, 0.6, 0.6),
        ("Birch", 1, 0.2, 1.0),
        (None, 1, 0.2, 1.0),
    ],
    "network_size_and_spread": [
        ("start", 4, 3, 2, 3, 1, 2.0),
        ("end", 4, 3, 2, 2, 2, 2.0),
    ],
    "monthly_station_rank_moves": [
        (JAN, "Alder", 2, 1, None, None, True),
        (FEB, "Alder", 1, 1, 1, 0, False),
        (FEB, "Birch", 1, 1, None, None, True),
    ],
    "weekend_pass_targets": [("Alder", 1, 30.0, 1.0, 1.0, 1)],
    "duplicate_station_names": [
        ("A", "Alder", Decimal(45), Decimal(7), 2, 2, 3),
        ("A2", "Alder", None, None, 2, 1, 3),
    ],
    "unknown_station_rate": [(1, 10.0)],
    "warehouse_integrity_audit": [
        ("rideable_type_id", 0, 0, 4, 1, 1, 1, 0.0),
        ("member_type_id", 1, 0, 4, 0, 0, 0, 0.0),
        ("start_station_id", 0, 1, 4, 0, 0, 1, 20.0),
        ("end_station_id", 0, 0, 4, 1, 1, 2, 0.0),
    ],
    "duration_outlier_audit": [
        ("member", "classic", "valid", 2, 1.0, 1800, 0),
        ("casual", "classic", "valid", 2, 1.0, 3000, 1),
        (None, None, "too_short", 1, 1.0, 30, 0),
    ],
    "station_flow_matrix": [
        ("A", "B", "Alder", "Birch", 1, 10.0, 1, 0.5),
        ("A", "A", "Alder", "Alder", 1, 30.0, 1, 0.5),
        ("A2", "B", "Alder", "Birch", 1, 20.0, 0, 1.0),
        ("B", "A", "Birch", "Alder", 1, 20.0, 1, 1.0),
    ],
    "top_routes": [
        ("member", "workday", 1, "A", "B", 1),
        ("casual", "workday", 1, "A2", "B", 1),
        ("member", "weekend", 1, "B", "A", 1),
    ],
    "station_hourly_net_flow day_type = 'weekend'": [
        ("A", "weekend", 10, 1, 2, 1),
        ("B", "weekend", 10, 1, 0, -1),
        ("X", "weekend", 11, 0, 1, 1),
    ],
    "daily_dock_out_exposure station_id = 'A'": [
        ("A", MON, 1, 0, -1, at(MON, 8)),
        ("A", SUN, 1, 1, 1, at(SUN, 10)),
    ],
    "peak_bikes_in_use": [
        ("classic", MON, 2, at(MON, 8, 5)),
        ("classic", SUN, 2, at(SUN, 10)),
    ],
    "station_idle_gaps": [("A", at(MON, 8), at(SUN, 10), 146.0, 0)],
    "stream_hourly_measures": [
        (at(MON, 8), 2, 15.0, 0.5),
        (at(SUN, 10), 2, 25.0, 0.5),
        (at(SUN, 11), 1, None, 0.0),
    ],
    "export_star_files record_text RLIKE '^(A|t5)'": [
        ("stations", "A,Alder,45.0000,7.0000"),
        ("stations", "A2,Alder,,"),
        ("trips", "t5,9,,2024-02-04 11:00:00.000000,2024-02-04 11:00:30.000000,-1,X"),
    ],
}

# Departure counts range from 0 to 13: the null station name has the most, and two stations tie for rank 10.
DEPARTURE_COUNTS = {f"S{rides}": rides for rides in range(13)} | {"Tie": 4, None: 13}
RANKED_STATIONS = [
    (name, rides, 14 - rides, rides + 1) for name, rides in DEPARTURE_COUNTS.items()
]
STATIONS_BY_SELECTION = {
    ALL: RANKED_STATIONS,
    TOP: [row for row in RANKED_STATIONS if row[1] >= 4],
    BOTTOM: [row for row in RANKED_STATIONS if row[1] <= 9],
}
SELECTIONS = [
    ([TOP, None, TOP], TOP),
    ([BOTTOM], BOTTOM),
    ([TOP, BOTTOM], ALL),
    (["top 10 busy"], ALL),
    (None, ALL),
]
RANKING_TABLES = {
    "stations": [(name, name, None, None) for name in DEPARTURE_COUNTS if name],
    "trips": [
        (
            None,
            None,
            None,
            at(MON) - timedelta(weeks=max(3 - rides, 0)),
            None,
            name or "-1",
            "-1",
        )
        for name, rides in DEPARTURE_COUNTS.items()
        for _ in range(rides)
    ],
    "slicer_choices": [
        {"choice_id": choice_id, "view_types": views}
        for choice_id, (views, _) in enumerate(SELECTIONS)
    ],
}
RANKING_EXPECTED = {
    "top_stations": STATIONS_BY_SELECTION[TOP],
    "bottom_stations": STATIONS_BY_SELECTION[BOTTOM],
    "operations_dashboard side = 'start'": [
        (view, "start", *row)
        for view, rows in STATIONS_BY_SELECTION.items()
        for row in rows
    ],
    "sliced_station_views": [
        (choice_id, row[0], view, *row[1:])
        for choice_id, (_, view) in enumerate(SELECTIONS)
        for row in STATIONS_BY_SELECTION[view]
    ],
    "stream_station_leaderboard": [
        (name, rides, rides / 95, rank)
        for name, rides, rank, _ in STATIONS_BY_SELECTION[TOP]
    ],
    "station_demand_surges": [
        (name, MON, n, 0.0, float(n))
        for name, n in DEPARTURE_COUNTS.items()
        if name and n >= 3
    ],
}


def parse_golden_raw_trips() -> list[dict]:
    parsers = dict.fromkeys(COORDINATE_COLUMNS, float) | dict.fromkeys(
        TIME_COLUMNS, datetime.fromisoformat
    )
    return [
        {"row_seq": row_seq, "source_file": "a" if row_seq <= 4 else "b"}
        | {
            column: parsers.get(column, str)(value) if value else None
            for column, value in record.items()
        }
        for row_seq, record in enumerate(csv.DictReader(golden.LINES), 1)
    ]


RAW_TRIPS = parse_golden_raw_trips()
GOLDEN_BYTES = sum(len(line) + 1 for line in golden.LINES)
STATION_OBSERVATIONS = [
    ("start", 1),
    ("start", 4),
    ("start", 5),
    ("start", 6),
    ("end", 6),
]
STATION_DIMENSION = [
    (*station, *observation)
    for station, observation in zip(golden.STATIONS, STATION_OBSERVATIONS, strict=True)
]
INGESTION_TABLES = {
    "raw_trips": RAW_TRIPS,
    "members": [("casual", 0), ("member", 1)],
    "rideable": [("classic_bike", 0)],
    "stations": [
        ("A1", "Alder", Decimal("40.71"), Decimal("-74.01")),
        ("B2", "Old Birch", Decimal("40.72"), Decimal("-74.02")),
        ("Z", "Zelkova", None, None),
    ],
    "inbox_lines": files_to_line_rows(
        {
            "data/a.csv": golden.LINES,
            "data/b.csv": [TRIP_HEADER.replace("end_lat", "End_Lat")],
            "data/c.csv": [" ", '"x,y",z'],
            "data/empty.csv": [],
            "data/resent/a.csv": golden.LINES + golden.LINES[1:3],
        }
    ),
    "export_dim_lines": files_to_line_rows(
        {
            "member_df.csv": ["label,id", "member,+01\r"],
            "rideable_df.csv": ["label,id", "classic,0", "tandem,1.0"],
            "stations_df.csv": ["id,name,lat,lng", "0813, Alder,45.00005,-7.00005"],
        }
    ),
    "export_fact_lines": files_to_line_rows(
        {
            "cleaned_df.csv": [FACT_HEADER, *['"",,,,,A,B'] * 2],
            "cleaned_df2.csv": [FACT_HEADER, "r,1.0,,noon,,,", "r"],
        }
    ),
}
INGESTION_EXPECTED = {
    "category_dimensions": [
        ("members", "member", 0, 1, 4),
        ("members", "casual", 1, 2, 4),
        ("rideable", "electric_bike", 0, 1, 3),
        ("rideable", "classic_bike", 1, 2, 3),
        ("rideable", "cargo_bike", 2, 3, 1),
    ],
    "encode_categories row_seq IN (2, 3, 8)": [
        (2, "r02", 1, 1),
        (3, "r03", 2, 0),
        (8, "r08", None, 0),
    ],
    "drop_stationless_trips": [
        tuple(trip.values()) for trip in RAW_TRIPS if trip["ride_id"] != "r03"
    ],
    "row_drop_metrics": [(8, 7, 1, 12.5)],
    "stationless_trips": [(3, "a", "r03", "end")],
    "recover_start_stations": [(2, "Alder", "A1", 1), (8, None, None, None)],
    "recover_end_names": [
        (2, "200.0", "Birch", 1),
        (5, None, None, None),
        (8, None, None, None),
    ],
    "normalize_station_ids raw_id <> station_id": [
        ("200.0", "200", "200", 2),
        ("C3__", "C3", "C3", 1),
    ],
    "station_observations station_id = 'A1'": [
        ("start", "Alder", "A1", 40.71, -74.01, 1, 1),
        ("end", "Alder", "A1", 40.71, -74.01, 7, 1),
    ],
    "station_dimension": STATION_DIMENSION,
    "stations_by_id": [*STATION_DIMENSION, ("200", "Birch", 40.72, -74.02, "end", 1)],
    "station_id_by_name": [
        ("Alder", "A9"),
        ("Birch", "B2"),
        ("Cedar", "C3"),
        ("Dogwood", "D4"),
    ],
    "station_id_by_coords lat > 40.72": [(40.73, -74.03, "D4"), (40.75, -74.05, "A9")],
    "merged_station_ids": [("200", "B2", "Birch", 2)],
    "station_id_provenance": [
        ("start", "coordinates", 3, 1, 0, 0),
        ("start", "own_id", 3, 0, 0, 0),
        ("start", "none", 1, 0, 1, 0),
        ("end", "coordinates", 3, 0, 0, 0),
        ("end", "own_id", 2, 0, 0, 2),
        ("end", "name", 1, 0, 0, 0),
        ("end", "none", 1, 0, 1, 0),
    ],
    "coordinate_override_conflicts": [("C3", "D4", 1, 0, 7)],
    "delivery_quality_report": [
        ("a", 4, 1, 25.0, 37.5, 1, 0, JAN, 0),
        ("b", 4, 0, 0.0, 37.5, 1, 0, JAN, 0),
    ],
    "raw_column_profile column_name IN ('rideable_type', 'end_lat')": [
        ("rideable_type", 1, 3, 13, 0),
        ("end_lat", 1, 6, None, None),
    ],
    "station_identity_groups group_ids > 1": [
        ("A1", 3, "A1", 2, 1),
        ("A9", 1, "A1", 2, 1),
        ("200", 2, "200", 2, 1),
        ("B2", 1, "200", 2, 1),
    ],
    "station_coordinate_drift station_id IN ('A1', '200')": [
        ("A1", 3, 40.71, -74.01, 0, 0.0),
        ("200", 2, 40.72003, -74.02003, 0, None),
    ],
    "snap_to_nearest_station": [
        (2, "start", "A1", 0.0, 1),
        (5, "end", None, None, 0),
        (8, "start", None, None, 0),
        (8, "end", "B2", 0.0, 1),
    ],
    "upsert_stations station_id IN ('A1', 'B2', 'C3', 'Z')": [
        ("A1", "Alder", 40.71, -74.01, "unchanged"),
        ("B2", "Birch", 40.72, -74.02, "updated"),
        ("C3", "Cedar", 40.73, -74.03, "inserted"),
        ("Z", "Zelkova", None, None, "unseen"),
    ],
    "extend_category_dimensions dimension = 'rideable'": [
        ("rideable", "classic_bike", 0, False),
        ("rideable", "electric_bike", 1, True),
        ("rideable", "cargo_bike", 2, True),
    ],
    "merge_daily_measures day(ride_date) = 7": [
        (date(2024, 1, 7), "casual", "electric_bike", 1, 0, None, 1),
        (date(2024, 1, 7), "casual", "classic_bike", 1, 1, 20.0, 1),
        (date(2024, 1, 7), "member", None, 1, 1, 5.0, 1),
    ],
    "stream_trip_facts row_seq IN (3, 4, 8)": [
        (
            4,
            "r04",
            0,
            1,
            RAW_TRIPS[3]["started_at"],
            RAW_TRIPS[3]["ended_at"],
            "C3",
            "A1",
        ),
        (
            8,
            "r08",
            None,
            1,
            RAW_TRIPS[7]["started_at"],
            RAW_TRIPS[7]["ended_at"],
            "-1",
            "B2",
        ),
    ],
    "stream_station_registry station_id = 'A1'": [
        ("A1", "Alder", "Alder", 3, at(JAN, 8), RAW_TRIPS[6]["ended_at"], False)
    ],
    "validate_trip_folder": [
        ("a.csv", 1, GOLDEN_BYTES, 0.0, 8),
        ("TOTAL", 1, GOLDEN_BYTES, 0.0, 8),
    ],
    "header_contract_report": [
        ("data/a.csv", "valid", "", 0),
        ("data/b.csv", "missing_columns", "end_lat", 1),
        ("data/c.csv", "missing_columns", ",".join(sorted(TRIP_HEADER.split(","))), 2),
        ("data/empty.csv", "empty", None, None),
        ("data/resent/a.csv", "ignored", None, None),
    ],
    "scan_trip_files": [
        ("a.csv", trip["row_seq"], *list(trip.values())[2:]) for trip in RAW_TRIPS
    ],
    "stream_trip_files": [("a.csv", 8, 1, 4, at(JAN, 8), RAW_TRIPS[7]["started_at"])],
    "cleaning_run_summary": [
        ("data", "written", 1, 8, 1, 7, 12.5, 5, 100 / 7),
        ("data/resent", "repeated_ride_ids", 1, 10, 1, 9, 10.0, None, None),
        ("old", "no_valid_files", 0, 0, 0, 0, 0.0, None, None),
    ],
    "reload_dimensions": [
        ("members", "1", "member", None, None),
        ("stations", "0813", " Alder", Decimal("45.0001"), Decimal("-7.0001")),
    ],
    "reload_warehouse": [("", None, None, None, None, "A", "B")] * 2,
    "fact_load_rejects": [
        ("cleaned_df2.csv", 2, "r,1.0,,noon,,,", "bad_integer", "rideable_type_id"),
        ("cleaned_df2.csv", 3, "r", "field_count", None),
    ],
    "resume_fact_load": [
        ("cleaned_df.csv", "loaded", 2, 2),
        ("cleaned_df2.csv", "rejected", 2, 0),
    ],
}

# One ride 0.1 degrees due north: delivered twice, then corrected to a duration that implies an impossible speed.
TRIP_COORDINATES = (10.0005, 20.0005, 10.1005, 20.0005)
TRIP_DISTANCE_KM = 6371 * math.pi / 1800
ORIGINAL_TRIP = (
    "r",
    None,
    at(MON, 10),
    at(MON, 11),
    "Old",
    "S",
    None,
    None,
    *TRIP_COORDINATES,
    None,
)
CORRECTED_TRIP = (
    "r",
    None,
    at(SUN, 10),
    at(SUN, 10, 1),
    "New",
    "S",
    None,
    None,
    *TRIP_COORDINATES,
    None,
)
DUPLICATE_RIDE_TABLES = {
    "raw_trips": [
        (1, "a", *ORIGINAL_TRIP),
        (2, "b", *ORIGINAL_TRIP),
        (3, "b", *CORRECTED_TRIP),
    ]
}
DUPLICATE_RIDE_EXPECTED = {
    "repeated_ride_ids": [("r", 3, 2, 2, 1, 3)],
    "stream_distinct_rides": [(*CORRECTED_TRIP, 3, 3)],
    "station_name_history": [
        ("S", 1, "Old", MON, SUN, 1),
        ("S", 2, "New", SUN, None, 1),
    ],
    "off_dock_hotspots": [(10_100, 20_000, 1, 3, 10.1005, 20.0005)],
    "distance_and_speed": [(None, None, 1, 2, TRIP_DISTANCE_KM, TRIP_DISTANCE_KM)],
}

CASES = {
    key.partition(" ")[0]: (tables, key.partition(" ")[2] or "true", rows)
    for tables, expected_results in (
        (WAREHOUSE_TABLES, WAREHOUSE_EXPECTED),
        (RANKING_TABLES, RANKING_EXPECTED),
        (INGESTION_TABLES, INGESTION_EXPECTED),
        (DUPLICATE_RIDE_TABLES, DUPLICATE_RIDE_EXPECTED),
    )
    for key, rows in expected_results.items()
}


@pytest.fixture(scope="module")
def comparisons(spark, request, tmp_path_factory):
    """Run the selected cases concurrently, since a single small query cannot saturate all cores."""
    base_dir = tmp_path_factory.mktemp("worked")

    def assert_query_result(name: str) -> None:
        tables, predicate, expected_rows = CASES[name]
        result_df = discover_queries()[name](
            spark, write_tables(base_dir / name, tables)
        )
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(RESULT_SCHEMAS[name]).simpleString()
        )
        assert_rows(result_df.where(predicate), expected_rows)

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_worked_example
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(assert_query_result, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_worked_example(comparisons, name):
    comparisons[name].result()


def test_grouped_member_share_uses_given_member_id(spark):
    trips_df, members_df = (
        table(spark, name, WAREHOUSE_TABLES[name]) for name in ("trips", "members")
    )
    shares_df = compute_measures_by(
        trips_df, members_df, col("start_station_id"), member_id=0
    ).drop("total_rides", "avg_duration_min")
    assert_rows(shares_df, [("A", 0.5), ("A2", 1.0), ("B", 0.0), ("-1", 0.0)])
