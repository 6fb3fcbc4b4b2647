"""Golden dataset: eight synthetic trips and their hand-computed expected results after cleaning."""

from tests.datasets import TRIP_HEADER

LINES = [
    TRIP_HEADER,
    "r01,electric_bike,2024-01-01 08:00:00,2024-01-01 08:10:00,Alder,A1,Birch,200.0,"
    "40.71,-74.01,40.72003,-74.02003,member",
    "r02,classic_bike,2024-01-01 08:30:00,2024-01-01 08:30:59,,,,200.0,40.71,-74.01,40.72003,-74.02003,casual",
    "r03,cargo_bike,2024-01-02 09:00:00,2024-01-02 09:05:00,Alder,A1,,,40.71,-74.01,,,member",
    "r04,classic_bike,2024-01-02 17:00:00.900,2024-01-02 17:01:00.100,Cedar,C3__,Alder,,"
    "40.73004,-74.03004,40.71002,-74.01002,member",
    "r05,electric_bike,2024-01-06 12:00:00,2024-01-07 12:00:00,Birch,B2,,,40.72001,-74.02001,40.9,-73.9,casual",
    "r06,electric_bike,2024-01-07 10:00:00,2024-01-08 10:00:01,Alder,A9,Dogwood,D4,"
    "40.75001,-74.05001,40.73,-74.03,casual",
    "r07,classic_bike,2024-01-07 11:00:00,2024-01-07 11:20:00,Cedar,C3,Alder,A1,40.73,-74.03,40.71,-74.01,casual",
    "r08,,2024-01-07 23:55:00,2024-01-08 00:00:00,,,,,40.8,-73.8,40.72,-74.02,member",
]

# cargo_bike gets a surrogate key even though its only trip is dropped.
RIDEABLE = [("electric_bike", 0), ("classic_bike", 1), ("cargo_bike", 2)]
MEMBERS = [("member", 0), ("casual", 1)]

# Station 200 is dropped as a duplicate of B2, which leaves r01 and r02 with orphaned end station ids.
STATIONS = [
    ("A1", "Alder", 40.71, -74.01),
    ("C3", "Cedar", 40.73, -74.03),
    ("B2", "Birch", 40.72, -74.02),
    ("A9", "Alder", 40.75, -74.05),
    ("D4", "Dogwood", 40.73, -74.03),
]

KEY_COLUMNS = (
    "ride_id",
    "rideable_type_id",
    "member_type_id",
    "start_station_id",
    "end_station_id",
)
KEYS = [
    ("r01", 0, 0, "A1", "200"),
    ("r02", 1, 1, "A1", "200"),
    ("r04", 1, 0, "C3", "A9"),
    ("r05", 0, 1, "B2", "-1"),
    ("r06", 0, 1, "A9", "D4"),
    ("r07", 1, 1, "D4", "A1"),
    ("r08", None, 0, "-1", "B2"),
]

STATION_MEASURES = [
    ("Alder", 3, 10.0, 1 / 3, 1),
    ("Birch", 1, 1440.0, 0.0, 2),
    ("Cedar", 1, 1.0, 1.0, 2),
    ("Dogwood", 1, 20.0, 0.0, 2),
    (None, 1, 5.0, 1.0, 2),
]
