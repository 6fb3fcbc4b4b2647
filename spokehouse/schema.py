"""Column names, types and size limits for raw trips and warehouse tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
    VarcharType,
)

# Columns required in the header of every source file.
RAW_TRIP_SCHEMA = (
    StructType()
    .add("ride_id", StringType())
    .add("rideable_type", StringType())
    .add("started_at", TimestampNTZType())
    .add("ended_at", TimestampNTZType())
    .add("start_station_name", StringType())
    .add("start_station_id", StringType())
    .add("end_station_name", StringType())
    .add("end_station_id", StringType())
    .add("start_lat", DoubleType())
    .add("start_lng", DoubleType())
    .add("end_lat", DoubleType())
    .add("end_lng", DoubleType())
    .add("member_casual", StringType())
)
TRIP_COLUMNS = tuple(RAW_TRIP_SCHEMA.names)
TIME_COLUMNS = ("started_at", "ended_at")
COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")
AXES = ("lat", "lng")

RIDE_ID_TYPE = VarcharType(50)
LABEL_TYPE = VarcharType(20)
STATION_ID_TYPE = VarcharType(20)
STATION_NAME_TYPE = VarcharType(100)
COORDINATE_TYPE = DecimalType(9, 4)

# Schemas of the four warehouse tables, in load order.
WAREHOUSE_TABLES = {
    "members": StructType()
    .add("member_casual", LABEL_TYPE)
    .add("member_type_id", IntegerType()),
    "rideable": StructType()
    .add("rideable_type", LABEL_TYPE)
    .add("ride_type_id", IntegerType()),
    "stations": (
        StructType()
        .add("station_id", STATION_ID_TYPE)
        .add("station_name", STATION_NAME_TYPE)
        .add("lat", COORDINATE_TYPE)
        .add("lng", COORDINATE_TYPE)
    ),
    "trips": (
        StructType()
        .add("ride_id", RIDE_ID_TYPE)
        .add("rideable_type_id", IntegerType())
        .add("member_type_id", IntegerType())
        .add("started_at", TimestampNTZType())
        .add("ended_at", TimestampNTZType())
        .add("start_station_id", STATION_ID_TYPE)
        .add("end_station_id", STATION_ID_TYPE)
    ),
}
DIMENSION_TABLES = ("members", "rideable", "stations")
FACT_COLUMNS = tuple(WAREHOUSE_TABLES["trips"].names)

UNKNOWN_STATION = "-1"
MEMBER = "member"
CASUAL = "casual"


@dataclass(frozen=True)
class TripSide:
    """Column names for one side (start or end) of a trip."""

    label: str
    station_name: str
    station_id: str
    lat: str
    lng: str
    seen_at: str

    @property
    def station_columns(self) -> tuple[str, str, str, str]:
        return (self.station_name, self.station_id, self.lat, self.lng)


START = TripSide(
    "start",
    "start_station_name",
    "start_station_id",
    "start_lat",
    "start_lng",
    "started_at",
)
END = TripSide(
    "end", "end_station_name", "end_station_id", "end_lat", "end_lng", "ended_at"
)
SIDES = (START, END)
ROUTE_COLUMNS = (START.station_id, END.station_id)


@dataclass(frozen=True)
class CategoryDimension:
    """A category dimension's table name, label column, surrogate key and foreign key in the fact table."""

    dimension: str
    label: str
    dimension_key: str
    fact_key: str


RIDER = CategoryDimension(
    "members", "member_casual", "member_type_id", "member_type_id"
)
VEHICLE = CategoryDimension(
    "rideable", "rideable_type", "ride_type_id", "rideable_type_id"
)
CATEGORIES = (RIDER, VEHICLE)
