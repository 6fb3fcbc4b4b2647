"""Transformations and predicates for the start and end sides of a trip."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from spokehouse.functions.geo import nan_to_null
from spokehouse.functions.station_ids import is_known, normalize_station_id
from spokehouse.schema import COORDINATE_COLUMNS, END, SIDES, START, TripSide

# Column names of a trip side after unpivoting with ``stack_sides``.
STACKED = TripSide("either", "station_name", "station_id", "lat", "lng", "seen_at")


def stack_sides(
    trips: DataFrame, fields: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot each trip into two rows with ``side`` and the given ``TripSide`` fields, in a single scan."""
    side_structs = [
        struct(
            lit(side.label).alias("side"),
            *(col(getattr(side, name)).alias(name) for name in fields)
        )
        for side in SIDES
    ]
    return trips.select(*keep, inline(array(*side_structs)))


def is_end() -> Column:
    """Check whether a stacked row is a trip end. As a sort key, this orders starts before ends."""
    return col("side") == END.label


def replace_nan_coordinates(raw_trips: DataFrame) -> DataFrame:
    """Replace NaN coordinates with null, since they represent missing values."""
    return raw_trips.withColumns(
        {name: nan_to_null(name) for name in COORDINATE_COLUMNS}
    )


def is_empty(side: TripSide) -> Column:
    """Check whether a side has no name, id or coordinates. Empty strings and placeholders count as present."""
    return (
        col(side.station_name).isNull()
        & col(side.station_id).isNull()
        & nan_to_null(side.lat).isNull()
        & nan_to_null(side.lng).isNull()
    )


def is_stationless() -> Column:
    return is_empty(START) | is_empty(END)


def drop_stationless_trips(raw_trips: DataFrame) -> DataFrame:
    """Keep trips with some station data on both sides, replacing NaN coordinates with null."""
    return replace_nan_coordinates(raw_trips.where(~is_stationless()))


def stationless_trips(raw_trips: DataFrame) -> DataFrame:
    """Return the trips rejected during cleaning, unchanged except for an added ``empty_side`` column."""
    empty_side = (
        when(~is_empty(END), START.label)
        .when(~is_empty(START), END.label)
        .otherwise("both")
    )
    return raw_trips.where(is_stationless()).withColumn("empty_side", empty_side)


def with_normalized_ids(sides: DataFrame, passes: int = 1) -> DataFrame:
    """Normalize ``station_id`` and drop rows where the result is null."""
    return sides.withColumn(
        "station_id", normalize_station_id(col("station_id"), passes)
    ).where(col("station_id").isNotNull())


def filter_known_station_trips(trips: DataFrame) -> DataFrame:
    """Return the fact rows whose start and end stations are both known."""
    return trips.where(is_known(START.station_id) & is_known(END.station_id))


def build_dock_events(trips: DataFrame) -> DataFrame:
    """Return one row per departure or arrival with a known station and timestamp, filtering each side independently."""
    return stack_sides(trips, ["station_id", "seen_at"]).where(
        is_known("station_id") & col("seen_at").isNotNull()
    )


def event_count_columns() -> list[Column]:
    """Return aggregate expressions that count ``departures`` and ``arrivals`` in dock events."""
    return [
        count_if(~is_end()).alias("departures"),
        count_if(is_end()).alias("arrivals"),
    ]
