"""Join the fact table to its dimensions and derive the columns that the dashboards slice by.

Foreign keys are not enforced, so all joins are outer joins: an unmatched id yields a null label.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour

from spokehouse.functions.times import valid_minutes, weekday_name, weekday_number
from spokehouse.operators.lookups import Lookup
from spokehouse.schema import RIDER, SIDES, VEHICLE, CategoryDimension


def _with_label(
    rows: DataFrame, dimension: DataFrame, category: CategoryDimension
) -> DataFrame:
    # Deduplicate dimension keys to prevent join fan-out.
    labels = dimension.groupBy(category.dimension_key).agg(
        F.min(category.label).alias(category.label)
    )
    return Lookup(labels, [category.dimension_key]).attach(rows, [category.fact_key])


def with_rider_label(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``member_casual`` to rows with a ``member_type_id``."""
    return _with_label(rows, members, RIDER)


def with_vehicle_label(rows: DataFrame, rideable: DataFrame) -> DataFrame:
    """Add ``rideable_type`` to rows with a ``rideable_type_id``."""
    return _with_label(rows, rideable, VEHICLE)


def with_labels(rows: DataFrame, members: DataFrame, rideable: DataFrame) -> DataFrame:
    return with_vehicle_label(with_rider_label(rows, members), rideable)


def build_station_name_lookup(stations: DataFrame) -> Lookup:
    """Build a lookup from ``station_id`` to ``station_name``."""
    return Lookup(stations.select("station_id", "station_name"), ["station_id"])


def with_station_names(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the start and end station names."""
    name_lookup = build_station_name_lookup(stations)
    for side in SIDES:
        rows = name_lookup.attach(rows, [side.station_id], f"{side.label}_")
    return rows


def start_hour() -> Column:
    return hour("started_at").alias("start_hour")


def start_weekday() -> Column:
    return weekday_number(col("started_at")).alias("weekday_num")


def start_date() -> Column:
    return col("started_at").cast("date").alias("ride_date")


def build_trip_model(
    trips: DataFrame, stations: DataFrame, members: DataFrame, rideable: DataFrame
) -> DataFrame:
    """Enrich each trip with labels, station names, start hour, weekday and duration (null for outliers)."""
    return with_station_names(with_labels(trips, members, rideable), stations).select(
        "ride_id",
        "member_casual",
        "rideable_type",
        "started_at",
        "ended_at",
        "start_station_id",
        "start_station_name",
        "end_station_id",
        "end_station_name",
        start_hour(),
        weekday_name(weekday_number(col("started_at"))).alias("weekday_name"),
        start_weekday(),
        valid_minutes().alias("duration_min"),
    )
