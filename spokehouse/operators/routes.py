"""Traffic between stations. A route is an ordered pair of station ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least, row_number, when

from spokehouse.functions.measures import (
    as_trip_aggregates,
    avg_duration_min,
    total_rides,
)
from spokehouse.functions.times import day_type
from spokehouse.operators.sides import filter_known_station_trips
from spokehouse.operators.trip_model import with_rider_label, with_station_names
from spokehouse.schema import END, RIDER, ROUTE_COLUMNS, START


def count_rides_by_route(trips: DataFrame) -> DataFrame:
    """Count ``rides`` for each route between known stations."""
    return (
        filter_known_station_trips(trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(count("*").alias("rides"))
    )


def build_flow_matrix(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the origin-destination table with rides, mean duration, reverse rides and origin share per route."""
    routes = (
        as_trip_aggregates(filter_known_station_trips(trips))
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            total_rides().alias("total_rides"),
            avg_duration_min().alias("avg_duration_min"),
        )
    )
    rides = col("total_rides")
    bidirectional_rides = F.sum(rides).over(
        Window.partitionBy(least(*ROUTE_COLUMNS), greatest(*ROUTE_COLUMNS))
    )
    is_round_trip = col(START.station_id) == col(END.station_id)
    routes = routes.withColumns(
        {
            "reverse_rides": when(is_round_trip, rides).otherwise(
                bidirectional_rides - rides
            ),
            "origin_share": rides
            / F.sum(rides).over(Window.partitionBy(START.station_id)),
        }
    )
    return with_station_names(routes, stations).select(
        *ROUTE_COLUMNS,
        START.station_name,
        END.station_name,
        rides,
        "avg_duration_min",
        "reverse_rides",
        "origin_share"
    )


def top_routes(trips: DataFrame, members: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` busiest routes per rider type and day type (workday or weekend), excluding round trips."""
    counts = (
        filter_known_station_trips(trips)
        .where(
            col("started_at").isNotNull()
            & (col(START.station_id) != col(END.station_id))
        )
        .transform(with_rider_label, members)
        .groupBy(
            RIDER.label, day_type(col("started_at")).alias("day_type"), *ROUTE_COLUMNS
        )
        .agg(count("*").alias("total_rides"))
    )
    rank_window = Window.partitionBy(RIDER.label, "day_type").orderBy(
        desc("total_rides"), *ROUTE_COLUMNS
    )
    # Filtering on row_number lets Spark keep only each task's top N before shuffling to the few window partitions.
    return (
        counts.withColumn("route_no", row_number().over(rank_window))
        .where(col("route_no") <= top_n)
        .select(RIDER.label, "day_type", "route_no", *ROUTE_COLUMNS, "total_rides")
    )
