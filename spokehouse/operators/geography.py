"""Geospatial trip analysis: distances, station coordinate drift and off-dock rides."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    sequence,
    struct,
    when,
    zeroifnull,
)

from spokehouse.functions.geo import earth_centred_m, great_circle_m, is_valid_position
from spokehouse.functions.measures import sum_where
from spokehouse.functions.times import has_valid_duration, trip_seconds
from spokehouse.graph.components import connected_components
from spokehouse.operators.lookups import Lookup
from spokehouse.operators.medians import compute_exact_medians
from spokehouse.operators.sides import STACKED, stack_sides, with_normalized_ids
from spokehouse.schema import AXES, END, RIDER, START, VEHICLE, TripSide
from spokehouse.sources.scratch import stage

_TIE_TOLERANCE_M = 1e-6
_DISTANCE_EPSILON_M = 1e-3
_CUBE_AXES = ("cube_x", "cube_y", "cube_z")
_CELLS_PER_DEGREE = 1000


def get_stations_with_coordinates(stations: DataFrame) -> DataFrame:
    """Return ``station_id``, ``lat`` and ``lng`` (as doubles) for stations with valid coordinates."""
    coordinates = stations.select(
        "station_id", col("lat").cast("double"), col("lng").cast("double")
    )
    return coordinates.where(is_valid_position())


def _is_off_dock(side: TripSide):
    return (
        col(side.station_name).isNull()
        & col(side.station_id).isNull()
        & is_valid_position(side.lat, side.lng)
    )


def distance_and_speed(raw_trips: DataFrame, max_kmh: float = 50.0) -> DataFrame:
    """Compute great-circle distance and speed per rider and vehicle type, counting speed outliers separately."""
    is_plausible = col("km") / (col("seconds") / 3600) <= max_kmh
    km = when(is_plausible, col("km"))
    seconds = when(is_plausible, col("seconds"))
    return (
        raw_trips.where(
            has_valid_duration()
            & is_valid_position(START.lat, START.lng)
            & is_valid_position(END.lat, END.lng)
        )
        .withColumns(
            {
                "km": great_circle_m(START.lat, START.lng, END.lat, END.lng) / 1000,
                "seconds": trip_seconds(),
            }
        )
        .groupBy(RIDER.label, VEHICLE.label)
        .agg(
            count_if(~is_plausible).alias("too_fast_rides"),
            count_if(is_plausible).alias("measured_rides"),
            avg(km).alias("avg_km"),
            (F.sum(km) / (F.sum(seconds) / 3600)).alias("speed_kmh"),
        )
    )


def find_nearest_stations(
    positions: DataFrame, stations: DataFrame, radius_m: float
) -> DataFrame:
    """Return the nearest station and candidate count for each distinct ``lat``, ``lng`` with a station in range.

    Uses a 3D grid as a spatial index. Each station is replicated to the few cubes its radius overlaps and
    each position maps to one cube, so the search is an equi-join that compares only nearby points.
    """
    # Pad the radius so rounding cannot exclude a station exactly on the boundary.
    padded_radius_m = radius_m + 1.0
    cube_size_m = 2 * padded_radius_m
    station_index = get_stations_with_coordinates(stations).withColumnsRenamed(
        {"lat": "station_lat", "lng": "station_lng"}
    )
    for name, axis in zip(
        _CUBE_AXES, earth_centred_m("station_lat", "station_lng"), strict=True
    ):
        cube_range = sequence(
            floor((axis - padded_radius_m) / cube_size_m),
            floor((axis + padded_radius_m) / cube_size_m),
        )
        station_index = station_index.withColumn(name, explode(cube_range))
    cube_keys = {
        name: floor(axis / cube_size_m)
        for name, axis in zip(_CUBE_AXES, earth_centred_m(), strict=True)
    }
    distance = col("distance_m")
    is_nearest = (
        distance
        <= F.min(distance).over(Window.partitionBy("lat", "lng")) + _TIE_TOLERANCE_M
    )
    return (
        positions.withColumns(cube_keys)
        .join(station_index, list(_CUBE_AXES))
        .withColumn(
            "distance_m", great_circle_m("lat", "lng", "station_lat", "station_lng")
        )
        .where(distance <= radius_m)
        .withColumn("is_nearest", is_nearest)
        .groupBy("lat", "lng")
        .agg(
            F.min(when(col("is_nearest"), struct("station_id", distance))).alias(
                "nearest"
            ),
            count("*").alias("candidates"),
        )
        .select("lat", "lng", "nearest.*", "candidates")
    )


def snap_to_nearest_station(
    raw_trips: DataFrame, stations: DataFrame, radius_m: float = 100.0
) -> DataFrame:
    """Match each trip side that has only coordinates to the nearest station within the radius, if any."""
    sides = stack_sides(
        raw_trips.where(_is_off_dock(START) | _is_off_dock(END)),
        STACKED.station_columns,
        keep=["row_seq"],
    )
    sides = sides.where(_is_off_dock(STACKED)).select("row_seq", "side", "lat", "lng")
    nearest_stations = find_nearest_stations(
        sides.select("lat", "lng").distinct(), stations, radius_m
    )
    return (
        Lookup(nearest_stations, AXES)
        .attach(sides)
        .select(
            "row_seq",
            "side",
            "station_id",
            "distance_m",
            zeroifnull("candidates").alias("candidates"),
        )
    )


def compute_coordinate_drift(
    raw_trips: DataFrame, stations: DataFrame, outlier_threshold_m: float = 100.0
) -> DataFrame:
    """Compute each station's median observed position, outlier count and offset from its stored position."""
    positions = stage(
        with_normalized_ids(
            stack_sides(raw_trips, ["station_id", "lat", "lng"])
            .where(is_valid_position())
            .groupBy("station_id", "lat", "lng")
            .agg(count("*").alias("weight"))
        )
    )
    axis_values = positions.unpivot(["station_id", "weight"], AXES, "axis", "value")
    medians = (
        compute_exact_medians(axis_values, ["station_id", "axis"])
        .groupBy("station_id")
        .agg(
            *(
                F.max(when(col("axis") == axis, col("median"))).alias(f"median_{axis}")
                for axis in AXES
            )
        )
    )
    is_outlier = (
        great_circle_m("lat", "lng", "median_lat", "median_lng") > outlier_threshold_m
    )
    position_stats = (
        Lookup(medians, ["station_id"])
        .attach(positions)
        .groupBy("station_id", "median_lat", "median_lng")
        .agg(
            F.sum("weight").alias("sightings"),
            sum_where("weight", is_outlier).alias("far_sightings"),
        )
    )
    offset = great_circle_m("lat", "lng", "median_lat", "median_lng")
    return (
        Lookup(get_stations_with_coordinates(stations), ["station_id"])
        .attach(position_stats)
        .select(
            "station_id",
            "sightings",
            "median_lat",
            "median_lng",
            "far_sightings",
            when(offset < _DISTANCE_EPSILON_M, 0.0)
            .otherwise(offset)
            .alias("stored_offset_m"),
        )
    )


def off_dock_hotspots(
    raw_trips: DataFrame, min_ends: int = 2, share_denominator: int = 2000
) -> DataFrame:
    """Find contiguous areas where many rides end off-dock, as candidates for new stations.

    A 0.001-degree grid cell is dense if it has at least ``min_ends`` off-dock trip ends and at least
    ``1 / share_denominator`` of the total. Adjacent dense cells, including diagonals, form a hotspot
    identified by its minimum cell coordinates.
    """
    cells = (
        raw_trips.where(_is_off_dock(END))
        .groupBy(
            floor(col(END.lat) * _CELLS_PER_DEGREE).alias("cell_lat"),
            floor(col(END.lng) * _CELLS_PER_DEGREE).alias("cell_lng"),
        )
        .agg(
            count("*").alias("ends"),
            F.sum(END.lat).alias("lat_sum"),
            F.sum(END.lng).alias("lng_sum"),
        )
    )
    cells = stage(cells)
    end_count = col("ends")
    dense_cells = cells.where(
        (end_count >= min_ends)
        & (end_count * share_denominator >= cells.agg(F.sum("ends")).scalar())
    )
    dense_cells = dense_cells.withColumn("node", struct("cell_lat", "cell_lng"))

    # Check only the eastern and three northern neighbours so each adjacent pair is emitted once.
    neighbours = [
        struct(
            (col("cell_lat") + lat_offset).alias("cell_lat"),
            (col("cell_lng") + lng_offset).alias("cell_lng"),
        )
        for lat_offset, lng_offset in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    edges = dense_cells.select(
        "node", explode(array(*neighbours)).alias("neighbour")
    ).join(dense_cells.select(col("node").alias("neighbour")), "neighbour", "left_semi")
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("hotspot"))
        .agg(
            count("*").alias("cells"),
            F.sum(end_count).alias("trip_ends"),
            (F.sum("lat_sum") / F.sum(end_count)).alias("centre_lat"),
            (F.sum("lng_sum") / F.sum(end_count)).alias("centre_lng"),
        )
        .select("hotspot.*", "cells", "trip_ends", "centre_lat", "centre_lng")
    )
