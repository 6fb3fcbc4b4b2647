"""Predict a ride's destination from its start station.

A station's own routes are the best signal but are often sparse, so estimates use hierarchical smoothing:
each station is shrunk toward its neighbourhood, each neighbourhood toward its district, and each district
toward the system-wide distribution.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_sort,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    row_number,
    struct,
)

from spokehouse.functions.geo import grid_cell
from spokehouse.functions.measures import total_rides
from spokehouse.functions.times import midnight
from spokehouse.operators.geography import get_stations_with_coordinates
from spokehouse.operators.lookups import Lookup
from spokehouse.operators.routes import count_rides_by_route
from spokehouse.operators.sides import filter_known_station_trips
from spokehouse.schema import END, ROUTE_COLUMNS, START
from spokehouse.sources.scratch import stage

# Ordered from coarse to fine. The grid cell sizes (in degrees) nest, so each origin has exactly one parent.
_LEVELS = ("system", "district", "neighbourhood", START.station_id)
_CELL_DEGREES = {"district": 1 / 32, "neighbourhood": 1 / 128}

# Prior strength: the ride count at which an origin's own routes and its parent's have equal weight.
_PRIOR_RIDES = 8


def _top_k_destinations(probs: DataFrame, level: str, top_k: int) -> DataFrame:
    rank_window = Window.partitionBy(level).orderBy(desc("chance"), END.station_id)
    return probs.withColumn("guess_no", row_number().over(rank_window)).where(
        col("guess_no") <= top_k
    )


def _refine_probabilities(
    routes: DataFrame,
    hierarchy: DataFrame,
    parent_probs: DataFrame,
    parent: str,
    level: str,
    top_k: int,
) -> DataFrame:
    """Estimate destination probabilities (``chance``) per origin at ``level``, using the parent level as the prior.

    Destinations with no rides from an origin keep their relative order from the parent. The origin's top k
    must therefore be among its observed destinations and the parent's top k, so only those are scored.
    """
    observed = routes.groupBy(parent, level, END.station_id).agg(
        total_rides().alias("rides")
    )
    inherited = (
        hierarchy.select(parent, level)
        .distinct()
        .join(_top_k_destinations(parent_probs, parent, top_k), parent)
    )
    origin_rides = F.sum("rides").over(Window.partitionBy(level))
    return (
        observed.join(parent_probs, [parent, END.station_id])
        .unionByName(inherited, allowMissingColumns=True)
        .groupBy(level, END.station_id)
        .agg(total_rides().alias("rides"), F.max("chance").alias("prior"))
        .withColumn(
            "chance",
            (col("rides") + _PRIOR_RIDES * col("prior"))
            / (origin_rides + _PRIOR_RIDES),
        )
        .select(level, END.station_id, "chance")
    )


def _collect_predictions(probs: DataFrame, level: str, top_k: int) -> DataFrame:
    ranked_ids = array_sort(collect_list(struct("guess_no", END.station_id)))[
        END.station_id
    ]
    return (
        _top_k_destinations(probs, level, top_k)
        .groupBy(level)
        .agg(ranked_ids.alias("predicted_ids"))
    )


def predict_destinations(
    trips: DataFrame, stations: DataFrame, cutoff: date, top_k: int = 5
) -> DataFrame:
    """Predict the ``top_k`` end stations per ride on or after the cutoff, and flag if they include the actual one."""
    is_past = col("started_at") < midnight(cutoff)
    routes = stage(count_rides_by_route(trips.where(is_past)))
    # Stations without coordinates share a single grid cell.
    hierarchy = (
        routes.select(START.station_id)
        .distinct()
        .join(
            get_stations_with_coordinates(stations).withColumnRenamed(
                "station_id", START.station_id
            ),
            START.station_id,
            "full",
        )
        .withColumns(
            {"system": lit("")}
            | {level: grid_cell(degrees) for level, degrees in _CELL_DEGREES.items()}
        )
        .select(*_LEVELS)
    )
    hierarchy = stage(hierarchy)
    routes = Lookup(hierarchy, [START.station_id]).attach(routes)

    system_probs = routes.groupBy("system", END.station_id).agg(
        total_rides().alias("rides")
    )
    probability = col("rides") / F.sum("rides").over(Window.partitionBy("system"))
    system_probs = system_probs.withColumn("chance", probability).drop("rides")
    probs = system_probs
    for parent, level in pairwise(_LEVELS):
        probs = stage(
            _refine_probabilities(routes, hierarchy, probs, parent, level, top_k)
        )

    fallback_ids = (
        _collect_predictions(system_probs, "system", top_k)
        .select("predicted_ids")
        .scalar()
    )
    return (
        Lookup(_collect_predictions(probs, START.station_id, top_k), [START.station_id])
        .attach(filter_known_station_trips(trips).where(~is_past))
        .withColumn("predicted_ids", coalesce("predicted_ids", fallback_ids, array()))
        .select(
            "ride_id",
            "started_at",
            *ROUTE_COLUMNS,
            "predicted_ids",
            array_contains("predicted_ids", col(END.station_id)).alias("is_hit"),
        )
    )
