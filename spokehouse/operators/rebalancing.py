"""Overnight rebalancing moves that offset each station's daily bike surplus or deficit."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spokehouse.operators.geography import get_stations_with_coordinates
from spokehouse.operators.in_tasks import Positions, apply_per_group
from spokehouse.operators.lookups import Lookup
from spokehouse.operators.sides import is_end, stack_sides
from spokehouse.operators.trip_model import start_date
from spokehouse.schema import SIDES

_MOVE_COLUMNS = ("ride_date", "from_station_id", "to_station_id", "bikes", "distance_m")
_MOVE_SCHEMA = "ride_date DATE, from_station_id STRING, to_station_id STRING, bikes BIGINT, distance_m BIGINT"
_GIVERS, _TAKERS = 0, 1


def compute_daily_surplus(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per start date and station, for trips between stations with coordinates."""
    position_lookup = Lookup(get_stations_with_coordinates(stations), ["station_id"])
    trips = trips.where(col("started_at").isNotNull())
    for side in SIDES:
        trips = position_lookup.attach(
            trips, [side.station_id], f"{side.label}_"
        ).where(col(side.lat).isNotNull())
    return (
        stack_sides(trips, ["station_id", "lat", "lng"], keep=[start_date()])
        .groupBy("ride_date", "station_id", "lat", "lng")
        .agg(F.sum(when(is_end(), 1).otherwise(-1)).alias("surplus"))
    )


def plan_overnight_moves(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Plan each date's moves by greedily matching the closest surplus and deficit stations until all are balanced.

    Distances are rounded to whole metres. Ties are broken by lowest source, then lowest destination station id.
    Dates are processed in parallel, each with at most one row per station regardless of trip volume.
    """
    unbalanced = compute_daily_surplus(trips, stations).where(col("surplus") != 0)
    return apply_per_group(
        unbalanced, ["ride_date"], _match_closest_first, _MOVE_SCHEMA
    )


def _match_closest_first(day: pd.DataFrame) -> pd.DataFrame:
    """Match surplus and deficit stations using the nearest-neighbour chain algorithm.

    The chain alternates between the two groups until it reaches mutual nearest neighbours. Neither has a
    closer match, so this produces the same moves as greedy closest-pair matching without enumerating all pairs.
    """
    day = day.sort_values("station_id")
    groups = (day[day["surplus"] > 0], day[day["surplus"] < 0])
    ids = [group["station_id"].tolist() for group in groups]
    positions = [Positions(group) for group in groups]
    imbalance = [group["surplus"].abs().to_numpy(copy=True) for group in groups]
    ride_date = day["ride_date"].iloc[0]

    moves, chain = [], []
    while chain or imbalance[_GIVERS].any():
        chain = chain or [int(imbalance[_GIVERS].argmax())]
        current_group, other_group = (
            (_GIVERS, _TAKERS) if len(chain) % 2 else (_TAKERS, _GIVERS)
        )
        distances = np.where(
            imbalance[other_group] > 0,
            positions[other_group].metres_from(positions[current_group], chain[-1]),
            np.inf,
        )
        nearest_idx = int(distances.argmin())
        if len(chain) < 2 or chain[-2] != nearest_idx:
            chain.append(nearest_idx)
            continue
        pair = {current_group: chain.pop(), other_group: chain.pop()}
        num_bikes = min(
            imbalance[group][station_idx] for group, station_idx in pair.items()
        )
        for group, station_idx in pair.items():
            imbalance[group][station_idx] -= num_bikes
        moves.append(
            (
                ride_date,
                ids[_GIVERS][pair[_GIVERS]],
                ids[_TAKERS][pair[_TAKERS]],
                num_bikes,
                int(distances[nearest_idx]),
            )
        )
    return pd.DataFrame(moves, columns=_MOVE_COLUMNS)
