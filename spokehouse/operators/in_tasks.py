"""Helpers for running Python on executors when the logic cannot be expressed as joins or window functions."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import spokehouse
from spokehouse.functions.geo import EARTH_RADIUS_M


def register_package_for_pickling() -> None:
    """Register this package to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(spokehouse)


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. Groups must be bounded in size, e.g. one row per station."""
    register_package_for_pickling()
    # Repartition explicitly: the groups are small but compute-heavy, and AQE would coalesce them into one task.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_partitions, *keys).groupBy(*keys).applyInPandas(func, schema)
    )


class Positions:
    """The ``lat`` and ``lng`` of a group's stations, for vectorized one-to-many distance calculations."""

    def __init__(self, stations: pd.DataFrame):
        self._lat = np.radians(stations["lat"].to_numpy())
        self._lng = np.radians(stations["lng"].to_numpy())
        self._cos_lat = np.cos(self._lat)

    def metres_from(self, origins: "Positions", origin_idx: int) -> np.ndarray:
        """Return the great-circle distance from one origin to each station, rounded to whole metres."""
        sin_half_dlat = np.sin((self._lat - origins._lat[origin_idx]) / 2)
        sin_half_dlng = np.sin((self._lng - origins._lng[origin_idx]) / 2)
        haversine = (
            sin_half_dlat**2
            + self._cos_lat * origins._cos_lat[origin_idx] * sin_half_dlng**2
        )
        return np.floor(
            2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1))) + 0.5
        )
