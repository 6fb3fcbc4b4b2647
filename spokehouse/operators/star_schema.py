"""Transform raw trips into a star schema with a narrow fact table and three dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from spokehouse.concurrency import run_concurrently
from spokehouse.operators.categories import derive_dimensions, encode_labels
from spokehouse.operators.station_repair import CoordinateRule, StationRepair
from spokehouse.schema import FACT_COLUMNS, WAREHOUSE_TABLES


@dataclass(frozen=True)
class StarSchema:
    members: DataFrame
    rideable: DataFrame
    stations: DataFrame
    trips: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the four tables keyed by name, dimensions first."""
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}


def clean_trips(
    raw_trips: DataFrame, coordinates: CoordinateRule = "override"
) -> StarSchema:
    """Encode labels, drop stationless trips, repair stations and resolve station ids.

    ``raw_trips`` must have the thirteen trip columns and a unique ``row_seq`` that defines row order.
    The fact table retains ``row_seq``, and each station retains the ``side`` and ``row_seq`` of its source
    observation. Label ids are assigned before filtering, so a label that appears only in dropped trips
    still gets an id. Time columns pass through unchanged, regardless of type.
    """
    repair = StationRepair(raw_trips)
    (members, rideable), trips = run_concurrently(
        raw_trips.sparkSession,
        [
            lambda: derive_dimensions(raw_trips),
            lambda: repair.repaired_trips(coordinates),
        ],
    )
    return StarSchema(
        members=members,
        rideable=rideable,
        stations=repair.stations().select(
            *WAREHOUSE_TABLES["stations"].names, "side", "row_seq"
        ),
        trips=encode_labels(trips, members, rideable).select("row_seq", *FACT_COLUMNS),
    )
