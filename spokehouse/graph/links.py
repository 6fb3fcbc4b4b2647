"""A materialized edge list for propagating per-station values in iterative algorithms."""

from pyspark.sql import DataFrame

from spokehouse.operators.lookups import fits_broadcast
from spokehouse.sources.scratch import stage


class StationEdges:
    """Directed edges from ``station_id`` to ``target``, between the stations of a materialized table.

    Edges far outnumber stations, but compress so well that Spark would broadcast them and run the
    whole join in the single task that holds the stations. The join strategy is therefore set explicitly:
    broadcast the station values if they are small enough, otherwise use a shuffle hash join.
    """

    def __init__(self, edges: DataFrame, stations: DataFrame):
        self._links = stage(edges)
        self._strategy = "broadcast" if fits_broadcast(stations) else "shuffle_hash"

    def leaving(self, station_values: DataFrame) -> DataFrame:
        """Join ``station_values``, which has one row per station, to those stations' outgoing edges."""
        return self._links.join(station_values.hint(self._strategy), "station_id")
