"""Shortest travel times over observed routes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when

from spokehouse.functions.measures import total_rides
from spokehouse.functions.times import has_valid_duration, trip_seconds
from spokehouse.graph.links import StationEdges
from spokehouse.operators.sides import filter_known_station_trips, is_end, stack_sides
from spokehouse.schema import ROUTE_COLUMNS
from spokehouse.sources.scratch import advance_staged_state, stage

_STEPS_PER_QUERY = 6

# An edge costs 1 plus this much per second, so a single integer orders paths by time, then by edge count.
_COST_PER_SECOND = 10_000_000


def median_route_seconds(trips: DataFrame) -> DataFrame:
    """Return each route's count of valid ``rides`` and their lower median duration in ``seconds``.

    Trips are pre-aggregated into a histogram of whole seconds, which bounds the window size even for busy routes.
    """
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    reaches_median = 2 * F.sum("rides").over(route_window.orderBy("seconds")) >= F.sum(
        "rides"
    ).over(route_window)
    return (
        filter_known_station_trips(trips)
        .where(has_valid_duration())
        .groupBy(*ROUTE_COLUMNS, trip_seconds().alias("seconds"))
        .agg(count("*").alias("rides"))
        .withColumn("is_past_middle", reaches_median)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            total_rides().alias("rides"),
            F.min(when(col("is_past_middle"), col("seconds"))).alias("seconds"),
        )
    )


def travel_time_from_hub(trips: DataFrame) -> DataFrame:
    """Compute shortest travel times from the station with the most departures, using median route durations.

    ``legs`` is the fewest edges on a shortest path; it and ``travel_seconds`` are null for unreachable stations.
    """
    routes = stage(median_route_seconds(trips))
    stations = stage(
        stack_sides(routes, ["station_id"], keep=["rides"])
        .groupBy("station_id")
        .agg(total_rides(~is_end()).alias("starts"))
    )
    hub = stations.orderBy(desc("starts"), "station_id").limit(1)
    # Zero-cost self-loops carry known paths into the next iteration.
    self_loops = stations.select(
        "station_id", col("station_id").alias("target"), lit(0).alias("cost")
    )
    edges = StationEdges(
        self_loops.union(
            routes.select(*ROUTE_COLUMNS, col("seconds") * _COST_PER_SECOND + 1)
        ),
        stations,
    )
    paths = _shortest_paths(hub, edges).select(
        "station_id",
        expr(f"cost div {_COST_PER_SECOND}").alias("travel_seconds"),
        _leg_count().alias("legs"),
    )
    return stations.select("station_id").join(paths, "station_id", "left")


def _leg_count() -> Column:
    return (col("cost") % _COST_PER_SECOND).cast("int")


def _shortest_paths(origin: DataFrame, edges: StationEdges) -> DataFrame:
    """Run Bellman-Ford. Iteration n finds the shortest paths of up to n edges; if none uses n, they are final."""

    def relax_edges(paths: DataFrame) -> DataFrame:
        for _ in range(_STEPS_PER_QUERY):
            paths = (
                edges.leaving(paths.withColumnRenamed("cost", "cost_so_far"))
                .groupBy(col("target").alias("station_id"))
                .agg(F.min(col("cost_so_far") + col("cost")).alias("cost"))
            )
        return paths

    best_paths = stage(
        relax_edges(origin.select("station_id", lit(0).cast("long").alias("cost")))
    )
    steps = _STEPS_PER_QUERY
    while not best_paths.where(_leg_count() == steps).isEmpty():
        best_paths = advance_staged_state(best_paths, relax_edges)
        steps = steps + _STEPS_PER_QUERY
    return best_paths
