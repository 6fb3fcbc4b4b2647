"""PageRank of stations, with edges weighted by trip count.

The scores are proportional to the solution of ``visits = 1 + damping * inflow(visits)``. In this form,
teleportation and dangling nodes need no global sum between iterations, so several run as one Spark query.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from spokehouse.functions.measures import total_rides
from spokehouse.graph.links import StationEdges
from spokehouse.operators.routes import count_rides_by_route
from spokehouse.operators.sides import is_end, stack_sides
from spokehouse.schema import ROUTE_COLUMNS, START
from spokehouse.sources.scratch import release, stage

_STEPS_PER_QUERY = 8


def flow_centrality(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each station's PageRank: its stationary probability in a random walk over trips.

    With probability ``damping`` the walk follows a trip from the current station; otherwise, or if there are
    no departures, it teleports to a random station. ``tolerance`` bounds the relative error of every score.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    routes = stage(count_rides_by_route(trips))
    stations = stage(
        stack_sides(routes, ["station_id"], keep=["rides"])
        .groupBy("station_id")
        .agg(
            total_rides(~is_end()).alias("departures"),
            total_rides(is_end()).alias("arrivals"),
        )
    )
    transition_prob = (
        damping
        * col("rides")
        / F.sum("rides").over(Window.partitionBy(START.station_id))
    )
    # Zero-weight self-loops keep stations with no incoming edges in the result.
    self_loops = stations.select(
        "station_id", col("station_id").alias("target"), lit(0.0).alias("chance")
    )
    edges = StationEdges(
        self_loops.union(routes.select(*ROUTE_COLUMNS, transition_prob)), stations
    )
    visits = _iterate_until_converged(stations, edges, max_residual=tolerance / 2)
    score = col("visits") / visits.agg(F.sum("visits")).scalar()
    return stations.join(visits, "station_id").select(
        "station_id", "departures", "arrivals", score.alias("score")
    )


def _iterate_until_converged(
    stations: DataFrame, edges: StationEdges, max_residual: float
) -> DataFrame:
    """Iterate until no station's visits change by more than ``max_residual``, which bounds their relative error."""
    visits = stations.select("station_id", lit(1.0).alias("visits"))
    deltas = [f"(step_{step + 1} - step_{step})" for step in range(_STEPS_PER_QUERY)]
    dot_products = ", ".join(f"sum({a} * {b})" for a in deltas for b in deltas)
    # Allow for floating-point error so that very busy stations don't prevent convergence.
    residual = f"max(abs({deltas[-1]}) - 1e-13 * step_{_STEPS_PER_QUERY})"
    best_residual = float("inf")
    previous_iterates = None
    while True:
        iterates = visits.toDF("station_id", "step_0")
        for _ in range(_STEPS_PER_QUERY):
            iterates = _power_iteration_step(iterates, edges)
        iterates = stage(iterates)
        if previous_iterates is not None:
            release(previous_iterates)
        previous_iterates = iterates
        stats = iterates.selectExpr(
            f"{residual} AS residual", f"array({dot_products}) AS products"
        ).first()
        visits = iterates.select(
            "station_id", col(iterates.columns[-1]).alias("visits")
        )
        if stats.residual is None or stats.residual <= max_residual:
            return visits
        # Power iteration always converges. Extrapolation is much faster, so use it while the residual keeps halving.
        if stats.residual < best_residual / 2:
            best_residual = stats.residual
            weights = _extrapolation_weights(
                np.reshape(stats.products, (_STEPS_PER_QUERY, -1))
            )
            extrapolated = sum(
                float(weight) * col(f"step_{step + 1}")
                for step, weight in enumerate(weights)
            )
            visits = iterates.select("station_id", extrapolated.alias("visits"))


def _power_iteration_step(iterates: DataFrame, edges: StationEdges) -> DataFrame:
    """Append a column with the next iteration's visits. Previous columns are preserved via the self-loops."""
    previous_cols = iterates.columns[1:]
    return (
        edges.leaving(iterates)
        .groupBy("target")
        .agg(
            *(
                expr(f"max(if(station_id = target, {name}, null)) AS {name}")
                for name in previous_cols
            ),
            expr(f"1 + sum(chance * {previous_cols[-1]}) AS step_{len(previous_cols)}"),
        )
        .withColumnRenamed("target", "station_id")
    )


def _extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return reduced-rank extrapolation weights, which sum to 1 and minimize the norm of the combined deltas."""
    ridge = 1e-14 * np.trace(gram_matrix) * np.eye(len(gram_matrix))
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(gram_matrix)))
    return weights / weights.sum()
