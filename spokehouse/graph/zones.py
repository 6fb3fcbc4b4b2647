"""Community detection: group stations into largely self-contained zones by optimizing modularity.

This follows the Louvain method (Blondel et al., 2008), with nodes moved in parallel: stations move to
the zone with the highest gain, zones are then collapsed into nodes and merged the same way, and
disconnected zones are split. Every accepted step increases modularity, so the search terminates.

Throughout, *edges* have columns ``node``, ``neighbour`` and ``weight`` and are listed in both directions;
*zones* have columns ``node``, ``degree`` (the sum of the node's edge weights) and ``zone``.
"""

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from spokehouse.functions.measures import sum_where
from spokehouse.graph.components import connected_components
from spokehouse.operators.lookups import Lookup
from spokehouse.operators.routes import count_rides_by_route
from spokehouse.schema import END, START
from spokehouse.sources.scratch import advance_staged_state, stage

logger = logging.getLogger(__name__)

# Keep applying small moves while their combined estimated modularity gain exceeds this threshold.
_MIN_MODULARITY_GAIN = 0.005
_SWEEPS_BETWEEN_MERGES = 3

# The pull column is the edge weight between a node and a zone, minus its expected value in a random graph.
# A null best_zone means a new singleton zone, whose pull is 0. Two singleton nodes that choose each
# other would only swap zones, so the one with the higher degree does not move.
_BEST_MOVES_SQL = """
    WITH pulls AS (
        SELECT *, weight - degree / {total} * other_zone_degree AS pull,
               zone_size + other_zone_size = 2
                   AND array(zone_degree, zone) > array(other_zone_degree, other_zone) AS waits
        FROM {ties}
    ), by_node AS (
        SELECT node, degree, zone,
               sum(if(other_zone = zone, weight, 0)) - degree / {total} * zone_degree AS excess_inside,
               sum(if(other_zone = zone, weight_to_others, 0)) - degree / {total} * (zone_degree - degree) AS own_pull,
               max(struct(pull, other_zone, waits)) FILTER (WHERE other_zone <> zone AND pull > 0) AS best
        FROM pulls
        GROUP BY node, degree, zone, zone_degree
    )
    SELECT node, degree, zone, best.other_zone AS best_zone,
           if(best.waits, 0, greatest(2 * (zeroifnull(best.pull) - own_pull) / {total}, 0)) AS gain,
           excess_inside / {total} AS modularity
    FROM by_node
"""


def service_zones(trips: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Assign each station to a connected zone, identified by the zone's smallest station id.

    In the result, neither merging two zones nor moving one station increases modularity by more than
    ``tolerance``.
    """
    both_directions = [
        struct(col(a.station_id).alias("node"), col(b.station_id).alias("neighbour"))
        for a, b in ((START, END), (END, START))
    ]
    edges = stage(
        _sum_edge_weights(
            count_rides_by_route(trips).select(
                inline(array(*both_directions)), col("rides").alias("weight")
            )
        )
    )
    search = _ZoneSearch(edges.agg(sum_where("weight")).first()[0], tolerance)
    zones = search.divide(edges)
    zone_window = Window.partitionBy("zone")
    return zones.select(
        col("node").alias("station_id"),
        col("degree").alias("trip_ends"),
        F.min("node").over(zone_window).alias("zone_id"),
        F.count("*").over(zone_window).alias("zone_stations"),
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))


def _init_singleton_zones(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.sum("weight").alias("degree"), xxhash64("node").alias("zone")
    )


def _with_zones(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Join the zone columns to both endpoints of each edge, prefixing the neighbour's with ``other_``."""
    lookup = Lookup(zones, ["node"])
    return lookup.attach(lookup.attach(edges, ["neighbour"], "other_"))


def _node_zone_weights(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum the edge weights from each node to each adjacent zone, including the size and degree of both zones."""
    lookup = Lookup(
        zones.selectExpr(
            "*",
            "sum(degree) OVER (PARTITION BY zone) AS zone_degree",
            "count(*) OVER (PARTITION BY zone) AS zone_size",
        ),
        ["node"],
    )
    return lookup.attach(
        lookup.attach(edges, ["neighbour"], "other_")
        .groupBy("node", "other_zone", "other_zone_degree", "other_zone_size")
        .agg(
            expr("sum(weight) AS weight"),
            expr("sum(if(node = neighbour, 0, weight)) AS weight_to_others"),
        )
    )


@dataclass(frozen=True)
class _MoveEvaluation:
    """Each node's best move, evaluated independently, with the current modularity and the estimated gains."""

    moves: DataFrame
    modularity: float
    total_gain: float
    top_gain: float
    top_node: str | int | None

    @property
    def zones(self) -> DataFrame:
        return self.moves.select("node", "degree", "zone")


class _ZoneSearch:
    def __init__(self, total_weight: int, tolerance: float):
        self._total_weight = float(total_weight)
        self._tolerance = tolerance
        self._attempts = count()
        self._are_connected = True
        self._is_finished = False

    def divide(self, edges: DataFrame) -> DataFrame:
        zones = stage(_init_singleton_zones(edges))
        while not self._is_finished:
            zones = advance_staged_state(
                zones, lambda current: self._improve(edges, current)
            )
        return zones

    def _improve(self, edges: DataFrame, zones: DataFrame) -> DataFrame:
        before = self._assess(edges, zones)
        after = self._move_nodes(edges, before)
        zones, has_merged = self._merge_zones(edges, after.zones)
        self._are_connected &= after is before and not has_merged
        if has_merged or not self._is_settled(after):
            return zones
        zones, has_split = (
            (zones, False) if self._are_connected else _split_zones(edges, zones)
        )
        self._are_connected, self._is_finished = True, not has_split
        return zones

    def _is_settled(self, evaluation: _MoveEvaluation) -> bool:
        return (
            evaluation.top_gain <= self._tolerance
            and evaluation.total_gain <= _MIN_MODULARITY_GAIN
        )

    def _assess(self, edges: DataFrame, zones: DataFrame) -> _MoveEvaluation:
        moves = stage(
            edges.sparkSession.sql(
                _BEST_MOVES_SQL,
                ties=_node_zone_weights(edges, zones),
                total=self._total_weight,
            )
        )
        totals = moves.selectExpr(
            "zeroifnull(sum(modularity))",
            "zeroifnull(sum(gain))",
            "zeroifnull(max(gain))",
            "max(struct(gain, node)).node",
        )
        return _MoveEvaluation(moves, *totals.first())

    def _move_nodes(
        self, edges: DataFrame, current: _MoveEvaluation
    ) -> _MoveEvaluation:
        """Run a limited number of local-move sweeps.

        Parallel moves can conflict. A sweep that gains too little is discarded and retried with half
        as many moves, down to the single best move, which always increases modularity.
        """
        sweeps, sample_modulus = 0, 1
        while sweeps < _SWEEPS_BETWEEN_MERGES and not self._is_settled(current):
            node_hash = xxhash64("node", lit(next(self._attempts)))
            should_move = (col("gain") > 0) & (
                (pmod(node_hash, lit(sample_modulus)) == 0)
                | (col("node") == current.top_node)
            )
            new_zone = when(should_move, coalesce("best_zone", node_hash)).otherwise(
                col("zone")
            )
            candidate = self._assess(
                edges, current.moves.select("node", "degree", new_zone.alias("zone"))
            )
            actual_gain = candidate.modularity - current.modularity
            logger.debug(
                "One in %d nodes moved: modularity %.4f (%+.4f)",
                sample_modulus,
                candidate.modularity,
                actual_gain,
            )
            is_accepted = actual_gain >= current.top_gain / 2
            meets_gain_target = actual_gain >= current.total_gain / sample_modulus / 4
            sample_modulus = (
                max(sample_modulus // 2, 1)
                if is_accepted and meets_gain_target
                else sample_modulus * 2
            )
            if is_accepted:
                current, sweeps = candidate, sweeps + 1
        return current

    def _merge_zones(
        self, edges: DataFrame, zones: DataFrame
    ) -> tuple[DataFrame, bool]:
        """Collapse each zone into a node and cluster the resulting graph recursively."""
        zone_edges = stage(
            _sum_edge_weights(
                _with_zones(edges, zones)
                .select("zone", "other_zone", "weight")
                .toDF(*edges.columns)
            )
        )
        evaluation = self._assess(zone_edges, _init_singleton_zones(zone_edges))
        if self._is_settled(evaluation):
            return zones, False
        parent_zones, _ = self._merge_zones(
            zone_edges, self._move_nodes(zone_edges, evaluation).zones
        )
        merged = Lookup(parent_zones.select("node", "zone"), ["node"]).attach(
            zones, ["zone"], "merged_"
        )
        return merged.select("node", "degree", col("merged_zone").alias("zone")), True


def _split_zones(edges: DataFrame, zones: DataFrame) -> tuple[DataFrame, bool]:
    """Split each zone into its connected components."""
    intra_zone_edges = _with_zones(edges, zones).where(col("zone") == col("other_zone"))
    components = Lookup(connected_components(intra_zone_edges), ["node"]).attach(zones)
    components = components.withColumn("part", xxhash64(coalesce("component", "node")))
    zone_count, component_count = components.agg(
        count_distinct("zone"), count_distinct("part")
    ).first()
    return (
        components.select("node", "degree", col("part").alias("zone")),
        component_count > zone_count,
    )
