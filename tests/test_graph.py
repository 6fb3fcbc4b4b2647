"""Test graph algorithms against brute-force reference implementations and expected invariants."""

import heapq
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import median_low

import numpy as np
import pytest

from spokehouse.graph.components import connected_components
from spokehouse.graph.travel_times import travel_time_from_hub
from spokehouse.queries import network
from spokehouse.sources.tables import create_metadata_table
from tests.support import (
    ALL_DATA_FIXTURES,
    assert_rows,
    read_trips_with_known_stations,
    table,
    valid_seconds,
)


def find_connected_components(edges) -> dict:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for root in sorted(neighbours):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in labels:
                labels[node] = root
                frontier += neighbours[node]
    return labels


def build_trip_matrix(data_dir: str) -> tuple[list[str], np.ndarray]:
    route_counts = Counter(
        (trip["start_station_id"], trip["end_station_id"])
        for trip in read_trips_with_known_stations(data_dir)
    )
    station_index = {
        station: i for i, station in enumerate(sorted(set().union(*route_counts)))
    }
    trip_matrix = np.zeros((len(station_index), len(station_index)))
    for (start, end), count in route_counts.items():
        trip_matrix[station_index[start], station_index[end]] = count
    return list(station_index), trip_matrix


def test_connected_components_handles_long_path_and_star_graphs(spark):
    shuffled = random.Random(1).sample(range(1000, 1300), 300)
    edges = [(node, node + 1) for node in range(300)] + list(
        zip(shuffled, shuffled[1:], strict=False)
    )
    edges += [(2999, leaf) for leaf in range(2000, 2200)] + [(5000, 5000), (1, 0)]
    actual = connected_components(
        create_metadata_table(spark, edges, "node INT, neighbour INT")
    )
    assert_rows(
        actual,
        [
            (node, label)
            for node, label in find_connected_components(edges).items()
            if node != label
        ],
    )


@pytest.mark.parametrize("data_dir", ALL_DATA_FIXTURES, indirect=True)
def test_centrality_matches_exact_pagerank(spark, data_dir):
    stations, trip_matrix = build_trip_matrix(data_dir)
    num_nodes = max(len(stations), 1)
    departures = trip_matrix.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        departures > 0, trip_matrix / np.maximum(departures, 1), 1 / num_nodes
    )
    expected_scores = np.linalg.solve(
        np.eye(len(stations)) - 0.85 * transition_matrix.T,
        np.full(len(stations), 0.15 / num_nodes),
    )
    actual = sorted(network.station_flow_centrality(spark, data_dir).collect())
    assert [row[:3] for row in actual] == list(
        zip(stations, trip_matrix.sum(axis=1), trip_matrix.sum(axis=0), strict=True)
    )
    np.testing.assert_allclose(
        [row.score for row in actual], expected_scores, rtol=1e-9
    )


@pytest.mark.parametrize("data_dir", ALL_DATA_FIXTURES, indirect=True)
def test_travel_times_match_dijkstra(spark, data_dir):
    valid_trips = [
        trip for trip in read_trips_with_known_stations(data_dir) if valid_seconds(trip)
    ]
    durations = defaultdict(lambda: defaultdict(list))
    for trip in valid_trips:
        durations[trip["start_station_id"]][trip["end_station_id"]].append(
            valid_seconds(trip)
        )
    departures = Counter(trip["start_station_id"] for trip in valid_trips)
    queue = [
        (0, 0, hub)
        for hub in sorted(
            departures, key=lambda station: (-departures[station], station)
        )[:1]
    ]
    shortest_paths = {}
    while queue:
        seconds, hops, station = heapq.heappop(queue)
        if station not in shortest_paths:
            shortest_paths[station] = (seconds, hops)
            for end, edge_durations in durations[station].items():
                heapq.heappush(
                    queue, (seconds + median_low(edge_durations), hops + 1, end)
                )
    stations = set(departures) | {trip["end_station_id"] for trip in valid_trips}
    expected = [
        (station, *shortest_paths.get(station, (None, None))) for station in stations
    ]
    assert_rows(network.travel_time_from_hub(spark, data_dir), expected)


def test_shortest_path_minimizes_duration_and_breaks_ties_by_hop_count(spark):
    noon = datetime(2024, 5, 1, 12)
    edges = [(node, node + 1, 60) for node in range(14)] + [(0, 14, 841), (0, 2, 120)]
    rows = [
        (None, 0, 0, noon, noon + timedelta(seconds=seconds), str(start), str(end))
        for start, end, seconds in edges
    ]
    actual = travel_time_from_hub(table(spark, "trips", rows)).where(
        "station_id IN ('2', '14')"
    )
    assert_rows(actual, [("2", 120, 1), ("14", 840, 13)])


@pytest.mark.parametrize(
    ("data_dir", "min_modularity"),
    [("sample_data", 0.6), ("awkward_data", 0), ("empty_data", 0)],
    indirect=["data_dir"],
)
def test_service_zones_are_connected_with_locally_optimal_modularity(
    spark, data_dir, min_modularity
):
    stations, trip_matrix = build_trip_matrix(data_dir)
    actual = sorted(network.service_zones(spark, data_dir).collect())
    weights = trip_matrix + trip_matrix.T
    assert [row[:2] for row in actual] == list(
        zip(stations, weights.sum(axis=1), strict=True)
    )

    zone_by_station = {row.station_id: row.zone_id for row in actual}
    edges = [
        (stations[a], stations[b]) for a, b in zip(*weights.nonzero(), strict=True)
    ]
    intra_zone_edges = [
        (a, b) for a, b in edges if zone_by_station[a] == zone_by_station[b]
    ]
    assert (
        find_connected_components(
            intra_zone_edges + [(station, station) for station in stations]
        )
        == zone_by_station
    )
    zone_sizes = Counter(zone_by_station.values())
    assert all(row.zone_stations == zone_sizes[row.zone_id] for row in actual)

    weights /= max(weights.sum(), 1)
    modularity_matrix = weights - np.outer(weights.sum(axis=1), weights.sum(axis=1))
    membership = np.equal.outer(
        [row.zone_id for row in actual], list(zone_sizes)
    ).astype(float)
    zone_modularity = membership.T @ modularity_matrix @ membership
    assert np.trace(zone_modularity) >= min_modularity
    assert (2 * np.triu(zone_modularity, 1) <= 0.001).all()
    zone_affinity = (
        modularity_matrix - np.diag(np.diag(modularity_matrix))
    ) @ membership
    assert (
        2 * (zone_affinity - (zone_affinity * membership).sum(axis=1, keepdims=True))
        <= 0.001
    ).all()
