from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import product

import pytest

from spokehouse.models.truck_tours import plan_stock, plan_tours
from spokehouse.queries import network, predictions
from spokehouse.sources.tables import create_metadata_table, read_tables
from tests.support import (
    ALL_DATA_FIXTURES,
    assert_rows,
    haversine_metres,
    read_rows,
    table,
)

CUTOFF = date(2024, 4, 17)


def positions(data_dir: str) -> dict[str, tuple[float, float]]:
    rows = [
        row
        for row in read_rows(data_dir, "stations")
        if None not in (row["lat"], row["lng"])
    ]
    return {
        row["station_id"]: (float(row["lat"]), float(row["lng"]))
        for row in rows
        if row["lat"] or row["lng"]
    }


@pytest.mark.parametrize("data_dir", ALL_DATA_FIXTURES, indirect=True)
def test_moves_match_greedy_nearest_pair_reference(spark, data_dir):
    coords = positions(data_dir)
    daily_surplus = defaultdict(Counter)
    for trip in read_rows(data_dir, "trips"):
        if (
            trip["started_at"]
            and trip["start_station_id"] in coords
            and trip["end_station_id"] in coords
        ):
            daily_surplus[trip["started_at"].date()][trip["start_station_id"]] -= 1
            daily_surplus[trip["started_at"].date()][trip["end_station_id"]] += 1
    expected = []
    for day, surplus in daily_surplus.items():
        pairs = product(+surplus, -surplus)
        for metres, source, target in sorted(
            (round(haversine_metres(coords[a], coords[b])), a, b) for a, b in pairs
        ):
            if bikes := min(surplus[source], -surplus[target]):
                surplus.update({source: -bikes, target: bikes})
                expected.append((day, source, target, bikes, metres))
    assert_rows(network.rebalancing_moves(spark, data_dir), expected)


@pytest.mark.parametrize("data_dir", ALL_DATA_FIXTURES, indirect=True)
def test_tours_respect_truck_and_station_capacity(spark, data_dir):
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    shifts = sorted(
        plan_stock(trips, CUTOFF).collect(), key=lambda shift: shift.shift_start
    )
    stock = {shift.station_id: shift.docks / 2 for shift in shifts}
    for shift in shifts:
        assert shift.expected_stock == pytest.approx(stock[shift.station_id])
        for delta in (shift.bikes_delivered, shift.net_inflow):
            stock[shift.station_id] += delta
            assert -1e-9 <= stock[shift.station_id] <= shift.docks + 1e-9

    delivered_bikes = Counter()
    load_by_tour = {}
    coords = positions(data_dir)
    stops = plan_tours(trips, stations, CUTOFF, truck_bikes=3).collect()
    for stop in sorted(stops, key=lambda stop: stop.stop_no or 0):
        delivered_bikes[stop.station_id, stop.shift_start] += (
            stop.runs * stop.bikes_delivered
        )
        assert stop.is_routed == (stop.station_id in coords)
        if not stop.is_routed:
            continue
        tour_key = stop[:3]
        load_before = stop.load_after + stop.bikes_delivered
        assert (
            load_by_tour.get(tour_key, load_before) == load_before
            and 0 <= load_before <= 3
            and 0 <= stop.load_after <= 3
        )
        load_by_tour[tour_key] = stop.load_after
    visits = [shift for shift in shifts if shift.target_stock is not None]
    assert delivered_bikes == {
        (visit.station_id, visit.shift_start): visit.bikes_delivered for visit in visits
    }
    assert bool(visits) == bool(coords)


def test_stations_with_spare_capacity_are_not_visited(spark, sample_data):
    (trips,) = read_tables(spark, sample_data, "trips")
    visited = (
        plan_stock(trips, CUTOFF)
        .where("target_stock IS NOT NULL")
        .select("station_id")
        .distinct()
        .collect()
    )
    capacities = create_metadata_table(
        spark,
        [(row.station_id, 500) for row in visited],
        "station_id STRING, docks BIGINT",
    )
    assert (
        visited
        and plan_stock(trips, CUTOFF, capacities=capacities)
        .where("target_stock IS NOT NULL")
        .isEmpty()
    )


def test_tours_prevent_dock_outs_in_holdout_week(spark):
    # Every morning ten riders go from A to B, and only six come back in the evening.
    rides = [
        {
            "start_station_id": start_id,
            "end_station_id": end_id,
            "started_at": ts,
            "ended_at": ts + timedelta(minutes=9),
        }
        for day in range(-56, 7)
        for start_id, end_id, hour, rider_count in (
            ("A", "B", 8, 10),
            ("B", "A", 17, 6),
        )
        for ts in [datetime.combine(CUTOFF, time(hour)) + timedelta(day)] * rider_count
    ]
    trips = table(
        spark, "trips", [*rides, {"start_station_id": "A", "end_station_id": "-1"}]
    )
    stations = table(
        spark, "stations", [("A", "Alder", 45, 7), ("B", "Birch", 45, Decimal("7.01"))]
    )
    capacities = create_metadata_table(
        spark, [("A", 16), ("B", 16)], "station_id STRING, docks BIGINT"
    )
    stops = plan_tours(trips, stations, CUTOFF, capacities=capacities).collect()

    holdout = [ride for ride in rides if ride["started_at"].date() >= CUTOFF]
    rider_events = [
        (ride["started_at"], ride["start_station_id"], -1) for ride in holdout
    ]
    rider_events += [(ride["ended_at"], ride["end_station_id"], 1) for ride in holdout]
    truck_events = [
        (stop.shift_start, stop.station_id, stop.runs * stop.bikes_delivered)
        for stop in stops
    ]

    def count_dock_outs(events: list[tuple]) -> int:
        stock, failures = {"A": 8, "B": 8}, 0
        for _, station, delta in sorted(events):
            if 0 <= stock[station] + delta <= 16:
                stock[station] += delta
            else:
                failures += 1
        return failures

    assert count_dock_outs(rider_events) > 40
    assert count_dock_outs(rider_events + truck_events) == 0


def read_station_events(data_dir: str) -> list[tuple[datetime, int, str]]:
    """Return (timestamp, stock delta, station ID) for each departure and arrival with a known time and station."""
    event_specs = (
        ("started_at", -1, "start_station_id"),
        ("ended_at", 1, "end_station_id"),
    )
    trips = read_rows(data_dir, "trips")
    events = [
        (trip[time_column], delta, trip[station_column])
        for trip in trips
        for time_column, delta, station_column in event_specs
    ]
    return [event for event in events if event[0] and event[2] != "-1"]


def test_plan_prevents_90_percent_of_dock_outs_at_busiest_sample_stations(
    spark, sample_data
):
    cutoff_ts = datetime.combine(CUTOFF, time())
    events = read_station_events(sample_data)
    holdout_events = [
        event for event in events if cutoff_ts <= event[0] < cutoff_ts + timedelta(7)
    ]
    busiest_stations = {
        station
        for station, _ in Counter(station for _, _, station in events).most_common(10)
    }
    all_stops = predictions.predictive_rebalancing_plan(spark, sample_data).collect()
    stops = [stop for stop in all_stops if stop.station_id in busiest_stations]
    capacities = (
        plan_stock(*read_tables(spark, sample_data, "trips"), CUTOFF)
        .select("station_id", "docks")
        .distinct()
    )
    docks = {
        station: capacity
        for station, capacity in capacities.collect()
        if station in busiest_stations
    }
    assert set(docks) == busiest_stations and all(
        stop.docks == docks[stop.station_id] for stop in stops
    )

    def count_dock_outs(visits: list) -> int:
        stock = {station: capacity // 2 for station, capacity in docks.items()}
        failures = 0
        stock_events = [
            (visit.shift_start, False, visit.target_stock, visit.station_id)
            for visit in visits
        ]
        stock_events += [
            (ts, True, delta, station)
            for ts, delta, station in holdout_events
            if station in busiest_stations
        ]
        for _, is_rider, bikes, station in sorted(stock_events):
            unclamped_stock = stock[station] + bikes if is_rider else bikes
            stock[station] = min(max(unclamped_stock, 0), docks[station])
            failures += stock[station] != unclamped_stock
        return failures

    assert count_dock_outs([]) >= 10 * max(count_dock_outs(stops), 1)


@pytest.mark.parametrize("data_dir", ALL_DATA_FIXTURES, indirect=True)
def test_dock_out_replay_matches_sequential_simulation(spark, data_dir):
    dock_counts = [
        row for row in read_rows(data_dir, "dock_counts") if None not in row.values()
    ]
    events = [
        (row["counted_at"], -2, row["count_id"], row["station_id"], row)
        for row in dock_counts
    ]
    events += [
        (ts, -delta, 0, station, delta)
        for ts, delta, station in read_station_events(data_dir)
    ]
    docks = {}
    stock = {}
    closing_stock = {}
    daily_totals = defaultdict(lambda: [0, 0, 0, 0])
    for ts, _, _, station, payload in sorted(events, key=lambda event: event[:3]):
        if isinstance(payload, dict):
            if 0 <= payload["bikes"] <= payload["docks"]:
                docks[station], stock[station] = payload["docks"], payload["bikes"]
        elif station in docks:
            is_dock_out = not 0 <= stock[station] + payload <= docks[station]
            stock[station] += 0 if is_dock_out else payload
            daily_totals[station, ts.date()][payload > 0] += 1
            daily_totals[station, ts.date()][2 + (payload > 0)] += is_dock_out
        closing_stock[station, ts.date()] = stock.get(station)
    assert_rows(
        network.replay_dock_outs(spark, data_dir),
        [(*key, *totals, closing_stock[key]) for key, totals in daily_totals.items()],
    )
