"""Test that approximate results are within their documented error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, concat, floor, lit, rand, when

from spokehouse.operators.sketches import estimate_frequent_routes
from spokehouse.queries import network
from tests.support import (
    ALL_DATA_FIXTURES,
    read_trips_with_known_stations,
    read_rows,
    valid_seconds,
)


def assert_frequent_route_estimates(results: list, exact_counts: Counter) -> None:
    total_rides = exact_counts.total()
    estimates = {row[:2]: row.approx_rides for row in results}
    assert len(estimates) == len(results) and all(
        row.all_rides == total_rides for row in results
    )
    assert {
        route for route, count in exact_counts.items() if count >= 0.001 * total_rides
    } <= set(estimates)
    for route, estimate in estimates.items():
        assert (
            exact_counts[route]
            >= 0.0005 * total_rides
            >= abs(estimate - exact_counts[route])
        )


@pytest.mark.parametrize("data_dir", ALL_DATA_FIXTURES, indirect=True)
def test_duration_quantiles_are_within_rank_error_bounds(spark, data_dir):
    minutes_by_group = defaultdict(list)
    for trip in read_rows(data_dir, "trips"):
        for group in (trip["start_station_id"], None) if valid_seconds(trip) else ():
            minutes_by_group[group].append(valid_seconds(trip) / 60)
    results = network.approx_duration_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in results) == Counter(
        (group, len(values)) for group, values in minutes_by_group.items()
    )
    for row in results:
        sorted_minutes = sorted(minutes_by_group[row.start_station_id])
        count = row.timed_rides
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                sorted_minutes[min_rank - 1] <= estimate <= sorted_minutes[max_rank - 1]
            )


@pytest.mark.parametrize("data_dir", ALL_DATA_FIXTURES, indirect=True)
def test_distinct_route_counts_are_within_five_percent(spark, data_dir):
    routes_by_period = defaultdict(list)
    for trip in read_trips_with_known_stations(data_dir):
        for period in (
            (f"{trip['started_at']:%Y-%m}", "ALL") if trip["started_at"] else ()
        ):
            routes_by_period[period].append(
                (trip["start_station_id"], trip["end_station_id"])
            )
    results = network.approx_distinct_routes(spark, data_dir).collect()
    assert sorted(row[:2] for row in results) == sorted(
        (period, len(rides)) for period, rides in routes_by_period.items()
    )
    for row in results:
        distinct_routes = set(routes_by_period[row.period_name])
        assert row.approx_routes == pytest.approx(len(distinct_routes), rel=0.05, abs=2)
        assert row.approx_stations == pytest.approx(
            len(set().union(*distinct_routes)), rel=0.05, abs=2
        )


@pytest.mark.parametrize("data_dir", ALL_DATA_FIXTURES, indirect=True)
def test_frequent_routes_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        (trip["start_station_id"], trip["end_station_id"])
        for trip in read_trips_with_known_stations(data_dir)
    )
    assert_frequent_route_estimates(
        network.approx_frequent_routes(spark, data_dir).collect(), exact_counts
    )


def test_frequent_routes_are_within_error_bounds_when_sketches_exceed_capacity(spark):
    route_id = when(col("id") % 3 == 0, floor(1 / (rand(1) + 1e-6))).otherwise(
        col("id")
    )
    trips = spark.range(600_000, numPartitions=7).select(
        concat(lit("1:"), route_id).alias("start_station_id"),
        lit(":").alias("end_station_id"),
    )
    exact_counts = Counter(
        {
            row[:2]: row[2]
            for row in trips.groupBy(*trips.columns)
            .count()
            .where("count > 1")
            .collect()
        }
    )
    exact_counts.update({("rare", i): 1 for i in range(600_000 - exact_counts.total())})
    assert_frequent_route_estimates(
        estimate_frequent_routes(trips).collect(), exact_counts
    )
