"""Station network queries: routes, availability, graph structure and rebalancing."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.graph import centrality, travel_times, zones
from spokehouse.operators import (
    availability,
    dock_replay,
    geography,
    rebalancing,
    routes,
    sketches,
)
from spokehouse.queries.targets import create_scratch_store
from spokehouse.sources.tables import read_table, read_tables


def station_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count, mean duration and imbalance for each route."""
    return routes.build_flow_matrix(*read_tables(spark, data_dir, "trips", "stations"))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per rider type and day type (workday or weekend)."""
    return routes.top_routes(*read_tables(spark, data_dir, "trips", "members"))


def station_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's net inflow by day type and hour of day."""
    return availability.hourly_net_flow(read_table(spark, data_dir, "trips"))


def daily_dock_out_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bikes and free docks each station needed at the start of each day."""
    return availability.dock_out_exposure(read_table(spark, data_dir, "trips"))


def replay_dock_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate how often riders would find a station empty or full, given its dock and bike counts."""
    return dock_replay.replay_dock_outs(
        *read_tables(spark, data_dir, "trips", "dock_counts")
    )


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent rides per vehicle type and day."""
    return availability.peak_bikes_in_use(
        *read_tables(spark, data_dir, "trips", "rideable")
    )


def station_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least 24 hours between consecutive departures from a station."""
    return availability.find_idle_gaps(read_table(spark, data_dir, "trips"))


def station_demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a station's departures far exceeded its baseline for that weekday."""
    return availability.detect_demand_surges(read_table(spark, data_dir, "trips"))


def distance_and_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute straight-line distance and speed by rider and vehicle type."""
    return geography.distance_and_speed(read_table(spark, data_dir, "raw_trips"))


def off_dock_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas where many rides end away from any dock."""
    return geography.off_dock_hotspots(read_table(spark, data_dir, "raw_trips"))


def station_flow_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station centrality as the long-run distribution of bikes under the observed trip flows."""
    return centrality.flow_centrality(read_table(spark, data_dir, "trips"))


def travel_time_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path times from the busiest hub to every station, using typical ride durations."""
    return travel_times.travel_time_from_hub(read_table(spark, data_dir, "trips"))


def service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into zones so that most trips start and end in the same zone."""
    return zones.service_zones(read_table(spark, data_dir, "trips"))


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the overnight moves that offset each day's net flow of bikes."""
    return rebalancing.plan_overnight_moves(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trip duration, per start station and overall."""
    return sketches.estimate_duration_quantiles(read_table(spark, data_dir, "trips"))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate monthly distinct route and station counts from the sketches alone."""
    daily_sketches = sketches.build_daily_route_sketches(
        read_table(spark, data_dir, "trips")
    )
    return sketches.estimate_distinct_routes_by_month(
        create_scratch_store(spark, "sketches").replace(
            "daily_route_sketches", daily_sketches
        )
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent routes (heavy hitters) and estimate their ride counts with bounded error."""
    return sketches.estimate_frequent_routes(read_table(spark, data_dir, "trips"))
