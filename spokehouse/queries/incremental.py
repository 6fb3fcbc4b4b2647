"""Batch and streaming queries that incrementally merge raw trips into a stored copy of the warehouse."""

import math
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.plans import incremental
from spokehouse.queries.targets import LANDING_FOLDER, create_scratch_store
from spokehouse.schema import END, RIDER, ROUTE_COLUMNS, START, TIME_COLUMNS
from spokehouse.sources.scratch import create_scratch_folder
from spokehouse.sources.table_store import publish_tables
from spokehouse.sources.tables import read_table, read_tables
from spokehouse.streaming import ingest, measures, stations
from spokehouse.streaming.runner import replay_table

_BATCHES = 3

# Replaying a table copies its rows, so select only the columns each stream needs.
_MOVEMENT = (*ROUTE_COLUMNS, *TIME_COLUMNS)


def upsert_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected trips by ride id and return the resulting fact table."""
    store = create_scratch_store(spark, "facts")
    store.replace("trips", read_table(spark, data_dir, "trips"))
    return incremental.upsert_trip_facts(
        *read_tables(spark, data_dir, "raw_trips", "members", "rideable"), store
    )


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stations from the raw trips and return the resulting station dimension."""
    store = create_scratch_store(spark, "stations")
    store.replace("stations", read_table(spark, data_dir, "stations"))
    return incremental.upsert_stations(read_table(spark, data_dir, "raw_trips"), store)


def extend_category_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new labels from the raw trips and return the resulting rider and vehicle dimensions."""
    store = create_scratch_store(spark, "categories")
    publish_tables(
        store,
        {name: read_table(spark, data_dir, name) for name in ("members", "rideable")},
    )
    return incremental.extend_category_dimensions(
        read_table(spark, data_dir, "raw_trips"), store
    )


def merge_daily_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all source files into the daily summary in batches, replaying the first to exercise idempotency."""
    store = create_scratch_store(spark, "daily")
    raw_trips = read_table(spark, data_dir, "raw_trips")
    source_files = sorted(
        name for (name,) in raw_trips.select("source_file").distinct().collect()
    )
    batches = list(batched(source_files, math.ceil(len(source_files) / _BATCHES) or 1))
    for batch in batches + batches[:1]:
        incremental.merge_daily_measures(
            raw_trips.where(col("source_file").between(batch[0], batch[-1])), store
        )
    return incremental.read_daily_measures(store)


def stream_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the inbox files into a watched folder and summarise the rows ingested per file."""
    store = create_scratch_store(spark, "landed")
    ingest.replay_archived_files(
        read_table(spark, data_dir, "inbox_lines"), LANDING_FOLDER, store
    )
    return ingest.read_ingested_files(store)


def stream_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw trips, join them to the stored dimensions and return the appended fact rows."""
    output_dir = create_scratch_folder(spark, "streamed-facts")
    raw_trips, *dimensions = read_tables(
        spark, data_dir, "raw_trips", "stations", "members", "rideable"
    )
    replay_table(
        raw_trips,
        lambda stream: ingest.append_trip_facts(stream, *dimensions, output_dir),
    )
    return ingest.read_trip_facts(spark, output_dir)


def stream_distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and deduplicate the raw trips, returning the latest record for each ride."""
    store = create_scratch_store(spark, "rides")
    replay_table(
        read_table(spark, data_dir, "raw_trips"),
        lambda stream: ingest.start_ride_deduplication_stream(stream, store),
    )
    return ingest.read_distinct_rides(store)


def stream_hourly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table and return the dashboard measures per clock hour."""
    store = create_scratch_store(spark, "hours")
    trips, members = read_tables(spark, data_dir, "trips", "members")
    trips = trips.select(RIDER.fact_key, *TIME_COLUMNS)
    replay_table(
        trips,
        lambda stream: measures.start_hourly_measures_stream(stream, members, store),
    )
    return measures.read_hourly_measures(store)


def stream_station_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table and return the stations in the top ten ranks by ride count."""
    store = create_scratch_store(spark, "leaderboard")
    trips, station_dim = read_tables(spark, data_dir, "trips", "stations")
    replay_table(
        trips.select(*_MOVEMENT),
        lambda stream: measures.start_leaderboard_stream(stream, station_dim, store),
    )
    return measures.read_leaderboard(store)


def stream_dock_out_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table and return net outflow alerts per station and one-hour sliding window."""
    store = create_scratch_store(spark, "alerts")
    trips = read_table(spark, data_dir, "trips").select(*_MOVEMENT)
    replay_table(
        trips, lambda stream: stations.start_dock_out_alerts_stream(stream, store)
    )
    return stations.read_dock_out_alerts(store)


def stream_station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw trips and return the registry of observed stations."""
    store = create_scratch_store(spark, "registry")
    raw_trips, station_dim = read_tables(spark, data_dir, "raw_trips", "stations")
    raw_trips = raw_trips.select(
        "row_seq", START.station_name, END.station_name, *_MOVEMENT
    )
    replay_table(
        raw_trips,
        lambda stream: stations.start_station_registry_stream(
            stream, station_dim, store
        ),
    )
    return stations.read_station_registry(store)


def stream_station_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table and sessionize each station's departures into busy periods."""
    store = create_scratch_store(spark, "spells")
    trips = read_table(spark, data_dir, "trips").select(*_MOVEMENT)
    replay_table(
        trips, lambda stream: stations.start_busy_periods_stream(stream, store)
    )
    return stations.read_busy_periods(store)
