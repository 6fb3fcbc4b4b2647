"""Streaming aggregations that keep dashboard measures up to date.

Trips may arrive weeks late and must all be counted, so there is no watermark. State size grows
with the number of hours and stations, not trips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.measures import as_trip_aggregates, dashboard_measures
from spokehouse.functions.times import hour_start, month_start
from spokehouse.operators.rankings import (
    RANKS_SHOWN,
    rank_by_rides_desc,
    sum_rides_by_name,
    start_station_id_column,
)
from spokehouse.operators.trip_model import with_rider_label
from spokehouse.sources.table_store import TableStore, Transaction
from spokehouse.streaming.runner import start_stream_to_store


def start_hourly_measures_stream(
    trips: DataFrame, members: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert each clock hour's ride count, mean duration and member share into ``hourly_measures``."""
    hourly_measures = (
        with_rider_label(
            as_trip_aggregates(trips.where(col("started_at").isNotNull())), members
        )
        .groupBy(hour_start(col("started_at")).alias("hour_start"))
        .agg(*dashboard_measures())
    )

    def upsert_batch(changed_hours: DataFrame, transaction: Transaction) -> None:
        transaction.upsert(
            "hourly_measures",
            changed_hours,
            ["hour_start"],
            by=month_start(col("hour_start")),
        )

    return start_stream_to_store(hourly_measures, store, upsert_batch, every=every)


def read_hourly_measures(store: TableStore) -> DataFrame:
    return store.read(
        "hourly_measures",
        "hour_start TIMESTAMP_NTZ, total_rides BIGINT, avg_duration_min DOUBLE, member_share DOUBLE",
    )


def start_leaderboard_stream(
    trips: DataFrame, stations: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Rank start station names by ride count and publish the top ten ranks to ``leaderboard`` after each batch."""

    def publish_leaderboard(counts: DataFrame, transaction: Transaction) -> None:
        ranked_stations = sum_rides_by_name(counts, stations).withColumns(
            {
                "ride_share": col("total_rides")
                / F.sum("total_rides").over(Window.partitionBy()),
                "rank_desc": rank_by_rides_desc(),
            }
        )
        transaction.replace(
            "leaderboard", ranked_stations.where(col("rank_desc") <= RANKS_SHOWN)
        )

    start_station_counts = trips.groupBy(start_station_id_column()).agg(
        count("*").alias("rides")
    )
    return start_stream_to_store(
        start_station_counts,
        store,
        publish_leaderboard,
        output_mode="complete",
        every=every,
    )


def read_leaderboard(store: TableStore) -> DataFrame:
    return store.read(
        "leaderboard",
        "station_name STRING, total_rides BIGINT, ride_share DOUBLE, rank_desc INT",
    )
