"""Station-level streaming jobs: dock-out alerts, a registry of observed stations, and busy periods.

These jobs never drop late data, so their results don't depend on batching or order of arrival.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.times import month_start, quarter_hour_start, week_start
from spokehouse.operators.availability import merge_sessions, sessionize_by_slot
from spokehouse.operators.lookups import broadcast_if_small
from spokehouse.operators.sides import (
    build_dock_events,
    event_count_columns,
    is_end,
    stack_sides,
    with_normalized_ids,
)
from spokehouse.operators.trip_model import build_station_name_lookup
from spokehouse.sources.scratch import stage
from spokehouse.sources.table_store import TableStore, Transaction, list_source_files
from spokehouse.streaming.runner import start_stream_to_store


def _explode_quarter_hours(first_offset: int, last_offset: int) -> Column:
    """Explode into one row per 15-minute offset from ``quarter``, ``first_offset`` to ``last_offset`` inclusive."""
    offsets = (
        lit(timedelta(minutes=15 * step))
        for step in range(first_offset, last_offset + 1)
    )
    return explode(array(*(col("quarter") + offset for offset in offsets)))


def _sum_event_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("departures", "arrivals"))
    )


def _aggregate_changed_windows(
    quarter_counts: DataFrame, changed_quarters: DataFrame
) -> DataFrame:
    """Sum ``quarter_counts`` per station over each one-hour sliding window that contains a changed quarter hour.

    Rows are shuffled by the one or two days on which their windows start, and exploded into windows only afterwards.
    """
    change_flags = changed_quarters.select(
        "station_id", "quarter", lit(True).alias("is_changed")
    )
    earliest_window_start = col("quarter") - lit(timedelta(minutes=45))
    days = array_distinct(
        array(earliest_window_start.cast("date"), col("quarter").cast("date"))
    )
    return (
        quarter_counts.unionByName(change_flags, allowMissingColumns=True)
        .withColumn("day", explode(days))
        .repartition("station_id", "day")
        .withColumn("window_start", _explode_quarter_hours(-3, 0))
        .where(col("window_start").cast("date") == col("day"))
        .groupBy("station_id", "day", "window_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("departures", "arrivals")),
            F.max("is_changed").alias("is_changed")
        )
        .where("is_changed")
        .drop("day", "is_changed")
    )


def start_dock_out_alerts_stream(
    trips: DataFrame,
    store: TableStore,
    min_outflow: int = 2,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``alerts``: one-hour sliding windows in which a station's net outflow is at least ``min_outflow``.

    Windows slide every 15 minutes. An alert is retracted when late bike arrivals offset the outflow. The stream
    is stateless: each micro-batch's counts are added to the ``quarters`` table, which like ``alerts`` is
    partitioned by week, and only the affected windows are recomputed.
    """
    window_keys = ["station_id", "window_start"]
    week = week_start(col("quarter"))

    def count_events_by_quarter_hour(batch: DataFrame) -> DataFrame:
        quarter = quarter_hour_start(col("seen_at")).alias("quarter")
        return (
            build_dock_events(batch)
            .groupBy("station_id", quarter)
            .agg(*event_count_columns())
        )

    def update_alerts(counts: DataFrame, transaction: Transaction) -> None:
        affected_partitions = transaction.partitions("quarters", counts, week)
        keys = ("station_id", "quarter")
        transaction.rewrite(
            "quarters",
            counts,
            affected_partitions,
            lambda stored: _sum_event_counts(stored.union(counts), *keys),
            week,
        )
        window_partitions = transaction.partitions(
            "quarters",
            counts.select(_explode_quarter_hours(-3, 3).alias("quarter")),
            week,
        )
        affected_windows = _aggregate_changed_windows(
            transaction.read("quarters", counts, window_partitions), counts
        )
        # Departure counts only increase, so a window with too few departures has no alert to raise or retract.
        candidate_windows = affected_windows.where(col("departures") >= min_outflow)
        candidate_windows = stage(
            candidate_windows.withColumn(
                "net_outflow", col("departures") - col("arrivals")
            )
        )
        transaction.upsert(
            "alerts",
            candidate_windows,
            window_keys,
            week_start(col("window_start")),
            col("net_outflow") >= min_outflow,
        )

    return start_stream_to_store(
        trips,
        store,
        update_alerts,
        summarize=count_events_by_quarter_hour,
        every=trigger_interval,
    )


def read_dock_out_alerts(store: TableStore) -> DataFrame:
    return store.read(
        "alerts",
        "station_id STRING, window_start TIMESTAMP_NTZ, departures BIGINT, arrivals BIGINT, net_outflow BIGINT",
    )


def start_station_registry_stream(
    raw_trips: DataFrame,
    stations: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each observed station id's first and latest name into ``registry``, flagging ids not in the warehouse."""
    delivery_order = struct("row_seq", is_end())
    sides = stack_sides(
        raw_trips, ["station_id", "station_name", "seen_at"], keep=["row_seq"]
    )
    observed_stations = (
        with_normalized_ids(sides.where(col("station_name").isNotNull()))
        .groupBy("station_id")
        .agg(
            min_by("station_name", delivery_order).alias("first_name"),
            max_by("station_name", delivery_order).alias("latest_name"),
            count("*").alias("sightings"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )
    name_lookup = build_station_name_lookup(stations)

    def upsert_registry(updates: DataFrame, transaction: Transaction) -> None:
        flagged = name_lookup.attach(updates).withColumn(
            "is_new", col("station_name").isNull()
        )
        transaction.upsert(
            "registry", flagged.drop("station_name"), ["station_id"], by=lit(0)
        )

    return start_stream_to_store(
        observed_stations, store, upsert_registry, every=trigger_interval
    )


def read_station_registry(store: TableStore) -> DataFrame:
    return store.read(
        "registry",
        "station_id STRING, first_name STRING, latest_name STRING, sightings BIGINT, "
        "first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, is_new BOOLEAN",
    )


def start_busy_periods_stream(
    trips: DataFrame,
    store: TableStore,
    max_gap: timedelta = timedelta(minutes=15),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``spells``: per-station sessions in which consecutive departures are at most ``max_gap`` apart.

    A late departure may merge two sessions of any age, which session windows support only by retaining and
    re-emitting all sessions. Instead, each micro-batch is reduced to partial sessions and merged with the stored
    sessions within ``max_gap`` of them. Single departures are stored too, since later data may extend them.
    """

    def merge_batch(batch_sessions: DataFrame, transaction: Transaction) -> None:
        # Compute merge ranges per day so that one late departure doesn't match every later session.
        merge_ranges = batch_sessions.groupBy(
            col("station_id").alias("reached_id"), to_date("spell_start").alias("day")
        ).agg(
            (F.min("spell_start") - lit(max_gap)).alias("reach_from"),
            (F.max("spell_end") + lit(max_gap)).alias("reach_until"),
        )
        merge_ranges = broadcast_if_small(stage(merge_ranges))
        overlaps_range = (
            (col("station_id") == col("reached_id"))
            & (col("spell_end") >= col("reach_from"))
            & (col("spell_start") <= col("reach_until"))
        )

        def merge_with_stored(stored: DataFrame) -> DataFrame:
            merged = merge_sessions(
                stored.join(merge_ranges, overlaps_range, "semi").unionByName(
                    batch_sessions
                ),
                max_gap,
            )
            return merged.unionByName(stored.join(merge_ranges, overlaps_range, "anti"))

        affected_files = list_source_files(
            transaction.with_files("spells", like=batch_sessions).join(
                merge_ranges, overlaps_range, "semi"
            )
        )
        transaction.rewrite(
            "spells",
            batch_sessions,
            affected_files,
            merge_with_stored,
            by=month_start(col("spell_start")),
        )

    return start_stream_to_store(
        trips,
        store,
        merge_batch,
        summarize=lambda batch: sessionize_by_slot(batch, max_gap),
        every=trigger_interval,
    )


def read_busy_periods(store: TableStore) -> DataFrame:
    """Return the stored sessions that have at least two departures."""
    schema = "station_id STRING, spell_start TIMESTAMP_NTZ, spell_end TIMESTAMP_NTZ, departures BIGINT"
    return store.read("spells", schema).where(col("departures") >= 2)
