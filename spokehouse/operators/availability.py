"""Availability metrics: station net flow, idle gaps, demand surges and concurrent bike usage.

These metrics depend on event order, and the data can be heavily skewed towards one hub. To avoid running
a window over all of a station's events, events are pre-aggregated into short time slots in parallel and
only the slots are sorted.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    hour,
    inline,
    lit,
    min_by,
    sqrt,
    struct,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from spokehouse.functions.station_ids import is_known
from spokehouse.functions.times import (
    day_type,
    exact_seconds,
    has_valid_duration,
    midnight,
    slot_number,
)
from spokehouse.operators.lookups import Lookup
from spokehouse.operators.sides import build_dock_events, event_count_columns, is_end
from spokehouse.operators.trip_model import with_vehicle_label
from spokehouse.schema import END, START, VEHICLE, TripSide
from spokehouse.sources.scratch import stage

_BALANCE_SLOT = timedelta(minutes=15)
_COMPARISON_WEEKS = 4


def side_events(trips: DataFrame, side: TripSide) -> DataFrame:
    """Return ``station_id`` and ``seen_at`` for the departures or arrivals where both are known."""
    events = trips.select(
        col(side.station_id).alias("station_id"), col(side.seen_at).alias("seen_at")
    )
    return events.where(is_known("station_id") & col("seen_at").isNotNull())


def hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and net inflow per station, day type and hour."""
    seen_at = col("seen_at")
    return (
        build_dock_events(trips)
        .groupBy(
            "station_id",
            day_type(seen_at).alias("day_type"),
            hour(seen_at).alias("hour_of_day"),
        )
        .agg(*event_count_columns())
        .withColumn("net_inflow", col("arrivals") - col("departures"))
    )


def daily_balance_extremes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise the running total of ``change``, ordered by ``seen_at`` and reset to 0 each day.

    Returns, per key and ``ride_date``, the ``lowest`` and ``highest`` balance after any timestamp, when
    each is first reached (``lowest_at``, ``highest_at``) and the ``closing`` balance.
    """
    day_keys = [*keys, "ride_date"]
    net_changes = (
        changes.groupBy(*keys, "seen_at")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "ride_date": col("seen_at").cast("date"),
                "slot": slot_number(col("seen_at"), _BALANCE_SLOT),
            }
        )
    )
    slot_window = (
        Window.partitionBy(*day_keys, "slot")
        .orderBy("seen_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slot_stats = (
        net_changes.withColumn("balance", F.sum("change").over(slot_window))
        .groupBy(*day_keys, "slot")
        .agg(
            F.sum("change").alias("change"),
            F.min("balance").alias("lowest"),
            F.max("balance").alias("highest"),
            min_by("seen_at", struct("balance", "seen_at")).alias("lowest_at"),
            min_by("seen_at", struct(-col("balance"), "seen_at")).alias("highest_at"),
        )
    )
    opening_balance = F.sum("change").over(
        Window.partitionBy(*day_keys).orderBy("slot")
    ) - col("change")
    return (
        slot_stats.withColumns(
            {
                "lowest": opening_balance + col("lowest"),
                "highest": opening_balance + col("highest"),
            }
        )
        .groupBy(*day_keys)
        .agg(
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            min_by("lowest_at", struct("lowest", "slot")).alias("lowest_at"),
            min_by("highest_at", struct(-col("highest"), "slot")).alias("highest_at"),
            F.sum("change").alias("closing"),
        )
    )


def dock_out_exposure(trips: DataFrame) -> DataFrame:
    """Compute the bikes and free docks needed at midnight to meet the day's demand, per station and date."""
    changes = build_dock_events(trips).withColumn(
        "change", when(is_end(), 1).otherwise(-1)
    )
    return daily_balance_extremes(changes, ["station_id"]).select(
        "station_id",
        "ride_date",
        greatest(-col("lowest"), lit(0)).alias("bikes_needed"),
        greatest("highest", lit(0)).alias("docks_needed"),
        col("closing").alias("closing_balance"),
        when(col("lowest") < 0, col("lowest_at")).alias("lowest_at"),
    )


def peak_bikes_in_use(trips: DataFrame, rideable: DataFrame) -> DataFrame:
    """Return the peak number of concurrent valid trips and when it is first reached, per vehicle type and date."""
    started_at = col("started_at")
    ended_at = col("ended_at")
    last_midnight = midnight(ended_at)

    def make_change(seen_at, delta: int):
        return struct(seen_at.alias("seen_at"), lit(delta).alias("change"))

    # A valid trip crosses at most one midnight. Counting it as a new start there keeps dates independent.
    changes = (
        when(
            last_midnight <= started_at,
            array(make_change(started_at, 1), make_change(ended_at, -1)),
        )
        .when(last_midnight == ended_at, array(make_change(started_at, 1)))
        .otherwise(
            array(
                make_change(started_at, 1),
                make_change(last_midnight, 1),
                make_change(ended_at, -1),
            )
        )
    )
    valid_trips = with_vehicle_label(trips.where(has_valid_duration()), rideable)
    return daily_balance_extremes(
        valid_trips.select(VEHICLE.label, inline(changes)), [VEHICLE.label]
    ).select(
        VEHICLE.label,
        "ride_date",
        col("highest").alias("peak_rides"),
        col("highest_at").alias("peak_at"),
    )


def find_idle_gaps(
    trips: DataFrame, min_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find gaps of at least ``min_gap`` between a station's consecutive departures and count arrivals in each.

    Slots are too short to contain a gap, so gaps run from one slot's last departure to a later slot's
    first. Arrivals are joined on station and slot to determine which gap, if any, they fall in.
    """
    seen_at = col("seen_at")
    slot = slot_number(seen_at, min_gap).alias("slot")
    departed_at = when(~is_end(), seen_at)
    station_window = Window.partitionBy("station_id")
    preceding_window = station_window.orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = station_window.orderBy(desc("slot")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def make_gap(idle_from, idle_until):
        bounds = struct(idle_from.alias("idle_from"), idle_until.alias("idle_until"))
        return when(idle_until - idle_from >= lit(min_gap), bounds)

    slot_gaps = stage(
        build_dock_events(trips)
        .groupBy("station_id", slot)
        .agg(F.min(departed_at).alias("first"), F.max(departed_at).alias("last"))
        .withColumns(
            {
                "previous": F.max("last").over(preceding_window),
                "next": F.min("first").over(following_window),
            }
        )
        .select(
            "station_id",
            "slot",
            make_gap(col("previous"), coalesce("first", "next")).alias("open_gap"),
            make_gap(col("last"), col("next")).alias("new_gap"),
        )
        .where(col("open_gap").isNotNull() | col("new_gap").isNotNull())
    )
    arrivals = (
        Lookup(slot_gaps, ["station_id", "slot"])
        .attach(side_events(trips, END).select("*", slot))
        .select(
            "station_id",
            when(seen_at < col("open_gap.idle_until"), col("open_gap"))
            .when(seen_at > col("new_gap.idle_from"), col("new_gap"))
            .alias("gap"),
            lit(1).alias("arrivals"),
        )
    )
    idle_hours = (
        exact_seconds(col("idle_until") - col("idle_from")).cast("double") / 3600
    )
    return (
        arrivals.union(slot_gaps.select("station_id", "new_gap", lit(0)))
        .where(col("gap").isNotNull())
        .select("station_id", "gap.*", "arrivals")
        .groupBy("station_id", "idle_from", "idle_until")
        .agg(idle_hours.alias("idle_hours"), F.sum("arrivals").alias("arrivals"))
    )


def sessionize_by_slot(trips: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate departures into partial sessions per station and slot; no gap in a slot can exceed ``max_gap``."""
    return (
        side_events(trips, START)
        .groupBy("station_id", slot_number(col("seen_at"), max_gap).alias("slot"))
        .agg(
            F.min("seen_at").alias("spell_start"),
            F.max("seen_at").alias("spell_end"),
            count("*").alias("departures"),
        )
        .drop("slot")
    )


def merge_sessions(partial_sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each station's partial sessions that overlap or are at most ``max_gap`` apart."""
    station_window = Window.partitionBy("station_id").orderBy("spell_start")
    gap = col("spell_start") - F.max("spell_end").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn("follows_pause", gap > lit(max_gap))
        .withColumn("spell_no", count_if("follows_pause").over(station_window))
        .groupBy("station_id", "spell_no")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("departures").alias("departures"),
        )
        .drop("spell_no")
    )


def detect_demand_surges(trips: DataFrame, min_score: float = 3.0) -> DataFrame:
    """Find dates when a station's departures far exceed its same-weekday average over the previous four weeks.

    The baseline excludes dates with no rides system-wide, such as outages, and requires at least
    two dates. The score is the excess over the baseline in Poisson standard deviations.
    """
    daily_counts = stage(
        side_events(trips, START)
        .groupBy("station_id", col("seen_at").cast("date").alias("ride_date"))
        .agg(count("*").alias("total_rides"))
    )

    def make_baseline_window(*keys: str):
        weekday_window = Window.partitionBy(*keys, weekday("ride_date")).orderBy(
            unix_date("ride_date")
        )
        return weekday_window.rangeBetween(-7 * _COMPARISON_WEEKS, -7)

    eligible_dates = (
        daily_counts.select("ride_date")
        .distinct()
        .withColumn("comparisons", count("*").over(make_baseline_window()))
        .where(col("comparisons") >= 2)
    )
    expected = col("expected_rides")
    return (
        daily_counts.withColumn(
            "earlier_rides",
            zeroifnull(F.sum("total_rides").over(make_baseline_window("station_id"))),
        )
        .join(eligible_dates, "ride_date")
        .withColumn("expected_rides", col("earlier_rides") / col("comparisons"))
        .withColumn("surge_score", (col("total_rides") - expected) / sqrt(expected + 1))
        .where(col("surge_score") >= min_score)
        .select(
            "station_id", "ride_date", "total_rides", "expected_rides", "surge_score"
        )
    )
