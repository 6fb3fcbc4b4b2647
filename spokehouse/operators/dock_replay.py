"""Replay trips against dock count snapshots to measure how often riders find a station empty or full.

Each event depends on the stock left by earlier events, but a hub has too many events for one task. Instead,
the effect of any event sequence is represented by five numbers. The stock is first clamped between ``low``
and ``high``, with any shortfall counted as failed departures and any surplus as failed arrivals. It is then
offset by ``shift``. ``empty`` and ``full`` count additional failures that occur regardless of the initial
stock. Composing two effects yields another effect, so events are aggregated in parallel by minute, then by
day, and only the days are processed sequentially.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_sort,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    max_by,
    struct,
)

from spokehouse.functions.times import whole_seconds
from spokehouse.operators.lookups import Lookup, get_last_per_key
from spokehouse.operators.sides import build_dock_events, event_count_columns
from spokehouse.sources.scratch import stage

_UNBOUNDED = 2**60
# Daily grouping keys; ``count`` is the dock count snapshot in effect.
_DAY_KEYS = ["station_id", "count", "ride_date"]


def _stock_effect(
    low=-_UNBOUNDED, high=_UNBOUNDED, shift=0, failed_departures=0, failed_arrivals=0
) -> Column:
    fields = {
        "low": low,
        "high": high,
        "shift": shift,
        "empty": failed_departures,
        "full": failed_arrivals,
    }
    return struct(
        *(lit(value).cast("long").alias(name) for name, value in fields.items())
    )


def _excess(value: Column, limit: Column) -> Column:
    return greatest(value - limit, lit(0))


def _clamp_stock(stock: Column, effect: Column) -> Column:
    return least(greatest(stock, effect.low), effect.high)


def _compose_effects(first: Column, second: Column) -> Column:
    low = second.low - first.shift
    high = second.high - first.shift
    failed_departures = _excess(low, first.high)
    failed_arrivals = _excess(first.low, high)
    return _stock_effect(
        _clamp_stock(low, first),
        _clamp_stock(high, first),
        first.shift + second.shift + failed_departures - failed_arrivals,
        first.empty + second.empty + failed_departures,
        first.full + second.full + failed_arrivals,
    )


def _fold_effects(effects: Column) -> Column:
    return aggregate(effects, _stock_effect(), _compose_effects)


def _aggregate_steps(steps: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    effects = array_sort(collect_list(struct(order_by, "effect"))).effect
    sums = (F.sum(name).alias(name) for name in ("departures", "arrivals"))
    return steps.groupBy(*keys).agg(*sums, _fold_effects(effects).alias("effect"))


def replay_dock_outs(trips: DataFrame, dock_counts: DataFrame) -> DataFrame:
    """Return total and failed departures and arrivals, and the closing bike count, per station and date.

    Each valid snapshot in ``dock_counts`` (no nulls, 0 to ``docks`` bikes) resets the stock, and replay starts
    at a station's first one. At equal timestamps, snapshots apply first, then arrivals, then departures.
    Failed events leave the stock unchanged.
    """
    valid_snapshots = dock_counts.dropna().where(col("bikes").between(0, col("docks")))
    snapshots = get_last_per_key(
        valid_snapshots, ["station_id", "counted_at"], ["count_id"]
    )
    snapshots = stage(
        snapshots.select(
            "station_id", struct("counted_at", "docks", "bikes").alias("count")
        )
    )
    snapshot_history = Lookup(
        snapshots.groupBy("station_id").agg(collect_list("count").alias("counts")),
        ["station_id"],
    )
    seen_at = col("seen_at")
    departures = col("departures")
    arrivals = col("arrivals")
    arrival_effect = _stock_effect(high=col("count.docks") - arrivals, shift=arrivals)
    departure_effect = _stock_effect(low=departures, shift=-departures)
    event_steps = (
        snapshot_history.attach(
            build_dock_events(trips)
            .groupBy("station_id", "seen_at")
            .agg(*event_count_columns())
        )
        .withColumn(
            "count",
            array_max(
                F.filter("counts", lambda snapshot: snapshot.counted_at <= seen_at)
            ),
        )
        .where(col("count").isNotNull())
        .withColumns(
            {
                "ride_date": seen_at.cast("date"),
                "minute": floor(whole_seconds(seen_at) / 60),
                "effect": _fold_effects(array(arrival_effect, departure_effect)),
            }
        )
    )
    # Add snapshots as no-op steps so that one taken after the day's last event still sets the closing stock.
    snapshot_steps = snapshots.withColumns(
        {"ride_date": col("count.counted_at").cast("date"), "effect": _stock_effect()}
    )
    minute_steps = _aggregate_steps(
        event_steps, [*_DAY_KEYS, "minute"], "seen_at"
    ).unionByName(snapshot_steps, allowMissingColumns=True)
    preceding_window = (
        Window.partitionBy("station_id", "count")
        .orderBy("ride_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_effect = col("before")
    effect = col("effect")
    opening_stock = col("opening")
    return (
        _aggregate_steps(minute_steps, _DAY_KEYS, "minute")
        .withColumn("before", collect_list("effect").over(preceding_window))
        .withColumn("before", _fold_effects(prior_effect))
        .withColumn(
            "opening",
            _clamp_stock(col("count.bikes"), prior_effect) + prior_effect.shift,
        )
        .groupBy("station_id", "ride_date")
        .agg(
            F.sum(departures).alias("departures"),
            F.sum(arrivals).alias("arrivals"),
            F.sum(effect.empty + _excess(effect.low, opening_stock)).alias(
                "failed_departures"
            ),
            F.sum(effect.full + _excess(opening_stock, effect.high)).alias(
                "failed_arrivals"
            ),
            max_by(
                _clamp_stock(opening_stock, effect) + effect.shift, "count.counted_at"
            )
            .cast("int")
            .alias("closing_bikes"),
        )
        .where(departures.isNotNull())
    )
