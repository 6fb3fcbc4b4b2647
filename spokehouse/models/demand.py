"""Top-down forecast of daily departures and arrivals per station.

Most stations have too few rides to fit their own trend, so system-wide volume is forecast from its trend
and weekly seasonality, then allocated to stations by share. Each share is adjusted for weekends and
recent weeks, with shrinkage toward the system-wide pattern for low-volume stations.

All history before the cutoff is used. Weights decay with age, outlier days such as outages are downweighted,
and station-level spikes are damped logarithmically.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    tanh,
    try_element_at,
    when,
)

from spokehouse.functions.measures import sum_where, total_rides
from spokehouse.functions.times import is_weekend
from spokehouse.operators.lookups import Lookup
from spokehouse.operators.sides import build_dock_events, is_end
from spokehouse.sources.scratch import stage

HALF_LIFE_DAYS = 60.0
_RECENT_DAYS = 21

# Prior strengths: the ride counts at which a station's pattern and the system-wide pattern have equal weight.
_DAY_TYPE_PRIOR_RIDES = 15
_RECENCY_PRIOR_RIDES = 100
# Effective days of history at which the fitted slope is shrunk by half.
_TREND_PRIOR_DAYS = 14
# A day gets half weight when system-wide volume is above or below the baseline by this factor.
_OUTLIER_DAY_RATIO = 3


def daily_counts(trips: DataFrame) -> DataFrame:
    """Count ``rides`` per ``station_id``, ``side`` and ``ride_date``, using each side's own event date."""
    ride_date = col("seen_at").cast("date").alias("ride_date")
    return (
        build_dock_events(trips)
        .groupBy("station_id", "side", ride_date)
        .agg(count("*").alias("rides"))
    )


def forecast_dates(cutoff: date, horizon_days: int) -> Column:
    """Generate one ``ride_date`` row per day of the forecast horizon, starting at the cutoff."""
    return explode(
        sequence(lit(cutoff), lit(cutoff + timedelta(horizon_days - 1)))
    ).alias("ride_date")


def _weighted_mean(
    value: Column, weight: Column, window: WindowSpec | None = None
) -> Column:
    weighted_sum = F.sum(value * weight)
    total_weight = F.sum(weight)
    return (
        weighted_sum / total_weight
        if window is None
        else weighted_sum.over(window) / total_weight.over(window)
    )


def _weighted_history(
    counts: DataFrame, cutoff: date, half_life_days: float
) -> DataFrame:
    """Return the counts before the cutoff, with spikes damped and a per-day ``weight`` added."""
    rides = col("rides")
    recency = col("recency")
    baseline = col("usual")
    scale = baseline + 3
    history = (
        counts.withColumn("day", datediff("ride_date", lit(cutoff)).cast("double"))
        .where(col("day") < 0)
        # The epsilon prevents all weights from underflowing to 0 when the history is very old.
        .withColumn("recency", F.pow(2.0, col("day") / half_life_days) + 1e-100)
        .withColumn(
            "usual",
            exp(
                _weighted_mean(
                    log(rides), recency, Window.partitionBy("station_id", "side")
                )
            ),
        )
        .withColumn("rides", baseline + scale * asinh((rides - baseline) / scale))
    )
    log_baseline = _weighted_mean(
        log(rides), recency * rides, Window.partitionBy("side")
    )
    outlier_score = (log(rides) - log_baseline) / math.log(_OUTLIER_DAY_RATIO)
    daily_totals = history.groupBy("side", "ride_date", "recency").agg(
        F.sum(rides).alias("rides")
    )
    weights = daily_totals.select(
        "side", "ride_date", (recency / (1 + F.pow(outlier_score, 4))).alias("weight")
    )
    return Lookup(weights, ["side", "ride_date"]).attach(
        history.drop("recency", "usual")
    )


def _system_forecast(history: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Forecast ``system_rides`` per side and date as a damped linear trend times a day-of-week factor."""
    weight, day = col("weight"), col("day")

    def mean_over(*keys: Column) -> Column:
        return _weighted_mean(col("rides"), weight, Window.partitionBy("side", *keys))

    def covariance(a: Column, b: Column) -> Column:
        return _weighted_mean(a * b, weight) - _weighted_mean(
            a, weight
        ) * _weighted_mean(b, weight)

    weekday = F.weekday("ride_date")
    # Each day of the week has few observations, so shrink its factor toward the workday or weekend factor.
    seasonal_factor = (
        (mean_over(weekday) + mean_over(is_weekend(col("ride_date")))) / 2 / mean_over()
    )
    level = col("rides") / col("factor")
    effective_days = F.sum(weight) / _weighted_mean(weight, weight)
    shrinkage_factor = effective_days / (effective_days + _TREND_PRIOR_DAYS)
    fitted = (
        history.groupBy("side", "ride_date", "day", "weight")
        .agg(total_rides().alias("rides"))
        .repartition("side")
        .withColumn("factor", seasonal_factor)
        .groupBy("side")
        .agg(
            _weighted_mean(level, weight).alias("level"),
            _weighted_mean(day, weight).alias("mid_day"),
            (
                covariance(level, day) / (covariance(day, day) + 1) * shrinkage_factor
            ).alias("slope"),
            (4 * sqrt(covariance(day, day) + 1)).alias("reach"),
            map_from_entries(collect_set(struct(weekday, "factor"))).alias("factors"),
        )
    )
    # Damp the trend so that it flattens over roughly the length of the observed history.
    damped_days = col("reach") * tanh(
        (datediff("ride_date", lit(cutoff)) - col("mid_day")) / col("reach")
    )
    trend = col("level") + col("slope") * damped_days
    rides = greatest(trend, lit(0.0)) * coalesce(
        try_element_at("factors", weekday), lit(1.0)
    )
    return fitted.select("*", forecast_dates(cutoff, horizon_days)).select(
        "side", "ride_date", rides.alias("system_rides")
    )


def _station_shares(history: DataFrame) -> DataFrame:
    """Estimate the ``workday_share`` and ``weekend_share`` of system-wide rides per station and side."""
    periods = {
        "all": lit(True),
        "workday": ~is_weekend(col("ride_date")),
        "weekend": is_weekend(col("ride_date")),
        "recent": col("day") >= -_RECENT_DAYS,
    }
    history = history.withColumn("rides", col("rides") * col("weight"))
    period_totals = [
        total_rides(condition).alias(period) for period, condition in periods.items()
    ]
    share = col("all") / col("system_all")

    def smoothed_lift(period: str, prior_rides: int) -> Column:
        return (col(period) + prior_rides) / (
            share * col(f"system_{period}") + prior_rides
        )

    current_share = share * smoothed_lift("recent", _RECENCY_PRIOR_RIDES)
    return (
        Lookup(history.groupBy("side").agg(*period_totals), ["side"])
        .attach(
            history.groupBy("station_id", "side").agg(*period_totals), prefix="system_"
        )
        .select(
            "station_id",
            "side",
            (current_share * smoothed_lift("workday", _DAY_TYPE_PRIOR_RIDES)).alias(
                "workday_share"
            ),
            (current_share * smoothed_lift("weekend", _DAY_TYPE_PRIOR_RIDES)).alias(
                "weekend_share"
            ),
        )
    )


def forecast_demand(
    counts: DataFrame,
    cutoff: date,
    horizon_days: int,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return the ride ``forecast`` per station, side and date, given the output of ``daily_counts``.

    Daily weights decay with a half-life of ``half_life_days``. Data on or after the cutoff is ignored.
    """
    history = stage(_weighted_history(counts, cutoff, half_life_days))
    share = when(is_weekend(col("ride_date")), col("weekend_share")).otherwise(
        col("workday_share")
    )
    return (
        Lookup(_system_forecast(history, cutoff, horizon_days), ["side", "ride_date"])
        .attach(
            _station_shares(history).select("*", forecast_dates(cutoff, horizon_days))
        )
        .select(
            "station_id",
            "side",
            "ride_date",
            (share * col("system_rides")).alias("forecast"),
        )
    )


def backtest_forecast(
    trips: DataFrame,
    cutoff: date,
    horizon_days: int = 14,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return forecast and actual counts per forecast date for every station seen before the cutoff."""
    counts = stage(daily_counts(trips))
    known_stations = (
        counts.where(col("ride_date") < cutoff).select("station_id").distinct()
    )
    actuals = counts.where(
        datediff("ride_date", lit(cutoff)).between(0, horizon_days - 1)
    )
    return (
        known_stations.select(
            "station_id",
            forecast_dates(cutoff, horizon_days),
            lit(True).alias("is_known"),
        )
        .unionByName(actuals, allowMissingColumns=True)
        .unionByName(
            forecast_demand(counts, cutoff, horizon_days, half_life_days),
            allowMissingColumns=True,
        )
        .groupBy("station_id", "ride_date")
        .agg(
            bool_or("is_known").alias("is_known"),
            total_rides(~is_end()).alias("departures"),
            total_rides(is_end()).alias("arrivals"),
            sum_where("forecast", ~is_end()).alias("forecast_departures"),
            sum_where("forecast", is_end()).alias("forecast_arrivals"),
        )
        .where("is_known")
        .drop("is_known")
    )
