"""Plan rebalancing truck tours from forecast demand, before stations run out of bikes or docks.

The daily forecast is split into three-hour shifts using each station's historical demand profile. Forecast
error accumulates between visits, making a station's stock increasingly uncertain. Its safety stock of bikes
and free docks therefore grows with that error, and a visit is scheduled at the start of any shift that could
breach it. The crew resets the station to a target stock regardless of its actual stock, which also resets
the error. Visits are grouped by shift and district, then routed into tours within the truck's capacity.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    hour,
    lit,
    make_dt_interval,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from spokehouse.functions.geo import grid_cell
from spokehouse.functions.measures import total_rides
from spokehouse.functions.times import is_weekend, midnight
from spokehouse.models.demand import forecast_demand
from spokehouse.operators.availability import daily_balance_extremes
from spokehouse.operators.geography import get_stations_with_coordinates
from spokehouse.operators.in_tasks import (
    Positions,
    apply_per_group,
    register_package_for_pickling,
)
from spokehouse.operators.lookups import Lookup
from spokehouse.operators.sides import build_dock_events, is_end
from spokehouse.sources.scratch import stage

_SHIFT_HOURS = 3
_SHIFTS = 24 // _SHIFT_HOURS
_MIN_DOCKS = 8
_DISTRICT_DEGREES = 0.05

# Smoothing strength: the ride count at which a station's profile and the system-wide prior have equal weight.
_PRIOR_RIDES = 10

_SHIFT_SCHEMA = (
    "station_id STRING, docks BIGINT, shift_start TIMESTAMP_NTZ, net_inflow DOUBLE, expected_stock DOUBLE, "
    "bikes_delivered BIGINT, target_stock BIGINT"
)
_STOP_SCHEMA = (
    "shift_start TIMESTAMP_NTZ, district STRING, tour_no INT, runs BIGINT, stop_no INT, station_id STRING, "
    "bikes_delivered BIGINT, load_after BIGINT, leg_m BIGINT, docks BIGINT, expected_stock DOUBLE, target_stock BIGINT"
)


def _signed_flow(rides: Column) -> Column:
    return when(is_end(), rides).otherwise(-rides)


def _expected_net_inflow(
    shift_counts: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Forecast ``net_inflow`` (arrivals minus departures) and ``moves`` (their sum) per station and shift."""
    daily_counts = shift_counts.groupBy("station_id", "side", "ride_date").agg(
        total_rides().alias("rides")
    )
    weekend = is_weekend(col("ride_date")).alias("is_weekend")
    profile_aggs = [
        array(*(total_rides(col("shift") == shift) for shift in range(_SHIFTS))).alias(
            "by_shift"
        ),
        total_rides().alias("rides"),
    ]
    station_profiles = Lookup(
        shift_counts.groupBy("station_id", "side", weekend).agg(*profile_aggs),
        ["station_id", "side", "is_weekend"],
    )
    system_profiles = Lookup(
        shift_counts.groupBy("side", weekend).agg(*profile_aggs), ["side", "is_weekend"]
    )

    shift = col("shift")
    prior_share = coalesce(
        get("system_by_shift", shift) / col("system_rides"), lit(1 / _SHIFTS)
    )
    smoothed_share = (
        zeroifnull(get("by_shift", shift)) + _PRIOR_RIDES * prior_share
    ) / (zeroifnull("rides") + _PRIOR_RIDES)
    expected_rides = col("forecast") * smoothed_share
    shift_start = midnight(col("ride_date")) + make_dt_interval(
        hours=shift * _SHIFT_HOURS
    )
    return (
        system_profiles.attach(
            station_profiles.attach(
                forecast_demand(daily_counts, cutoff, horizon_days).select("*", weekend)
            ),
            prefix="system_",
        )
        .withColumn("shift", explode(sequence(lit(0), lit(_SHIFTS - 1))))
        .groupBy("station_id", shift_start.alias("shift_start"))
        .agg(
            F.sum(_signed_flow(expected_rides)).alias("net_inflow"),
            F.sum(expected_rides).alias("moves"),
        )
    )


def _max_daily_stock_ranges(events: DataFrame) -> DataFrame:
    """Return each station's largest intraday stock range as ``swing``, a lower bound on its dock count."""
    daily_extremes = daily_balance_extremes(
        events.withColumn("change", _signed_flow(lit(1))), ["station_id"]
    )
    return daily_extremes.groupBy("station_id").agg(
        expr("max(greatest(highest, 0) - least(lowest, 0)) AS swing")
    )


def _net_inflow_dispersion(shift_counts: DataFrame) -> DataFrame:
    """Estimate ``per_move``: the variance of each station's shift net inflow, per arrival or departure.

    The estimate is shrunk towards a prior of 1, the value for independent arrivals and departures.
    """
    weekend = is_weekend(col("ride_date")).alias("is_weekend")
    day_counts = Lookup(
        shift_counts.groupBy(weekend).agg(count_distinct("ride_date").alias("days")),
        ["is_weekend"],
    )
    shift_stats = (
        shift_counts.groupBy("station_id", "ride_date", "shift")
        .agg(
            F.sum(_signed_flow(col("rides"))).cast("double").alias("net"),
            total_rides().alias("rides"),
        )
        .groupBy("station_id", weekend, "shift")
        .agg(
            F.sum("net").alias("net"),
            expr("sum(net * net) AS squares"),
            total_rides().alias("rides"),
        )
    )
    dispersion = (expr("sum(squares - net * net / days)") + _PRIOR_RIDES) / (
        total_rides() + _PRIOR_RIDES
    )
    return (
        day_counts.attach(shift_stats)
        .groupBy("station_id")
        .agg(dispersion.alias("per_move"))
    )


def _plan_shifts(stations: pd.DataFrame) -> pd.DataFrame:
    """Plan visits shift by shift, vectorized across stations. A visit targets half capacity at mid-shift."""
    net_inflow, moves = (
        np.stack(stations[name], axis=1) for name in ("net_inflow", "moves")
    )
    # The higher a station's weekly volume, the more standard errors its safety stock covers.
    scaled_variance = (
        2 * np.log1p(moves.mean(axis=0) * 7 * _SHIFTS) * stations["per_move"].to_numpy()
    )
    max_shift_range = (
        np.ceil(np.abs(net_inflow) + 2 * np.sqrt(scaled_variance * moves)).max(axis=0)
        + 1
    )
    estimated_docks = np.maximum(stations["swing"], max_shift_range).clip(
        lower=_MIN_DOCKS
    )
    docks = stations["docks"].fillna(estimated_docks).to_numpy(np.int64)
    stock = docks / 2
    moves_since_visit = np.zeros(len(stations))
    shift_plans = []
    for start, inflow, shift_moves in zip(
        np.stack(stations["shift_start"], axis=1), net_inflow, moves, strict=True
    ):
        target = np.clip((docks - inflow) / 2, 0, docks)
        adjustment = np.rint(target - stock).astype(np.int64)
        safety_stock = np.sqrt(scaled_variance * (moves_since_visit + shift_moves))
        needs_visit = (
            np.abs(stock + inflow - docks / 2) + safety_stock > docks / 2
        ) & ((adjustment != 0) | (moves_since_visit >= 1))
        delivered = adjustment * needs_visit
        target_stock = pd.arrays.IntegerArray(
            np.rint(target).astype(np.int64), ~needs_visit
        )
        plan_columns = {
            "expected_stock": stock,
            "bikes_delivered": delivered,
            "target_stock": target_stock,
        }
        shift_plans.append(
            stations[["station_id"]].assign(
                docks=docks, shift_start=start, net_inflow=inflow, **plan_columns
            )
        )
        stock = stock + delivered + inflow
        moves_since_visit = moves_since_visit * ~needs_visit + shift_moves
    return pd.concat(shift_plans)


def plan_stock(
    trips: DataFrame,
    cutoff: date,
    horizon_days: int = 7,
    capacities: DataFrame | None = None,
) -> DataFrame:
    """Plan the opening ``expected_stock``, ``bikes_delivered`` and ``net_inflow`` per station and future shift.

    ``target_stock`` is the stock after a visit at the start of the shift, or null without one.
    ``bikes_delivered`` is the expected adjustment to reach it; negative values are pickups. Stations start
    half full. ``capacities`` optionally provides ``docks`` per ``station_id``. Other stations are assumed to
    have just enough docks for their historical daily stock range and for any single future shift with its
    safety stock. Only events before the cutoff are used.
    """
    seen_at = col("seen_at")
    events = build_dock_events(trips).where(seen_at < midnight(cutoff))
    shift = floor(hour(seen_at) / _SHIFT_HOURS).alias("shift")
    events_by_shift = events.groupBy(
        "station_id", "side", seen_at.cast("date").alias("ride_date"), shift
    )
    shift_counts = stage(events_by_shift.agg(count("*").alias("rides")))
    stations = (
        _expected_net_inflow(shift_counts, cutoff, horizon_days)
        .groupBy("station_id")
        .agg(
            sort_array(
                collect_list(struct("shift_start", "net_inflow", "moves"))
            ).alias("shifts")
        )
        .select("station_id", "shifts.shift_start", "shifts.net_inflow", "shifts.moves")
        .join(_max_daily_stock_ranges(events), "station_id")
        .join(_net_inflow_dispersion(shift_counts), "station_id")
    )
    if capacities is None:
        stations = stations.withColumn("docks", lit(None).cast("long"))
    else:
        stations = Lookup(
            capacities.select("station_id", "docks"), ["station_id"]
        ).attach(stations)
    register_package_for_pickling()
    return stations.mapInPandas(
        lambda batches: map(_plan_shifts, batches), _SHIFT_SCHEMA
    )


def plan_tours(
    trips: DataFrame,
    stations: DataFrame,
    cutoff: date,
    horizon_days: int = 7,
    truck_bikes: int = 20,
    capacities: DataFrame | None = None,
) -> DataFrame:
    """Route the visits from ``plan_stock`` into truck tours, returning one row per stop.

    A truck leaves the depot with the load its tour is expected to need and never exceeds ``truck_bikes``.
    Full truckloads become single-stop tours repeated ``runs`` times. Visits to stations without
    coordinates are not assigned to a tour: they have ``is_routed`` false and are left to the dispatcher.
    """
    visits = stage(
        plan_stock(trips, cutoff, horizon_days, capacities).where(
            col("target_stock").isNotNull()
        )
    )
    visits = Lookup(get_stations_with_coordinates(stations), ["station_id"]).attach(
        visits
    )
    routable_visits = visits.where(col("lat").isNotNull()).withColumn(
        "district", grid_cell(_DISTRICT_DEGREES)
    )
    unroutable_visits = visits.where(col("lat").isNull()).withColumn(
        "runs", lit(1).cast("long")
    )

    def build_district_tours(district_visits: pd.DataFrame) -> pd.DataFrame:
        return _build_tours(district_visits, truck_bikes)

    stops = apply_per_group(
        routable_visits, ["shift_start", "district"], build_district_tours, _STOP_SCHEMA
    )
    all_stops = stops.unionByName(unroutable_visits, allowMissingColumns=True)
    return all_stops.select(
        *stops.columns, col("tour_no").isNotNull().alias("is_routed")
    )


def _build_tours(visits: pd.DataFrame, truck_bikes: int) -> pd.DataFrame:
    visits = visits.sort_values("station_id", ignore_index=True)
    positions = Positions(visits)
    direction = np.sign(visits["bikes_delivered"].to_numpy())
    truckloads, remainder = np.divmod(
        visits["bikes_delivered"].abs().to_numpy(), truck_bikes
    )
    tours = [
        (truckloads[visit_idx], [(visit_idx, direction[visit_idx] * truck_bikes, 0)])
        for visit_idx in np.flatnonzero(truckloads)
    ]
    is_pending = (remainder > 0) | (truckloads == 0)
    while is_pending.any():
        tours.append(
            (1, _next_tour(direction * remainder, is_pending, positions, truck_bikes))
        )

    rows = []
    for tour_no, (runs, stops) in enumerate(tours, start=1):
        load = max(0, np.cumsum([bikes for _, bikes, _ in stops]).max())
        for stop_no, (visit_idx, bikes, leg_m) in enumerate(stops, start=1):
            load -= bikes
            rows.append((visit_idx, tour_no, runs, stop_no, bikes, load, leg_m))
    plan = pd.DataFrame(
        rows,
        columns=[
            "visit",
            "tour_no",
            "runs",
            "stop_no",
            "bikes_delivered",
            "load_after",
            "leg_m",
        ],
    )
    details = visits[
        [
            "shift_start",
            "district",
            "station_id",
            "docks",
            "expected_stock",
            "target_stock",
        ]
    ]
    return plan.join(details, on="visit").drop(columns="visit")


def _next_tour(
    adjustments: np.ndarray,
    is_pending: np.ndarray,
    positions: Positions,
    truck_bikes: int,
) -> list[tuple[int, int, int]]:
    """Build a nearest-neighbour tour within truck capacity, starting from the largest pending adjustment.

    Clears ``is_pending`` in place for each visit added to the tour.
    """
    stops = []
    visit_idx = int(np.where(is_pending, np.abs(adjustments), -1).argmax())
    leg_m = 0.0
    delivered = min_delivered = max_delivered = 0
    while np.isfinite(leg_m):
        stops.append((visit_idx, int(adjustments[visit_idx]), int(leg_m)))
        delivered += adjustments[visit_idx]
        min_delivered = min(min_delivered, delivered)
        max_delivered = max(max_delivered, delivered)
        is_pending[visit_idx] = False
        # Any initial load can be chosen, so a tour is feasible if the range of its running total is within capacity.
        is_feasible = (
            np.maximum(max_delivered, delivered + adjustments)
            - np.minimum(min_delivered, delivered + adjustments)
            <= truck_bikes
        )
        distances_m = np.where(
            is_feasible & is_pending,
            positions.metres_from(positions, visit_idx),
            np.inf,
        )
        visit_idx = int(distances_m.argmin())
        leg_m = distances_m[visit_idx]
    return stops
