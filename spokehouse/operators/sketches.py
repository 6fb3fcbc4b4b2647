"""Approximate aggregations using sketches, whose size does not grow with the number of trips.

Sketches are merged in two stages, first within groups of scan tasks. This prevents a single reducer from
receiving a sketch from every task, even for a hot key or the grand total.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    instr,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    left,
    length,
    lit,
    spark_partition_id,
    substr,
    substring_index,
    xxhash64,
    year,
)

from spokehouse.functions.times import has_valid_duration, trip_seconds
from spokehouse.operators.sides import filter_known_station_trips
from spokehouse.operators.trip_model import start_date
from spokehouse.schema import END, ROUTE_COLUMNS, START

_PERCENTILES = (50, 90, 99)

# 2^14 HyperLogLog registers: a standard error of 0.8% in 16 KB.
_HLL_LOG_SIZE = 14
_TASKS_PER_MERGE = 256


def _task_group() -> Column:
    return floor(spark_partition_id() / _TASKS_PER_MERGE).alias("task_group")


def estimate_duration_quantiles(
    trips: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Estimate p50, p90 and p99 durations per start station, plus a grand total row with a null station id."""
    # A KLL sketch's rank standard error is about 1 / sketch_size; rank_error allows for ten standard errors.
    sketch_size = math.ceil(10 / rank_error)
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percent / 100 for percent in _PERCENTILES])
    )
    return (
        trips.where(has_valid_duration())
        .select(START.station_id, trip_seconds().alias("seconds"), _task_group())
        .groupBy(START.station_id, "task_group")
        .agg(
            count("*").alias("rides"),
            kll_sketch_agg_bigint("seconds", sketch_size).alias("sketch"),
        )
        .rollup(START.station_id)
        .agg(
            F.sum("rides").alias("timed_rides"),
            kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"),
        )
        .select(
            START.station_id,
            "timed_rides",
            *(
                (quantiles[index] / 60).alias(f"p{percent}_min")
                for index, percent in enumerate(_PERCENTILES)
            ),
        )
    )


def build_daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute the exact ``rides`` count and HyperLogLog sketches of ``routes`` and ``stations`` per date."""

    def build_hll_sketch(*columns: str):
        # Hash the values first because HLL sketches ignore empty strings.
        return hll_sketch_agg(xxhash64(*columns), _HLL_LOG_SIZE)

    return (
        filter_known_station_trips(trips)
        .where(col("started_at").isNotNull())
        .select(start_date(), *ROUTE_COLUMNS, _task_group())
        .groupBy("ride_date", "task_group")
        .agg(
            count("*").alias("rides"),
            build_hll_sketch(*ROUTE_COLUMNS).alias("routes"),
            hll_union(
                build_hll_sketch(START.station_id), build_hll_sketch(END.station_id)
            ).alias("stations"),
        )
        .groupBy("ride_date")
        .agg(
            F.sum("rides").alias("rides"),
            *(hll_union_agg(name).alias(name) for name in ("routes", "stations")),
        )
    )


def estimate_distinct_routes_by_month(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes and stations per month from daily sketches, plus an ``ALL`` row for the full period."""
    month = format_string("%04d-%02d", year("ride_date"), F.month("ride_date"))
    return (
        daily_sketches.withColumn("period_name", explode(array(month, lit("ALL"))))
        .groupBy("period_name")
        .agg(
            F.sum("rides").alias("total_rides"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("approx_routes"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("approx_stations"),
        )
    )


def estimate_frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every route with at least ``min_share`` of all rides, and none with less than half that share.

    Each task builds one frequent-items sketch, so the long tail of routes is never shuffled. A sketch
    tracking k items has a maximum error of 3.5 N / k; k is chosen to make that a quarter of the threshold.
    """
    max_items_tracked = math.ceil(14 / min_share)
    routes = filter_known_station_trips(trips).select(
        _task_group(),
        # Length-prefix the composite key so it can be split regardless of the characters in the ids.
        concat(length(START.station_id).cast("string"), lit(":"), *ROUTE_COLUMNS).alias(
            "route"
        ),
    )
    route_key = col("item")
    start_id_length = substring_index(route_key, ":", 1).cast("int")
    concatenated_ids = substr(route_key, instr(route_key, ":") + 1)
    return (
        routes.groupBy("task_group")
        .agg(
            count("*").alias("rides"),
            expr(f"approx_top_k_accumulate(route, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Group by a constant: a global aggregate would run on empty input, and Spark cannot merge zero sketches.
        .groupBy(lit("all"))
        .agg(
            F.sum("rides").alias("all_rides"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
        .select(
            "all_rides",
            inline(expr(f"approx_top_k_estimate(sketch, {max_items_tracked})")),
        )
        .where(col("count") >= 0.75 * min_share * col("all_rides"))
        .select(
            left(concatenated_ids, start_id_length).alias(START.station_id),
            substr(concatenated_ids, start_id_length + 1).alias(END.station_id),
            col("count").alias("approx_rides"),
            "all_rides",
        )
    )
