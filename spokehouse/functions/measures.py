"""Dashboard measures, defined as aggregate expressions that work with any filter and grouping.

Measures operate on pre-aggregated trips. ``aggregate_trips`` computes three additive sums per key
combination, so labels are joined to only a few rows and the sums roll up to any coarser grain.
Durations are summed as integer seconds and divided once, so averages don't depend on row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, try_divide, when

from spokehouse.functions.times import valid_seconds
from spokehouse.schema import CASUAL, MEMBER, RIDER

BYTES_PER_MB = 1_048_576


def as_trip_aggregates(trips: DataFrame) -> DataFrame:
    """Add the additive columns to each trip: ``rides``, ``timed`` (1 if the duration is valid) and ``seconds``."""
    return trips.withColumn("seconds", valid_seconds()).withColumns(
        {"rides": lit(1), "timed": col("seconds").isNotNull().cast("int")}
    )


def aggregate_trips(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``rides``, ``timed`` and ``seconds``, grouped by ``keys``."""
    return (
        as_trip_aggregates(trips)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("rides", "timed", "seconds")))
    )


def sum_where(column: str, condition: Column | None = None) -> Column:
    """Sum a column over the rows that match a condition; return 0 if none do."""
    values = col(column) if condition is None else when(condition, col(column))
    return coalesce(F.sum(values), lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 instead of failing when the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def is_member() -> Column:
    return col("member_casual") == MEMBER


def is_casual() -> Column:
    return col("member_casual") == CASUAL


def total_rides(condition: Column | None = None) -> Column:
    """Count rides, including duration outliers."""
    return sum_where("rides", condition)


def avg_duration_min(condition: Column | None = None) -> Column:
    """Return the mean of the valid durations in minutes, or null if there are none."""
    return try_divide(
        sum_where("seconds", condition), sum_where("timed", condition) * 60
    )


def ride_share(condition: Column) -> Column:
    """Return the fraction of rides that match a condition."""
    return safe_ratio(total_rides(condition), total_rides())


def dashboard_measures(member_id: int | None = None) -> list[Column]:
    """Return ``total_rides``, ``avg_duration_min`` and ``member_share`` for trip aggregates with rider labels.

    Members are identified by label or, if ``member_id`` is given, by that id regardless of its label.
    """
    member_condition = (
        is_member() if member_id is None else col(RIDER.fact_key) == member_id
    )
    return [
        total_rides().alias("total_rides"),
        avg_duration_min().alias("avg_duration_min"),
        ride_share(member_condition).alias("member_share"),
    ]


def megabytes(size_bytes: str) -> Column:
    """Convert bytes to MB, as a two-place decimal so that rounded sizes sum exactly."""
    return bround(col(size_bytes) / BYTES_PER_MB, 2).cast("decimal(18,2)")
