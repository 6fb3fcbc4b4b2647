"""Usage reports on rider types, ride times and durations.

Each report pre-aggregates the fact table in a single scan. Window functions run over the small
aggregated result, never over individual trips.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    grouping_id,
    lit,
    sequence,
    unix_date,
    when,
)

from spokehouse.functions.measures import (
    avg_duration_min,
    dashboard_measures,
    is_casual,
    is_member,
    ride_share,
    sum_where,
    aggregate_trips,
    total_rides,
)
from spokehouse.functions.times import (
    day_type,
    month_start,
    valid_seconds,
    weekday_name,
)
from spokehouse.operators.trip_model import (
    start_date,
    start_hour,
    start_weekday,
    with_labels,
    with_rider_label,
)
from spokehouse.schema import RIDER, VEHICLE

SLICERS = ("member_casual", "rideable_type", "weekday_num", "start_hour")
PERCENTILES = (25, 50, 75, 90, 99)

# Tolerance for floating-point error when checking differences of means for ties.
_TIE_TOLERANCE_MINUTES = 1e-12


def headline_measures(trips: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row with total rides, mean duration, and member share both by label and by rider id 0.

    Id 0 is assigned to the first label ingested, so the two shares differ if that label is not member.
    """
    return with_rider_label(aggregate_trips(trips, RIDER.fact_key), members).agg(
        total_rides().alias("total_rides"),
        sum_where("timed").alias("timed_rides"),
        avg_duration_min().alias("avg_duration_min"),
        ride_share(col(RIDER.fact_key) == 0).alias("id_zero_share"),
        ride_share(is_member()).alias("member_share"),
    )


def build_usage_cube(
    trips: DataFrame,
    members: DataFrame,
    rideable: DataFrame,
    member_id: int | None = None,
) -> DataFrame:
    """Compute the dashboard measures for every grouping set of the four slicers.

    ``rolled_up`` is a bitmask of the slicers that are not applied, which distinguishes subtotals from
    actual null values. For ``member_id``, see ``dashboard_measures``.
    """
    aggregates = aggregate_trips(
        trips, RIDER.fact_key, VEHICLE.fact_key, start_weekday(), start_hour()
    )
    return (
        with_labels(aggregates, members, rideable)
        .cube(*SLICERS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"), *dashboard_measures(member_id)
        )
        .select(
            "rolled_up", *SLICERS, "total_rides", "avg_duration_min", "member_share"
        )
    )


def join_slicer_choices(counts: DataFrame, choices: DataFrame) -> DataFrame:
    """Join each row of ``counts`` to every ``choice_id`` whose filters match its four slicer columns.

    Rows are exploded across every subset of the slicers so that choices can be matched with a null-safe
    equi-join, where null represents an unset filter.
    """
    for slicer in SLICERS:
        unset = lit(None)
        filter_values = when(col(slicer).isNull(), array(unset)).otherwise(
            array(unset, slicer)
        )
        counts = counts.withColumn(slicer, explode(filter_values))
    filters = choices.select(
        "choice_id", *(col(slicer).alias(f"chosen_{slicer}") for slicer in SLICERS)
    )
    return counts.join(
        filters, [col(slicer).eqNullSafe(col(f"chosen_{slicer}")) for slicer in SLICERS]
    )


def compute_slicer_cards(
    choices: DataFrame, trips: DataFrame, members: DataFrame, rideable: DataFrame
) -> DataFrame:
    """Compute the three KPI cards for each slicer choice in one scan. The member card counts rider id 0."""
    aggregates = aggregate_trips(
        trips, RIDER.fact_key, VEHICLE.fact_key, start_weekday(), start_hour()
    )
    has_id_zero = col(RIDER.fact_key) == 0
    return (
        join_slicer_choices(with_labels(aggregates, members, rideable), choices)
        .unionByName(choices.select("choice_id"), allowMissingColumns=True)
        .groupBy("choice_id")
        .agg(
            total_rides().alias("total_rides"),
            avg_duration_min().alias("avg_duration_min"),
            total_rides(has_id_zero).alias("id_zero_rides"),
            ride_share(has_id_zero).alias("id_zero_share"),
        )
    )


def rides_by_rider_type(trips: DataFrame, members: DataFrame) -> DataFrame:
    """Return ride volume, mean duration and duration uplift relative to members for each rider type."""
    global_window = Window.partitionBy()
    avg_duration = col("avg_duration_min")
    return (
        with_rider_label(aggregate_trips(trips, RIDER.fact_key), members)
        .groupBy(RIDER.label)
        .agg(
            total_rides().alias("total_rides"),
            avg_duration_min().alias("avg_duration_min"),
        )
        .select(
            RIDER.label,
            "total_rides",
            (col("total_rides") / F.sum("total_rides").over(global_window)).alias(
                "ride_share"
            ),
            avg_duration,
            (
                avg_duration
                / F.max(when(is_member(), avg_duration)).over(global_window)
                - 1
            ).alias("uplift_vs_member"),
        )
    )


def aggregate_by_weekday(trips: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate trips by start weekday and rider type."""
    return with_rider_label(
        aggregate_trips(trips, start_weekday(), RIDER.fact_key), members
    )


def compute_duration_gaps(weekday_aggregates: DataFrame) -> DataFrame:
    """Compute casual minus member mean duration per weekday and flag the days with the largest gap."""
    gap = col("gap_min")
    return (
        weekday_aggregates.where(col("weekday_num").isNotNull())
        .groupBy("weekday_num")
        .agg(
            weekday_name(col("weekday_num")).alias("weekday_name"),
            avg_duration_min(is_casual()).alias("casual_avg_min"),
            avg_duration_min(is_member()).alias("member_avg_min"),
        )
        .withColumn("gap_min", col("casual_avg_min") - col("member_avg_min"))
        .withColumn(
            "is_peak",
            gap.isNotNull()
            & (gap >= F.max(gap).over(Window.partitionBy()) - _TIE_TOLERANCE_MINUTES),
        )
    )


def weekday_duration_gap(trips: DataFrame, members: DataFrame) -> DataFrame:
    return compute_duration_gaps(aggregate_by_weekday(trips, members))


def weekday_minutes_share(trips: DataFrame, members: DataFrame) -> DataFrame:
    """Compute valid ride minutes per rider type and weekday, with shares of the weekday and overall totals."""
    seconds = col("seconds")
    return (
        aggregate_by_weekday(trips, members)
        .where(col("timed") > 0)
        .groupBy("weekday_num", RIDER.label)
        .agg(F.sum(seconds).alias("seconds"))
        .select(
            "weekday_num",
            RIDER.label,
            weekday_name(col("weekday_num")).alias("weekday_name"),
            (seconds / 60).alias("total_minutes"),
            (seconds / F.sum(seconds).over(Window.partitionBy("weekday_num"))).alias(
                "share_of_weekday"
            ),
            (seconds / F.sum(seconds).over(Window.partitionBy())).alias("share_of_all"),
        )
    )


def compute_measures_by(
    trips: DataFrame, members: DataFrame, *keys: Column, member_id: int | None = None
) -> DataFrame:
    """Compute the dashboard measures grouped by ``keys``. Filter ``trips`` first to report on a subset."""
    aggregates = aggregate_trips(trips, *keys, col(RIDER.fact_key))
    return (
        with_rider_label(aggregates, members)
        .groupBy(aggregates.columns[: len(keys)])
        .agg(*dashboard_measures(member_id))
    )


def peak_hours(trips: DataFrame, members: DataFrame) -> DataFrame:
    """Rank all 24 hours by ride count for each rider type and day type (workday or weekend)."""
    counts = (
        trips.where(col("started_at").isNotNull())
        .groupBy(
            RIDER.fact_key, day_type(col("started_at")).alias("day_type"), start_hour()
        )
        .agg(count("*").alias("rides"))
    )
    day_type_window = Window.partitionBy(RIDER.label, "day_type")
    return (
        with_rider_label(counts, members)
        .withColumnRenamed("start_hour", "counted_hour")
        .withColumn("start_hour", explode(sequence(lit(0), lit(23))))
        .groupBy(RIDER.label, "day_type", "start_hour")
        .agg(total_rides(col("counted_hour") == col("start_hour")).alias("total_rides"))
        .withColumns(
            {
                "hour_share": col("total_rides")
                / F.sum("total_rides").over(day_type_window),
                "hour_rank": dense_rank().over(
                    day_type_window.orderBy(desc("total_rides"))
                ),
            }
        )
    )


def daily_ridership_trend(trips: DataFrame, members: DataFrame) -> DataFrame:
    """Compute daily rides per rider type with a 7-day moving average, week-on-week change and month-to-date total.

    Window frames range over calendar days, so a day without rides counts as 0.
    """
    counts = (
        trips.where(col("started_at").isNotNull())
        .groupBy(RIDER.fact_key, start_date())
        .agg(count("*").alias("rides"))
    )
    date_window = Window.partitionBy(RIDER.label).orderBy(unix_date("ride_date"))
    month_window = Window.partitionBy(
        RIDER.label, month_start(col("ride_date"))
    ).orderBy("ride_date")
    ride_sum = F.sum("total_rides")
    return (
        with_rider_label(counts, members)
        .groupBy(RIDER.label, "ride_date")
        .agg(total_rides().alias("total_rides"))
        .withColumns(
            {
                "avg_rides_7d": ride_sum.over(date_window.rangeBetween(-6, 0)) / 7,
                "week_change": col("total_rides")
                / ride_sum.over(date_window.rangeBetween(-7, -7))
                - 1,
                "month_to_date": ride_sum.over(month_window),
            }
        )
    )


def _interpolate_percentile_minutes(percentile: int) -> Column:
    """Compute a duration percentile in minutes from a cumulative histogram using linear interpolation."""
    position = percentile * (col("timed_rides") - 1) / 100
    lower, upper = (
        F.min(when(col("rides_so_far") > index, col("seconds")))
        for index in (floor(position), ceil(position))
    )
    return (lower + (upper - lower) * (position - floor(position))) / 60


def duration_percentiles(
    trips: DataFrame, members: DataFrame, rideable: DataFrame
) -> DataFrame:
    """Compute exact percentiles of valid durations per rider and vehicle type.

    Valid durations are whole seconds up to a day, so a group of any size reduces to a histogram of at most
    86,341 rows, from which the percentiles are computed.
    """
    histogram = (
        trips.groupBy(
            RIDER.fact_key, VEHICLE.fact_key, valid_seconds().alias("seconds")
        )
        .agg(count("*").alias("rides"))
        .where(col("seconds").isNotNull())
    )
    window = Window.partitionBy(RIDER.label, VEHICLE.label)
    return (
        with_labels(histogram, members, rideable)
        .withColumns(
            {
                "timed_rides": F.sum("rides").over(window),
                "rides_so_far": F.sum("rides").over(window.orderBy("seconds")),
            }
        )
        .groupBy(RIDER.label, VEHICLE.label, "timed_rides")
        .agg(
            *(
                _interpolate_percentile_minutes(percentile).alias(f"p{percentile}_min")
                for percentile in PERCENTILES
            )
        )
    )
