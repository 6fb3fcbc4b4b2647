"""Headline metrics for the ridership report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct, try_divide

from spokehouse.functions.measures import (
    avg_duration_min,
    is_casual,
    is_member,
    sum_where,
    total_rides,
)
from spokehouse.functions.times import SUNDAY
from spokehouse.operators.rankings import count_starts_by_name
from spokehouse.operators.usage import compute_duration_gaps, aggregate_by_weekday
from spokehouse.sources.scratch import stage


def compute_key_findings(
    trips: DataFrame, stations: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the headline metrics as a single row.

    Includes member ride volume, casual duration uplift, peak weekday duration gap, busiest station,
    network size and the casual share of Sunday ride time. Ties are broken by the earlier weekday for
    the peak gap and by ascending name for the busiest station.
    """
    weekday_stats = stage(aggregate_by_weekday(trips, members))
    peak_gap = (
        compute_duration_gaps(weekday_stats)
        .where("is_peak")
        .agg(min_by(struct("weekday_name", "gap_min"), "weekday_num"))
    )
    busiest_station = (
        count_starts_by_name(trips, stations)
        .where(col("station_name").isNotNull())
        .agg(
            min_by(
                struct("station_name", "total_rides"),
                struct(-col("total_rides"), "station_name"),
            )
        )
    )
    is_sunday = col("weekday_num") == SUNDAY
    return (
        weekday_stats.agg(
            total_rides().alias("total_rides"),
            total_rides(is_member()).alias("member_rides"),
            avg_duration_min(is_member()).alias("member_avg_min"),
            avg_duration_min(is_casual()).alias("casual_avg_min"),
            sum_where("seconds", is_sunday & is_casual()).alias(
                "casual_sunday_seconds"
            ),
            sum_where("seconds", is_sunday).alias("sunday_seconds"),
        )
        .withColumns({"peak": peak_gap.scalar(), "hub": busiest_station.scalar()})
        .select(
            "total_rides",
            "member_rides",
            "member_avg_min",
            "casual_avg_min",
            (col("casual_avg_min") / col("member_avg_min") - 1).alias("casual_uplift"),
            col("peak.weekday_name").alias("peak_gap_weekday"),
            col("peak.gap_min").alias("peak_gap_min"),
            col("hub.station_name").alias("busiest_station"),
            col("hub.total_rides").alias("busiest_rides"),
            try_divide("hub.total_rides", "total_rides").alias("busiest_share"),
            stations.agg(count("*")).scalar().alias("station_rows"),
            try_divide("casual_sunday_seconds", "sunday_seconds").alias(
                "sunday_casual_share"
            ),
        )
    )
