"""Station rankings.

Stations are ranked by name: ids that share a name are aggregated, and ids missing from the dimension are
grouped under a null name. Dense ranking keeps ties, so a top ten may have more than ten rows. Trips are
pre-aggregated by id, so a ranking window never has more rows than the dimension has names.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    array_distinct,
    array_size,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    get,
    lag,
    lit,
    median,
    nullifzero,
    when,
)

from spokehouse.functions.measures import (
    dashboard_measures,
    is_casual,
    sum_where,
    aggregate_trips,
    total_rides,
)
from spokehouse.functions.times import is_weekend, month_start
from spokehouse.operators.sides import stack_sides
from spokehouse.operators.trip_model import (
    start_hour,
    start_weekday,
    build_station_name_lookup,
    with_labels,
    with_rider_label,
)
from spokehouse.operators.usage import join_slicer_choices
from spokehouse.schema import END, RIDER, SIDES, START, VEHICLE
from spokehouse.sources.tables import create_metadata_table

ALL_VIEW = "All Stations"
TOP_VIEW = "Top 10 Busy"
BOTTOM_VIEW = "Bottom 10 Busy"
STATION_VIEWS = (ALL_VIEW, TOP_VIEW, BOTTOM_VIEW)
RANKS_SHOWN = 10


def station_view_options(spark: SparkSession) -> DataFrame:
    """Build the options for the dashboard's station-view slicer."""
    return create_metadata_table(
        spark, [(view,) for view in STATION_VIEWS], "view_type STRING"
    )


def rank_by_rides_desc(*partition_by: str) -> Column:
    return dense_rank().over(
        Window.partitionBy(*partition_by).orderBy(desc("total_rides"))
    )


def with_ranks(ride_counts: DataFrame, *partition_by: str) -> DataFrame:
    """Add ``rank_desc`` and ``rank_asc`` by ``total_rides``."""
    rank_asc = dense_rank().over(
        Window.partitionBy(*partition_by).orderBy("total_rides")
    )
    return ride_counts.withColumns(
        {"rank_desc": rank_by_rides_desc(*partition_by), "rank_asc": rank_asc}
    )


def is_in_view(view: Column) -> Column:
    """Check whether a ranked station belongs in a view. Unrecognised views include all stations."""
    return (
        when(view == TOP_VIEW, col("rank_desc") <= RANKS_SHOWN)
        .when(view == BOTTOM_VIEW, col("rank_asc") <= RANKS_SHOWN)
        .otherwise(True)
    )


def resolve_selected_view(view_types: Column) -> Column:
    """Resolve a slicer selection to the top or bottom view if selected alone, otherwise to all stations."""
    selected_views = array_distinct(array_compact(view_types))
    single_view = when(array_size(selected_views) == 1, get(selected_views, 0))
    return when(single_view.isin(TOP_VIEW, BOTTOM_VIEW), single_view).otherwise(
        ALL_VIEW
    )


def start_station_id_column() -> Column:
    return col(START.station_id).alias("station_id")


def sum_rides_by_name(counts: DataFrame, stations: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``rides`` per ``station_id`` into ``total_rides``, grouped by ``keys`` and station name."""
    counts_with_names = build_station_name_lookup(stations).attach(counts)
    return counts_with_names.groupBy(*keys, "station_name").agg(
        total_rides().alias("total_rides")
    )


def count_starts_by_name(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return ``total_rides`` for each station name with at least one trip start."""
    return sum_rides_by_name(
        trips.groupBy(start_station_id_column()).agg(count("*").alias("rides")),
        stations,
    )


def count_rides_by_side_and_name(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return ``total_rides`` (0 if unused) and the ``station_ids`` count per trip side and station name."""
    counts = (
        stack_sides(trips, ["station_id"])
        .groupBy("side", "station_id")
        .agg(count("*").alias("rides"))
    )
    stations_by_side = stations.select(
        explode(lit([side.label for side in SIDES])).alias("side"),
        "station_name",
        lit(1).alias("listings"),
    )
    return (
        build_station_name_lookup(stations)
        .attach(counts)
        .unionByName(stations_by_side, allowMissingColumns=True)
        .groupBy("side", "station_name")
        .agg(
            total_rides().alias("total_rides"),
            sum_where("listings").alias("station_ids"),
        )
    )


def rank_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Rank station names by rides per trip side, ascending and descending. Prefilter ``trips`` to rank a subset."""
    return with_ranks(
        count_rides_by_side_and_name(trips, stations).drop("station_ids"), "side"
    )


def build_station_view(
    trips: DataFrame, stations: DataFrame, view: str, side: str = START.label
) -> DataFrame:
    """Return the ranked station names for one view and trip side."""
    return (
        rank_stations(trips, stations)
        .where((col("side") == side) & is_in_view(lit(view)))
        .drop("side")
    )


def build_all_station_views(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the ranked station names for all three views and both trip sides."""
    views = explode(lit(list(STATION_VIEWS))).alias("view_type")
    return (
        rank_stations(trips, stations)
        .select(views, "*")
        .where(is_in_view(col("view_type")))
    )


def station_measures(
    trips: DataFrame, stations: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute dashboard measures and descending ride rank per start station name, including unused stations."""
    aggregates = with_rider_label(
        aggregate_trips(trips, start_station_id_column(), RIDER.fact_key), members
    )
    return (
        build_station_name_lookup(stations)
        .attach(aggregates)
        .unionByName(stations.select("station_name"), allowMissingColumns=True)
        .groupBy("station_name")
        .agg(*dashboard_measures())
        .withColumn("rank_desc", rank_by_rides_desc())
    )


def station_ride_share(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each used station name's share of trip starts and the cumulative share of names at least as busy."""
    all_rides = F.sum("total_rides").over(Window.partitionBy())
    return count_starts_by_name(trips, stations).withColumns(
        {
            "ride_share": col("total_rides") / all_rides,
            "cumulative_share": F.sum("total_rides").over(
                Window.orderBy(desc("total_rides"))
            )
            / all_rides,
        }
    )


def network_size_and_spread(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute station counts and the max, min and median rides of used stations, per trip side."""
    nonzero_rides = nullifzero("total_rides")
    return (
        count_rides_by_side_and_name(trips, stations)
        .unionByName(
            create_metadata_table(
                trips.sparkSession, [(side.label,) for side in SIDES], "side STRING"
            ),
            allowMissingColumns=True,
        )
        .groupBy("side")
        .agg(
            sum_where("station_ids").alias("station_ids"),
            count("station_name").alias("station_names"),
            *(
                agg_func(when(col("station_name").isNotNull(), nonzero_rides)).alias(
                    name
                )
                for name, agg_func in (
                    ("used_names", count),
                    ("max_rides", F.max),
                    ("min_rides", F.min),
                    ("median_rides", median),
                )
            ),
        )
    )


def sliced_station_views(
    choices: DataFrame,
    trips: DataFrame,
    stations: DataFrame,
    members: DataFrame,
    rideable: DataFrame,
) -> DataFrame:
    """Rank stations under each slicer choice's filters and return its selected view, in a single scan."""
    counts = trips.groupBy(
        start_station_id_column(),
        RIDER.fact_key,
        VEHICLE.fact_key,
        start_weekday(),
        start_hour(),
    ).agg(count("*").alias("rides"))
    sliced_counts = join_slicer_choices(
        build_station_name_lookup(stations).attach(
            with_labels(counts, members, rideable)
        ),
        choices,
    )

    # Add a zero-count row for every choice and station name so unused stations are also ranked.
    station_names = stations.agg(collect_set("station_name")).scalar()
    zero_counts = choices.select("choice_id", station_names.alias("names")).select(
        "choice_id", explode("names"), lit(0)
    )
    ride_totals = (
        sliced_counts.select("choice_id", "station_name", "rides")
        .union(zero_counts)
        .groupBy("choice_id", "station_name")
        .agg(total_rides().alias("total_rides"))
    )
    views = choices.select(
        "choice_id", resolve_selected_view(col("view_types")).alias("view_type")
    )
    return (
        with_ranks(ride_totals, "choice_id")
        .join(views, "choice_id")
        .where(is_in_view(col("view_type")))
        .select(
            "choice_id",
            "station_name",
            "view_type",
            "total_rides",
            "rank_desc",
            "rank_asc",
        )
    )


def compute_monthly_rank_changes(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each station name's monthly rank, month-over-month gain and whether it entered the top ten."""
    counts = (
        trips.where(col("started_at").isNotNull())
        .groupBy(
            month_start(col("started_at")).alias("start_month"),
            start_station_id_column(),
        )
        .agg(count("*").alias("rides"))
    )
    station_window = Window.partitionBy("station_name").orderBy("start_month")
    has_previous_month = lag("start_month").over(station_window) == add_months(
        "start_month", -1
    )
    rank = col("rank_desc")
    previous_rank = col("previous_rank")
    return (
        sum_rides_by_name(counts, stations, "start_month")
        .where(col("station_name").isNotNull())
        .withColumn("rank_desc", rank_by_rides_desc("start_month"))
        .withColumn(
            "previous_rank", when(has_previous_month, lag(rank).over(station_window))
        )
        .withColumns(
            {
                "rank_gain": previous_rank - rank,
                "entered_top": (rank <= RANKS_SHOWN)
                & (previous_rank.isNull() | (previous_rank > RANKS_SHOWN)),
            }
        )
    )


def weekend_pass_targets(
    trips: DataFrame, stations: DataFrame, members: DataFrame
) -> DataFrame:
    """Rank start station names by casual riders' weekend ride minutes, to identify where to offer passes."""
    is_round_trip = (col(START.station_id) == col(END.station_id)).alias(
        "is_round_trip"
    )
    aggregates = aggregate_trips(
        trips.where(is_weekend(col("started_at"))),
        start_station_id_column(),
        RIDER.fact_key,
        is_round_trip,
    )
    return (
        build_station_name_lookup(stations)
        .attach(with_rider_label(aggregates, members))
        .where(col("station_name").isNotNull())
        .groupBy("station_name")
        .agg(
            sum_where("timed", is_casual()).alias("casual_rides"),
            sum_where("timed", is_casual() & col("is_round_trip")).alias("round_trips"),
            sum_where("seconds", is_casual()).alias("casual_seconds"),
            sum_where("seconds").alias("seconds"),
        )
        .where(col("casual_rides") > 0)
        .select(
            "station_name",
            "casual_rides",
            (col("casual_seconds") / 60).alias("casual_minutes"),
            (col("casual_seconds") / col("seconds")).alias("casual_minutes_share"),
            (col("round_trips") / col("casual_rides")).alias("round_trip_share"),
            dense_rank()
            .over(Window.orderBy(desc("casual_seconds")))
            .alias("target_rank"),
        )
    )
