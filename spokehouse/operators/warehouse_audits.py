"""Data quality audits for unenforced warehouse constraints and issues not visible in the dashboards."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from spokehouse.functions.measures import safe_ratio, sum_where, total_rides
from spokehouse.functions.station_ids import is_known
from spokehouse.functions.times import (
    MAX_VALID_SECONDS,
    MIN_VALID_SECONDS,
    trip_seconds,
)
from spokehouse.operators.trip_model import with_labels
from spokehouse.schema import END, RIDER, ROUTE_COLUMNS, START, VEHICLE
from spokehouse.sources.tables import create_metadata_table


def find_stations_sharing_a_name(stations: DataFrame) -> DataFrame:
    """Return stations with exact duplicate names, with the station count per name in ``holders``."""
    station_count = count("*").over(Window.partitionBy("station_name"))
    return stations.withColumn("holders", station_count).where(col("holders") > 1)


def duplicate_station_names(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Count trip starts for stations with duplicate names, both per station and per name (as rankings do)."""
    start_counts = trips.groupBy(col(START.station_id).alias("station_id")).agg(
        count("*").alias("station_rides")
    )
    return (
        find_stations_sharing_a_name(stations)
        .join(start_counts, "station_id", "left")
        .withColumn("station_rides", zeroifnull("station_rides"))
        .withColumn(
            "name_rides",
            F.sum("station_rides").over(Window.partitionBy("station_name")),
        )
    )


def unknown_station_rate(trips: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of trip starts and ends that have an unknown station."""
    unknown_count = count_if(~is_known(START.station_id)) + count_if(
        ~is_known(END.station_id)
    )
    percentage = safe_ratio(100 * unknown_count, 2 * count("*"))
    return trips.agg(
        unknown_count.alias("unknown_sides"), percentage.alias("unknown_station_pct")
    )


def audit_referential_integrity(
    trips: DataFrame, stations: DataFrame, members: DataFrame, rideable: DataFrame
) -> DataFrame:
    """Count null, unknown, matched and orphaned rows and unused dimension keys for each of the four foreign keys."""
    foreign_keys = {
        VEHICLE.fact_key: (rideable, VEHICLE.dimension_key),
        RIDER.fact_key: (members, RIDER.dimension_key),
        START.station_id: (stations, "station_id"),
        END.station_id: (stations, "station_id"),
    }
    key_structs = [
        struct(
            lit(column).alias("column_name"), col(column).cast("string").alias("key")
        )
        for column in foreign_keys
    ]
    fact_keys = trips.select(
        inline(array(*key_structs)), lit(1).alias("rides"), lit(0).alias("listings")
    )
    dimension_keys = (
        dimension.select(lit(column), col(key).cast("string"), lit(0), lit(1))
        for column, (dimension, key) in foreign_keys.items()
    )
    key_class = (
        when(col("key").isNull(), "null")
        .when(col("column_name").isin(*ROUTE_COLUMNS) & ~is_known("key"), "unknown")
        .when(col("listings") > 0, "matched")
        .otherwise("orphan")
    )
    key_counts = (
        reduce(DataFrame.union, dimension_keys, fact_keys)
        .groupBy("column_name", "key")
        .agg(F.sum("rides").alias("rides"), F.sum("listings").alias("listings"))
        .withColumn("key_class", key_class)
    )
    class_conditions = {
        name: col("key_class") == name
        for name in ("null", "unknown", "matched", "orphan")
    }
    return (
        create_metadata_table(
            trips.sparkSession,
            [(column,) for column in foreign_keys],
            "column_name STRING",
        )
        .unionByName(key_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                total_rides(condition).alias(f"{name}_rows")
                for name, condition in class_conditions.items()
            ),
            count_if(class_conditions["orphan"]).alias("orphan_keys"),
            sum_where("listings", col("rides") == 0).alias("unused_keys"),
            safe_ratio(
                100 * total_rides(class_conditions["unknown"]), total_rides()
            ).alias("unknown_pct"),
        )
    )


def duration_outlier_audit(
    trips: DataFrame, members: DataFrame, rideable: DataFrame
) -> DataFrame:
    """Classify durations by rider and vehicle type to expose masked clock errors, false starts and lost bikes."""
    seconds = col("seconds")
    duration_class = (
        when(seconds.isNull(), "missing")
        .when(seconds < 0, "negative")
        .when(seconds < MIN_VALID_SECONDS, "too_short")
        .when(seconds <= MAX_VALID_SECONDS, "valid")
        .otherwise("too_long")
    )
    is_round_trip = (col(START.station_id) == col(END.station_id)) & is_known(
        START.station_id
    )
    class_totals = (
        trips.withColumn("seconds", trip_seconds())
        .groupBy(
            RIDER.fact_key, VEHICLE.fact_key, duration_class.alias("duration_class")
        )
        .agg(
            count("*").alias("rides"),
            F.sum(seconds).alias("seconds"),
            count_if(is_round_trip).alias("round"),
        )
    )
    label_window = Window.partitionBy(RIDER.label, VEHICLE.label)
    return (
        with_labels(class_totals, members, rideable)
        .groupBy(RIDER.label, VEHICLE.label, "duration_class")
        .agg(*(F.sum(name).alias(name) for name in ("rides", "seconds", "round")))
        .select(
            RIDER.label,
            VEHICLE.label,
            "duration_class",
            "rides",
            (col("rides") / F.sum("rides").over(label_window)).alias("ride_share"),
            seconds.alias("total_seconds"),
            col("round").alias("same_station_rides"),
        )
    )
