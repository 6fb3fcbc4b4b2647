"""Track station name and id changes, which the dimension omits by keeping only first observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    min_by,
    struct,
)

from spokehouse.graph.components import connected_components
from spokehouse.operators.lookups import Lookup
from spokehouse.operators.sides import stack_sides, with_normalized_ids
from spokehouse.sources.scratch import stage


def build_name_history(raw_trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of names for each station id.

    Each date uses its most frequent name, so an occasional misspelling does not create a new version.
    ``valid_to`` is the next version's start date, or null for the current version.
    """
    raw_counts = (
        stack_sides(raw_trips, ["station_id", "station_name", "seen_at"])
        .where(col("station_name").isNotNull() & col("seen_at").isNotNull())
        .groupBy("station_id", col("seen_at").cast("date").alias("day"), "station_name")
        .agg(count("*").alias("sightings"))
    )
    history_window = Window.partitionBy("station_id").orderBy("day")
    return (
        with_normalized_ids(raw_counts)
        .groupBy("station_id", "day", "station_name")
        .agg(F.sum("sightings").alias("sightings"))
        .groupBy("station_id", "day")
        .agg(
            min_by("station_name", struct(-col("sightings"), "station_name")).alias(
                "station_name"
            )
        )
        .withColumn(
            "is_renamed",
            ~col("station_name").eqNullSafe(lag("station_name").over(history_window)),
        )
        .withColumn(
            "version_no", count_if("is_renamed").over(history_window).cast("int")
        )
        .groupBy("station_id", "version_no", "station_name")
        .agg(F.min("day").alias("valid_from"), count("*").alias("days_seen"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy("station_id").orderBy("version_no")
            ),
        )
        .select(
            "station_id",
            "version_no",
            "station_name",
            "valid_from",
            "valid_to",
            "days_seen",
        )
    )


def build_identity_groups(raw_trips: DataFrame) -> DataFrame:
    """Group station ids transitively linked by shared names, using the most frequent id as ``group_id``."""
    id_name_counts = stage(
        with_normalized_ids(
            stack_sides(raw_trips, ["station_id", "station_name"])
            .groupBy("station_id", "station_name")
            .agg(count("*").alias("sightings"))
        )
    )
    named_stations = id_name_counts.where(col("station_name") != "")
    # Linking ids to one anchor per name yields the same components without generating all pairwise edges.
    anchors = named_stations.groupBy("station_name").agg(
        F.min("station_id").alias("anchor")
    )
    edges = Lookup(anchors, ["station_name"]).attach(named_stations)
    components = connected_components(
        edges.withColumnsRenamed({"station_id": "node", "anchor": "neighbour"})
    )

    anchored_names = anchors.select(
        col("anchor").alias("station_id"), lit(1).alias("names")
    )
    id_counts = (
        id_name_counts.unionByName(anchored_names, allowMissingColumns=True)
        .groupBy("station_id")
        .agg(F.sum("sightings").alias("sightings"), count("names").alias("names"))
    )
    id_counts = Lookup(components, ["node"]).attach(id_counts, ["station_id"])
    id_counts = id_counts.withColumn("component", coalesce("component", "station_id"))
    groups = id_counts.groupBy("component").agg(
        min_by("station_id", struct(-col("sightings"), "station_id")).alias("group_id"),
        count("*").alias("group_ids"),
        F.sum("names").alias("group_names"),
    )
    return (
        Lookup(groups, ["component"])
        .attach(id_counts)
        .select("station_id", "sightings", "group_id", "group_ids", "group_names")
    )
