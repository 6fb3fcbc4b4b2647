"""Cluster stations into usage types, such as commuter or leisure, by their departure times."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    expr,
    hour,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from spokehouse.functions.measures import total_rides
from spokehouse.functions.times import is_weekend
from spokehouse.models.features import warn_if_not_converged
from spokehouse.operators.availability import side_events
from spokehouse.operators.lookups import Lookup
from spokehouse.schema import START
from spokehouse.sources.scratch import stage

_HOURS = 24
_SLOTS = 2 * _HOURS


def station_profiles(trips: DataFrame) -> DataFrame:
    """Build each station's ``profile``: its share of departures in 24 workday hours, then 24 weekend hours."""
    slot = hour("seen_at") + when(is_weekend(col("seen_at")), _HOURS).otherwise(0)
    return (
        side_events(trips, START)
        .groupBy("station_id", slot.alias("slot"))
        .agg(count("*").alias("rides"))
        .groupBy("station_id")
        .agg(
            total_rides().alias("departures"),
            (total_rides(col("slot") >= _HOURS) / total_rides()).alias("weekend_share"),
            map_from_entries(collect_list(struct("slot", "rides"))).alias("by_slot"),
        )
        .withColumn(
            "profile",
            transform(
                sequence(lit(0), lit(_SLOTS - 1)),
                lambda slot: zeroifnull(try_element_at("by_slot", slot))
                / col("departures"),
            ),
        )
        .drop("by_slot")
    )


def _with_centroid_distance(stations: DataFrame) -> DataFrame:
    """Add each profile's Euclidean distance to its cluster's departure-weighted centroid."""
    weighted_means_sql = ", ".join(
        f"sum(profile[{slot}] * departures) / sum(departures)" for slot in range(_SLOTS)
    )
    centroids = stations.groupBy("cluster_no").agg(
        expr(f"array({weighted_means_sql})").alias("centre")
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return (
        Lookup(centroids, ["cluster_no"])
        .attach(stations)
        .withColumn("centre_distance", distance)
        .drop("centre")
    )


def cluster_stations(
    trips: DataFrame, num_clusters: int = 4, seed: int = 1, max_iterations: int = 500
) -> DataFrame:
    """Cluster station profiles with k-means, weighting each station by its departure count.

    Logs a warning if the fit reaches ``max_iterations`` without converging.
    """
    stations = stage(station_profiles(trips))
    if stations.isEmpty():
        stations = stations.withColumn("cluster_no", lit(0))
    else:
        stations = stations.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(
            k=num_clusters,
            weightCol="departures",
            predictionCol="cluster_no",
            seed=seed,
            tol=0,
        )
        model = kmeans.setMaxIter(max_iterations).fit(stations)
        warn_if_not_converged("station types", model.summary.numIter, max_iterations)
        stations = _fill_empty_clusters(
            stage(model.transform(stations).drop("features")), num_clusters
        )
    return _with_centroid_distance(stations).select(
        "station_id", "departures", "weekend_share", "cluster_no", "centre_distance"
    )


def _fill_empty_clusters(stations: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each cluster that k-means left empty by reassigning the profile farthest from its centroid."""
    nonempty_clusters = {
        cluster_no
        for (cluster_no,) in stations.select("cluster_no").distinct().collect()
    }
    for cluster_no in sorted(set(range(num_clusters)) - nonempty_clusters):
        farthest = (
            _with_centroid_distance(stations)
            .orderBy(desc("centre_distance"), "station_id")
            .first()
        )
        if farthest.centre_distance < 1e-12:
            break
        is_farthest = col("profile") == lit(farthest.profile)
        stations = stations.withColumn(
            "cluster_no", when(is_farthest, cluster_no).otherwise(col("cluster_no"))
        )
    return stations
