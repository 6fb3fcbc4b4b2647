"""Queries that train a model on trips before a cutoff date and apply it to the holdout period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import (
    demand,
    destinations,
    durations,
    membership,
    station_types,
    truck_tours,
)
from spokehouse.sources.tables import read_table, read_tables

# First day of the holdout period for warehouse trips and raw trips, respectively.
WAREHOUSE_CUTOFF = date(2024, 4, 17)
DELIVERY_CUTOFF = date(2024, 8, 1)


def forecast_station_demand(
    spark: SparkSession, data_dir: str, cutoff: date = WAREHOUSE_CUTOFF
) -> DataFrame:
    """Return forecast and actual departures and arrivals per station for the two weeks from the cutoff."""
    return demand.backtest_forecast(read_table(spark, data_dir, "trips"), cutoff)


def predict_trip_duration(
    spark: SparkSession, data_dir: str, cutoff: date = DELIVERY_CUTOFF
) -> DataFrame:
    """Return the predicted and actual duration in minutes for each ride on or after the cutoff."""
    return durations.predict_durations(read_table(spark, data_dir, "raw_trips"), cutoff)


def score_membership_leads(
    spark: SparkSession, data_dir: str, cutoff: date = DELIVERY_CUTOFF
) -> DataFrame:
    """Score rides on or after the cutoff by membership likelihood and flag high-scoring casual rides as leads."""
    return membership.score_leads(read_table(spark, data_dir, "raw_trips"), cutoff)


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four usage types by their departure time profiles."""
    return station_types.cluster_stations(read_table(spark, data_dir, "trips"))


def predict_destination(
    spark: SparkSession, data_dir: str, cutoff: date = WAREHOUSE_CUTOFF
) -> DataFrame:
    """Predict the five most likely end stations for each ride on or after the cutoff."""
    return destinations.predict_destinations(
        *read_tables(spark, data_dir, "trips", "stations"), cutoff
    )


def predictive_rebalancing_plan(
    spark: SparkSession, data_dir: str, cutoff: date = WAREHOUSE_CUTOFF
) -> DataFrame:
    """Plan a week of truck tours, starting at the cutoff, to keep stations from running empty or full."""
    return truck_tours.plan_tours(
        *read_tables(spark, data_dir, "trips", "stations"), cutoff
    )
