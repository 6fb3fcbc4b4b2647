"""Queries over raw trips for each cleaning step and the related data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import (
    categories,
    delivery_quality,
    geography,
    sides,
    station_history,
    station_repair,
)
from spokehouse.operators.station_repair import StationRepair
from spokehouse.plans import cleaning
from spokehouse.queries.targets import create_scratch_store
from spokehouse.sources.scratch import create_scratch_folder
from spokehouse.sources.tables import read_table, read_tables


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw trips into a star schema and return the staged fact table."""
    staged, _ = cleaning.build_star_schema(
        read_table(spark, data_dir, "raw_trips"), create_scratch_folder(spark, "star")
    )
    return staged.trips


def category_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to rider and vehicle labels in order of first appearance."""
    return categories.assign_label_ids(
        categories.observed_labels(read_table(spark, data_dir, "raw_trips"))
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each raw trip's labels as dimension ids, before any trips are dropped."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    encoded = categories.encode_labels(
        raw_trips, *categories.derive_dimensions(raw_trips)
    )
    return encoded.select("row_seq", "ride_id", "rideable_type_id", "member_type_id")


def drop_stationless_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips that remain after dropping stationless trips."""
    return sides.drop_stationless_trips(read_table(spark, data_dir, "raw_trips"))


def row_drop_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips dropped by cleaning."""
    return delivery_quality.row_drop_metrics(read_table(spark, data_dir, "raw_trips"))


def stationless_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the trips with no station data for their start or end."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    quarantined = cleaning.quarantine_stationless_trips(
        raw_trips, create_scratch_store(spark, "quarantine")
    )
    return quarantined.select("row_seq", "source_file", "ride_id", "empty_side")


def recover_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing start station names and ids from the first complete start with the same coordinates."""
    return station_repair.recover_start_stations(
        read_table(spark, data_dir, "raw_trips")
    )


def recover_end_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing end station names from the first named end station with the same id."""
    return station_repair.recover_end_names(read_table(spark, data_dir, "raw_trips"))


def normalize_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw station id with its normalized form and occurrence count."""
    return station_repair.summarize_station_id_spellings(
        read_table(spark, data_dir, "raw_trips")
    )


def station_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw start and end observations of retained trips, each with its first row and count."""
    return station_repair.get_distinct_observations(
        sides.drop_stationless_trips(read_table(spark, data_dir, "raw_trips"))
    )


def stations_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first observation of each station id, before deduplicating by name and coordinates."""
    return StationRepair(read_table(spark, data_dir, "raw_trips")).stations_by_id()


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the station dimension from the trips, deduplicated by id and by name and coordinates."""
    return StationRepair(read_table(spark, data_dir, "raw_trips")).stations()


def station_id_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name-to-id lookup used to fill missing station ids."""
    return StationRepair(read_table(spark, data_dir, "raw_trips")).index.names


def station_id_by_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup used to resolve station ids by exact coordinate match."""
    return StationRepair(read_table(spark, data_dir, "raw_trips")).index.positions


def merged_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids dropped from the station dimension as duplicates of another station."""
    return StationRepair(read_table(spark, data_dir, "raw_trips")).merged_ids()


def station_id_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the fact table's station ids were resolved and how many are unknown or orphaned."""
    return StationRepair(read_table(spark, data_dir, "raw_trips")).id_provenance()


def coordinate_override_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station pairs whose rides are reassigned because coordinates override reported ids."""
    return StationRepair(read_table(spark, data_dir, "raw_trips")).override_conflicts()


def repeated_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ride ids that block publishing. An empty result means the check passes."""
    return delivery_quality.repeated_ride_ids(read_table(spark, data_dir, "raw_trips"))


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each source file."""
    return delivery_quality.delivery_quality_report(
        read_table(spark, data_dir, "raw_trips")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each trip column for nulls, distinct values and length violations."""
    return delivery_quality.column_profile(read_table(spark, data_dir, "raw_trips"))


def station_coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's median observed position, spread, and distance from its stored position."""
    return geography.compute_coordinate_drift(
        *read_tables(spark, data_dir, "raw_trips", "stations")
    )


def snap_to_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station for each trip start or end that has only coordinates."""
    return geography.snap_to_nearest_station(
        *read_tables(spark, data_dir, "raw_trips", "stations")
    )


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each station id's name history with validity periods."""
    history = station_history.build_name_history(
        read_table(spark, data_dir, "raw_trips")
    )
    return create_scratch_store(spark, "history").replace(
        "station_name_history", history
    )


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the station ids linked by name or id changes."""
    return station_history.build_identity_groups(
        read_table(spark, data_dir, "raw_trips")
    )
