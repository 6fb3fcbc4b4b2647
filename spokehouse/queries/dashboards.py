"""Queries over the warehouse: dashboard feeds, findings, rankings and audits."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import findings, rankings, trip_model, usage, warehouse_audits
from spokehouse.plans import dashboards
from spokehouse.queries.targets import create_scratch_store, read_warehouse_tables
from spokehouse.sources.tables import read_table, read_tables

_DATABASE = "spokehouse_dashboards"


def refresh_trip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return trips enriched with category labels, station names, hour, weekday and duration."""
    return dashboards.refresh_trip_model(
        read_warehouse_tables(spark, data_dir),
        create_scratch_store(spark, "model"),
        _DATABASE,
    )


def usage_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a cube of the three usage measures over all slicer dimensions."""
    return dashboards.refresh_usage_dashboard(
        read_warehouse_tables(spark, data_dir),
        create_scratch_store(spark, "usage"),
        _DATABASE,
    )


def operations_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return station rankings for the all-stations, top 10 and bottom 10 views."""
    store = create_scratch_store(spark, "operations")
    return dashboards.refresh_operations_dashboard(
        read_warehouse_tables(spark, data_dir), store, _DATABASE
    )


def key_findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the key ridership metrics."""
    return findings.compute_key_findings(
        *read_tables(spark, data_dir, "trips", "stations", "members")
    )


def headline_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total rides, mean duration and member share over all trips."""
    return usage.headline_measures(*read_tables(spark, data_dir, "trips", "members"))


def rides_by_rider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count, mean duration and duration uplift over members for each rider type."""
    return usage.rides_by_rider_type(*read_tables(spark, data_dir, "trips", "members"))


def weekday_duration_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in mean duration (casual minus member) for each weekday."""
    return usage.weekday_duration_gap(*read_tables(spark, data_dir, "trips", "members"))


def weekday_minutes_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rider type's share of ride minutes for each weekday."""
    return usage.weekday_minutes_share(
        *read_tables(spark, data_dir, "trips", "members")
    )


def rides_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the dashboard measures by start hour."""
    return usage.compute_measures_by(
        *read_tables(spark, data_dir, "trips", "members"), trip_model.start_hour()
    )


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank start hours by ride count within each rider type and day type (workday or weekend)."""
    return usage.peak_hours(*read_tables(spark, data_dir, "trips", "members"))


def daily_ridership_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rides per rider type with the 7-day average, week-over-week change and month-to-date total."""
    return usage.daily_ridership_trend(
        *read_tables(spark, data_dir, "trips", "members")
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles by rider and vehicle type."""
    return usage.duration_percentiles(
        *read_tables(spark, data_dir, "trips", "members", "rideable")
    )


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station names in the top 10 dense ranks by trip starts."""
    return rankings.build_station_view(
        *read_tables(spark, data_dir, "trips", "stations"), rankings.TOP_VIEW
    )


def bottom_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station names in the bottom 10 dense ranks by trip starts, including unused stations."""
    return rankings.build_station_view(
        *read_tables(spark, data_dir, "trips", "stations"), rankings.BOTTOM_VIEW
    )


def station_ride_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's share and cumulative share of trip starts."""
    return rankings.station_ride_share(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def network_size_and_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station counts and the maximum, median and minimum ride count among stations with rides."""
    return rankings.network_size_and_spread(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def sliced_station_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station view for each recorded slicer selection, recomputing ranks after filtering."""
    tables = read_tables(
        spark, data_dir, "slicer_choices", "trips", "stations", "members", "rideable"
    )
    return rankings.sliced_station_views(*tables)


def slicer_card_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total rides, mean duration and the share of ``member_type_id`` 0 per recorded slicer selection."""
    return usage.compute_slicer_cards(
        *read_tables(spark, data_dir, "slicer_choices", "trips", "members", "rideable")
    )


def monthly_station_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month rank changes and flag stations that entered the top 10."""
    return rankings.compute_monthly_rank_changes(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def weekend_pass_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by casual riders' weekend ride minutes."""
    return rankings.weekend_pass_targets(
        *read_tables(spark, data_dir, "trips", "stations", "members")
    )


def duplicate_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with duplicate names and the combined ride count that rankings report for each name."""
    return warehouse_audits.duplicate_station_names(
        *read_tables(spark, data_dir, "stations", "trips")
    )


def unknown_station_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of trip starts and ends with an unknown station."""
    return warehouse_audits.unknown_station_rate(read_table(spark, data_dir, "trips"))


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unknown, matched and orphaned values for each foreign key in the fact table."""
    return warehouse_audits.audit_referential_integrity(
        *read_tables(spark, data_dir, "trips", "stations", "members", "rideable")
    )


def duration_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips by rider type, vehicle type and duration class (valid, or the reason for exclusion)."""
    return warehouse_audits.duration_outlier_audit(
        *read_tables(spark, data_dir, "trips", "members", "rideable")
    )
