"""Backfill a populated warehouse from another cleaning run's export.

Each run assigns its own surrogate keys, so exported category ids are mapped to warehouse ids by label.
Existing rows are never modified and all new rows are appended in a single commit, so the job is
idempotent and safe to rerun after an interruption.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, row_number

from spokehouse.functions.times import month_start
from spokehouse.operators.lookups import Lookup, broadcast_if_small, get_first_per_key
from spokehouse.operators.trip_model import with_labels, with_station_names
from spokehouse.plans.dashboards import read_warehouse
from spokehouse.plans.loading import read_export
from spokehouse.schema import CATEGORIES, WAREHOUSE_TABLES, CategoryDimension
from spokehouse.sources.csv_export import CsvExport
from spokehouse.sources.scratch import scratch_scope, stage
from spokehouse.sources.table_store import TableStore
from spokehouse.sources.tables import cast_like
from spokehouse.sources.typed_records import FileLoadResult


def backfill_warehouse(export: CsvExport, store: TableStore) -> list[FileLoadResult]:
    """Append an export's new labels, stations and rides, keeping the first row for duplicate ids.

    Rides without an id and stations without an id or name are skipped. Inserted ride ids are recorded in
    the ``backfilled_rides`` table. Returns the load result for each file.
    """
    target_tables = read_warehouse(store).tables()
    with scratch_scope(), store.transaction() as txn:
        source_tables, load_results = read_export(export, list(WAREHOUSE_TABLES))
        named_stations = source_tables["stations"].dropna(subset=["station_name"])
        txn.append(
            "stations",
            _get_new_rows(named_stations, target_tables["stations"], "station_id"),
        )
        trips = _get_new_rows(source_tables["trips"], target_tables["trips"], "ride_id")
        for category in CATEGORIES:
            labels = stage(
                source_tables[category.dimension].dropna(subset=[category.label])
            )
            txn.append(
                category.dimension,
                _get_new_labels(labels, target_tables[category.dimension], category),
            )
            remapped = _build_id_mapping(
                labels, txn.read(category.dimension), category
            ).attach(trips, [category.fact_key])
            trips = remapped.drop(category.fact_key).withColumnRenamed(
                "merged_id", category.fact_key
            )
        txn.append(
            "trips",
            cast_like(trips, target_tables["trips"]),
            by=month_start(col("started_at")),
        )
        txn.append("backfilled_rides", trips.select("ride_id"))
    return load_results


def _get_new_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the first source row for each key missing from the target. Only the target's key column is read."""
    valid_rows = source.where(col(key).isNotNull()).drop("file_path")
    deduplicated = stage(
        cast_like(get_first_per_key(valid_rows, [key], ["row_seq"]), target)
    )
    existing_keys = stage(
        target.select(key)
        .join(broadcast_if_small(deduplicated.select(key)), key, "semi")
        .distinct()
    )
    return deduplicated.join(broadcast_if_small(existing_keys), key, "anti").select(
        target.columns
    )


def _get_new_labels(
    source: DataFrame, target: DataFrame, category: CategoryDimension
) -> DataFrame:
    (max_id,) = target.agg(coalesce(F.max(category.dimension_key), lit(-1))).first()
    new_labels = (
        source.select(category.label).distinct().join(target, category.label, "anti")
    )
    label_id = row_number().over(Window.orderBy(category.label)).cast("long") + max_id
    return cast_like(new_labels.withColumn(category.dimension_key, label_id), target)


def _build_id_mapping(
    source: DataFrame, merged: DataFrame, category: CategoryDimension
) -> Lookup:
    """Build a lookup from exported id to ``merged_id`` for ids that map to exactly one label."""
    source_labels = source.groupBy(
        col(category.dimension_key).alias("exported_id")
    ).agg(
        F.min(category.label).alias(category.label),
        count_distinct(category.label).alias("labels"),
    )
    merged_ids = merged.groupBy(category.label).agg(
        F.min(category.dimension_key).alias("merged_id")
    )
    id_mapping = source_labels.where("labels = 1").join(merged_ids, category.label)
    return Lookup(id_mapping.select("exported_id", "merged_id"), ["exported_id"])


def read_backfilled_trips(store: TableStore) -> DataFrame:
    """Read all trips with their labels, station names and an ``is_added`` flag for backfilled rides."""
    star = read_warehouse(store)
    backfilled = Lookup(
        store.read("backfilled_rides", "ride_id STRING").withColumn(
            "is_added", lit(True)
        ),
        ["ride_id"],
    )
    enriched_trips = with_station_names(
        with_labels(star.trips, star.members, star.rideable), star.stations
    )
    return backfilled.attach(enriched_trips, needed=col("ride_id").isNotNull()).fillna(
        False, ["is_added"]
    )
