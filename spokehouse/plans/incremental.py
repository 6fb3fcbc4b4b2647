"""Incremental jobs that merge a new delivery into existing tables without a full reload.

Each job commits once and is idempotent, so an interrupted job can safely be rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    when,
)

from spokehouse.functions.measures import aggregate_trips
from spokehouse.functions.station_ids import (
    normalize_station_id,
    fill_unknown_station_id,
)
from spokehouse.functions.times import month_start
from spokehouse.operators.categories import (
    as_dimension,
    union_dimension_labels,
    encode_labels,
    new_labels,
)
from spokehouse.operators.lookups import (
    Lookup,
    broadcast_if_small,
    fits_broadcast,
    get_last_per_key,
)
from spokehouse.operators.sides import (
    STACKED,
    drop_stationless_trips,
    stack_sides,
    replace_nan_coordinates,
)
from spokehouse.operators.station_repair import (
    get_distinct_spellings,
    get_first_observation_per_id,
    lacks_name_or_id,
)
from spokehouse.operators.trip_model import start_date
from spokehouse.schema import (
    AXES,
    CATEGORIES,
    COORDINATE_TYPE,
    FACT_COLUMNS,
    RIDER,
    ROUTE_COLUMNS,
    VEHICLE,
)
from spokehouse.sources.scratch import scratch_scope, stage
from spokehouse.sources.table_store import TableStore, list_source_files
from spokehouse.sources.tables import cast_like

_STATION_VALUE_COLUMNS = ("station_name", "lat", "lng")
_SUMMARY_KEYS = ("ride_date", RIDER.label, VEHICLE.label)
_SUMMARY_SUM_COLUMNS = ("total_rides", "timed_rides", "valid_seconds", "files")
_SUMMARY_SCHEMA = (
    "ride_date DATE, member_casual STRING, rideable_type STRING, "
    "total_rides BIGINT, timed_rides BIGINT, valid_seconds BIGINT, files BIGINT"
)


def get_latest_trip_versions(
    raw_trips: DataFrame, members: DataFrame, rideable: DataFrame
) -> DataFrame:
    """Drop stationless trips and null ride ids, then return the latest record per ride id as a fact row."""
    valid_trips = drop_stationless_trips(raw_trips).where(col("ride_id").isNotNull())
    facts = encode_labels(valid_trips, members, rideable).select(
        "row_seq", *FACT_COLUMNS
    )
    return (
        get_last_per_key(facts, ["ride_id"], ["row_seq"])
        .withColumns(
            {
                column: fill_unknown_station_id(normalize_station_id(col(column)))
                for column in ROUTE_COLUMNS
            }
        )
        .drop("row_seq")
    )


def _exclude_ride_ids(trips: DataFrame, ride_ids: DataFrame) -> DataFrame:
    """Anti-join trips against materialized ride ids. Null ids bypass the shuffle to avoid partition skew."""
    if fits_broadcast(ride_ids):
        return trips.join(broadcast(ride_ids), "ride_id", "anti")
    has_id = col("ride_id").isNotNull()
    return (
        trips.where(has_id)
        .join(ride_ids, "ride_id", "anti")
        .unionByName(trips.where(~has_id))
    )


def _with_change_type(df: DataFrame, change_type: str) -> DataFrame:
    return df.withColumn("change_type", lit(change_type))


def upsert_trip_facts(
    raw_trips: DataFrame, members: DataFrame, rideable: DataFrame, store: TableStore
) -> DataFrame:
    """Upsert new and corrected trips into the ``trips`` table by ride id, and return that table.

    An incoming ride replaces all existing rows with its id. Only the id column is scanned for matches, and
    only files containing a match are rewritten, partitioned by start month like the new rides. The fact
    schema is preserved. The ``trip_changes`` table lists the rides this merge ``inserted`` and ``updated``.
    Those rides are written to separate files, so all other rows can be returned as ``kept`` without a join.
    """
    month = month_start(col("started_at"))
    with scratch_scope(), store.transaction() as txn:
        latest = get_latest_trip_versions(raw_trips, members, rideable)
        latest = stage(cast_like(latest, txn.read("trips", like=latest)))
        incoming_ids = latest.select("ride_id")
        existing_ids = txn.with_files("trips", like=latest).select("ride_id", "file")
        matched = stage(
            existing_ids.join(
                broadcast_if_small(incoming_ids), "ride_id", "semi"
            ).distinct()
        )
        txn.replace(
            "trip_changes",
            _with_change_type(matched.select("ride_id").distinct(), "updated"),
        )
        updated_ids = txn.read("trip_changes")
        inserted_ids = incoming_ids.join(
            broadcast_if_small(updated_ids), "ride_id", "anti"
        )
        txn.append("trip_changes", _with_change_type(inserted_ids, "inserted"))

        txn.rewrite(
            "trips",
            latest,
            list_source_files(matched),
            lambda df: _exclude_ride_ids(df, updated_ids),
            month,
        )
        unchanged = txn.read("trips")
        new_parts = txn.append("trips", latest, month)
        upserted = txn.read("trips", parts=new_parts)
    changed = (
        Lookup(updated_ids, ["ride_id"])
        .attach(upserted)
        .fillna("inserted", ["change_type"])
    )
    return changed.unionByName(_with_change_type(unchanged, "kept"))


def upsert_stations(raw_trips: DataFrame, store: TableStore) -> DataFrame:
    """Upsert the delivery's first observation of each station id into ``stations``. No rows are deleted.

    Returns the ``station_changes`` table: the merged dimension with each row marked ``inserted``,
    ``updated``, ``unchanged`` or ``unseen`` (absent from the delivery).
    """
    sides = stack_sides(
        replace_nan_coordinates(raw_trips), STACKED.station_columns, keep=["row_seq"]
    )
    incoming = get_first_observation_per_id(
        get_distinct_spellings(sides.where(~lacks_name_or_id(STACKED))), passes=1
    )
    existing = store.read(
        "stations", "station_id STRING, station_name STRING, lat DOUBLE, lng DOUBLE"
    ).withColumns({axis: col(axis).cast("double") for axis in AXES})
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "unseen")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = (
        existing.select("station_id", struct(*_STATION_VALUE_COLUMNS).alias("old"))
        .join(
            incoming.select("station_id", struct(*_STATION_VALUE_COLUMNS).alias("new")),
            "station_id",
            "full",
        )
        .select(
            "station_id",
            coalesce(new, old).alias("station"),
            change_type.alias("change_type"),
        )
        .select("station_id", "station.*", "change_type")
    )
    with scratch_scope(), store.transaction() as txn:
        merged = stage(merged)
        decimal_coordinates = {
            axis: col(axis).try_cast(COORDINATE_TYPE) for axis in AXES
        }
        txn.replace(
            "stations", merged.drop("change_type").withColumns(decimal_coordinates)
        )
        txn.replace("station_changes", merged)
    return store.read("station_changes")


def extend_category_dimensions(raw_trips: DataFrame, store: TableStore) -> DataFrame:
    """Append a delivery's new labels to the ``members`` and ``rideable`` dimensions, preserving existing ids.

    Returns the union of both dimensions, with ``is_new`` flagging the labels added by this run.
    """

    def read_dimensions() -> list[DataFrame]:
        return [
            store.read(
                category.dimension,
                f"{category.label} STRING, {category.dimension_key} BIGINT",
            )
            for category in CATEGORIES
        ]

    existing_dimensions = read_dimensions()
    with scratch_scope(), store.transaction() as txn:
        added_labels = stage(new_labels(raw_trips, *existing_dimensions))
        for category, dimension in zip(CATEGORIES, existing_dimensions, strict=True):
            txn.append(
                category.dimension,
                as_dimension(added_labels, category).to(dimension.schema),
            )
    old_labels = (
        union_dimension_labels(*existing_dimensions)
        .select("dimension", "label", lit(False).alias("is_new"))
        .distinct()
    )
    return (
        union_dimension_labels(*read_dimensions())
        .join(old_labels, ["dimension", "label"], "left")
        .fillna(True, ["is_new"])
    )


def merge_daily_measures(raw_trips: DataFrame, store: TableStore) -> None:
    """Aggregate a batch of complete source files and merge the result into ``daily_measures``.

    Late-arriving trips count toward their ride date. Files already listed in ``merged_files`` are skipped,
    and that table is updated in the same transaction as the aggregates.
    """
    unmerged = raw_trips.join(
        store.read("merged_files", "source_file STRING"), "source_file", "left_anti"
    )
    with scratch_scope():
        file_totals = stage(
            aggregate_trips(
                unmerged, "source_file", start_date(), RIDER.label, VEHICLE.label
            )
            .withColumnsRenamed(
                {
                    "rides": "total_rides",
                    "timed": "timed_rides",
                    "seconds": "valid_seconds",
                }
            )
            .withColumn("files", lit(1).cast("long"))
        )
        if file_totals.isEmpty():
            return
        increments = file_totals.drop("source_file")
        month = month_start(col("ride_date"))

        def merge_totals(existing: DataFrame) -> DataFrame:
            sums = (F.sum(name).alias(name) for name in _SUMMARY_SUM_COLUMNS)
            return existing.unionByName(increments).groupBy(*_SUMMARY_KEYS).agg(*sums)

        with store.transaction() as txn:
            affected_partitions = txn.partitions("daily_measures", increments, month)
            txn.rewrite(
                "daily_measures", increments, affected_partitions, merge_totals, month
            )
            txn.append("merged_files", file_totals.select("source_file").distinct())


def read_daily_measures(store: TableStore) -> DataFrame:
    """Read ``daily_measures`` and derive the average duration in minutes from the stored totals."""
    avg_duration = try_divide("valid_seconds", col("timed_rides") * 60)
    return store.read("daily_measures", _SUMMARY_SCHEMA).select(
        *_SUMMARY_KEYS,
        "total_rides",
        "timed_rides",
        avg_duration.alias("avg_duration_min"),
        "files",
    )


def merge_delivery(raw_trips: DataFrame, warehouse: TableStore) -> None:
    """Merge a delivery into a loaded warehouse: dimensions first, then the fact table and the daily summary."""
    extend_category_dimensions(raw_trips, warehouse)
    upsert_stations(raw_trips, warehouse)
    upsert_trip_facts(
        raw_trips, warehouse.read("members"), warehouse.read("rideable"), warehouse
    )
    merge_daily_measures(raw_trips, warehouse)
