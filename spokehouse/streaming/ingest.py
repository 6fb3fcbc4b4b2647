"""Streaming trip ingestion: load landing files, append fact rows and deduplicate rides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.measures import is_member
from spokehouse.functions.station_ids import fill_unknown_station_id
from spokehouse.functions.times import month_start
from spokehouse.operators.categories import encode_labels
from spokehouse.operators.key_sets import KeySet
from spokehouse.operators.sides import drop_stationless_trips, is_stationless
from spokehouse.operators.station_repair import StationIndex
from spokehouse.schema import FACT_COLUMNS, ROUTE_COLUMNS, TRIP_COLUMNS
from spokehouse.sources.filesystem import FileSystem
from spokehouse.sources.landing import Delivery, list_csv_files
from spokehouse.sources.line_archive import unpack_lines
from spokehouse.sources.scratch import create_scratch_folder, scratch_scope, stage
from spokehouse.sources.table_store import TableStore, Transaction, list_source_files
from spokehouse.sources.tables import TABLE_SCHEMAS, TRIP_FIELDS, create_metadata_table
from spokehouse.streaming.runner import start_stream_to_store, with_trigger


def watch_landing_folder(
    folder: str, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append the trips from each valid CSV that arrives in a folder to ``raw_trips``, exactly once.

    The ``files`` table records every CSV's validation result, including rejections, and is committed with
    the trips. Files must arrive atomically. Spark's file source ignores empty and hidden files, so a rate source
    drives the stream instead, and each batch ingests the listed files not yet recorded in ``files``.
    """
    spark = store.spark

    def ingest_new_files(_: DataFrame, transaction: Transaction) -> None:
        files_by_path = {file.file_path: file for file in list_csv_files(spark, folder)}
        paths_df = create_metadata_table(spark, zip(files_by_path), "file_path STRING")
        new_paths_df = paths_df.join(
            transaction.read("files", like=paths_df), "file_path", "anti"
        )
        delivery = Delivery(
            spark,
            sorted(files_by_path[file_path] for (file_path,) in new_paths_df.collect()),
        )
        if delivery.checks:
            transaction.append("files", delivery.report().coalesce(1))
        if delivery.valid:
            transaction.append("raw_trips", delivery.read_numbered_trips())

    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )
    return start_stream_to_store(
        rate_stream, store, ingest_new_files, output_mode="append", every=every
    )


def replay_archived_files(
    archive: DataFrame, landing_subdir: str, store: TableStore, num_batches: int = 3
) -> None:
    """Backfill ``watch_landing_folder`` by replaying an archived folder's files in batches.

    The job watches ``landing_subdir``. It stops after each batch and resumes for the next.
    """
    spark = archive.sparkSession
    fs = FileSystem(spark)
    with scratch_scope():
        pending_files = fs.list_files(unpack_lines(archive), recursive=True)
        landing_root = create_scratch_folder(spark, "landing")
        fs.make_folder(f"{landing_root}/{landing_subdir}")
        for batch_index in range(num_batches):
            for file in pending_files[batch_index::num_batches]:
                fs.rename(file.location, f"{landing_root}/{file.file_path}")
            watch_landing_folder(
                f"{landing_root}/{landing_subdir}", store
            ).awaitTermination()


def read_ingested_files(store: TableStore) -> DataFrame:
    """Return per-file statistics for the trips ingested by ``watch_landing_folder``."""
    return (
        store.read("raw_trips", f"file_name STRING, {TRIP_FIELDS}")
        .groupBy("file_name")
        .agg(
            count("*").alias("data_rows"),
            count_if(is_stationless()).alias("stationless_rows"),
            count_if(is_member()).alias("member_rows"),
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
        )
    )


def resolve_against_dimensions(
    raw_trips: DataFrame, stations: DataFrame, members: DataFrame, rideable: DataFrame
) -> DataFrame:
    """Build fact rows from batch or streaming raw trips, looking up ids in the stored dimensions.

    Each trip endpoint resolves to the station at its exact coordinates, then its own id, then a match by name.
    Stored stations have no arrival order, so ties are broken by the highest id.
    """
    trips = StationIndex(stations, order=("station_id",)).resolve(
        drop_stationless_trips(raw_trips)
    )
    return (
        encode_labels(trips, members, rideable)
        .withColumns(
            {column: fill_unknown_station_id(col(column)) for column in ROUTE_COLUMNS}
        )
        .select("row_seq", *FACT_COLUMNS)
    )


def append_trip_facts(
    raw_trips: DataFrame,
    stations: DataFrame,
    members: DataFrame,
    rideable: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Clean a stream of raw trips and append it to ``<folder>/trips``. Spark's file sink is exactly-once."""
    facts = resolve_against_dimensions(raw_trips, stations, members, rideable)
    return with_trigger(facts.writeStream.format("parquet"), folder, every).start(
        f"{folder}/trips"
    )


def read_trip_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows committed by ``append_trip_facts``."""
    return spark.read.schema(f"row_seq BIGINT, {TABLE_SCHEMAS['trips']}").parquet(
        f"{folder}/trips"
    )


def _get_latest_versions(rides: DataFrame) -> DataFrame:
    version = struct("row_seq", *(name for name in TRIP_COLUMNS if name != "ride_id"))
    return (
        rides.groupBy("ride_id")
        .agg(F.max(version).alias("latest"), F.sum("copies").alias("copies"))
        .select("ride_id", "latest.*", "copies")
        .select(*TRIP_COLUMNS, "row_seq", "copies")
    )


def _find_duplicate_ids(rides: DataFrame) -> KeySet:
    return KeySet(
        stage(rides.groupBy("ride_id").count().where(col("count") > 1)), "ride_id"
    )


def _deduplicate_rides(rides: DataFrame, duplicate_ids: KeySet) -> DataFrame:
    """Keep the latest version of each duplicated ride. Other rows are not shuffled if the ids can be broadcast."""
    if duplicate_ids.is_empty:
        return rides
    if not duplicate_ids.is_broadcast:
        return _get_latest_versions(rides)
    return _get_latest_versions(duplicate_ids.select(rides)).unionByName(
        duplicate_ids.exclude(rides)
    )


def _find_resent_rides(
    batch: DataFrame, transaction: Transaction
) -> tuple[KeySet, list[str]]:
    """Return the batch's duplicated or already stored ride ids, and the existing files that contain them."""
    incoming_ids = KeySet(batch, "ride_id")
    existing_df = incoming_ids.thin_out(
        transaction.with_files("rides", like=batch).select("ride_id", "file")
    )
    if incoming_ids.is_broadcast:
        # Only resent rides remain, so staging them is cheaper than rescanning the table for their files.
        existing_df = stage(existing_df)
    duplicate_ids = _find_duplicate_ids(
        existing_df.select("ride_id").union(batch.select("ride_id"))
    )
    return duplicate_ids, list_source_files(
        existing_df if incoming_ids.is_broadcast else duplicate_ids.select(existing_df)
    )


def start_ride_deduplication_stream(
    raw_trips: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Deduplicate trips into ``rides`` by ride id, keeping the highest ``row_seq`` regardless of arrival order.

    A ride may be resent at any time, so streaming state would have to retain every ride indefinitely. Instead,
    each batch is merged into the table, which is partitioned by start month. Resent rides are matched by
    id alone. Only files containing one are rewritten to remove it, and its latest version is appended.
    """
    month = month_start(col("started_at"))

    def merge_batch(batch: DataFrame, transaction: Transaction) -> None:
        duplicate_ids, affected_files = (
            _find_resent_rides(batch, transaction)
            if store.has("rides")
            else (_find_duplicate_ids(batch), [])
        )
        if not affected_files:
            transaction.append("rides", _deduplicate_rides(batch, duplicate_ids), month)
        elif duplicate_ids.is_broadcast:
            previous_versions = transaction.take_out(
                "rides", batch, affected_files, duplicate_ids, month
            )
            latest_versions = _get_latest_versions(
                duplicate_ids.select(batch).unionByName(previous_versions)
            )
            transaction.append(
                "rides",
                latest_versions.unionByName(duplicate_ids.exclude(batch)),
                month,
            )
        else:
            transaction.rewrite(
                "rides",
                batch,
                affected_files,
                lambda df: _get_latest_versions(df.unionByName(batch)),
                month,
            )

    trips_with_id = raw_trips.where(col("ride_id").isNotNull())
    versions = trips_with_id.select(
        *TRIP_COLUMNS, "row_seq", lit(1).cast("long").alias("copies")
    )
    return start_stream_to_store(versions, store, merge_batch, every=every)


def read_distinct_rides(store: TableStore) -> DataFrame:
    """Return the latest row for each ride, even if versions were appended to the store without merging."""
    rides = store.read("rides", f"{TRIP_FIELDS}, row_seq BIGINT, copies BIGINT")
    return _deduplicate_rides(rides, _find_duplicate_ids(rides)).select(
        *TRIP_COLUMNS, "row_seq", "copies"
    )
