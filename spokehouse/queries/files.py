"""Queries that unpack an archived folder to disk and run a file-based job on it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokehouse.concurrency import run_concurrently
from spokehouse.operators.categories import union_dimension_labels
from spokehouse.plans import backfill, cleaning, end_to_end, loading
from spokehouse.queries.targets import (
    LANDING_FOLDER,
    create_scratch_store,
    unpack_inbox,
    read_warehouse_tables,
)
from spokehouse.schema import CATEGORIES
from spokehouse.sources.csv_export import (
    CsvExport,
    describe_files,
    read_as_text,
    read_records,
    write_export,
)
from spokehouse.sources.landing import Delivery, build_header_report
from spokehouse.sources.line_archive import unpack_lines
from spokehouse.sources.scratch import create_scratch_folder, scratch_scope
from spokehouse.sources.table_store import publish_tables
from spokehouse.sources.tables import read_table, read_tables

_SUMMARIZED_FOLDERS = (LANDING_FOLDER, f"{LANDING_FOLDER}/resent", "old")


def validate_trip_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and row count of each valid file in the landing folder, with totals."""
    with scratch_scope():
        return Delivery.in_folder(
            spark, f"{unpack_inbox(spark, data_dir)}/{LANDING_FOLDER}"
        ).inventory()


def header_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header validation status and any missing columns for each inbox file."""
    with scratch_scope():
        return build_header_report(spark, unpack_inbox(spark, data_dir), LANDING_FOLDER)


def scan_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed trips from all valid files in the landing folder, with file name and row number."""
    return Delivery.in_folder(
        spark, f"{unpack_inbox(spark, data_dir)}/{LANDING_FOLDER}"
    ).read_numbered_trips()


def clean_trip_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landing data, export it as CSV and return the trips from the exported fact files."""
    output_dir = create_scratch_folder(spark, "cleaned")
    with scratch_scope():
        cleaning.clean_folder(
            spark, f"{unpack_inbox(spark, data_dir)}/{LANDING_FOLDER}", output_dir
        )
    trips = read_as_text(CsvExport.open(spark, output_dir), "trips")
    return trips.withColumns(
        {
            category.fact_key: col(category.fact_key).cast("int")
            for category in CATEGORIES
        }
    )


def publish_loader_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned landing data as ordered, predictably named files for an external loader; return file metadata."""
    output_dir = create_scratch_folder(spark, "published")
    with scratch_scope():
        cleaning.publish_loader_files(
            spark, f"{unpack_inbox(spark, data_dir)}/{LANDING_FOLDER}", output_dir
        )
    return describe_files(CsvExport.open(spark, output_dir))


def cleaning_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the current, resent and old deliveries separately and report each run's outcome."""
    with scratch_scope():
        inbox_dir = unpack_inbox(spark, data_dir)
        jobs = [
            partial(
                cleaning.clean_folder,
                spark,
                f"{inbox_dir}/{folder}",
                create_scratch_folder(spark, "cleaned"),
            )
            for folder in _SUMMARIZED_FOLDERS
        ]
        return cleaning.build_run_summary(
            spark,
            dict(zip(_SUMMARIZED_FOLDERS, run_concurrently(spark, jobs), strict=True)),
        )


def output_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landing data and report each output's row count and size, plus the disk space saved."""
    with scratch_scope():
        landing_dir = f"{unpack_inbox(spark, data_dir)}/{LANDING_FOLDER}"
        return cleaning.build_size_report(
            spark,
            cleaning.clean_folder(
                spark, landing_dir, create_scratch_folder(spark, "cleaned")
            ),
        )


def folder_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landing data, load the warehouse and return ranked station measures."""
    output_dir = create_scratch_folder(spark, "dashboard")
    with scratch_scope():
        return end_to_end.run_pipeline(
            spark, f"{unpack_inbox(spark, data_dir)}/{LANDING_FOLDER}", output_dir
        ).report


def export_star_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse as CSV and return the records in the written files."""
    export = write_export(
        read_warehouse_tables(spark, data_dir).tables(),
        create_scratch_folder(spark, "export"),
    )
    return read_records(CsvExport.open(spark, export.folder, multiline=True))


def _unpack_export(spark: SparkSession, data_dir: str) -> CsvExport:
    fact_lines, dimension_lines = read_tables(
        spark, data_dir, "export_fact_lines", "export_dim_lines"
    )
    return CsvExport(spark, unpack_lines(fact_lines.union(dimension_lines)))


def reload_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the four warehouse tables from the archived export and return the fact table."""
    store = create_scratch_store(spark, "warehouse")
    with scratch_scope():
        loading.reload_warehouse(
            _unpack_export(spark, data_dir), store, database="spokehouse_warehouse"
        )
    return store.read("trips")


def backfill_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the warehouse from the archived export and return trips with category labels and station names."""
    store = create_scratch_store(spark, "backfilled")
    publish_tables(store, read_warehouse_tables(spark, data_dir).tables())
    with scratch_scope():
        backfill.backfill_warehouse(_unpack_export(spark, data_dir), store)
    return backfill.read_backfilled_trips(store)


def reload_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the three dimension tables from the archived export and return the union of their rows."""
    store = create_scratch_store(spark, "dimensions")
    with scratch_scope():
        export = CsvExport(
            spark, unpack_lines(read_table(spark, data_dir, "export_dim_lines"))
        )
        loading.reload_dimensions(export, store, database="spokehouse_dimensions")
    labels = union_dimension_labels(
        store.read("members"), store.read("rideable")
    ).select(
        col("dimension").alias("table_name"),
        col("label_id").cast("string").alias("entry_id"),
        "label",
    )
    stations = store.read("stations").withColumnsRenamed(
        {"station_id": "entry_id", "station_name": "label"}
    )
    return labels.unionByName(
        stations.withColumn("table_name", lit("stations")), allowMissingColumns=True
    )


def fact_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from the archived fact files and return them with their rejection reasons."""
    fact_lines = read_table(spark, data_dir, "export_fact_lines")
    return loading.quarantine_bad_fact_lines(
        fact_lines, create_scratch_store(spark, "rejects")
    )


def resume_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the archived fact files, resume the load, then rerun it and return the final load ledger."""
    store = create_scratch_store(spark, "fact-load")
    with scratch_scope():
        export = CsvExport(
            spark, unpack_lines(read_table(spark, data_dir, "export_fact_lines"))
        )
        for max_files in (len(export.files("trips")) // 2, None, None):
            loading.append_fact_files(export, store, max_files=max_files)
    return loading.reconcile_ledger(store)
