"""Cleaning jobs that transform raw trips into a validated star schema."""

import logging
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spokehouse.concurrency import run_concurrently
from spokehouse.functions.measures import BYTES_PER_MB
from spokehouse.operators.delivery_quality import RideIdCheck, check_ride_ids
from spokehouse.operators.sides import drop_stationless_trips, is_end, stationless_trips
from spokehouse.operators.star_schema import StarSchema, clean_trips
from spokehouse.operators.station_repair import CoordinateRule
from spokehouse.operators.warehouse_audits import (
    find_stations_sharing_a_name,
    unknown_station_rate,
)
from spokehouse.schema import CATEGORIES, DIMENSION_TABLES, WAREHOUSE_TABLES
from spokehouse.sources.csv_export import MAX_ROWS_PER_FILE, CsvExport, write_export
from spokehouse.sources.landing import Delivery
from spokehouse.sources.scratch import scratch_scope, stage
from spokehouse.sources.table_store import TableStore, publish_tables
from spokehouse.sources.tables import create_metadata_table

logger = logging.getLogger(__name__)

WRITTEN = "written"
NO_VALID_FILES = "no_valid_files"
REPEATED_RIDE_IDS = "repeated_ride_ids"

SHARED_NAMES_TABLE = "stations_sharing_a_name"


def _percent(part: float, total: float) -> float:
    return 100 * part / total if total else 0.0


def _total_megabytes(*sizes: int) -> float:
    """Sum byte sizes in MB, rounding each to two decimals first to match the file inventory."""
    return round(sum((round(size / BYTES_PER_MB, 2) for size in sizes), 0.0), 2)


@dataclass(frozen=True)
class CleaningReport:
    """Status and metrics of a cleaning run. Nothing was published unless the status is ``written``."""

    status: str
    rows_in: int = 0
    table_rows: dict[str, int] = field(default_factory=dict)
    unknown_station_pct: float | None = None
    repeated_ids: int = 0

    @property
    def rows_out(self) -> int:
        return self.table_rows.get("trips", 0)

    @property
    def rows_dropped(self) -> int:
        return self.rows_in - self.rows_out

    @property
    def drop_pct(self) -> float:
        return _percent(self.rows_dropped, self.rows_in)

    def __str__(self) -> str:
        suffix = (
            ""
            if self.unknown_station_pct is None
            else f", {self.unknown_station_pct:.2f}% of stations unknown"
        )
        return (
            f"{self.status}: {self.rows_in:,} rows in, {self.rows_dropped:,} dropped ({self.drop_pct:.2f}%), "
            f"{self.repeated_ids:,} repeated ride ids{suffix}"
        )


class OutputSize(NamedTuple):
    output_name: str
    data_rows: int
    size_bytes: int
    size_mb: float
    input_mb: float | None = None
    saved_pct: float | None = None


@dataclass(frozen=True)
class FolderRun:
    """Result of cleaning a delivery: the input files, the report, and the export if one was written."""

    delivery: Delivery
    report: CleaningReport
    export: CsvExport | None = None

    def output_sizes(self) -> list[OutputSize]:
        """Return each output's row count and size, plus a ``TOTAL`` with the space saved relative to the input."""
        if self.export is None:
            return []
        sizes = {
            table: self.export.size_bytes(table) for table in self.report.table_rows
        }
        row_counts = self.report.table_rows
        input_mb = _total_megabytes(
            *(check.size_bytes for check in self.delivery.valid)
        )
        output_mb = _total_megabytes(*sizes.values())
        saved_pct = _percent(input_mb - output_mb, input_mb)
        return [
            *(
                OutputSize(table, row_counts[table], size, _total_megabytes(size))
                for table, size in sizes.items()
            ),
            OutputSize(
                "TOTAL",
                sum(row_counts.values()),
                sum(sizes.values()),
                output_mb,
                input_mb,
                saved_pct,
            ),
        ]


def _build_cleaning_report(
    star: StarSchema, rows_in: int, ids: RideIdCheck
) -> CleaningReport:
    """Build a report with the star schema's row counts and unknown station rate."""
    actions = [
        unknown_station_rate(star.trips).first,
        *(star.tables()[table].count for table in DIMENSION_TABLES),
    ]
    unknown_rate_row, *dimension_counts = run_concurrently(
        star.trips.sparkSession, actions
    )
    return CleaningReport(
        status=WRITTEN if ids.passes else REPEATED_RIDE_IDS,
        rows_in=rows_in,
        table_rows={"trips": ids.trips}
        | dict(zip(DIMENSION_TABLES, dimension_counts, strict=True)),
        unknown_station_pct=unknown_rate_row.unknown_station_pct,
        repeated_ids=ids.repeated_ids,
    )


def _warn_of_shared_names(stations: DataFrame, store: TableStore) -> None:
    shared_count = store.replace(
        SHARED_NAMES_TABLE,
        find_stations_sharing_a_name(stations.drop("side", "row_seq")),
    ).count()
    if shared_count:
        message = "%d stations share a name, and rankings will pool them. All are in the table %s of %s"
        logger.warning(message, shared_count, SHARED_NAMES_TABLE, store.folder)


def _log_report(report: CleaningReport) -> CleaningReport:
    logger.log(
        logging.INFO if report.status == WRITTEN else logging.ERROR,
        "Cleaning ended as %s",
        report,
    )
    return report


def clean_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    multiline: bool = False,
    **options,
) -> FolderRun:
    """Clean the CSV files in a folder (non-recursive). See ``Delivery`` and ``clean_delivery`` for the options."""
    return clean_delivery(
        Delivery.in_folder(spark, input_folder, multiline), output_folder, **options
    )


def publish_loader_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    prefix: str | None = None,
    **options,
) -> FolderRun:
    """Clean a folder and export it for an external loader.

    Records keep their input order, part files are filled to the row limit, and the prefix defaults to the delivery's.
    """
    return clean_folder(
        spark, input_folder, output_folder, prefix=prefix, for_loader=True, **options
    )


def _input_order() -> dict[str, list]:
    category_sort_keys = {
        category.dimension: [category.dimension_key] for category in CATEGORIES
    }
    return category_sort_keys | {
        "stations": [is_end(), "row_seq"],
        "trips": ["row_seq"],
    }


def clean_delivery(
    delivery: Delivery,
    output_folder: str,
    prefix: str | None = "",
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    coordinates: CoordinateRule = "override",
    for_loader: bool = False,
) -> FolderRun:
    """Clean a delivery's valid files and export the fact table and its three dimensions as CSV.

    If there are no valid files or the cleaned trips have duplicate ride ids, nothing is written and the
    previous export stays current. Timestamps are exported unparsed; the loader validates them. If ``prefix`` is
    None, it is derived from the first valid file, e.g. ``202409-trips_1.csv`` gives ``202409-trips_``.
    ``for_loader`` preserves the input order and leaves exports with other prefixes in place.
    """
    if not delivery.valid:
        logger.error("None of the %d delivered files is valid", len(delivery.checks))
        return FolderRun(delivery, CleaningReport(NO_VALID_FILES))
    if prefix is None:
        prefix = min(check.file_path for check in delivery.valid)[: -len("1.csv")]
    rows_in = sum(check.data_rows for check in delivery.valid)
    with scratch_scope():
        raw_trips = stage(delivery.read_trips(parse_times=False).drop("file_name"))
        spark = raw_trips.sparkSession
        id_check = check_ride_ids(drop_stationless_trips(raw_trips))
        if not id_check.passes:
            report = CleaningReport(
                REPEATED_RIDE_IDS,
                rows_in,
                {"trips": id_check.trips},
                repeated_ids=id_check.repeated_ids,
            )
            return FolderRun(delivery, _log_report(report))
        star = clean_trips(raw_trips, coordinates)
        export_options = (
            {"order": _input_order(), "keep_other_prefixes": True} if for_loader else {}
        )
        export, report, _ = run_concurrently(
            spark,
            [
                partial(
                    write_export,
                    star.tables(),
                    output_folder,
                    prefix,
                    max_rows_per_file,
                    **export_options,
                ),
                partial(_build_cleaning_report, star, rows_in, id_check),
                partial(
                    _warn_of_shared_names,
                    star.stations,
                    TableStore(spark, f"{output_folder}/_reports"),
                ),
            ],
        )
        run = FolderRun(delivery, _log_report(report), export)
    *outputs, total = run.output_sizes()
    for output in outputs:
        logger.info(
            "Wrote %s: %d rows, %.2f MB",
            output.output_name,
            output.data_rows,
            output.size_mb,
        )
    logger.info(
        "%.2f MB in, %.2f MB out: %.2f%% of the disk saved",
        total.input_mb,
        total.size_mb,
        total.saved_pct,
    )
    return run


def build_run_summary(spark: SparkSession, runs: dict[str, FolderRun]) -> DataFrame:
    """Return one row per named run with its status, row counts and, if it was written, station metrics."""

    def build_summary_row(folder: str, run: FolderRun) -> tuple:
        report = run.report
        station_metrics = (
            report.table_rows.get("stations"),
            report.unknown_station_pct,
        )
        row_metrics = (
            report.rows_in,
            report.rows_dropped,
            report.rows_out,
            report.drop_pct,
        )
        return (
            folder,
            report.status,
            len(run.delivery.valid),
            *row_metrics,
            *station_metrics,
        )

    return create_metadata_table(
        spark,
        [build_summary_row(folder, run) for folder, run in runs.items()],
        "folder STRING, status STRING, valid_files BIGINT, rows_in BIGINT, rows_dropped BIGINT, rows_out BIGINT, "
        "drop_pct DOUBLE, station_rows BIGINT, unknown_station_pct DOUBLE",
    )


def build_size_report(spark: SparkSession, run: FolderRun) -> DataFrame:
    """Return ``FolderRun.output_sizes`` as a DataFrame."""
    return create_metadata_table(
        spark,
        run.output_sizes(),
        "output_name STRING, data_rows BIGINT, size_bytes BIGINT, size_mb DOUBLE, input_mb DOUBLE, saved_pct DOUBLE",
    )


def build_star_schema(
    raw_trips: DataFrame,
    target: str,
    database: str | None = None,
    coordinates: CoordinateRule = "override",
) -> tuple[StarSchema, CleaningReport]:
    """Clean raw trips into the target's ``staged_*`` tables, then validate and publish them.

    The target's four warehouse tables and the catalog ``database`` are updated only if the cleaned trips
    have no duplicate ride ids. The staged tables are always returned so that a rejected run can be inspected.
    """
    store = TableStore(raw_trips.sparkSession, target)
    with scratch_scope():
        tables = clean_trips(raw_trips, coordinates).tables()
        tables["stations"] = tables["stations"].drop("side", "row_seq")
        publish_tables(store, {f"staged_{name}": df for name, df in tables.items()})
    staged = StarSchema(**{name: store.read(f"staged_{name}") for name in tables})
    check_shared_names = partial(_warn_of_shared_names, staged.stations, store)
    actions = [
        raw_trips.count,
        partial(check_ride_ids, staged.trips),
        check_shared_names,
    ]
    rows_in, id_check, _ = run_concurrently(store.spark, actions)
    report = _log_report(_build_cleaning_report(staged, rows_in, id_check))
    if report.status == WRITTEN:
        with store.transaction() as txn:
            for name, schema in WAREHOUSE_TABLES.items():
                txn.promote(f"staged_{name}", name, schema.names)
                txn.list_in_catalog(name, database, txn.read(name).schema)
    return staged, report


def quarantine_stationless_trips(raw_trips: DataFrame, store: TableStore) -> DataFrame:
    """Write the trips dropped by cleaning, with all their columns, to the ``stationless_trips`` table."""
    return store.replace("stationless_trips", stationless_trips(raw_trips))
