"""The command line: one subcommand per job. The exit status is 1 if a job refused any of its input."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.operators.delivery_quality import has_unique_ride_ids, repeated_ride_ids
from spokehouse.plans import (
    backfill,
    cleaning,
    dashboards,
    end_to_end,
    incremental,
    loading,
)
from spokehouse.queries.registry import discover_queries
from spokehouse.session import build_session
from spokehouse.sources.csv_export import MAX_ROWS_PER_FILE, CsvExport, write_export
from spokehouse.sources.filesystem import escape_glob_path
from spokehouse.sources.jdbc import copy_to_database
from spokehouse.sources.landing import Delivery
from spokehouse.sources.table_store import TableStore
from spokehouse.sources.tables import TABLE_SCHEMAS
from spokehouse.sources.typed_records import LOADED
from spokehouse.streaming.ingest import watch_landing_folder

_ROWS_SHOWN = 50
_LOADERS = {"all": loading.reload_warehouse, "dimensions": loading.reload_dimensions}


def _show_report(df: DataFrame, output_path: str | None = None) -> None:
    """Print a report's first rows and row count, and write it in full to ``output_path`` if given."""
    if output_path:
        df.write.parquet(output_path)
        df = df.sparkSession.read.parquet(escape_glob_path(output_path))
    df.show(_ROWS_SHOWN, truncate=False)
    print(
        f"{df.count():,} rows in all"
        + (f", saved in {output_path}" if output_path else "")
    )


def _read_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["raw_trips"]).parquet(escape_glob_path(path))


def _validate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check the CSV files in a landing folder and list the valid ones."""
    delivery = Delivery.in_folder(spark, args.landing, args.multiline)
    inventory = delivery.inventory()
    is_total = col("file_name") == "TOTAL"
    sizes = inventory.select(col("file_name").alias("file_path"), "size_mb")
    _show_report(
        delivery.report().join(sizes, "file_path", "left").orderBy("file_path"),
        args.output,
    )
    inventory.where(is_total).show(truncate=False)
    return bool(delivery.valid)


def _clean(
    spark: SparkSession, args: argparse.Namespace, job=cleaning.clean_folder
) -> bool:
    """Clean a landing folder into a CSV export of the star schema."""
    options = {
        "prefix": args.prefix,
        "max_rows_per_file": args.max_rows_per_file,
        "coordinates": args.coordinates,
    }
    run = job(spark, args.landing, args.export, multiline=args.multiline, **options)
    _show_report(cleaning.build_run_summary(spark, {args.landing: run}))
    _show_report(cleaning.build_size_report(spark, run))
    return run.export is not None


def _publish(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Clean a landing folder into full, ordered CSV parts for an outside loader."""
    return _clean(spark, args, cleaning.publish_loader_files)


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Recreate the warehouse tables from a CSV export."""
    export = CsvExport.open(spark, args.export, args.prefix, args.multiline)
    results = _LOADERS[args.tables](
        export, TableStore(spark, args.warehouse), args.database
    )
    return bool(results) and all(result.status == LOADED for result in results)


def _append(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Append an export's fact files that the target's ledger doesn't list yet."""
    export = CsvExport.open(spark, args.export, args.prefix, args.multiline)
    results = loading.append_fact_files(export, TableStore(spark, args.target))
    return all(result.status == LOADED for result in results)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Add the new rides, stations and labels of another run's export to the warehouse."""
    export = CsvExport.open(spark, args.export, args.prefix, args.multiline)
    results = backfill.backfill_warehouse(export, TableStore(spark, args.warehouse))
    return all(result.status == LOADED for result in results)


def _export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Write the warehouse tables as CSV."""
    tables = dashboards.read_warehouse(TableStore(spark, args.warehouse)).tables()
    print(
        write_export(
            tables, args.export, args.prefix or "", args.max_rows_per_file
        ).folder
    )
    return True


def _to_jdbc(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Copy the warehouse tables to a relational database."""
    copy_to_database(
        dashboards.read_warehouse(TableStore(spark, args.warehouse)).tables(),
        args.url,
        args.replace,
    )
    return True


def _refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Refresh the trip model and the tables of both dashboards."""
    warehouse = dashboards.read_warehouse(TableStore(spark, args.warehouse))
    store = TableStore(spark, args.target)
    dashboards.refresh_trip_model(warehouse, store, args.database)
    dashboards.refresh_usage_dashboard(warehouse, store, args.database)
    dashboards.refresh_operations_dashboard(warehouse, store, args.database)
    return True


def _run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Validate, clean, load and report in one go, resuming after a stop."""
    result = end_to_end.run_pipeline(spark, args.landing, args.target, args.database)
    _show_report(result.report.orderBy("rank_desc", "station_name"), args.output)
    return result.failed_stage is None


def _check_ids(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check that no ride id of a Parquet table of raw trips would repeat after cleaning."""
    raw_trips = _read_raw_trips(spark, args.raw_trips)
    ids_are_unique = has_unique_ride_ids(raw_trips)
    if not ids_are_unique:
        _show_report(repeated_ride_ids(raw_trips), args.output)
    return ids_are_unique


def _build_star(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Clean a Parquet table of raw trips into a star schema."""
    raw_trips = _read_raw_trips(spark, args.raw_trips)
    _, report = cleaning.build_star_schema(
        raw_trips, args.target, args.database, args.coordinates
    )
    return report.status == cleaning.WRITTEN


def _merge(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Merge a Parquet table of newly delivered raw trips into the warehouse."""
    incremental.merge_delivery(
        _read_raw_trips(spark, args.raw_trips), TableStore(spark, args.warehouse)
    )
    return True


def _watch_landing(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Append each valid CSV that arrives in a landing folder to a table."""
    watch_landing_folder(
        args.landing, TableStore(spark, args.target), args.every
    ).awaitTermination()
    return True


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a named query over a folder of Parquet tables."""
    _show_report(discover_queries()[args.name](spark, args.data_dir), args.output)
    return True


def _list_stale_files(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List the table files that earlier and stopped runs left in a target, for a retention job to remove."""
    for location in TableStore(spark, args.target).stale_files():
        print(location)
    return True


_ARGUMENTS = {
    "landing": {"help": "folder of delivered CSV files"},
    "export": {"help": "folder of exported CSV files"},
    "warehouse": {"help": "folder of the four warehouse tables"},
    "target": {"help": "folder for the job's tables"},
    "raw_trips": {
        "help": "Parquet table with row_seq, source_file and the trip columns"
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of Parquet tables"},
    "url": {"help": "JDBC URL of the database"},
    "--replace": {
        "action": "store_true",
        "help": "drop the database's tables if they exist",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--database": {"help": "also enter the tables in this catalog database"},
    "--prefix": {
        "help": "common start of the files' names; by default that of the first input or the last export"
    },
    "--multiline": {"action": "store_true", "help": "let quoted fields span lines"},
    "--max-rows-per-file": {
        "type": int,
        "default": MAX_ROWS_PER_FILE,
        "help": "length of a fact part",
    },
    "--coordinates": {
        "choices": ("override", "fallback"),
        "default": "override",
        "help": "whether positions beat ids",
    },
    "--tables": {
        "choices": tuple(_LOADERS),
        "default": "all",
        "help": "which tables to reload",
    },
    "--every": {
        "help": "keep running and look this often, as in '1 minute'; by default stop when caught up"
    },
}
_CLEANING_ARGUMENTS = [
    "landing",
    "export",
    "--prefix",
    "--max-rows-per-file",
    "--coordinates",
    "--multiline",
]
_COMMANDS = {
    "validate": (_validate, ["landing", "--multiline", "--output"]),
    "clean": (_clean, _CLEANING_ARGUMENTS),
    "publish": (_publish, _CLEANING_ARGUMENTS),
    "load": (
        _load,
        ["export", "warehouse", "--prefix", "--multiline", "--database", "--tables"],
    ),
    "append": (_append, ["export", "target", "--prefix", "--multiline"]),
    "backfill": (_backfill, ["export", "warehouse", "--prefix", "--multiline"]),
    "export": (_export, ["warehouse", "export", "--prefix", "--max-rows-per-file"]),
    "to-jdbc": (_to_jdbc, ["warehouse", "url", "--replace"]),
    "refresh": (_refresh, ["warehouse", "target", "--database"]),
    "run": (_run, ["landing", "target", "--database", "--output"]),
    "check-ids": (_check_ids, ["raw_trips", "--output"]),
    "build-star": (_build_star, ["raw_trips", "target", "--database", "--coordinates"]),
    "merge": (_merge, ["raw_trips", "warehouse"]),
    "watch": (_watch_landing, ["landing", "target", "--every"]),
    "query": (_query, ["name", "data_dir", "--output"]),
    "stale": (_list_stale_files, ["target"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    return 0 if args.job(build_session(), args) else 1
