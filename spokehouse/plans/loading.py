"""Jobs that load exported CSV files into typed warehouse tables. Each file is loaded atomically."""

import logging
from collections.abc import Sequence
from dataclasses import astuple
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from spokehouse.concurrency import run_concurrently
from spokehouse.operators.lookups import Lookup
from spokehouse.schema import DIMENSION_TABLES, WAREHOUSE_TABLES
from spokehouse.sources.csv_export import FILE_STEMS, CsvExport
from spokehouse.sources.scratch import scratch_scope
from spokehouse.sources.table_store import TableStore, publish_tables
from spokehouse.sources.tables import create_metadata_table
from spokehouse.sources.typed_records import (
    REJECTED,
    LOAD_RESULT_SCHEMA,
    FileLoadResult,
    convert_lines,
    read_whole_files,
)

logger = logging.getLogger(__name__)


def _log_rejected_files(load_results: Sequence[FileLoadResult]) -> None:
    for result in load_results:
        if result.status == REJECTED:
            logger.warning(
                "Refused %s: %d bad lines, the first being line %d (%s in %s)",
                result.file_path,
                result.bad_lines,
                result.first_bad_line,
                result.reason,
                result.column_name or "the record",
            )


def read_export(
    export: CsvExport, tables: Sequence[str]
) -> tuple[dict[str, DataFrame], list[FileLoadResult]]:
    """Return each table's DataFrame from ``read_whole_files`` and all load results. Rejected files are logged."""
    for table in tables:
        if not export.files(table):
            logger.warning("%s has no file for the table %s", export.folder, table)
    read = partial(read_whole_files, export.spark, multiline=export.multiline)
    outputs = run_concurrently(
        export.spark,
        [partial(read, export.files(name), WAREHOUSE_TABLES[name]) for name in tables],
    )
    load_results = [result for _, table_results in outputs for result in table_results]
    _log_rejected_files(load_results)
    return {
        table: df for table, (df, _) in zip(tables, outputs, strict=True)
    }, load_results


def _reload_tables(
    export: CsvExport, store: TableStore, tables: Sequence[str], database: str | None
) -> list[FileLoadResult]:
    with scratch_scope():
        source_tables, load_results = read_export(export, tables)
        output_tables = {
            table: df.drop("file_path", "row_seq")
            for table, df in source_tables.items()
        }
        publish_tables(store, output_tables, database, schemas=WAREHOUSE_TABLES)
    return load_results


def reload_warehouse(
    export: CsvExport, store: TableStore, database: str | None = None
) -> list[FileLoadResult]:
    """Recreate ``members``, ``rideable``, ``stations`` and ``trips`` from an export, in that order.

    A file is rejected if any line violates its table's type or length constraints; other files still load.
    If ``database`` is set, its four catalog tables are dropped and recreated over the loaded data.
    """
    return _reload_tables(export, store, list(WAREHOUSE_TABLES), database)


def reload_dimensions(
    export: CsvExport, store: TableStore, database: str | None = None
) -> list[FileLoadResult]:
    """Recreate only the three dimensions. A dimension is left empty if its file is rejected or missing."""
    return _reload_tables(export, store, DIMENSION_TABLES, database)


def append_fact_files(
    export: CsvExport,
    store: TableStore,
    files_per_commit: int = 10_000,
    max_files: int | None = None,
) -> list[FileLoadResult]:
    """Append the fact files not yet recorded in the ``ledger`` table to ``trips``.

    Rows and ledger entries are committed atomically, so resuming an interrupted run neither loses nor
    duplicates rows. ``max_files`` limits the files per run, e.g. to fit a maintenance window. Returns
    this run's load results.
    """
    processed_paths = {
        file_path
        for (file_path,) in store.read("ledger", LOAD_RESULT_SCHEMA)
        .select("file_path")
        .collect()
    }
    pending_files = [
        file for file in export.files("trips") if file.file_path not in processed_paths
    ]
    load_results = []
    for batch in batched(pending_files[:max_files], files_per_commit):
        with scratch_scope(), store.transaction() as txn:
            df, batch_results = read_whole_files(
                export.spark, batch, WAREHOUSE_TABLES["trips"], export.multiline
            )
            txn.append("trips", df.drop("row_seq"))
            txn.append(
                "ledger",
                create_metadata_table(
                    export.spark, map(astuple, batch_results), LOAD_RESULT_SCHEMA
                ),
            )
        _log_rejected_files(batch_results)
        load_results += batch_results
    return load_results


def reconcile_ledger(store: TableStore) -> DataFrame:
    """Return each ledger entry with ``loaded_rows``, its file's actual row count in the fact table."""
    row_counts = (
        store.read("trips", "file_path STRING")
        .groupBy("file_path")
        .agg(count("*").alias("loaded_rows"))
    )
    return (
        store.read("ledger", LOAD_RESULT_SCHEMA)
        .join(row_counts, "file_path", "left")
        .select(
            "file_path",
            "status",
            "data_lines",
            zeroifnull("loaded_rows").alias("loaded_rows"),
        )
    )


def quarantine_bad_fact_lines(archive: DataFrame, store: TableStore) -> DataFrame:
    """Write an archived export's invalid fact lines to ``rejected_lines``, each with its rejection reason.

    ``archive`` must have the columns ``file_path``, ``line_no`` and ``line_text``.
    """
    file_path = col("file_path")
    lines = archive.where(
        file_path.startswith(FILE_STEMS["trips"])
        & file_path.endswith(".csv")
        & col("line_text").isNotNull()
    )
    header_lookup = Lookup(
        lines.groupBy("file_path").agg(F.min("line_no").alias("header_no")),
        ["file_path"],
    )
    bad_lines = convert_lines(lines, "line_text", WAREHOUSE_TABLES["trips"]).where(
        col("reason").isNotNull()
    )
    rejects = header_lookup.attach(bad_lines).where(col("line_no") != col("header_no"))
    return store.replace(
        "rejected_lines",
        rejects.select("file_path", "line_no", "line_text", "reason", "column_name"),
    )
