"""CSV export of the star schema, used as the interchange format between cleaning and downstream loaders.

An export consists of plain files at the top level of a folder, which loaders discover by name. Files are written
to a staging folder and renamed only once all of them are complete. The previous export is first archived in
``_history`` with a non-CSV extension so that loaders ignore it. Nothing is overwritten or deleted.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    struct,
    when,
)

from spokehouse.concurrency import run_concurrently
from spokehouse.functions.csv_fields import has_open_quote, split_fields
from spokehouse.operators.lookups import Lookup
from spokehouse.schema import DIMENSION_TABLES, WAREHOUSE_TABLES
from spokehouse.sources.commit_log import CommitLog, new_version_name
from spokehouse.sources.filesystem import FileSystem, ListedFile
from spokehouse.sources.scratch import scratch_scope, stage
from spokehouse.sources.text_lines import read_lines

MAX_ROWS_PER_FILE = 1_000_000

# File name stem per table. Tables are written as ``<stem>.csv``, or ``<stem>_part1.csv`` etc. for a multipart fact table.
FILE_STEMS = {
    "members": "member_df",
    "rideable": "rideable_df",
    "stations": "stations_df",
    "trips": "cleaned_df",
}

_EXPORT_FILENAME_PATTERN = (
    rf"({'|'.join(FILE_STEMS.values())}|{FILE_STEMS['trips']}_part\d+)\.csv"
)
_STAGING_EXTENSION = "new"
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "compression": "none",
    "extension": _STAGING_EXTENSION,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # The writer quotes records that start with its comment character, which is '#' by default.
    "comment": '"',
}


class CsvExport:
    """A folder of exported CSV files, with an optional file name prefix and optional multiline quoted fields."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prefix: str = "",
        multiline: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.prefix = prefix
        self.multiline = multiline
        self._listing = FileSystem(spark).list_files(folder, recursive=True)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        prefix: str | None = None,
        multiline: bool = False,
    ) -> "CsvExport":
        """Open the export in a folder, defaulting to the latest prefix. Raise if it was only partially published."""
        entry = CommitLog(spark, folder).current()
        if entry.get("replacing"):
            raise RuntimeError(
                f"the export in {folder} stopped while its files were being named; run it again"
            )
        return cls(
            spark,
            folder,
            entry.get("prefix", "") if prefix is None else prefix,
            multiline,
        )

    def files(self, table: str) -> list[ListedFile]:
        stem = self.prefix + FILE_STEMS[table]
        if table in DIMENSION_TABLES:
            return [file for file in self._listing if file.file_path == f"{stem}.csv"]
        return [
            file
            for file in self._listing
            if file.file_path.startswith(stem) and file.file_path.endswith(".csv")
        ]

    def size_bytes(self, table: str) -> int:
        return sum(file.size_bytes for file in self.files(table))


def write_export(
    tables: Mapping[str, DataFrame],
    folder: str,
    prefix: str = "",
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    order: Mapping[str, Sequence[Column | str]] | None = None,
    keep_other_prefixes: bool = False,
) -> CsvExport:
    """Write the fact table as row-limited part files and each dimension as a single file, all with headers.

    If ``order`` gives sort keys for a table, its records are sorted within and across files and every part but
    the last is full, at the cost of two shuffles. The output replaces the folder's previous export regardless of
    prefix, or only files with the same prefix if ``keep_other_prefixes`` is set. Unrelated files are not modified.
    """
    if "/" in prefix or max_rows_per_file < 1:
        raise ValueError(
            "the prefix must not name a folder, and a file must be allowed at least one row"
        )
    spark = tables["trips"].sparkSession
    fs = FileSystem(spark)
    staging_dir = fs.temporary_folder(folder, "_draft")

    def write_table(table: str) -> dict[str, str]:
        max_rows = 0 if table in DIMENSION_TABLES else max_rows_per_file
        sort_keys = (order or {}).get(table)
        columns = WAREHOUSE_TABLES[table].names
        parts = _write_parts(
            tables[table],
            columns,
            sort_keys,
            max_rows,
            f"{staging_dir.location}/{table}",
        )
        suffixes = (
            [f"_part{part_no}" for part_no in range(1, len(parts) + 1)]
            if len(parts) > 1
            else [""]
        )
        return {
            f"{prefix}{FILE_STEMS[table]}{suffix}.csv": part
            for suffix, part in zip(suffixes, parts, strict=True)
        }

    try:
        with scratch_scope():
            table_parts = run_concurrently(
                spark, [partial(write_table, table) for table in WAREHOUSE_TABLES]
            )
        staged_files = {
            name: location for parts in table_parts for name, location in parts.items()
        }
        _publish_staged_files(spark, staged_files, folder, prefix, keep_other_prefixes)
    finally:
        staging_dir.remove()
    return CsvExport(spark, fs.qualified(folder), prefix)


def _write_parts(
    df: DataFrame, columns: list[str], order: Sequence | None, max_rows: int, path: str
) -> list[str]:
    """Write files of at most ``max_rows`` records (a single file if 0) and return their locations in order."""
    if not max_rows or (order and df.isEmpty()):
        single_partition_df = df.repartition(1)
        writer = (
            (
                single_partition_df.sortWithinPartitions(*order)
                if order
                else single_partition_df
            )
            .select(columns)
            .write
        )
    elif order:
        ranked_df = _with_global_rank(df.orderBy(*order).select(columns)).withColumn(
            "part", expr(f"rank div {max_rows}")
        )
        partitioned_df = ranked_df.repartition("part").sortWithinPartitions(
            "part", "rank"
        )
        writer = partitioned_df.drop("rank").write.partitionBy("part")
    else:
        writer = df.select(columns).write
    writer.options(maxRecordsPerFile=max_rows, **LOSSLESS_CSV_OPTIONS).csv(path)
    written_files = FileSystem(df.sparkSession).list_files(path, recursive=True)
    sorted_files = sorted(
        written_files, key=lambda file: len(file.file_path.partition("/")[0])
    )
    return [
        file.location
        for file in sorted_files
        if file.file_path.endswith(f".{_STAGING_EXTENSION}")
    ]


def _with_global_rank(sorted_df: DataFrame) -> DataFrame:
    """Add a zero-based global ``rank``, offsetting each partition by the row count of the preceding partitions."""
    indexed_df = stage(
        sorted_df.withColumns(
            {"task": spark_partition_id(), "key": monotonically_increasing_id()}
        )
    )
    partition_stats_df = indexed_df.groupBy("task").agg(
        count("*").alias("rows"), F.max("key").alias("last_key")
    )
    offset = F.sum("rows").over(Window.orderBy("task")) - 1 - col("last_key")
    offset_lookup = Lookup(
        stage(partition_stats_df.select("task", offset.alias("offset"))), ["task"]
    )
    return offset_lookup.attach(indexed_df).select(
        *sorted_df.columns, (col("key") + col("offset")).alias("rank")
    )


def _publish_staged_files(
    spark: SparkSession,
    staged_files: dict[str, str],
    folder: str,
    prefix: str,
    keep_other_prefixes: bool,
) -> None:
    """Swap in the staged files. The swap is logged before it starts so that a rerun can recover from an interruption."""
    fs = FileSystem(spark)
    commit_log = CommitLog(spark, folder)
    commit_no, entry = commit_log.last()
    previous_prefixes = (
        []
        if keep_other_prefixes
        else [entry.get("prefix", prefix), *entry.get("replacing", [])]
    )
    replaced_prefixes = sorted({prefix, *previous_prefixes})
    commit_log.commit(
        {"prefix": prefix, "replacing": replaced_prefixes}, after=commit_no
    )
    is_export_file = re.compile(
        f"({'|'.join(map(re.escape, replaced_prefixes))}){_EXPORT_FILENAME_PATTERN}"
    ).fullmatch
    history_dir = f"{commit_log.folder}/_history/{new_version_name()}"
    replaced_files = [
        file for file in fs.list_files(folder) if is_export_file(file.file_path)
    ]
    run_concurrently(
        spark,
        [
            partial(fs.rename, file.location, f"{history_dir}/{file.file_path}.old")
            for file in replaced_files
        ],
    )
    run_concurrently(
        spark,
        [
            partial(fs.rename, location, f"{commit_log.folder}/{name}")
            for name, location in staged_files.items()
        ],
    )
    commit_log.commit({"prefix": prefix}, after=commit_no + 1)


def _read_with_headers(export: CsvExport, tables: Sequence[str]) -> DataFrame:
    """Read all records, including headers, with their position, ``table_name`` and ``is_header``."""
    files = [file for table in tables for file in export.files(table)]
    multiline_paths = set()
    if export.multiline:
        open_quote_df = read_lines(
            export.spark, files, keep=has_open_quote(col("line"))
        )
        multiline_paths = {
            file_path
            for (file_path,) in open_quote_df.select("file_path").distinct().collect()
        }
    records_df = read_lines(
        export.spark, [file for file in files if file.file_path not in multiline_paths]
    )
    if multiline_paths:
        multiline_df = read_lines(
            export.spark,
            [file for file in files if file.file_path in multiline_paths],
            multiline=True,
        )
        records_df = records_df.unionByName(multiline_df, allowMissingColumns=True)
    table_name = coalesce(
        *(
            when(col("file_path").startswith(export.prefix + FILE_STEMS[table]), table)
            for table in tables
        )
    )
    # Every table has a numeric column, so a data record can never match a header.
    headers = [",".join(WAREHOUSE_TABLES[table].names) for table in tables]
    return records_df.withColumns(
        {"table_name": table_name, "is_header": col("line").isin(headers)}
    )


def read_records(
    export: CsvExport, tables: Sequence[str] = tuple(WAREHOUSE_TABLES)
) -> DataFrame:
    """Read the data records written by ``write_export`` as ``table_name`` and ``record_text``."""
    return (
        _read_with_headers(export, tables)
        .where(~col("is_header"))
        .selectExpr("table_name", "line AS record_text")
    )


def read_as_text(export: CsvExport, table: str) -> DataFrame:
    """Read a table written by ``write_export``, keeping every value as a string."""
    columns = WAREHOUSE_TABLES[table].names
    return (
        read_records(export, [table])
        .select(split_fields(col("record_text")).alias("fields"))
        .select(
            *(get("fields", index).alias(name) for index, name in enumerate(columns))
        )
    )


def describe_files(export: CsvExport) -> DataFrame:
    """Summarize each file on disk: its header, record count, and the first field of its first and last records."""
    first_field = get(split_fields(col("line")), 0).alias("entry")
    record = when(~col("is_header"), struct("split_start", "line_key", first_field))
    part_no = regexp_extract("file_path", r"_part(\d+)\.csv\z", 1).try_cast("int")
    return (
        _read_with_headers(export, list(WAREHOUSE_TABLES))
        .groupBy(
            col("file_path").alias("file_name"), "table_name", part_no.alias("part_no")
        )
        .agg(
            F.max(when(col("is_header"), col("line"))).alias("header_line"),
            count_if(~col("is_header")).alias("data_rows"),
            F.min(record).entry.alias("first_entry"),
            F.max(record).entry.alias("last_entry"),
        )
    )
