"""Validate the CSV files in the landing folder and read their trips into a common schema."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    array_sort,
    bool_and,
    col,
    count,
    is_valid_utf8,
    lit,
    min_by,
    nvl,
    octet_length,
    size,
    struct,
    transform,
    when,
)

from spokehouse.functions.csv_fields import (
    count_fields,
    split_fields,
    to_double,
    to_time,
    strip_byte_order_mark,
    strip_carriage_return,
)
from spokehouse.functions.measures import megabytes, sum_where
from spokehouse.schema import COORDINATE_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS
from spokehouse.sources.filesystem import FileSystem, ListedFile
from spokehouse.sources.tables import create_metadata_table
from spokehouse.sources.text_lines import (
    join_file_metadata,
    number_lines,
    read_data_lines,
    read_lines,
)

logger = logging.getLogger(__name__)

# Strings that spreadsheets, databases and DataFrame libraries use for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

VALID = "valid"
MISSING_COLUMNS = "missing_columns"
EMPTY = "empty"
UNREADABLE = "unreadable"
IGNORED = "ignored"

_BYTE_ORDER_MARK_BYTES = 3
_CHECK_SCHEMA = (
    "file_path STRING, status STRING, size_bytes BIGINT, data_rows BIGINT, "
    "missing_columns STRING, extra_columns INT, positions ARRAY<INT>, sole_header STRING"
)


@dataclass(frozen=True)
class FileValidationResult:
    """The validation result for a single file.

    ``positions`` holds the index of each trip column in the header. ``sole_header`` is the header text, or
    ``None`` if another line in the file might be identical to it.
    """

    file_path: str
    status: str
    size_bytes: int
    data_rows: int = 0
    missing_columns: str | None = None
    extra_columns: int | None = None
    positions: list[int] = field(default_factory=list)
    sole_header: str | None = None


def list_csv_files(spark: SparkSession, folder: str) -> list[ListedFile]:
    """List the ``*.csv`` files in a folder, non-recursively."""
    return [
        file
        for file in FileSystem(spark).list_files(folder)
        if file.file_path.endswith(".csv")
    ]


class Delivery:
    """A batch of delivered files, validated against the header contract in one distributed scan.

    A file is valid if its first non-blank line contains every trip column name exactly, in any order and with
    extra columns allowed. Invalid files are logged and skipped. With ``multiline``, quoted fields may span lines. The lines
    are then staged for validation and reused by ``read_numbered_trips``, which must run before their scratch scope ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[ListedFile],
        checks: Sequence[FileValidationResult] | None = None,
        multiline: bool = False,
    ):
        """Validate the files, unless ``checks`` supplies the results of a previous run."""
        self._spark = spark
        self._files = {file.file_path: file for file in files}
        self._multiline = multiline
        self._records = (
            _read_records(spark, files) if multiline and checks is None else None
        )
        self.checks = (
            list(checks)
            if checks is not None
            else _validate_files(spark, files, self._records)
        )
        self.valid = [check for check in self.checks if check.status == VALID]

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, multiline: bool = False
    ) -> "Delivery":
        return cls(spark, list_csv_files(spark, folder), multiline=multiline)

    def report(self) -> DataFrame:
        """Return one row per file with its status, size, data row count, and missing and extra columns."""
        return create_metadata_table(
            self._spark, map(astuple, self.checks), _CHECK_SCHEMA
        ).drop("positions", "sole_header")

    def inventory(self) -> DataFrame:
        """Return each valid file's size and data row count, plus a ``TOTAL`` row that sums the rounded sizes."""
        files_df = (
            self.report()
            .where(col("status") == VALID)
            .select(
                col("file_path").alias("file_name"),
                lit(1).cast("long").alias("files"),
                "size_bytes",
                megabytes("size_bytes").alias("size_mb"),
                "data_rows",
            )
        )
        total_df = files_df.agg(lit("TOTAL"), *map(sum_where, files_df.columns[1:]))
        return files_df.union(total_df).withColumn(
            "size_mb", col("size_mb").cast("double")
        )

    def read_trips(self, parse_times: bool = True) -> DataFrame:
        """Read the trips from all valid files in a single scan, regardless of column order.

        ``row_seq`` orders rows by ``file_name``, then line. It is non-deterministic across scans, so stage the
        result before reusing it. Station IDs remain strings, so ``5329.10`` keeps its trailing zero. Unparseable
        coordinates become null, as do unparseable timestamps unless ``parse_times`` is false.
        """
        headers = {
            self._files[check.file_path]: check.sole_header for check in self.valid
        }
        return self._parse(
            read_data_lines(self._spark, headers, _has_content(), self._multiline),
            parse_times,
        )

    def read_numbered_trips(self) -> DataFrame:
        """Read the trips from all valid files with a per-file ``row_no``, plus ``first_line`` in multiline mode."""
        lines_df = self._valid_lines()
        if self._multiline:
            lines_df = lines_df.selectExpr(
                "file_path", "line", "line_key - 1 AS row_no", "first_line"
            )
        else:
            lines_df = number_lines(lines_df).selectExpr(
                "file_path", "line", "line_no - 1 AS row_no"
            )
        return self._parse(lines_df.where(col("row_no") > 0), parse_times=True)

    def _valid_lines(self) -> DataFrame:
        """Return the non-blank lines (records in multiline mode) of the valid files."""
        files = [self._files[check.file_path] for check in self.valid]
        if self._records is None or not files:
            return read_lines(
                self._spark, files, _has_content(), multiline=self._multiline
            )
        records_df = self._records.where(col("line_key").isNotNull())
        if len(files) == len(self._files):
            return records_df
        valid_flags = [(file.file_path, True) for file in files]
        return join_file_metadata(
            records_df, valid_flags, "file_path STRING, is_valid BOOLEAN", ["file_path"]
        ).where("is_valid")

    def _parse(self, lines_df: DataFrame, parse_times: bool) -> DataFrame:
        column_positions = [(check.file_path, check.positions) for check in self.valid]
        field_exprs = [
            f"get(fields, positions[{index}]) AS {name}"
            for index, name in enumerate(TRIP_COLUMNS)
        ]
        typed_columns = {name: to_double(col(name)) for name in COORDINATE_COLUMNS}
        if parse_times:
            typed_columns |= {name: to_time(col(name)) for name in TIME_COLUMNS}
        return (
            join_file_metadata(
                lines_df,
                column_positions,
                "file_path STRING, positions ARRAY<INT>",
                ["file_path"],
            )
            .withColumn("line", _strip_bom_and_cr("line"))
            .withColumn("fields", split_fields(col("line"), NULL_MARKERS))
            .selectExpr(
                "file_path AS file_name",
                *lines_df.drop("file_path", "line").columns,
                *field_exprs,
            )
            .withColumns(typed_columns)
        )


def build_header_report(spark: SparkSession, root: str, landing_dir: str) -> DataFrame:
    """Report the status of every file under ``root``. Only CSVs directly in its ``landing_dir`` subfolder are validated."""
    landing_files, ignored_results = [], []
    for file in FileSystem(spark).list_files(root, recursive=True):
        if file.file_path.rpartition("/")[0] == landing_dir and file.file_path.endswith(
            ".csv"
        ):
            landing_files.append(file)
        else:
            ignored_results.append(
                FileValidationResult(file.file_path, IGNORED, file.size_bytes)
            )
    report_df = Delivery(
        spark, landing_files, _validate_files(spark, landing_files) + ignored_results
    ).report()
    return report_df.select("file_path", "status", "missing_columns", "extra_columns")


def _has_content() -> Column:
    return col("line").rlike(r"(?U)[^\s\uFEFF]")


def _strip_bom_and_cr(column_name: str) -> Column:
    return strip_carriage_return(strip_byte_order_mark(col(column_name)))


def _read_records(spark: SparkSession, files: Sequence[ListedFile]) -> DataFrame:
    """Read multiline records. Blank records are retained, unnumbered, because validation sums each file's bytes."""
    return read_lines(
        spark,
        files,
        _has_content(),
        skip_read_errors=True,
        multiline=True,
        with_skipped=True,
    )


def _validate_files(
    spark: SparkSession,
    files: Sequence[ListedFile],
    records_df: DataFrame | None = None,
) -> list[FileValidationResult]:
    if not files:
        return []
    lines_df = (
        read_lines(spark, files, skip_read_errors=True)
        if records_df is None
        else records_df
    )
    summaries = {row.file_path: row for row in summarize_files(lines_df).collect()}
    checks = [_judge(file, summaries.get(file.file_path)) for file in files]
    for check in checks:
        if check.status != VALID:
            logger.warning(
                "Skipping %s: %s %s",
                check.file_path,
                check.status,
                check.missing_columns or "",
            )
    return checks


def summarize_files(lines_df: DataFrame) -> DataFrame:
    """Return read statistics and header details for each file with at least one line.

    Splits are reduced to numeric statistics by hash aggregation. Text is retained only for the few lines that
    contain a trip column name.
    """
    line = col("line")
    required_columns = lit(list(TRIP_COLUMNS))
    header = col("header")
    suffixes = sorted({name.rpartition("_")[2] for name in TRIP_COLUMNS})
    has_column_name = line.rlike(f"_(?:{'|'.join(suffixes)})") & line.rlike(
        "|".join(TRIP_COLUMNS)
    )
    content_key = when(_has_content(), col("line_key"))
    split_stats_df = (
        lines_df.withColumn("content_key", content_key)
        .groupBy(
            "file_path", "split_start", when(has_column_name, line).alias("mention")
        )
        .agg(
            F.min("content_key").alias("first_key"),
            min_by(count_fields(strip_byte_order_mark(line)), "content_key").alias(
                "fields"
            ),
            count("content_key").alias("lines"),
            F.sum(octet_length(line) + 1).alias("bytes_read"),
            bool_and(is_valid_utf8(line)).alias("is_utf8"),
        )
    )
    matched_field_count = size(
        F.filter(header, lambda name: array_contains(required_columns, name))
    )
    first_line = when(
        col("lines") > 0, struct("split_start", "first_key", "fields", "mention")
    )
    return (
        split_stats_df.groupBy("file_path")
        .agg(
            F.min(first_line).alias("first"),
            sum_where("lines", col("mention").isNotNull()).alias("mentions"),
            (F.sum("lines") - 1).alias("data_rows"),
            F.sum("bytes_read").alias("bytes_read"),
            bool_and("is_utf8").alias("is_utf8"),
        )
        .withColumn("header", nvl(_strip_bom_and_cr("first.mention"), lit("")))
        .withColumn(
            "header", transform(split_fields(header), lambda name: nvl(name, lit("")))
        )
        .select(
            "file_path",
            "data_rows",
            "bytes_read",
            "is_utf8",
            array_join(array_sort(array_except(required_columns, header)), ",").alias(
                "missing_columns"
            ),
            (col("first.fields") - matched_field_count).alias("extra_columns"),
            transform(
                required_columns, lambda name: array_position(header, name) - 1
            ).alias("positions"),
            when(col("mentions") == 1, col("first.mention")).alias("sole_header"),
        )
    )


def _judge(file: ListedFile, summary: Row | None) -> FileValidationResult:
    # The scan ignores read errors, so a corrupt file can only be detected by comparing bytes read to file size.
    bytes_read = summary.bytes_read if summary and summary.is_utf8 else 0
    if bytes_read + _BYTE_ORDER_MARK_BYTES < file.size_bytes:
        return FileValidationResult(file.file_path, UNREADABLE, file.size_bytes)
    if summary is None or summary.data_rows < 0:
        return FileValidationResult(file.file_path, EMPTY, file.size_bytes)
    return FileValidationResult(
        file.file_path,
        MISSING_COLUMNS if summary.missing_columns else VALID,
        file.size_bytes,
        summary.data_rows,
        summary.missing_columns,
        summary.extra_columns,
        summary.positions,
        summary.sole_header,
    )
