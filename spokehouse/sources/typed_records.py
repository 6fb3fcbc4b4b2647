"""Cast exported CSV records to warehouse types and report validation errors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from spokehouse.functions.csv_fields import (
    has_valid_quoting,
    split_fields,
    to_integer,
    to_time,
    strip_carriage_return,
)
from spokehouse.sources.filesystem import ListedFile
from spokehouse.sources.text_lines import read_data_lines, read_lines

LOADED = "loaded"
REJECTED = "rejected"
LOAD_RESULT_SCHEMA = (
    "file_path STRING, status STRING, data_lines BIGINT, bad_lines BIGINT, "
    "first_bad_line BIGINT, reason STRING, column_name STRING"
)


@dataclass(frozen=True)
class FileLoadResult:
    """A file's load status and, if rejected, the error on its first invalid line."""

    file_path: str
    status: str = LOADED
    data_lines: int = 0
    bad_lines: int = 0
    first_bad_line: int | None = None
    reason: str | None = None
    column_name: str | None = None


def _try_cast_field(raw_value: Column, data_type: DataType) -> tuple[Column, str]:
    """Return the cast expression (null for invalid input) and the error code to report if it fails."""
    match data_type:
        case VarcharType(length=length):
            return when(F.length(raw_value) <= length, raw_value), "too_long"
        case IntegerType():
            return to_integer(raw_value), "bad_integer"
        case TimestampNTZType():
            return to_time(raw_value), "bad_timestamp"
        case DecimalType():
            return raw_value.try_cast(data_type), "bad_decimal"
    raise TypeError(f"no CSV conversion to {data_type}")


def convert_lines(lines: DataFrame, line_column: str, schema: StructType) -> DataFrame:
    """Parse lines into the schema's columns by position, adding ``reason`` and ``column_name`` error columns.

    The reason is ``field_count`` unless the line has one well-formed field per column, in which case the
    first invalid field is reported. Both error columns are null for a valid line.
    """
    record = col("_record")
    typed_columns = {}
    errors = [
        when(
            ~array_size("_fields").eqNullSafe(len(schema)),
            _error_struct("field_count", None),
        )
    ]
    for index, field in enumerate(schema):
        raw_value = get("_fields", index)
        typed_columns[field.name], reason = _try_cast_field(raw_value, field.dataType)
        errors.append(
            when(
                raw_value.isNotNull() & col(field.name).isNull(),
                _error_struct(reason, field.name),
            )
        )
    return (
        lines.withColumn("_record", strip_carriage_return(col(line_column)))
        .withColumn("_fields", when(has_valid_quoting(record), split_fields(record)))
        .withColumns(typed_columns)
        # inline blocks predicate pushdown, which would otherwise split the line again for each field.
        .select(*lines.columns, *schema.names, inline(array(coalesce(*errors))))
    )


def _error_struct(reason: str, column_name: str | None) -> Column:
    return struct(
        lit(reason).alias("reason"),
        lit(column_name).cast("string").alias("column_name"),
    )


def read_whole_files(
    spark: SparkSession,
    files: Sequence[ListedFile],
    schema: StructType,
    multiline: bool = False,
) -> tuple[DataFrame, list[FileLoadResult]]:
    """Return typed rows from fully valid files, with ``file_path`` and ``row_seq``, and a load result per file.

    A file's first line is always treated as its header. Files are validated in a single aggregation; rows
    are then read directly from the valid files, so the caller only has to write them once.
    """
    summaries = _summarize_line_errors(
        convert_lines(read_lines(spark, files, multiline=multiline), "line", schema)
    ).collect()
    results_by_path = {row.file_path: FileLoadResult(*row[:-1]) for row in summaries}
    headers = {
        row.file_path: row.sole_header for row in summaries if row.status == LOADED
    }
    valid_file_headers = {
        file: headers[file.file_path] for file in files if file.file_path in headers
    }
    types = (
        (
            "string"
            if isinstance(field.dataType, VarcharType)
            else field.dataType.simpleString()
        )
        for field in schema
    )
    cast_exprs = [
        f"try_cast(get(fields, {i}) AS {sql_type}) AS {schema.names[i]}"
        for i, sql_type in enumerate(types)
    ]
    typed_df = (
        read_data_lines(spark, valid_file_headers, multiline=multiline)
        .withColumn("line", strip_carriage_return(col("line")))
        .withColumn("fields", split_fields(col("line")))
        .selectExpr(*cast_exprs, "file_path", "row_seq")
    )
    return typed_df, [
        results_by_path.get(file.file_path, FileLoadResult(file.file_path))
        for file in files
    ]


def _summarize_line_errors(lines: DataFrame) -> DataFrame:
    """Aggregate errors by split, then file. Invalid lines in a first split stay separate, as one may be the header."""
    may_be_header = "reason IS NOT NULL AND split_start = 0"
    line_counts = lines.groupBy(
        "file_path",
        "split_start",
        "reason",
        "column_name",
        expr(f"if({may_be_header}, line_key, null) AS single"),
        expr(f"if({may_be_header} AND line NOT RLIKE '[0-9]', line, null) AS text"),
    ).agg(count("*").alias("lines"), F.min("line_key").alias("first_key"))
    split_window = Window.partitionBy("file_path").orderBy("split_start")
    line_offset = zeroifnull(
        F.sum("lines").over(split_window.rangeBetween(Window.unboundedPreceding, -1))
    )
    line_no = (
        line_offset
        + col("first_key")
        - F.min("first_key").over(split_window.rangeBetween(0, 0))
        + 1
    )
    is_invalid = col("reason").isNotNull() & (col("line_no") > 1)
    return (
        line_counts.withColumn("line_no", line_no)
        .groupBy("file_path")
        .agg(
            when(bool_or(is_invalid), REJECTED).otherwise(LOADED).alias("status"),
            (F.sum("lines") - 1).alias("data_lines"),
            F.sum(when(is_invalid, col("lines")).otherwise(0)).alias("bad_lines"),
            F.min(when(is_invalid, struct("line_no", "reason", "column_name"))).alias(
                "first_fault"
            ),
            F.max(when(col("line_no") == 1, col("text"))).alias("sole_header"),
        )
        .select(
            "file_path",
            "status",
            "data_lines",
            "bad_lines",
            "first_fault.*",
            "sole_header",
        )
    )
