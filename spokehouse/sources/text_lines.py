"""Read text files in parallel splits while tracking the original line order."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
)

from spokehouse.operators.lookups import Lookup
from spokehouse.sources.filesystem import ListedFile, escape_glob_path
from spokehouse.sources.quoted_records import join_quoted_lines
from spokehouse.sources.scratch import stage
from spokehouse.sources.tables import create_empty_table, create_metadata_table

_LINE_SCHEMA = "file_path STRING, split_start BIGINT, line_key BIGINT, line STRING, first_line BIGINT"
_MAX_BROADCAST_ROWS = 1_000_000
# monotonically_increasing_id uses the lower 33 bits for the row number within a task.
_ROW_IDS_PER_TASK = 2**33
# ``row_seq`` values reserved per byte of a file, as headroom for rows the same task read earlier.
_SEQUENCE_PER_BYTE = 4096


def join_file_metadata(
    lines: DataFrame, metadata: Sequence[tuple], schema: str, join_keys: list[str]
) -> DataFrame:
    """Left-join per-file metadata to lines, broadcasting it when small enough to avoid a shuffle."""
    metadata_df = create_metadata_table(lines.sparkSession, metadata, schema)
    return lines.join(
        broadcast(metadata_df) if len(metadata) <= _MAX_BROADCAST_ROWS else metadata_df,
        join_keys,
        "left",
    )


def read_lines(
    spark: SparkSession,
    files: Sequence[ListedFile],
    keep: Column | None = None,
    skip_read_errors: bool = False,
    multiline: bool = False,
    with_skipped: bool = False,
) -> DataFrame:
    """Read one row per ``line`` matching the ``keep`` predicate. Line feed is the only line separator.

    A line's position is its ``file_path``, the byte offset ``split_start``, and a ``line_key`` that increments
    within the split. With ``multiline``, line breaks inside double quotes don't end a record, ``first_line``
    marks where the record starts, and ``with_skipped`` includes rows that fail ``keep``, with a null ``line_key``.
    """
    if not files:
        return create_empty_table(spark, _LINE_SCHEMA)
    options = {
        "lineSep": "\n",
        "ignoreCorruptFiles": skip_read_errors,
        "ignoreMissingFiles": skip_read_errors,
    }
    direct_files = {file.uri: file for file in files if not file.needs_alias}
    aliased_files, mount_options = _build_file_aliases(
        [file for file in files if file.needs_alias]
    )
    scans = (
        [spark.read.options(**options, **mount_options).text(list(aliased_files))]
        if aliased_files
        else []
    )
    if direct_files:
        scans.append(
            spark.read.options(**options).text(
                [escape_glob_path(file.location) for file in direct_files.values()]
            )
        )
    select_exprs = (
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )
    lines = reduce(
        lambda a, b: a.union(b), (scan.selectExpr(*select_exprs) for scan in scans)
    )
    keep = lit(True) if keep is None else keep
    if multiline:
        records = join_quoted_lines(lines, keep)
        lines = records if with_skipped else records.where(col("line_key").isNotNull())
    else:
        line_key = monotonically_increasing_id().alias("line_key")
        lines = lines.where(keep).select("uri", "split_start", line_key, "line")
    uri_path_pairs = [
        (uri, file.file_path) for uri, file in (direct_files | aliased_files).items()
    ]
    unlisted_file_error = raise_error(
        concat(lit("read a file that was not listed: "), "uri")
    )
    return join_file_metadata(
        lines, uri_path_pairs, "uri STRING, file_path STRING", ["uri"]
    ).select(
        coalesce("file_path", unlisted_file_error).alias("file_path"),
        *lines.drop("uri").columns,
    )


def _build_file_aliases(
    files: Sequence[ListedFile],
) -> tuple[dict[str, ListedFile], dict[str, str]]:
    """Return safe ViewFS aliases for the files and the reader options that mount them. No data is copied."""
    mount_table = f"alias{uuid4().hex}"
    mounts = {
        f"fs.viewfs.mounttable.{mount_table}.link./{index}": file.uri
        for index, file in enumerate(files)
    }
    # Disable local checksums, because a colon in a file name makes its checksum file path invalid.
    raw_fs_options = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    return {
        f"viewfs://{mount_table}/{index}": file for index, file in enumerate(files)
    }, mounts | raw_fs_options


def number_lines(lines: DataFrame) -> DataFrame:
    """Convert line positions to a 1-based ``line_no`` within each file.

    Lines are not shuffled or sorted, regardless of file size: each line's number is its position in its
    split plus the line count of the preceding splits. The input is staged first, since two scans of
    the same files may produce different splits.
    """
    lines = stage(lines)
    split_keys = ["file_path", "split_start"]
    running_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    splits = lines.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("line_key").alias("last_key")
    )
    offsets = Lookup(
        stage(
            splits.select(
                *split_keys, (running_count - col("last_key")).alias("offset")
            )
        ),
        split_keys,
    )
    numbered_lines = offsets.attach(lines).withColumn(
        "line_no", col("line_key") + col("offset")
    )
    return numbered_lines.drop("split_start", "line_key", "offset")


def read_data_lines(
    spark: SparkSession,
    headers: Mapping[ListedFile, str | None],
    keep: Column | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read ``file_path`` and ``line`` in a single scan, skipping each file's first line.

    ``row_seq`` orders rows by file, then line, with gaps. ``headers`` maps each file to the text of its first line
    if that is unique within the file, or else to None, in which case its lines are numbered to find the header.
    """
    files = sorted(headers)
    base_offsets = accumulate(
        (file.size_bytes * _SEQUENCE_PER_BYTE + _ROW_IDS_PER_TASK for file in files),
        initial=0,
    )
    metadata = [
        (file.file_path, headers[file], offset)
        for file, offset in zip(files, base_offsets, strict=False)
    ]
    position = (
        col("split_start") * _SEQUENCE_PER_BYTE + col("line_key") % _ROW_IDS_PER_TASK
    )
    lines = read_lines(
        spark,
        [file for file in files if headers[file] is not None],
        keep,
        multiline=multiline,
    )
    lines = lines.select("file_path", "line", position.alias("place"))
    if ambiguous_header_files := [file for file in files if headers[file] is None]:
        numbered_lines = number_lines(
            read_lines(spark, ambiguous_header_files, keep, multiline=multiline)
        )
        lines = lines.union(
            numbered_lines.where(col("line_no") > 1).select(
                "file_path", "line", "line_no"
            )
        )
    return (
        join_file_metadata(
            lines,
            metadata,
            "file_path STRING, header STRING, base BIGINT",
            ["file_path"],
        )
        .where(~col("line").eqNullSafe(col("header")))
        .select("file_path", "line", (col("base") + col("place")).alias("row_seq"))
    )
