"""Restore folders of text files from an archive table with one row per line."""

import math
import re
import shutil
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spokehouse.concurrency import run_concurrently
from spokehouse.sources.filesystem import FileSystem, ListedFile
from spokehouse.sources.scratch import create_scratch_folder
from spokehouse.sources.tables import create_metadata_table
from spokehouse.sources.text_lines import join_file_metadata

_LOCAL_FS_SCHEME = "file:"


def unpack_lines(archive_df: DataFrame, lines_per_piece: int = 250_000) -> str:
    """Restore ``(file_path, line_no, line_text)`` rows as files in a new scratch folder and return its path.

    A null ``line_text`` produces no line, which is how zero-byte files are archived. Large files are sorted
    and written in parallel chunks. HDFS concatenates the chunks natively, and on a mounted file system
    executors copy them into place. Object stores support neither, so each file is written by a single task
    there. Only file names, line counts and line ranges are collected to the driver.
    """
    spark = archive_df.sparkSession
    fs = FileSystem(spark)
    file_stats = (
        archive_df.groupBy("file_path")
        .agg(
            count("*").alias("lines"),
            F.min("line_no").alias("first_no"),
            F.max("line_no").alias("last_no"),
        )
        .collect()
    )
    for stats in file_stats:
        if {"", ".", ".."} & set(stats.file_path.split("/")):
            raise ValueError(f"{stats.file_path!r} is not a plain relative path")

    scratch_dir = create_scratch_folder(spark, "unpacked")
    chunks_by_file = _write_chunks(
        archive_df,
        file_stats,
        lines_per_piece if fs.can_concat(scratch_dir) else None,
        f"{scratch_dir}/pieces",
    )
    output_dir = f"{scratch_dir}/files"
    fs.make_folder(output_dir)

    def assemble_file(file_no: int) -> list[tuple[str, str, int]]:
        """Create the file and return any pending chunk copies as ``(source, target, offset)`` tuples."""
        path = f"{output_dir}/{file_stats[file_no].file_path}"
        chunks = chunks_by_file.get(file_no, [])
        if len(chunks) == 1:
            fs.rename(chunks[0].location, path)
        elif chunks and not path.startswith(_LOCAL_FS_SCHEME):
            fs.concat([chunk.location for chunk in chunks], path)
        else:
            fs.create_text(path, "")
            offsets = accumulate((chunk.size_bytes for chunk in chunks), initial=0)
            return [
                (chunk.location, path, offset)
                for chunk, offset in zip(chunks, offsets, strict=False)
            ]
        return []

    copies_by_file = run_concurrently(
        spark, [partial(assemble_file, file_no) for file_no in range(len(file_stats))]
    )
    if copies := [copy for file_copies in copies_by_file for copy in file_copies]:
        _copy_chunks_on_executors(spark, copies)
    return output_dir


def _copy_chunks_on_executors(
    spark: SparkSession, copies: list[tuple[str, str, int]]
) -> None:
    """Write each chunk at its byte offset in the target file. Writes are idempotent, so task retries are safe."""

    def copy_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_path, target_path, offset in zip(
                *batch.to_pydict().values(), strict=True
            ):
                with open(chunk_path, "rb") as source, open(
                    target_path, "r+b"
                ) as target:
                    target.seek(offset)
                    shutil.copyfileobj(source, target)
            yield batch

    local_copies = [
        (
            chunk_path.removeprefix(_LOCAL_FS_SCHEME),
            target_path.removeprefix(_LOCAL_FS_SCHEME),
            offset,
        )
        for chunk_path, target_path, offset in copies
    ]
    copies_df = create_metadata_table(
        spark, local_copies, "piece STRING, file STRING, offset BIGINT"
    ).repartition(len(copies))
    copies_df.mapInArrow(copy_chunks, copies_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _write_chunks(
    archive_df: DataFrame, file_stats: list[Row], max_lines: int | None, folder: str
) -> dict[int, list[ListedFile]]:
    """Write each file in chunks by line number range and return the ordered chunks keyed by file index."""
    chunk_specs = []
    for file_no, stats in enumerate(file_stats):
        chunk_count = math.ceil(stats.lines / max_lines) if max_lines else 1
        chunk_span = (stats.last_no - stats.first_no) // chunk_count + 1
        chunk_specs.append((stats.file_path, file_no, stats.first_no, chunk_span))
    schema = "file_path STRING, file_no INT, first_no BIGINT, piece_span BIGINT"
    (
        join_file_metadata(
            archive_df.where(col("line_text").isNotNull()),
            chunk_specs,
            schema,
            ["file_path"],
        )
        .selectExpr(
            "file_no",
            "(line_no - first_no) div piece_span AS piece_no",
            "line_no",
            "line_text",
        )
        .repartition("file_no", "piece_no")
        .sortWithinPartitions("file_no", "piece_no", "line_no")
        .drop("line_no")
        .write.options(lineSep="\n", compression="none", maxRecordsPerFile=0)
        .partitionBy("file_no", "piece_no")
        .text(folder)
    )
    written_chunks = [
        (int(match[1]), int(match[2]), file)
        for file in FileSystem(archive_df.sparkSession).list_files(
            folder, recursive=True
        )
        if (match := re.match(r"file_no=(\d+)/piece_no=(\d+)/", file.file_path))
    ]
    chunks_by_file = defaultdict(list)
    for file_no, _, file in sorted(written_chunks):
        chunks_by_file[file_no].append(file)
    return chunks_by_file
