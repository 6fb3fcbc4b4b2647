"""Shared test helpers."""

import io
import math
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from spokehouse.sources.tables import TABLE_SCHEMAS, create_metadata_table
from tests.datasets import build_arrow_table

ALL_DATA_FIXTURES = ("sample_data", "awkward_data", "empty_data")


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named table."""
    return create_metadata_table(
        spark,
        (row.values() for row in build_arrow_table(name, rows).to_pylist()),
        TABLE_SCHEMAS[name],
    )


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.ParquetFile(Path(data_dir, f"{name}.parquet")).read().to_pylist()


def read_trips_with_known_stations(data_dir: str) -> list[dict]:
    trips = read_rows(data_dir, "trips")
    return [
        trip
        for trip in trips
        if "-1" not in (trip["start_station_id"], trip["end_station_id"])
    ]


def valid_seconds(trip: dict) -> int | None:
    if trip["started_at"] is None or trip["ended_at"] is None:
        return None
    seconds = int(
        (
            trip["ended_at"].replace(microsecond=0)
            - trip["started_at"].replace(microsecond=0)
        ).total_seconds()
    )
    return seconds if 60 <= seconds <= 86_400 else None


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.from_arrow(
            pq.ParquetFile(Path(data_dir, f"{name}.parquet")).read()
        ).create(name)
    return connection


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Exchange(NamedTuple):
    kind: str
    size_bytes: float
    rows: float


def collect_exchange_metrics(df: DataFrame) -> list[Exchange]:
    """Execute ``df`` and return the uncompressed size and row count of each broadcast and shuffle in the final plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    stage_pattern = r"(Broadcast|Shuffle)QueryStage \(\d+\), Statistics\(sizeInBytes=(\S+) (\w)\w*, rowCount=([\d.E+]+)"
    return [
        Exchange(kind, float(size) * 1024 ** "BKMG".index(unit), float(row_count))
        for kind, size, unit, row_count in re.findall(stage_pattern, plan.getvalue())
    ]


@contextmanager
def recorded_exchanges() -> Iterator[list[Exchange]]:
    """Record exchange metrics for every Parquet write inside the block."""
    exchanges = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        exchanges.extend(collect_exchange_metrics(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield exchanges


@contextmanager
def recorded_scans() -> Iterator[Counter[str]]:
    """Count scans per file across the plans that are collected or written as Parquet inside the block."""
    scan_counts = Counter()
    original_write = DataFrameWriter.parquet
    original_collect = ClassicDataFrame.collect

    def count_scans(df: DataFrame) -> None:
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.getClass().getSimpleName() == "FileSourceScanExec":
                scan_counts.update(leaf.relation().inputFiles())

    def record_write(writer, *args, **kwargs):
        count_scans(writer._df)
        original_write(writer, *args, **kwargs)

    def record_collect(df):
        count_scans(df)
        return original_collect(df)

    with (
        patch.object(DataFrameWriter, "parquet", record_write),
        patch.object(ClassicDataFrame, "collect", record_collect),
    ):
        yield scan_counts


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:z.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    return type(found) is type(expected) and found == expected


def assert_rows(found: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sorted(map(tuple, found.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(found: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert found.columns == expected.columns, (found.columns, expected.columns)
        assert_rows(found, expected.fetchall())


def haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lng_a), (lat_b, lng_b) = map(math.radians, a), map(math.radians, b)
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlng = math.sin((lng_b - lng_a) / 2)
    return (
        2
        * 6_371_000
        * math.asin(
            math.sqrt(
                min(
                    sin_half_dlat**2
                    + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlng**2,
                    1,
                )
            )
        )
    )
