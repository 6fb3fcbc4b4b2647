"""Read Parquet tables with declared schemas and create small job metadata tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.schema import RAW_TRIP_SCHEMA
from spokehouse.sources.filesystem import escape_glob_path

TRIP_FIELDS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in RAW_TRIP_SCHEMA
)
_LINE_ARCHIVE_SCHEMA = "file_path STRING, line_no BIGINT, line_text STRING"

TABLE_SCHEMAS = {
    "raw_trips": f"row_seq BIGINT, source_file STRING, {TRIP_FIELDS}",
    "trips": (
        "ride_id STRING, rideable_type_id BIGINT, member_type_id BIGINT, started_at TIMESTAMP_NTZ, "
        "ended_at TIMESTAMP_NTZ, start_station_id STRING, end_station_id STRING"
    ),
    "stations": "station_id STRING, station_name STRING, lat DECIMAL(9,4), lng DECIMAL(9,4)",
    "members": "member_casual STRING, member_type_id BIGINT",
    "rideable": "rideable_type STRING, ride_type_id BIGINT",
    "slicer_choices": (
        "choice_id BIGINT, view_types ARRAY<STRING>, member_casual STRING, rideable_type STRING, "
        "weekday_num INT, start_hour INT"
    ),
    "dock_counts": "count_id BIGINT, station_id STRING, counted_at TIMESTAMP_NTZ, docks INT, bikes INT",
    "inbox_lines": _LINE_ARCHIVE_SCHEMA,
    "export_fact_lines": _LINE_ARCHIVE_SCHEMA,
    "export_dim_lines": _LINE_ARCHIVE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob_path(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def cast_like(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Select and cast the columns of ``df`` to match the schema of ``target_df``."""
    return df.select(
        *(col(field.name).cast(field.dataType) for field in target_df.schema)
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*columns).limit(0)


def create_metadata_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of file or run metadata.

    The data is passed through Arrow, so Spark knows its size and needs no Python worker to read it.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_table(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
