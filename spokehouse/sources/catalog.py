"""Register stored tables in the Spark catalog for SQL access."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spokehouse.sources.filesystem import escape_glob_path

_VIEW_COMMENT = "Kept current by Spokehouse"


def register_in_catalog(
    spark: SparkSession,
    database: str,
    name: str,
    schema: StructType,
    folder: str,
    parts: Sequence[str],
    partition_by: str | None = None,
) -> None:
    """Create or replace a catalog entry over a folder's parts: an external table for one, a view for several."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(folder)}"
    )
    qualified_name = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    _drop_entry(spark, qualified_name)
    if len(parts) > 1:
        parts_glob = _quote_identifier(
            f"{escape_glob_path(folder)}/{{{','.join(parts)}}}"
        )
        columns = ", ".join(map(_quote_identifier, schema.names))
        spark.sql(
            f"CREATE VIEW {qualified_name} COMMENT {_quote_literal(_VIEW_COMMENT)} AS SELECT {columns} FROM parquet.{parts_glob}"
        )
        return
    columns = ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({_quote_identifier(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {qualified_name} ({columns}) USING parquet {partition_clause} LOCATION {_quote_literal(f'{folder}/{parts[0]}')}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(qualified_name)


def list_catalog_entry_files(
    spark: SparkSession, database: str, name: str
) -> list[str]:
    """Return the input files of a table or view, or an empty list if it is not in this session's catalog."""
    qualified_name = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    return (
        spark.table(qualified_name).inputFiles()
        if spark.catalog.tableExists(qualified_name)
        else []
    )


def _drop_entry(spark: SparkSession, qualified_name: str) -> None:
    if not spark.catalog.tableExists(qualified_name):
        return
    entry = spark.catalog.getTable(qualified_name)
    # Never drop a managed table: that would delete its files, and Spokehouse doesn't create managed tables.
    if entry.tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {qualified_name}")
    elif entry.tableType == "VIEW" and entry.description == _VIEW_COMMENT:
        spark.sql(f"DROP VIEW {qualified_name}")
    else:
        raise ValueError(
            f"{qualified_name} belongs to someone else; choose another database"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
