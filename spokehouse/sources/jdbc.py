"""JDBC export of the warehouse to a relational database for use by BI tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import VarcharType

from spokehouse.schema import WAREHOUSE_TABLES


def copy_to_database(
    tables: Mapping[str, DataFrame],
    url: str,
    replace: bool = False,
    max_connections: int = 8,
    **options: str,
) -> None:
    """Create and load the four tables over JDBC, dimensions first. ``replace`` drops existing tables.

    The JDBC driver jar must be on Spark's classpath. ``options`` are passed to Spark's JDBC writer. Tasks
    commit independently, so rerun an interrupted copy with ``replace``.
    """
    for name, schema in WAREHOUSE_TABLES.items():
        varchar_fields = [
            field for field in schema if isinstance(field.dataType, VarcharType)
        ]
        column_types = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in varchar_fields
        )
        properties = {
            "createTableColumnTypes": column_types,
            "numPartitions": str(max_connections),
        } | options
        tables[name].select(*schema.names).write.jdbc(
            url, name, "overwrite" if replace else "error", properties
        )
