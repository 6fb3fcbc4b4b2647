"""Jobs that refresh the dashboard tables. Each fully overwrites its previous output.

If ``database`` is set, the tables are also registered in the catalog for BI tools and SQL users.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokehouse.functions.times import month_start
from spokehouse.operators.rankings import build_all_station_views, station_view_options
from spokehouse.operators.star_schema import StarSchema
from spokehouse.operators.trip_model import build_trip_model
from spokehouse.operators.usage import build_usage_cube
from spokehouse.schema import WAREHOUSE_TABLES
from spokehouse.sources.table_store import TableStore, publish_tables


def read_warehouse(store: TableStore) -> StarSchema:
    """Read the four warehouse tables from a store."""
    return StarSchema(**{name: store.read(name) for name in WAREHOUSE_TABLES})


def refresh_trip_model(
    warehouse: StarSchema, store: TableStore, database: str | None = None
) -> DataFrame:
    """Write and return ``trip_model``, a denormalized table with one row per trip.

    The table is partitioned by ``start_month`` so that queries filtering on month can prune partitions.
    """
    model = build_trip_model(
        warehouse.trips, warehouse.stations, warehouse.members, warehouse.rideable
    )
    model_with_month = model.withColumn("start_month", month_start(col("started_at")))
    publish_tables(
        store, {"trip_model": model_with_month}, database, partition_by="start_month"
    )
    return store.read("trip_model").drop("start_month")


def refresh_usage_dashboard(
    warehouse: StarSchema, store: TableStore, database: str | None = None
) -> DataFrame:
    """Write and return ``usage_measures``, a cube of the three measures for every slicer combination."""
    cube = build_usage_cube(warehouse.trips, warehouse.members, warehouse.rideable)
    publish_tables(store, {"usage_measures": cube}, database)
    return store.read("usage_measures")


def refresh_operations_dashboard(
    warehouse: StarSchema, store: TableStore, database: str | None = None
) -> DataFrame:
    """Write and return ``station_views``, and write the slicer's ``station_view_options`` with it."""
    tables = {
        "station_view_options": station_view_options(store.spark),
        "station_views": build_all_station_views(warehouse.trips, warehouse.stations),
    }
    publish_tables(store, tables, database)
    return store.read("station_views")
