"""Input and output locations for the named queries."""

from pyspark.sql import SparkSession

from spokehouse.operators.star_schema import StarSchema
from spokehouse.schema import WAREHOUSE_TABLES
from spokehouse.sources.line_archive import unpack_lines
from spokehouse.sources.scratch import create_scratch_folder
from spokehouse.sources.table_store import TableStore
from spokehouse.sources.tables import read_table

# Subfolder of the archived inbox that receives incoming trip files.
LANDING_FOLDER = "data"


def create_scratch_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, create_scratch_folder(spark, label))


def unpack_inbox(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived inbox to files and return its root folder."""
    return unpack_lines(read_table(spark, data_dir, "inbox_lines"))


def read_warehouse_tables(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema(
        **{name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
    )
