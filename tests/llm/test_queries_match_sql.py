from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from spokehouse.llm import queries, queries_sql
from tests.support import assert_rows


@pytest.mark.parametrize("name", ["exact_copies", "near_copy_components"])
def test_query_matches_sql(spark, sample_data, name):
    with duckdb.connect() as connection:
        connection.from_arrow(
            pq.read_table(Path(sample_data, "documents.parquet"))
        ).create("documents")
        expected = connection.sql(getattr(queries_sql, name.upper()))
        actual_df = getattr(queries, name)(spark, sample_data)
        assert actual_df.columns == expected.columns
        assert_rows(actual_df, expected.fetchall())
