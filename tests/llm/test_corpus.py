import pytest

from spokehouse.llm.corpus import with_ids, without_ids
from spokehouse.operators.lookups import BROADCAST_LIMIT_SETTING
from spokehouse.sources.scratch import stage
from spokehouse.sources.tables import create_metadata_table
from tests.support import assert_rows, collect_exchange_metrics, settings


@pytest.mark.parametrize(
    ("choose", "expected"), [(with_ids, [(0,)]), (without_ids, [(1,), (2,)])]
)
def test_id_filters_broadcast_under_16_bytes_per_id(spark, choose, expected):
    ids = stage(spark.range(200_000).selectExpr("id * 1000003 AS doc_id"))
    filtered = choose(spark.range(3).toDF("doc_id"), ids)
    assert (
        0
        < sum(
            exchange.size_bytes
            for exchange in collect_exchange_metrics(filtered)
            if exchange.kind == "Broadcast"
        )
        < 16 * 200_000
    )
    assert_rows(filtered, expected)


@pytest.mark.parametrize(
    "limit", [{}, {BROADCAST_LIMIT_SETTING: 0}], ids=["broadcast", "shuffled"]
)
def test_id_filters_handle_duplicates_nulls_and_wider_types(spark, limit):
    docs = create_metadata_table(spark, zip([None, -1, 1, 1, 5000]), "doc_id INT")
    ids = stage(
        create_metadata_table(
            spark, zip([None, 1, 2**40, *range(-1, 1000)]), "doc_id BIGINT"
        )
    )
    with settings(spark, limit):
        assert_rows(with_ids(docs, ids), [(-1,), (1,), (1,)])
        assert_rows(without_ids(docs, ids), [(None,), (5000,)])
