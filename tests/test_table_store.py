from pathlib import Path

import pytest
from pyspark.sql.functions import col

from spokehouse.operators.key_sets import KeySet
from spokehouse.operators.lookups import BROADCAST_LIMIT_SETTING
from spokehouse.sources.commit_log import CommitLog
from spokehouse.sources.scratch import (
    advance_staged_state,
    create_scratch_folder,
    scratch_scope,
    stage,
)
from spokehouse.sources.table_store import TableStore, publish_tables
from spokehouse.sources.tables import create_metadata_table
from tests.support import assert_rows, settings


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store [1]"))


def create_id_value_df(store, *rows):
    return create_metadata_table(store.spark, rows, "id INT, value STRING").coalesce(1)


def test_commit_log_returns_latest_entry(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert log.last() == (0, {})
    for version in range(1, 11):
        log.commit({"number": version})
        assert log.last() == (version, {"number": version})


def test_failed_transaction_leaves_tables_unchanged(store):
    store.replace("a", create_id_value_df(store, (1, "old")))
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.replace("a", create_id_value_df(store, (1, "new")))
        txn.append("b", create_id_value_df(store, (2, "new")))
        raise InterruptedError
    assert_rows(store.read("a"), [(1, "old")])
    assert not store.has("b")
    assert len(store.stale_files()) == 2


def test_upsert_rewrites_only_partitions_with_changed_keys(store):
    partition_expr = col("id") % 3 > 0
    with store.transaction() as txn:
        txn.append(
            "a",
            create_id_value_df(store, (1, "old"), (1, "copy"), (2, "old"), (3, "old")),
            partition_expr,
        )
    previous_snapshot = store.read("a")
    with store.transaction() as txn:
        txn.upsert(
            "a",
            create_id_value_df(store, (1, "new"), (4, "new")),
            ["id"],
            partition_expr,
        )
    assert_rows(store.read("a"), [(1, "new"), (2, "old"), (3, "old"), (4, "new")])
    assert (
        len(set(previous_snapshot.inputFiles()) & set(store.read("a").inputFiles()))
        == 1
    )
    assert previous_snapshot.count() == 4


@pytest.mark.parametrize("limit", [0, 2**20], ids=["shuffled", "broadcast"])
def test_take_out_deletes_and_returns_matching_rows(spark, store, limit):
    df = create_id_value_df(store, (1, "old"), (1, "copy"), (2, "old"), (None, "old"))
    partition_expr = col("id") % 2
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}), store.transaction() as txn:
        txn.append("a", df, partition_expr)
        keys = KeySet(
            create_id_value_df(store, (1, None), (1, None), (3, None), (None, None)),
            "id",
        )
        assert_rows(
            txn.take_out(
                "a", df, txn.partitions("a", df, partition_expr), keys, partition_expr
            ),
            [(1, "old"), (1, "copy")],
        )
    assert_rows(store.read("a"), [(2, "old"), (None, "old")])


def test_commit_fails_on_concurrent_write_conflict(store):
    with pytest.raises(FileExistsError), store.transaction() as txn:
        txn.replace("a", create_id_value_df(store, (1, "slow")))
        store.replace("a", create_id_value_df(store, (1, "quick")))
    assert_rows(store.read("a"), [(1, "quick")])


def test_sql_reads_latest_published_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "it's published"))
    for value in ("first", "second"):
        publish_tables(
            store, {"a": create_id_value_df(store, (1, value))}, database="published"
        )
        assert_rows(spark.sql("SELECT * FROM published.a"), [(1, value)])


def test_publish_does_not_drop_existing_managed_table(spark, store):
    spark.sql("CREATE DATABASE theirs")
    create_id_value_df(store, (1, "theirs")).write.saveAsTable("theirs.a")
    with pytest.raises(ValueError, match="someone else"):
        publish_tables(
            store, {"a": create_id_value_df(store, (1, "ours"))}, database="theirs"
        )
    assert_rows(spark.table("theirs.a"), [(1, "theirs")])


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "outside").removeprefix("file:"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "inside").removeprefix("file:"))
        assert scoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_has_batch_raises_when_stream_checkpoint_is_lost(store):
    with store.transaction(batch_id=2) as txn:
        txn.append("a", create_id_value_df(store, (1, "streamed")))
    assert store.has_batch(2) and not store.has_batch(3)
    with pytest.raises(RuntimeError, match="checkpoint"):
        store.has_batch(0)


def test_commit_log_entry_size_is_bounded_after_many_appends(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    manifest = {}
    for part_id in range(300):
        manifest = log.extended(manifest, [str(part_id)])
        assert len(manifest["parts"]) <= 64
    assert sorted(map(int, log.all_parts(manifest))) == list(range(300))


def test_advance_staged_state_keeps_only_latest_state_on_disk(spark):
    state = stage(spark.range(3))
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_folder_count = len(list(scratch_dir.iterdir()))
    for _ in range(3):
        state = advance_staged_state(
            state, lambda df: stage(df).selectExpr("id + 1 AS id")
        )
    assert_rows(state, [(3,), (4,), (5,)])
    assert len(list(scratch_dir.iterdir())) == initial_folder_count
