"""Intermediate tables in the cluster's shared scratch folder, ``spark.checkpoint.dir``.

Intermediates are written as Parquet rather than cached. They outlive any executor, cut the lineage
of iterative jobs, let later steps read only the columns they need, and have a measurable size.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from spokehouse.session import is_local
from spokehouse.sources.filesystem import FileSystem, TemporaryFolder, escape_glob_path

_active_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_staged_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = FileSystem(spark).temporary_folder(
        _get_scratch_root(spark), f"spokehouse-{label}"
    )
    scope = _active_scope.get()
    if scope is not None:
        scope.append(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    return _create_temp_folder(spark, label).location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    DataFrames staged inside the block become unreadable, so results must be persisted elsewhere first.
    """
    folders: list[TemporaryFolder] = []
    token = _active_scope.set(folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in folders:
            folder.remove()


def _materialize(
    df: DataFrame,
    folder: TemporaryFolder,
    spark: SparkSession,
    compression: str | None = None,
) -> DataFrame:
    path = f"{folder.location}/rows"
    df.write.parquet(path, compression=compression)
    staged_df = spark.read.schema(df.schema).parquet(escape_glob_path(path))
    _staged_folders[staged_df] = folder
    return staged_df


def stage(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize a DataFrame to scratch storage and read it back, using the ``spark`` session if given."""
    spark = spark or df.sparkSession
    return _materialize(df, _create_temp_folder(spark, "stage"), spark, compression)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediates it staged."""
    folder = _create_temp_folder(spark, "stage")
    with scratch_scope():
        return _materialize(compute(), folder, spark)


def release(staged_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``stage``, such as a previous iteration's state."""
    _staged_folders.pop(staged_df).remove()


def advance_staged_state(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stage the next state and release the previous one, so disk usage doesn't grow with each iteration."""
    next_state = stage_result(state.sparkSession, lambda: step(state))
    release(state)
    return next_state
