"""Helpers for filtering documents by id and running vectorised Python over their texts in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
)

from spokehouse.llm.segments import slices_by_weight
from spokehouse.operators.in_tasks import register_package_for_pickling
from spokehouse.operators.key_sets import KeySet
from spokehouse.sources.scratch import stage

# Kernels need tens of bytes of working memory per byte of text.
_SLICE_BYTES = 2 * 1024 * 1024

TextSlices = Iterable[tuple[np.ndarray, pa.Array]]


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` so that operators can use it as a unique key.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is kept.
    """
    non_null_docs = documents.where(col("doc_id").isNotNull())
    duplicate_ids = (
        non_null_docs.groupBy("doc_id").count().where(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return non_null_docs
    duplicate_ids = stage(duplicate_ids)
    deduplicated = (
        with_ids(non_null_docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_by(struct("*"), sanitize_text()).alias("row"))
    )
    return without_ids(non_null_docs, duplicate_ids).union(deduplicated.select("row.*"))


def with_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join documents with a staged table on ``doc_id``. Texts are shuffled only if that table is large."""
    return KeySet(ids, "doc_id").select(documents)


def without_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join documents with a staged table on ``doc_id``, returning the complement of ``with_ids``."""
    return KeySet(ids, "doc_id").exclude(documents)


def _slices_by_bytes(values: pa.Array) -> Iterator[slice]:
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    for chunk in slices_by_weight(sizes.to_numpy(), _SLICE_BYTES):
        yield chunk
        # Arrow's pool would retain the slice's freed memory, and NumPy, with its own allocator, could not reuse it.
        pa.default_memory_pool().release_unused()


def cache_per_worker[Value](factory: Callable[[], Value]) -> Callable[[], Value]:
    """Cache a lazily built value, such as a memoising tokenizer, across a Python worker's consecutive tasks."""
    # A worker keeps its copy of a broadcast until it gets a task that doesn't use it.
    cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create():
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def apply_arrow_kernel(
    column: Column,
    build_kernel: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Apply a kernel to a column of non-null strings or arrays. Each worker builds and caches its own kernel."""
    get_kernel = cache_per_worker(build_kernel)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            get_kernel()(values[chunk])
            for values in batches
            for chunk in _slices_by_bytes(values)
        )

    register_package_for_pickling()
    return arrow_udf(evaluate, result_type)(column)


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    register_package_for_pickling()
    return df.mapInArrow(kernel, schema)


def map_texts(
    documents: DataFrame,
    kernel: Callable[[TextSlices], Iterable[dict]],
    schema: str,
    key: str = "doc_id",
) -> DataFrame:
    """Run a kernel over each partition's slices of keys and texts. The kernel yields dicts of output columns."""

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (batch.columns for batch in batches)
        slices = (
            (keys[chunk].to_numpy(), texts[chunk])
            for keys, texts in columns
            for chunk in _slices_by_bytes(texts)
        )
        return map(pa.record_batch, kernel(slices))

    return map_batches(
        documents.select(col(key).cast("long"), sanitize_text().alias("text")),
        evaluate,
        schema,
    )
