"""Pack documents into training sequences with best-fit decreasing, splitting only those that exceed the capacity.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces of equal length are
interchangeable, so the packing is planned on a length histogram, whose size depends only on the
capacity. Each piece is then joined to the plan by its length and its rank within that length. The result
matches a single best-fit decreasing pass over the whole corpus, regardless of partitioning.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from spokehouse.llm.best_fit import Placement, plan_best_fit
from spokehouse.llm.corpus import (
    TextSlices,
    map_texts,
    deduplicate_by_doc_id,
    shuffle_partitions,
)
from spokehouse.llm.segments import binary_array, segment_ids, positions_in_segment
from spokehouse.llm.subwords import SubwordTokenizer, make_tokenizer_loader
from spokehouse.sources.scratch import stage
from spokehouse.sources.tables import create_metadata_table


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize with a ``tokenizers`` JSON file, append ``end_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian unsigned
    32-bit integers). A null or empty text gives one piece containing only ``end_id``, and long texts are not
    truncated. Null and duplicate ids are handled by ``deduplicate_by_doc_id``; other columns are ignored.
    """
    kernel = partial(
        _pieces,
        tokenizer=make_tokenizer_loader(tokenizer_path),
        capacity=capacity,
        end_id=end_id,
    )
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_texts(
        deduplicate_by_doc_id(documents.select("doc_id", "text")), kernel, schema
    )


def _pieces(
    batches: TextSlices,
    tokenizer: Callable[[], SubwordTokenizer],
    capacity: int,
    end_id: int,
) -> Iterator[dict]:
    for doc_ids, texts in batches:
        token_ids, bounds = tokenizer().encode(texts)
        token_ids = np.insert(token_ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        piece_counts = -(-np.diff(bounds) // capacity)
        doc_indices = segment_ids(piece_counts)
        piece_indices = positions_in_segment(piece_counts)
        piece_bounds = np.append(
            bounds[doc_indices] + piece_indices * capacity, len(token_ids)
        )
        yield {
            "doc_id": doc_ids[doc_indices],
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_bounds),
            "ids": binary_array(token_ids, piece_bounds),
        }


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both starting at 0 with no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ValueError. Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``. All columns are
    preserved, but an existing ``sequence_id`` or ``offset`` is overwritten. Empty input gives empty output.
    """
    spark = pieces.sparkSession
    pieces = stage(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    schema = ", ".join(f"{name} BIGINT" for name in Placement._fields)
    plan = create_metadata_table(spark, plan_best_fit(histogram, capacity), schema)
    relative_rank = col("rank") - col("first_rank")
    in_placement = relative_rank.between(0, col("bins") * col("per_bin") - 1)
    assignments = (
        _rank_within_length(pieces).join(broadcast(plan), "length").where(in_placement)
    )
    return assignments.select(
        "row.*",
        (col("first_bin") + call_function("div", relative_rank, col("per_bin"))).alias(
            "sequence_id"
        ),
        (col("filled") + relative_rank % col("per_bin") * col("length")).alias(
            "offset"
        ),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, sorting in salted buckets to avoid skew from very common lengths."""
    bucket = pmod(
        xxhash64("doc_id", "piece"), lit(shuffle_partitions(pieces.sparkSession))
    )
    salted = pieces.select("length", bucket.alias("bucket"), struct("*").alias("row"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_offsets = (
        salted.groupBy("length", "bucket")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("row.doc_id", "row.piece")
    )
    rank = col("before") + rank_in_bucket - 1
    return salted.join(bucket_offsets, ["length", "bucket"]).select(
        "length", "row", rank.alias("rank")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed_pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
