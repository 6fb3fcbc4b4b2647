"""Sparse incidence matrix of documents by word n-grams (shingles): its rows and per-column document frequencies."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, shiftrightunsigned

from spokehouse.llm import golomb
from spokehouse.llm.corpus import TextSlices, map_texts
from spokehouse.llm.segments import (
    segment_offsets,
    list_array,
    segment_ids,
    positions_in_segment,
    split_words,
)
from spokehouse.sources.scratch import stage

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ENTRIES_PER_BLOCK = 2_000_000
_MIN_BLOCKS = 256
# Columns above this document frequency are frequent; the rest cause few comparisons however they are ordered.
_RARE_COLUMN_DOCUMENTS = 16


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_pylist()
    # Zero-pad each text so that one with fewer than ``width`` words still produces a single shingle.
    padded = np.zeros(len(words.codes) + len(texts) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * width] = words.spread(
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
    )
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    text_indices = segment_ids(counts)
    positions = positions_in_segment(counts)
    offsets = segment_offsets(counts)
    starts = words.bounds[text_indices] + text_indices * width + positions
    hashes = np.zeros(len(starts), np.uint64)
    for word_index in range(width):
        hashes = (hashes ^ padded[starts + word_index]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = (positions == 0) | (hashes != np.roll(hashes, 1))
    return (
        hashes[is_first_occurrence].view(np.int64),
        segment_offsets(is_first_occurrence)[offsets],
    )


def row_summaries(documents: DataFrame, width: int) -> DataFrame:
    """Return each document's ``n_shingles`` and a 128-bit ``digest`` of its shingle set."""

    def summarise(slices: TextSlices) -> Iterator[dict]:
        for ids, texts in slices:
            hashes, offsets = shingle_sets(texts, width)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:stop].tobytes())
                for start, stop in pairwise(offsets)
            ]
            yield {"doc_id": ids, "n_shingles": np.diff(offsets), "digest": digests}

    return map_texts(
        documents, summarise, "doc_id BIGINT, n_shingles BIGINT, digest BINARY"
    )


def matrix_rows(documents: DataFrame, width: int) -> DataFrame:
    """Return each document's ``shingles``, sorted in the same global order."""

    def build_rows(slices: TextSlices) -> Iterator[dict]:
        return (
            {"doc_id": ids, "shingles": list_array(*shingle_sets(texts, width))}
            for ids, texts in slices
        )

    return map_texts(documents, build_rows, "doc_id BIGINT, shingles ARRAY<BIGINT>")


@dataclass(frozen=True)
class ColumnCensus:
    """Statistics on columns shared by several documents, computed by transposing the matrix in compressed blocks.

    A column is shuffled as a 32-bit fingerprint within its block. Hash collisions overestimate sharing, which
    adds comparisons but never loses a match. Each slice emits a column once, however many of its documents
    contain it, so frequent columns do not skew any block.
    """

    blocks: int
    tallies: DataFrame

    @staticmethod
    def take(documents: DataFrame, width: int, num_entries: int) -> "ColumnCensus":
        blocks = max(num_entries // _ENTRIES_PER_BLOCK, _MIN_BLOCKS)
        schema = "block BIGINT, fingerprints BINARY, holders BINARY, repeats BINARY, sharers BINARY"
        messages = map_texts(
            documents, partial(_column_messages, width=width, blocks=blocks), schema
        )
        block_counts = messages.groupBy("block").applyInArrow(
            _count_block, "is_column BOOLEAN, key BIGINT, tally BIGINT"
        )
        return ColumnCensus(
            blocks,
            stage(
                block_counts.groupBy("is_column", "key").agg(
                    F.sum("tally").alias("tally")
                )
            ),
        )

    def shared_entries(self) -> DataFrame:
        """Return the ``shared`` shingle count per ``doc_id``, an upper bound on its overlap with any other document."""
        return (
            self.tallies.where(~col("is_column"))
            .select("key", "tally")
            .toDF("doc_id", "shared")
        )

    def frequent_columns(self) -> DataFrame:
        return (
            self.tallies.where("is_column")
            .select("key", "tally")
            .toDF("column", "documents")
        )

    def column_of(self, shingle: Column) -> Column:
        return shiftleft(
            shiftrightunsigned(shingle, 32) % self.blocks, 32
        ) + shingle.bitwiseAND(0xFFFFFFFF)


def _partition_by_block(block_ids: np.ndarray, blocks: int) -> list[np.ndarray]:
    """Return the indices assigned to each block, preserving input order."""
    return np.split(
        np.argsort(block_ids, kind="stable"),
        np.cumsum(np.bincount(block_ids, minlength=blocks))[:-1],
    )


def _column_messages(slices: TextSlices, width: int, blocks: int) -> Iterator[dict]:
    """Emit, per slice and block, singleton columns with their document ids, then repeated columns with their counts.

    Entries of repeated columns are known to be shared. Their document ids are hash-partitioned into ``sharers`` for counting.
    """
    for ids, texts in slices:
        id_order = np.argsort(ids)
        hashes, offsets = shingle_sets(texts.take(id_order), width)
        doc_ids = np.repeat(ids[id_order], np.diff(offsets))
        columns = (hashes >> 32 & 0xFFFFFFFF) % blocks << 32 | hashes & 0xFFFFFFFF
        distinct, ranks, counts = np.unique(
            columns, return_inverse=True, return_counts=True
        )
        is_singleton = counts[ranks] == 1
        singletons, singleton_doc_ids, shared_doc_ids = (
            columns[is_singleton],
            doc_ids[is_singleton],
            doc_ids[~is_singleton],
        )
        repeated, repeat_counts = distinct[counts > 1], counts[counts > 1].astype("<u4")
        shared_block_ids = (
            shared_doc_ids.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)
        ).view(np.int64) % blocks
        partitions = zip(
            _partition_by_block(singletons >> 32, blocks),
            _partition_by_block(repeated >> 32, blocks),
            _partition_by_block(shared_block_ids, blocks),
            strict=True,
        )
        messages = [
            (
                block,
                np.append(singletons[singleton_indices], repeated[repeated_indices])
                .astype("<u4")
                .tobytes(),
                golomb.encode(singleton_doc_ids[singleton_indices]),
                repeat_counts[repeated_indices].tobytes(),
                golomb.encode(shared_doc_ids[shared_indices]),
            )
            for block, (
                singleton_indices,
                repeated_indices,
                shared_indices,
            ) in enumerate(partitions)
            if len(singleton_indices) or len(repeated_indices) or len(shared_indices)
        ]
        if messages:
            names = ("block", "fingerprints", "holders", "repeats", "sharers")
            yield dict(
                zip(names, map(pa.array, zip(*messages, strict=True)), strict=True)
            )


def _count_block(messages: pa.Table) -> pa.Table:
    fingerprints = []
    singleton_doc_ids = []
    weights = []
    shared_doc_ids = []
    for message in messages.to_pylist():
        fingerprints.append(np.frombuffer(message["fingerprints"], "<u4"))
        singleton_doc_ids.append(golomb.decode(message["holders"]))
        weights += [
            np.ones(len(singleton_doc_ids[-1]), "<u4"),
            np.frombuffer(message["repeats"], "<u4"),
        ]
        shared_doc_ids.append(golomb.decode(message["sharers"]))
    weights = np.concatenate(weights)
    distinct, ranks = np.unique(np.concatenate(fingerprints), return_inverse=True)
    doc_frequencies = np.bincount(ranks, weights).astype(np.int64)
    shared_doc_ids.append(
        np.concatenate(singleton_doc_ids)[doc_frequencies[ranks[weights == 1]] > 1]
    )
    ids, shared_counts = np.unique(np.concatenate(shared_doc_ids), return_counts=True)
    is_frequent = doc_frequencies > _RARE_COLUMN_DOCUMENTS
    columns = messages["block"][0].as_py() << 32 | distinct[is_frequent].astype(
        np.int64
    )
    keys = np.append(ids, columns)
    counts = np.append(shared_counts, doc_frequencies[is_frequent])
    return pa.table(
        {"is_column": np.arange(len(keys)) >= len(ids), "key": keys, "tally": counts}
    )
