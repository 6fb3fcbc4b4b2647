"""Exact deduplication by shuffling Golomb-coded fingerprints.

Implements the method of Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental
Big Data Problems" (2013). Each mapper (``sender``) sends its sorted, compressed fingerprints to the reducer
(``owner``) for their range and gets back bitmaps of those that other mappers also sent. Only these candidates'
texts are then shuffled and compared byte for byte, so hash collisions cannot affect the result.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_get,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    lower,
    shiftright,
    size,
)

from spokehouse.llm import golomb
from spokehouse.llm.corpus import (
    TextSlices,
    map_texts,
    deduplicate_by_doc_id,
    shuffle_partitions,
    with_ids,
    without_ids,
)
from spokehouse.llm.segments import list_array
from spokehouse.operators.lookups import Lookup, NarrowLookup
from spokehouse.sources.scratch import stage, stage_result

_FINGERPRINTS_PER_REDUCER = 4_000_000
# Larger partitions are sent in several batches to bound mapper memory.
_SLICES_PER_MAPPER = 64


def find_exact_duplicates(documents: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Group texts that are identical after ASCII lower-casing, and mark each group's largest id as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every document.
    Fingerprints have ``spare_bits`` more bits than the document count, so about one unique text in
    ``2 ** spare_bits`` is a false-positive candidate; the result does not depend on this setting.

    Null and empty texts form one group. Texts are compared without truncation. Null and duplicate ids are
    handled by ``deduplicate_by_doc_id``, other columns are ignored, and empty input returns no rows.
    """
    return _find_duplicate_groups(
        deduplicate_by_doc_id(documents.select("doc_id", "text")), spare_bits
    )


def drop_exact_copies(documents: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    documents = deduplicate_by_doc_id(documents)
    return without_ids(
        documents,
        stage(
            _find_duplicate_groups(documents, spare_bits)
            .where(~col("kept"))
            .select("doc_id")
        ),
    )


def _find_duplicate_groups(documents: DataFrame, spare_bits: int) -> DataFrame:
    def compute() -> DataFrame:
        messages = _build_fingerprint_messages(documents, spare_bits)
        candidate_ids = stage(_find_duplicate_candidates(messages))
        verified = stage(_verify_candidates(with_ids(documents, candidate_ids)))
        digests = messages.select(inline("entries"))
        keep_id = coalesce("keep_id", "doc_id")
        return (
            NarrowLookup(verified, ["doc_id"])
            .attach(digests)
            .select(
                "doc_id",
                keep_id.alias("keep_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
                (keep_id == col("doc_id")).alias("kept"),
                lower(F.hex("digest")).alias("text_sha256"),
            )
        )

    return stage_result(documents.sparkSession, compute)


def _build_fingerprint_messages(documents: DataFrame, spare_bits: int) -> DataFrame:
    """Build one message per mapper and reducer. Only ``code`` is shuffled to reducers; ``entries`` stays map-side."""
    num_docs = documents.count()
    bits = min(max(num_docs.bit_length() + spare_bits, 1), 62)
    num_reducers = max(
        shuffle_partitions(documents.sparkSession),
        num_docs // _FINGERPRINTS_PER_REDUCER + 1,
    )
    schema = (
        "sender BIGINT, owner BIGINT, code BINARY, "
        "entries ARRAY<STRUCT<doc_id BIGINT, digest BINARY, slot BIGINT, repeats_locally BOOLEAN>>"
    )
    return stage(
        map_texts(
            documents,
            partial(
                _encode_fingerprints, bits=bits, owner_range=2**bits // num_reducers + 1
            ),
            schema,
        )
    )


def _hash_texts(texts: pa.Array) -> list[bytes]:
    return [
        hashlib.sha256(text).digest()
        for text in pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    ]


def _encode_fingerprints(
    slices: TextSlices, bits: int, owner_range: int
) -> Iterator[dict]:
    for batch in batched(
        ((ids.copy(), _hash_texts(texts)) for ids, texts in slices), _SLICES_PER_MAPPER
    ):
        ids = np.concatenate([slice_ids for slice_ids, _ in batch])
        digests = [digest for _, slice_digests in batch for digest in slice_digests]
        fingerprints = (
            np.frombuffer(b"".join(digests), "<u8")[::4] >> np.uint64(64 - bits)
        ).astype(np.int64)
        order = np.argsort(fingerprints)
        distinct, ranks, counts = np.unique(
            fingerprints[order], return_inverse=True, return_counts=True
        )
        reducer_ids, starts, message_indices = np.unique(
            distinct // owner_range, return_index=True, return_inverse=True
        )
        entries = pa.StructArray.from_arrays(
            [
                ids[order],
                pa.array(digests).take(order),
                ranks - starts[message_indices[ranks]],
                counts[ranks] > 1,
            ],
            ["doc_id", "digest", "slot", "repeats_locally"],
        )
        yield {
            "sender": np.full(len(reducer_ids), ids[0]),
            "owner": reducer_ids,
            "code": [
                golomb.encode(bucket) for bucket in np.split(distinct, starts[1:])
            ],
            "entries": list_array(
                entries, np.append(np.searchsorted(ranks, starts), len(ids))
            ),
        }


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    """Build per-mapper bitmaps of the fingerprints a reducer received more than once, omitting all-zero bitmaps."""
    fingerprint_arrays = [
        golomb.decode(encoded) for encoded in messages["code"].to_pylist()
    ]
    _, ranks, counts = np.unique(
        np.concatenate(fingerprint_arrays), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[ranks] > 1, np.cumsum([len(array) for array in fingerprint_arrays])[:-1]
    )
    bitmaps = [
        np.packbits(mask, bitorder="little").view(np.int8) for mask in duplicate_masks
    ]
    responses = messages.select(["sender", "owner"]).append_column(
        "bitmap", pa.array(bitmaps, pa.list_(pa.int8()))
    )
    return responses.filter(np.array([mask.any() for mask in duplicate_masks]))


def _find_duplicate_candidates(messages: DataFrame) -> DataFrame:
    payloads = messages.select("sender", "owner", "code")
    bitmaps = stage(
        payloads.groupBy("owner").applyInArrow(
            _build_duplicate_bitmaps,
            "sender BIGINT, owner BIGINT, bitmap ARRAY<TINYINT>",
        )
    )

    def is_candidate(entry):
        byte = get("bitmap", shiftright(entry.slot, 3).cast("int"))
        return entry.repeats_locally | (
            bit_get(byte, (entry.slot % 8).cast("int")) == 1
        )

    with_bitmaps = Lookup(bitmaps, ["sender", "owner"]).attach(messages)
    return with_bitmaps.select(
        explode(F.filter("entries", is_candidate).doc_id).alias("doc_id")
    )


def _group_within_slices(slices: TextSlices) -> Iterator[dict]:
    for ids, texts in slices:
        table = pa.table({"text": pc.ascii_lower(texts), "id": ids})
        groups = table.group_by("text", use_threads=False).aggregate([("id", "list")])
        yield {
            "text": groups["text"].combine_chunks(),
            "members": groups["id_list"].combine_chunks(),
        }


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by their full lower-cased text. Pre-aggregating each slice reduces skew from large groups."""
    partial_groups = stage(
        map_texts(
            candidates, _group_within_slices, "text STRING, members ARRAY<BIGINT>"
        )
    )
    groups = partial_groups.groupBy("text").agg(
        F.max(array_max("members")).alias("keep_id"),
        F.sum(size("members")).alias("group_size"),
    )
    # With both sides staged, adaptive execution can split partitions that are still skewed by a hot key.
    confirmed = partial_groups.join(
        stage(groups.where(col("group_size") > 1)).hint("merge"), "text"
    )
    return confirmed.select(explode("members").alias("doc_id"), "keep_id", "group_size")
