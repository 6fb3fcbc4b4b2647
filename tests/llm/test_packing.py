import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from spokehouse.llm import queries
from spokehouse.llm.best_fit import plan_best_fit
from spokehouse.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from spokehouse.sources.tables import create_metadata_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_rows

TOKENIZER = queries.tokenizer_file("word_bpe_49k.json")


def get_reference_chunks(texts: dict, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    chunks = []
    for doc_id, text in sorted(texts.items()):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            chunks.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return chunks


def compute_reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def get_validated_bin_fills(placements) -> list[int]:
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_reference_best_fit_decreasing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 100])
    lengths = [
        min(int(rng.expovariate(3 / capacity)) + 1, capacity) for _ in range(400)
    ]
    placements = [
        (
            step.first_bin + i // step.per_bin,
            step.filled + i % step.per_bin * step.length,
            step.length,
        )
        for step in plan_best_fit(Counter(lengths), capacity)
        for i in range(step.bins * step.per_bin)
    ]
    assert get_validated_bin_fills(placements) == compute_reference_bin_fills(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_trillions_of_chunks():
    rng = random.Random(0)
    assert (
        len(
            list(
                plan_best_fit(
                    {length: rng.randrange(10**10) for length in range(1, 4097)}, 4096
                )
            )
        )
        < 20_000
    )


def test_sample_matches_reference_tokenization_and_best_fit_packing(spark, sample_data):
    actual = queries.packed_pieces(spark, sample_data).collect()
    expected = get_reference_chunks(
        {row["doc_id"]: row["text"] for row in read_rows(sample_data, "documents")},
        4096,
    )
    assert sorted(row[:5] for row in actual) == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    ]
    fills = get_validated_bin_fills(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fills == compute_reference_bin_fills([chunk[3] for chunk in expected], 4096)


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 31,
                "a " * 32,
                generate_text(1, 5000),
                *["a copy"] * 100,
            ]
        )
    )
    docs = documents(spark, [*texts.items(), (3, texts[3]), (None, "no id")])
    packed = pack_pieces(
        tokenize_into_pieces(docs, TOKENIZER, 32, 1).selectExpr(
            "*", "0 AS offset", "0 AS rank"
        ),
        32,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed.collect()
    ]
    assert sorted(actual) == get_reference_chunks(texts, 32)


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert queries.packing_manifest(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(
            create_metadata_table(
                spark, [(1, 0, 9)], "doc_id BIGINT, piece INT, length BIGINT"
            ),
            8,
        )
