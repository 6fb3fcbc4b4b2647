import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from spokehouse.llm import queries
from spokehouse.llm.piece_coding import boundary_states, decode_ids, encode_documents
from spokehouse.sources.tables import create_metadata_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_rows

MODEL = queries.tokenizer_file("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL)


def test_sample_encoding_matches_sentencepiece_and_round_trips(spark, sample_data):
    encoded = queries.sentencepiece_round_trip(spark, sample_data).collect()
    actual = {row.doc_id: (row.ids, row.decoded) for row in encoded}
    rows = read_rows(sample_data, "documents")
    assert actual == {
        row["doc_id"]: (REFERENCE_TOKENIZER.encode(row["text"]), row["text"])
        for row in rows
    }


def test_small_chunks_match_sentencepiece_even_without_safe_split_points(spark):
    unsplittable_texts = [
        "a" * 501,
        " " * 333,
        "-" * 200 + "=" * 77,
        generate_text(1, 200).replace(" ", "").replace(".", ""),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(text * 9 for text in EDGE_CASE_TEXTS[1:]),
        *unsplittable_texts,
        generate_text(2, 3000),
    ]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, "no id")]
    actual = encode_documents(documents(spark, rows), MODEL, chunk_chars=37).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_unigram_model_without_byte_fallback_matches_sentencepiece(spark, tmp_path):
    # Build a synthetic vocabulary with random scores.
    rng = random.Random(5)
    model = sentencepiece_model_pb2.ModelProto()
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    for piece in [
        "▁",
        "▁a",
        *(
            "".join(letters)
            for size in (1, 2, 3)
            for letters in product("abcdé", repeat=size)
        ),
    ]:
        if len(set(piece)) == len(piece):
            model.pieces.add(piece=piece, score=-rng.uniform(2, 9))
    path = Path(tmp_path, "unigram.model")
    path.write_bytes(model.SerializeToString())
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    texts = [
        "".join(rng.choices("abcdéabcdé ?", k=size)) for size in range(0, 300, 7)
    ] + ["?" * 40, " " * 40]
    encoded = encode_documents(
        documents(spark, enumerate(texts)), str(path), chunk_chars=8
    )
    actual = sorted(
        map(tuple, encoded.withColumn("text", decode_ids("ids", str(path))).collect())
    )
    assert actual == [
        (doc_id, ids, reference_tokenizer.decode(ids))
        for doc_id, ids in enumerate(reference_tokenizer.encode(texts))
    ]


def test_boundary_states_match_brute_force_best_path():
    rng = np.random.default_rng(0)
    sizes = [1, 3, 2, 4, 3, 2, 3, 1]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:], strict=False)]
    best_path = max(
        product(*map(range, sizes)),
        key=lambda path: sum(m[path[i : i + 2]] for i, m in enumerate(matrices)),
    )
    assert boundary_states(matrices) == list(best_path)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    rng = random.Random(1)
    id_sequences = [
        [
            rng.choice([rng.randrange(262), rng.randrange(32_000)])
            for _ in range(size % 9)
        ]
        for size in range(300)
    ]
    encoded = create_metadata_table(
        spark,
        enumerate([*id_sequences, None, [None, -1, 32_000]]),
        "number INT, ids ARRAY<INT>",
    )
    actual = [
        text
        for _, text in sorted(
            encoded.select("number", decode_ids("ids", MODEL)).collect()
        )
    ]
    assert actual == [
        REFERENCE_TOKENIZER.decode(ids) if ids else ""
        for ids in [*id_sequences, [], [0, 0, 0]]
    ]


def test_handles_empty_input_and_rejects_chunk_size_below_minimum(spark):
    assert encode_documents(documents(spark, []), MODEL).collect() == []
    with pytest.raises(ValueError, match="at least 32"):
        encode_documents(documents(spark, []), MODEL, chunk_chars=20)
