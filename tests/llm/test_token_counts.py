import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spokehouse.llm import queries
from spokehouse.llm.subwords import SubwordTokenizer
from spokehouse.llm.token_counts import count_tokens
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, read_rows


def get_reference_token_counts(texts: dict, tokenizer_name: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    filled_texts = {doc_id: text or "" for doc_id, text in texts.items()}
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in filled_texts.items()
    }
    return [
        (doc_id, len(text.encode()), counts[doc_id])
        for doc_id, text in filled_texts.items()
    ]


def test_sample_token_counts_match_reference_tokenizer(spark, sample_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_data, "documents")}
    expected = [
        (*row, row[2] > 512)
        for row in get_reference_token_counts(texts, "byte_bpe_50k.json")
    ]
    assert_rows(queries.token_counts(spark, sample_data), expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_counts_match_reference_across_broadcast_and_shuffle_paths(
    spark, name
):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "z" * 5000, generate_text(1, 50_000)]
        )
    )
    df = documents(spark, [*texts.items(), (7, texts[7]), (None, "no id")])
    assert_rows(
        count_tokens(df, queries.tokenizer_file(name), broadcast_pre_tokens=30),
        get_reference_token_counts(texts, name),
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_random_text_token_ids_match_reference_tokenizer(name):
    path = queries.tokenizer_file(name)
    rng = random.Random(0)
    reference = Tokenizer.from_file(path)
    tokenizer = SubwordTokenizer(Path(path).read_text(encoding="utf-8"))
    common_chars = [*" " * 300, *"aeS.,!'\n" * 40]
    alphabet = [
        *map(chr, range(0x500)),
        *common_chars,
        *"\u2003\u3000\u180e\u200b\ufeff中",
        "<|endoftext|>",
    ]
    for _ in range(3):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(2000)
        ]
        token_ids, offsets = tokenizer.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        count_tokens(documents(spark, []), queries.tokenizer_file("byte_bpe_50k.json")),
        [],
    )
