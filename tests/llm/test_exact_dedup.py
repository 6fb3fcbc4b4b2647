import hashlib

import pytest

from spokehouse.llm.exact_dedup import drop_exact_copies, find_exact_duplicates
from spokehouse.operators.lookups import BROADCAST_LIMIT_SETTING
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, settings


@pytest.mark.parametrize(
    ("spare_bits", "broadcast_bytes"),
    [(10, 2**24), (-6, 0)],
    ids=["plain", "colliding"],
)
def test_duplicate_groups_match_brute_force(spark, spare_bits, broadcast_bytes):
    long_text = generate_text(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two WORDS",
        "É",
        "é",
        long_text,
        long_text + "!",
        *(generate_text(seed % 150, 5) for seed in range(200)),
    ]
    texts += ["a third of all rows"] * 100 + [long_text.upper(), *EDGE_CASE_TEXTS[::2]]
    normalized = [(text or "").encode().lower() for text in texts]
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(normalized)}
    expected = [
        (
            doc_id,
            max_id_by_text[text],
            normalized.count(text),
            doc_id == max_id_by_text[text],
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, text in enumerate(normalized)
    ]
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_bytes}):
        assert_rows(
            find_exact_duplicates(documents(spark, enumerate(texts)), spare_bits),
            expected,
        )


def test_dedup_preserves_columns_and_keeps_one_row_per_group(spark):
    docs = documents(
        spark, [(1, "Copy"), (2, "copy"), (2, "copy"), (3, None), (None, "no id")]
    )
    deduplicated = drop_exact_copies(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text", "kept"),
        [(2, "copy", "extra"), (3, None, "extra")],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_exact_duplicates(documents(spark, [])), [])
