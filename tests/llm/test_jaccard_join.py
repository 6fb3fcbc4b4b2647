import random
from itertools import combinations

import numpy as np
import pytest

from spokehouse.llm.jaccard_join import JaccardJoin
from spokehouse.llm.tile_product import overlap_counts
from spokehouse.operators.lookups import BROADCAST_LIMIT_SETTING
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, recorded_exchanges, settings


def get_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    """Build near-duplicates around the threshold, a transitive chain, a shared passage and exact duplicates."""
    rng = random.Random(7)
    numbered_words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(3, 40_000),
        apply_random_edits(generate_text(3, 40_000), rng, 500),
    ]
    texts += [
        apply_random_edits(generate_text(1, 120), rng, rng.randrange(5))
        for _ in range(70)
    ]
    texts += [
        " ".join(numbered_words[start : start + 104]) for start in range(0, 280, 8)
    ]
    texts += [
        f"{generate_text(2, 80)} {generate_text(100 + size, size)}"
        for size in range(1, 50)
    ]
    texts += [" ".join(f"t{i}" for i in range(size)) for size in (104, 84, 67)]
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts, strict=True))


def brute_force_similar_pairs(
    shingle_sets: dict[int, set],
) -> list[tuple[int, int, int]]:
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b, overlap)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def test_components_match_brute_force_with_small_blocks_and_broadcast_disabled(
    spark, corpus
):
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in corpus.items()}
    components = {doc_id: {doc_id} for doc_id in corpus}
    for a, b, _ in brute_force_similar_pairs(shingle_sets):
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    docs = documents(spark, [*corpus.items(), (None, "x")])
    with settings(spark, {BROADCAST_LIMIT_SETTING: 0}):
        actual = JaccardJoin(block_rows=8).components(docs)
    assert_rows(
        actual,
        [
            (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
            for doc_id in corpus
        ],
    )


def test_links_between_distinct_shingle_sets_match_brute_force(spark, corpus):
    shingle_sets = {
        doc_id: frozenset(get_shingles(text)) for doc_id, text in corpus.items()
    }
    min_id_by_set = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    links, members = JaccardJoin(block_rows=16).links(documents(spark, corpus.items()))
    assert_rows(
        links,
        brute_force_similar_pairs(
            {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}
        ),
    )
    assert_rows(
        members,
        [
            (doc_id, len(shingles), min_id_by_set.get(shingles, doc_id))
            for doc_id, shingles in shingle_sets.items()
        ],
    )


def test_overlap_counts_handles_sparse_and_dense_columns():
    rng = random.Random(2)
    shingle_sets = [
        {*rng.sample(range(3000), 1500), *rng.sample(range(3000, 90_000), 400)}
        for _ in range(120)
    ]
    sizes = np.array(list(map(len, shingle_sets)))
    is_left = np.arange(120) < 50
    actual = overlap_counts(
        np.array([shingle for shingles in shingle_sets for shingle in shingles]),
        sizes,
        is_left,
        ~is_left,
    )
    assert actual.tolist() == [
        [len(left & right) for right in shingle_sets[50:]] for left in shingle_sets[:50]
    ]


def test_does_not_broadcast_tables_with_one_row_per_duplicate(spark):
    docs = spark.range(44_000).selectExpr(
        "id AS doc_id", "concat('word', id div 2) AS text"
    )
    with recorded_exchanges() as exchanges:
        actual = JaccardJoin().components(docs)
    assert_rows(actual, [(doc_id, 1, doc_id - doc_id % 2) for doc_id in range(44_000)])
    assert exchanges and all(
        exchange.rows < 1000 for exchange in exchanges if exchange.kind == "Broadcast"
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(JaccardJoin().components(documents(spark, [])), [])
