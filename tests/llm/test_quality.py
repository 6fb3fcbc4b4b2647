import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from spokehouse.llm import queries
from spokehouse.llm.quality import ABSTAIN, BAD, GOOD, LabelModel, score_quality
from spokehouse.sources.tables import create_metadata_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, read_rows

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD = re.compile(r"[^ \t-\r]+")


def brute_force_counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_rows_are_counted_and_blank_texts_score_zero(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a b", "c a b", "c", "a a a a", generate_text(1, 60_000)]
        ),
        (3, "x"),
        (None, "no id"),
    ]
    scored_df, _ = score_quality(documents(spark, rows))
    assert_rows(
        scored_df.select("doc_id", *COUNTS),
        [(doc_id, *brute_force_counts(text)) for doc_id, text in rows],
    )
    zero_quality_df = scored_df.where("NOT (quality > 0 AND quality <= 1)")
    assert_rows(
        zero_quality_df.select("doc_id", "quality"), [(0, 0.0), (1, 0.0), (2, 0.0)]
    )


def test_unsupervised_verdicts_agree_with_sample_labels(spark, sample_data):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_data).collect()
    }
    for document in read_rows(sample_data, "documents"):
        row, counts = verdicts[document["doc_id"]], brute_force_counts(document["text"])
        assert row[1:7] == (*counts, counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row.base_failed and row.kept)
    labels = [
        label
        for label in read_rows(sample_data, "labels")
        if not verdicts[label["doc_id"]].base_failed
    ]
    assert (
        np.mean(
            [verdicts[label["doc_id"]].kept for label in labels if label["quality"]]
        )
        > 0.98
    )
    assert (
        np.mean(
            [verdicts[label["doc_id"]].kept for label in labels if not label["quality"]]
        )
        < 0.1
    )


def test_label_model_recovers_accuracies_and_downweights_weak_rules(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.55}
    true_labels = (rng.random((20_000, 1)) < 0.7).astype(int)
    votes = np.where(
        rng.random((20_000, 4)) < list(accuracies.values()),
        true_labels,
        1 - true_labels,
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    schema = "a INT, b INT, c INT, d INT"
    rules = {name: col(name) for name in accuracies}
    model = LabelModel.fit(create_metadata_table(spark, votes.tolist(), schema), rules)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    conflicts_df = create_metadata_table(
        spark, [(GOOD, ABSTAIN, BAD, BAD), (BAD, ABSTAIN, ABSTAIN, GOOD)], schema
    )
    assert [
        row[0] > 0.5
        for row in conflicts_df.select(model.probability_good(rules)).collect()
    ] == [True, False]


def test_clean_corpus_is_fully_retained_and_empty_corpus_returns_no_rows(spark):
    scored_df, _ = score_quality(
        documents(
            spark, ((seed, generate_text(seed, 60 + seed)) for seed in range(300))
        )
    )
    assert scored_df.where("quality < 0.5").isEmpty()
    assert score_quality(documents(spark, []))[0].isEmpty()
