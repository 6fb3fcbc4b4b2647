from itertools import pairwise, product

import numpy as np
import pytest

from spokehouse.llm import queries
from spokehouse.llm.chain_crf import forward_backward
from spokehouse.llm.language_id import LanguageModel, LanguageTrainer
from spokehouse.sources.tables import create_metadata_table
from tests.llm.texts import documents, generate_text, with_conflicting_columns
from tests.support import read_rows

# Syllables of synthetic languages; "ba" occurs in all of them.
SYLLABLES = {
    "aa": "ka lo mi tu ba",
    "bb": "sch ung ez örn ba",
    "cc": "pré oux qui ève ba",
}


def train_language_model(spark, rows) -> LanguageModel:
    training_docs = with_conflicting_columns(
        create_metadata_table(spark, rows, "lang STRING, text STRING")
    )
    return LanguageTrainer(max_passages=90, steps=60).fit(training_docs)


def apply(spark, column, texts: list) -> list:
    return [
        value
        for _, value in sorted(
            documents(spark, enumerate(texts)).select("doc_id", column).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (lang, generate_text(seed, 150, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    return train_language_model(
        spark, [*rows, rows[0], (None, "no label"), ("aa", None), ("dd", "123")]
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5])
    emissions = 3 * rng.normal(size=(13, 3))
    transitions = rng.normal(size=(3, 3))
    posteriors = np.zeros((13, 3))
    transition_counts = np.zeros((3, 3))
    for chain in np.split(np.arange(13), np.cumsum(lengths)[:-1]):
        paths = list(map(list, product(range(3), repeat=len(chain))))
        transition_scores = [
            sum(transitions[label_pair] for label_pair in pairwise(path))
            for path in paths
        ]
        weights = np.exp([emissions[chain, path].sum() for path in paths]) * np.exp(
            transition_scores
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            posteriors[chain, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, lengths, transitions)
    assert np.allclose(actual[0], posteriors) and np.allclose(
        actual[1], transition_counts
    )


def test_ambiguous_word_is_labelled_from_context(spark, model):
    words, null_text_words = apply(
        spark,
        model.label_words(),
        ["Kalo mitu ba, loka 42 tumi. Ungez örnsch ba ezung!", None],
    )
    assert [
        word.word for word in words
    ] == "Kalo mitu ba, loka tumi. Ungez örnsch ba ezung!".split()
    assert [word.lang for word in words] == ["aa"] * 5 + ["bb"] * 4
    assert null_text_words == []


def test_identifies_majority_language_over_full_text(spark, model):
    text = f"{generate_text(50, 6000, SYLLABLES['aa'])} {generate_text(51, 14_000, SYLLABLES['cc'])}"
    (prediction,) = apply(spark, model.identify(), [text])
    assert (prediction.lang, prediction.score) == ("cc", pytest.approx(0.7, abs=0.02))


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    predictions = apply(
        spark, model.identify(), [None, "", " \n", "12 + 3 = 15 😀", "привет мир"]
    )
    assert list(map(tuple, predictions)) == [("und", 0)] * 4 + [("aa", 0)]
    assert model.languages == ("aa", "bb", "cc")
    assert apply(spark, model.identify(), []) == []


def test_predicts_undetermined_without_training_data(spark):
    assert (
        list(
            map(
                tuple,
                apply(
                    spark,
                    train_language_model(spark, []).identify(),
                    ["kalo mitu", None],
                ),
            )
        )
        == [("und", 0)] * 2
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_data):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_data, "documents")
    }
    predictions = queries.document_languages(spark, sample_data).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
