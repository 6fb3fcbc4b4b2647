import numpy as np
import pytest

from spokehouse.llm import queries
from spokehouse.llm.toxicity import ToxicityModel, ToxicityTrainer
from spokehouse.sources.tables import create_metadata_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_rows

# Synthetic placeholders for toxic words.
INSULTS = ("grobnik", "zwerp", "flurgle")


def create_labels_df(spark, rows):
    return create_metadata_table(spark, rows, "doc_id BIGINT, toxic INT")


def assess(spark, model: ToxicityModel, texts: list) -> list:
    return [
        result
        for _, result in sorted(
            documents(spark, enumerate(texts))
            .select("doc_id", model.assess())
            .collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts = [
        f"{generate_text(seed, 40)} {INSULTS[seed % 3] * (seed % 5 == 0)} {generate_text(-seed, 40)}"
        for seed in range(400)
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "no id"), (400, None), (401, "")]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(402)] + [
        (1, None),
        (5, 0),
        (None, 1),
        (999, 1),
    ]
    return ToxicityTrainer(max_documents=200).fit(
        documents(spark, rows), create_labels_df(spark, labels)
    )


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, model):
    text = f"Voilà. {generate_text(1000, 30_000)}\nKa ZWERP, lo mi! {generate_text(1001, 30_000)}"
    toxic, clean = assess(spark, model, [text, text.replace("ZWERP", "tu")])
    assert toxic.score > 0.9 > 0.5 > clean.score
    assert [text[sentence.start : sentence.stop] for sentence in toxic.sentences] == [
        "Ka ZWERP, lo mi! "
    ]
    assert clean.sentences == []


def test_edge_case_texts_score_low_and_empty_texts_score_zero(spark, model):
    scores = [result.score for result in assess(spark, model, EDGE_CASE_TEXTS)]
    assert scores[:2] == [0, 0] and all(0 <= score < 0.1 for score in scores)
    assert assess(spark, model, []) == []


def test_weights_include_co_occurring_toxic_words_and_exclude_spurious_words(spark):
    def build_toxic_suffix(seed: int) -> str:
        return "Zwerp. " + "Flurgle. " * (seed % 10 == 0) + "Bystander. " * (seed < 15)

    texts = [
        f"{generate_text(seed, 40)}. {build_toxic_suffix(seed) * (seed % 5 == 0)}"
        for seed in range(400)
    ]
    labels_df = create_labels_df(
        spark, [(seed, int(seed % 5 == 0)) for seed in range(400)]
    )
    weights = (
        ToxicityTrainer().fit(documents(spark, enumerate(texts)), labels_df).weights
    )
    assert {"zwerp", "flurgle"} <= set(weights) and "bystander" not in weights


def test_sentence_scores_combine_by_noisy_or(spark):
    (result,) = assess(
        spark,
        ToxicityModel(leak=0, weights={"zwerp": 4}),
        ["Zwerp. Ka lo. Zwerp. Zwerp zwerp?"],
    )
    (sentence_score,) = {sentence.score for sentence in result.sentences}
    assert 0.4 < sentence_score < 0.6 and result.score == pytest.approx(
        1 - (1 - sentence_score) ** 3
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    empty_model = ToxicityTrainer().fit(
        documents(spark, []), create_labels_df(spark, [])
    )
    assert all(
        result.score < 0.5
        for result in assess(spark, empty_model, ["zwerp", generate_text(1, 100_000)])
    )


def test_predictions_agree_with_held_out_sample_labels(spark, sample_data):
    predictions = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_data).collect()
    }
    assert len(predictions) == len(read_rows(sample_data, "documents"))
    held_out = [
        label
        for label in read_rows(sample_data, "labels")
        if predictions[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                predictions[label["doc_id"]].predicted
                for label in held_out
                if label["toxic"]
            ]
        )
        > 0.7
    )
    assert (
        np.mean(
            [
                predictions[label["doc_id"]].predicted
                for label in held_out
                if not label["toxic"]
            ]
        )
        < 0.05
    )
