import corpus_pipeline
from spokehouse.llm.queries import read_corpus_table
from spokehouse.sources.scratch import stage
from tests.llm.texts import documents
from tests.support import read_rows


def test_each_stage_drops_only_expected_documents(spark, sample_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_data, "documents")}
    labels = [
        label
        for label in read_rows(sample_data, "labels")
        if len(texts[label["doc_id"]]) > 2000
    ]
    first, second, third = [
        texts[label["doc_id"]] for label in labels if not label["toxic"]
    ][:3]
    toxic_text = "\n".join(texts[label["doc_id"]] for label in labels if label["toxic"])
    input_texts = [
        first,
        second,
        third,
        None,
        "12 345",
        "совсем другой язык",
        toxic_text,
        first,
        f"{second} and a little more",
    ]
    docs = documents(spark, [*enumerate(input_texts), (2, third)])
    columns, doc_ids_by_stage = docs.columns, {}
    for stage_name, stage_fn in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(stage_fn(spark, docs, sample_data))
        doc_ids_by_stage[stage_name] = sorted(row.doc_id for row in docs.collect())
    assert doc_ids_by_stage == {
        "language_id": [0, 1, 2, 2, 6, 7, 8],
        "toxicity": [0, 1, 2, 2, 7, 8],
        "exact_dedup": [1, 2, 7, 8],
        "near_dedup": [1, 2, 7],
        "packing": [1, 2, 7],
    }


def test_empty_input_returns_no_rows(spark, sample_data, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, sample_data, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
