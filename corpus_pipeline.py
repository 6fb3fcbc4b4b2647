"""Filter, deduplicate and pack raw documents into training sequences.

Each stage consumes the output of the previous one. Both classifiers are trained on the tables in
``sf_dir``. The first stage drops null texts; the third drops null ids and keeps one row per id.
Extra columns pass through the filters unchanged, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm import queries
from spokehouse.llm.exact_dedup import drop_exact_copies
from spokehouse.llm.jaccard_join import JaccardJoin
from spokehouse.sources.scratch import advance_staged_state, stage_result

# Low enough to keep text in two known languages, one of which always covers at least half of the words.
MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the model's languages."""
    return docs.where(
        queries.train_language_model(spark, sf_dir).identify().score
        >= MIN_LANGUAGE_SHARE
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return docs.where(
        queries.train_toxicity_model(spark, sf_dir).assess().score
        < queries.TOXICITY_THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at a shingle Jaccard threshold of 0.8 and keep the smallest id in each cluster."""
    return JaccardJoin().drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack chunks of the remaining documents into sequences of 4,096 tokens."""
    return queries.packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the shared folder."""
    documents = queries.read_corpus_table(spark, sf_dir, "documents")
    first_step, *remaining_steps = (
        partial(stage_fn, spark, sf_dir=sf_dir) for _, stage_fn in STAGES
    )
    docs = stage_result(spark, lambda: first_step(documents))
    for step in remaining_steps:
        docs = advance_staged_state(docs, step)
    return docs
