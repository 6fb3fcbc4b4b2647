"""Named queries that take ``(spark, data_dir)`` and read the Parquet tables ``documents``, ``labels`` and ``pages``.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, crc32, regexp_extract, size

from spokehouse.llm import url_filters
from spokehouse.llm.exact_dedup import find_exact_duplicates
from spokehouse.llm.html_extraction import main_text
from spokehouse.llm.jaccard_join import JaccardJoin
from spokehouse.llm.language_id import LanguageModel, LanguageTrainer
from spokehouse.llm.packing import tokenize_into_pieces, pack_pieces
from spokehouse.llm.piece_coding import encode_documents
from spokehouse.llm.quality import score_quality
from spokehouse.llm.token_counts import count_tokens
from spokehouse.llm.toxicity import ToxicityModel, ToxicityTrainer
from spokehouse.sources.filesystem import escape_glob_path
from spokehouse.sources.scratch import stage
from spokehouse.sources.tables import create_metadata_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.5
LISTED_URL_RULES = (
    (url_filters.BLOCK, "net", "/"),
    (url_filters.ALLOW, "example.net", "/en/"),
    (url_filters.BLOCK, "example.com", "/de/"),
    (url_filters.ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{name}.parquet"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _is_toxicity_holdout() -> Column:
    return _in_fold(5, 0)


def _is_language_holdout() -> Column:
    return _in_fold(4, 2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model, holding out 20% of the labeled documents."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_toxicity_holdout())
    return ToxicityTrainer().fit(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language identification model, holding out 25% of the documents."""
    return LanguageTrainer().fit(
        read_corpus_table(spark, data_dir, "documents").where(~_is_language_holdout())
    )


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        documents,
        tokenizer_file("word_bpe_49k.json"),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and their decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(
        documents, tokenizer_file("piece_bpe_32k.model"), round_trip=True
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from labeled URLs.

    A URL is labeled with the verdict of the listed rules. If none match and its path ends in the id of a
    labeled document, it is labeled as blocked when that document is toxic or low quality.
    """
    listed_rules = create_metadata_table(
        spark, LISTED_URL_RULES, url_filters.LISTED_RULE_SCHEMA
    )
    verdicts = stage(
        url_filters.apply_listed_rules(
            read_corpus_table(spark, data_dir, "pages"), listed_rules
        )
    )
    rule_labels = verdicts.select(
        "url", (col("verdict") == url_filters.BLOCK).alias("blocked")
    )
    path_doc_id = regexp_extract("path", r"/(\d+)(?:\.html?|/)?$", 1).try_cast("long")
    review_labels = (
        verdicts.where(col("verdict").isNull())
        .select("url", path_doc_id.alias("doc_id"))
        .distinct()
        .join(
            read_corpus_table(spark, data_dir, "labels").select(
                "doc_id", "toxic", "quality"
            ),
            "doc_id",
        )
        .select("url", (col("toxic") == 1) | (col("quality") == 0))
    )
    return url_filters.apply_mined_rules(
        verdicts,
        url_filters.RuleMiner().mine(rule_labels.distinct().union(review_labels)),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return JaccardJoin().components(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into 4,096-token sequences and return the manifest."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 512 tokens."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file("byte_bpe_50k.json"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and identify the document to keep from each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep: quality of at least 0.5, at least 50 words, and at most half in repeated trigrams."""
    scored, _ = score_quality(read_corpus_table(spark, data_dir, "documents"))
    base_failed = (col("n_words") < 50) | (
        100 * col("n_repeat_words") > 50 * col("n_words")
    )
    should_keep = ~base_failed & (col("quality") >= 0.5)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        should_keep.alias("kept"),
        "quality",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and flagged sentences."""
    assessment = train_toxicity_model(spark, data_dir).assess()
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", assessment.alias("found")
    )
    predicted = (
        (col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    held_out = _is_toxicity_holdout().alias("held_out")
    return scored.select(
        "doc_id", held_out, "found.score", predicted, "found.sentences"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dominant language and the fraction of its words in that language."""
    language = train_language_model(spark, data_dir).identify()
    predictions = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", language.alias("found")
    )
    held_out = _is_language_holdout().alias("held_out")
    return predictions.select(
        "doc_id", held_out, col("found.lang").alias("lang_pred"), "found.score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    texts = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text().alias("text")
    )
    return texts.withColumn("n_chars", char_length("text").cast("long"))
