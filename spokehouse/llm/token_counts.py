"""Count tokens per document without materializing token ids.

A subword model tokenizes each pre-token independently, so the subword count of each distinct pre-token
is computed only once. A document's token count is the sum of frequency * subword count over its pre-tokens.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    octet_length,
    when,
)

from spokehouse.llm.corpus import (
    TextSlices,
    map_texts,
    deduplicate_by_doc_id,
    apply_arrow_kernel,
    sanitize_text,
)
from spokehouse.llm.subwords import SubwordTokenizer, make_tokenizer_loader
from spokehouse.sources.scratch import stage, stage_result

_COMMON_PRE_TOKEN_BYTES = 64


def count_tokens(
    documents: DataFrame, tokenizer_path: str, broadcast_pre_tokens: int = 200_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document, using a ``tokenizers`` JSON file.

    Up to ``broadcast_pre_tokens`` of the most frequent pre-tokens (at most 64 bytes each) are broadcast.
    This bounded table keeps hot keys out of the shuffle join, which handles the long tail.

    Null or empty text has zero tokens, and a special token string counts as one token. Long texts are not
    truncated. Null and duplicate ids are handled by ``deduplicate_by_doc_id``, other columns are
    ignored, and empty input produces an empty result.
    """
    tokenizer = make_tokenizer_loader(tokenizer_path)
    documents = deduplicate_by_doc_id(documents.select("doc_id", "text"))

    def compute_token_counts() -> DataFrame:
        vocabulary = stage(_build_vocabulary(documents, tokenizer))
        short_pre_tokens = vocabulary.where(
            octet_length("pre_token") <= _COMMON_PRE_TOKEN_BYTES
        )
        common_pre_tokens = _most_frequent_pre_tokens(
            short_pre_tokens, broadcast_pre_tokens
        ).select("pre_token", "pieces")
        schema = "doc_id BIGINT, pre_token STRING, uses BIGINT"
        frequencies = map_texts(
            documents,
            partial(_count_pre_tokens_per_document, tokenizer=tokenizer),
            schema,
        )
        # Per document: one row with the token subtotal of common pre-tokens, plus a frequency row per rare pre-token.
        is_rare = col("pieces").isNull()
        partial_counts = stage(
            frequencies.join(broadcast(common_pre_tokens), "pre_token", "left")
            .groupBy("doc_id", when(is_rare, col("pre_token")).alias("pre_token"))
            .agg(F.sum(col("uses") * coalesce("pieces", lit(1))).alias("weight"))
        )
        common_counts = partial_counts.where(col("pre_token").isNull()).select(
            "doc_id", col("weight").alias("tokens")
        )
        rare_counts = partial_counts.join(vocabulary, "pre_token").select(
            "doc_id", col("weight") * col("pieces")
        )
        totals = (
            common_counts.union(rare_counts)
            .groupBy("doc_id")
            .agg(F.sum("tokens").alias("n_tokens"))
        )
        doc_sizes = documents.select(
            "doc_id", octet_length(sanitize_text()).cast("long").alias("n_bytes")
        )
        return doc_sizes.join(totals, "doc_id", "left").fillna(0, "n_tokens")

    return stage_result(documents.sparkSession, compute_token_counts)


def _build_vocabulary(
    documents: DataFrame, tokenizer: Callable[[], SubwordTokenizer]
) -> DataFrame:
    """Return each distinct pre-token with its corpus frequency (``uses``) and subword count (``pieces``)."""
    batch_counts = map_texts(
        documents,
        partial(_count_pre_tokens, tokenizer=tokenizer),
        "pre_token STRING, uses BIGINT",
    )
    subword_count = apply_arrow_kernel(
        col("pre_token"), lambda: tokenizer().count_pieces, "BIGINT"
    )
    return (
        batch_counts.groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("pieces", subword_count)
    )


def _most_frequent_pre_tokens(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent pre-tokens, using a log-scale histogram to avoid a global sort."""
    bucket = floor(log2("uses") * 8)
    cumulative_count = 0
    for bucket_id, bucket_size in sorted(
        vocabulary.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_count += bucket_size
        if cumulative_count > limit:
            return vocabulary.where(bucket > bucket_id)
    return vocabulary


def _count_pre_tokens(
    slices: TextSlices, tokenizer: Callable[[], SubwordTokenizer]
) -> Iterator[dict]:
    for _, texts in slices:
        pre_tokens = tokenizer().pre_tokens(texts)
        yield {"pre_token": pre_tokens.distinct, "uses": np.bincount(pre_tokens.codes)}


def _count_pre_tokens_per_document(
    slices: TextSlices, tokenizer: Callable[[], SubwordTokenizer]
) -> Iterator[dict]:
    for doc_ids, texts in slices:
        pre_tokens = tokenizer().pre_tokens(texts)
        doc_indices, codes, counts = pre_tokens.frequencies()
        yield {
            "doc_id": doc_ids[doc_indices],
            "pre_token": pre_tokens.distinct.take(codes),
            "uses": counts,
        }
