"""Toxicity scoring with multiple-instance learning.

Labels are document-level only. Each sentence gets a logistic score from its words and their stems, and
the scores are combined with noisy-OR: a document is toxic if any of its sentences is. Training on that
likelihood learns sentence-level scores, which locate the toxic spans in a text of any length.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, octet_length, xxhash64

from spokehouse.llm import noisy_or
from spokehouse.llm.corpus import (
    TextSlices,
    map_texts,
    deduplicate_by_doc_id,
    apply_arrow_kernel,
    sanitize_text,
)
from spokehouse.llm.segments import (
    Segments,
    segment_offsets,
    list_array,
    segment_ids,
    split_words,
    struct_array,
)
from spokehouse.sources.scratch import scratch_scope, stage
from spokehouse.sources.tables import create_metadata_table

_STEM_LENGTHS = (5, 7)
_RESULT_SCHEMA = (
    "score DOUBLE, sentences ARRAY<STRUCT<start BIGINT, stop BIGINT, score DOUBLE>>"
)


def _sentence_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of sentence starts: bytes after a line feed, or after ``.``, ``!`` or ``?`` plus a space."""
    is_start = np.zeros(len(data), bool)
    is_start[1:] = data[:-1] == ord("\n")
    is_start[2:] |= np.isin(data[:-2], list(b".!?"), kind="sort") & (
        data[1:-1] == ord(" ")
    )
    return is_start


def _extract_word_features(words: pa.Array) -> Segments:
    """Extract lowercase alphanumeric terms and their prefix stems from each whitespace-separated word."""
    terms = split_words(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", " ")
    )
    distinct_terms = terms.distinct.cast(pa.string())
    stems = [
        pc.utf8_replace_slice(distinct_terms, length, 2**31, "-")
        for length in _STEM_LENGTHS
    ]
    has_variant = pc.utf8_length(distinct_terms).to_numpy()[:, None] >= (
        0,
        *_STEM_LENGTHS,
    )
    term_indices, variant_indices = np.nonzero(has_variant)
    features = pa.concat_arrays([distinct_terms, *stems]).take(
        variant_indices * len(distinct_terms) + term_indices
    )
    return terms.refine(Segments.of(features, segment_offsets(has_variant.sum(axis=1))))


def _known_features(
    sentences: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (sentence index, feature index) pairs for in-vocabulary features, ordered by sentence."""
    words = split_words(sentences)
    features = _extract_word_features(words.distinct)
    vocab_indices = pc.index_in(features.distinct, vocabulary).fill_null(-1).to_numpy()
    in_vocab = features.where(vocab_indices >= 0)
    return words.refine(
        Segments(vocabulary, in_vocab.spread(vocab_indices), in_vocab.bounds)
    ).frequencies()[:2]


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with a feature-independent baseline hazard (``leak``) and a weight per word or stem."""

    leak: float
    weights: dict[str, float]

    def assess(
        self, text: Column | str = "text", sentence_threshold: float = 0.25
    ) -> Column:
        """Return a struct column with the text's toxicity ``score`` (0 to 1) and its flagged ``sentences``.

        Sentences scoring at least ``sentence_threshold`` are listed in order, with ``start`` and ``stop``
        offsets in code points. Null or empty text scores 0, and long texts are not truncated.
        """
        kernel = partial(
            _assess, weights=self.weights, leak=self.leak, threshold=sentence_threshold
        )
        return apply_arrow_kernel(sanitize_text(text), lambda: kernel, _RESULT_SCHEMA)


def _assess(
    texts: pa.Array, weights: dict[str, float], leak: float, threshold: float
) -> pa.StructArray:
    sentences = Segments.cut(texts, _sentence_starts)
    sentence_indices, feature_indices = _known_features(
        sentences.distinct, pa.array(list(weights), pa.string())
    )
    feature_weights = np.array(list(weights.values()))[feature_indices]
    hazards = sentences.spread(
        noisy_or.hazards(
            np.bincount(sentence_indices, feature_weights, len(sentences.distinct))
        )
    )
    scores = noisy_or.probabilities(hazards)
    doc_indices = sentences.owners
    offsets = segment_offsets(sentences.spread(pc.utf8_length(sentences.distinct)))
    flagged = np.flatnonzero(scores >= threshold)
    doc_starts = offsets[sentences.bounds[doc_indices[flagged]]]
    spans = struct_array(
        start=offsets[flagged] - doc_starts,
        stop=offsets[flagged + 1] - doc_starts,
        score=scores[flagged],
    )
    return struct_array(
        score=noisy_or.probabilities(
            np.bincount(doc_indices, hazards, len(texts))
            + leak * (sentences.lengths > 0)
        ),
        sentences=list_array(spans, np.searchsorted(flagged, sentences.bounds)),
    )


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a toxicity model on a bounded, stratified sample of untruncated labelled documents.

    Each class contributes at most ``max_documents`` documents and ``max_bytes`` of text, sampled by hash and
    reweighted to the true class distribution. Spark counts features, selects the ``max_features`` most
    discriminative and encodes each sentence with them; only the encoded sentences are collected to the driver.

    Each feature's ``penalty`` is scaled by the probability that its association with toxicity is due to chance.
    This prunes spurious features, while a significant one keeps a weight even if it always co-occurs with others.
    """

    max_documents: int = 20_000
    max_bytes: int = 64 * 1024 * 1024
    max_features: int = 4096
    min_lift: float = 3.0
    penalty: float = 1.5
    steps: int = 300

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model using ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

        Null labels and labels with no matching document are ignored; conflicting labels resolve to toxic. Null
        and duplicate document ids are handled by ``deduplicate_by_doc_id``. Without toxic examples, the model
        has no feature weights and every text scores close to 0.
        """
        documents = deduplicate_by_doc_id(documents.select("doc_id", "text"))
        with scratch_scope():
            sampled_labels, class_weights = self._sample(documents, labels)
            sampled_labels_df = create_metadata_table(
                documents.sparkSession, sampled_labels, "doc_id BIGINT, toxic BIGINT"
            )
            num_partitions = documents.sparkSession.sparkContext.defaultParallelism
            sample = stage(
                documents.join(broadcast(sampled_labels_df), "doc_id").repartition(
                    num_partitions
                )
            )
            vocabulary, null_posteriors = self._telling_features(
                sample, Counter(toxic for _, toxic in sampled_labels)
            )
            schema = "toxic BIGINT, sentences ARRAY<ARRAY<INT>>, counts ARRAY<BIGINT>"
            featurized = map_texts(
                sample,
                partial(_featurize_documents, vocabulary=vocabulary),
                schema,
                key="toxic",
            )
            bags = _build_bags(
                featurized.groupBy(featurized.columns).count().toArrow(), class_weights
            )
        weights, leak = noisy_or.fit(bags, self.penalty * null_posteriors, self.steps)
        return ToxicityModel(
            leak,
            {
                name: float(weight)
                for name, weight in zip(vocabulary, weights)
                if weight > 0
            },
        )

    def _sample(
        self, documents: DataFrame, labels: DataFrame
    ) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Return the sampled (doc_id, label) pairs and class weights that correct for the sampling rates."""
        doc_labels = labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("long")).alias("toxic")
        )
        doc_sizes = stage(
            documents.select(
                "doc_id", octet_length(sanitize_text()).alias("size")
            ).join(doc_labels, "doc_id")
        )
        sampled_labels, class_weights = [], np.ones(2)
        for toxic in (0, 1):
            eligible = doc_sizes.where(
                (col("toxic") == toxic) & (col("size") <= self.max_bytes)
            )
            candidates = (
                eligible.orderBy(xxhash64("doc_id"), "doc_id")
                .limit(self.max_documents)
                .collect()
            )
            num_sampled = int(
                (np.cumsum([row.size for row in candidates]) <= self.max_bytes).sum()
            )
            sampled_labels += [(row.doc_id, toxic) for row in candidates[:num_sampled]]
            class_weights[toxic] = eligible.count() / max(num_sampled, 1)
        return sampled_labels, class_weights / max(class_weights[1], 1)

    def _telling_features(
        self, sample: DataFrame, class_sizes: Counter
    ) -> tuple[list[str], np.ndarray]:
        """Return the features most overrepresented in toxic documents and their null-hypothesis posteriors."""
        counts = map_texts(
            sample,
            _count_features,
            "feature STRING, in_toxic BIGINT, in_all BIGINT",
            key="toxic",
        )
        totals = counts.groupBy("feature").agg(
            F.sum("in_toxic").alias("in_toxic"), F.sum("in_all").alias("in_all")
        )
        totals = stage(totals.where(col("in_all") > 1))
        toxic_count = col("in_toxic")
        clean_count = col("in_all") - col("in_toxic")
        lift = (
            toxic_count
            / (class_sizes[1] + 1)
            / ((clean_count + 1) / (class_sizes[0] + 1))
        )
        ranked = totals.where((toxic_count > 1) & (lift >= self.min_lift)).orderBy(
            -toxic_count * log(lift), "feature"
        )
        selected = (
            ranked.limit(self.max_features)
            .select("feature", clean_count, toxic_count)
            .collect()
        )
        observed = np.array([row[1:] for row in selected]).reshape(-1, 2)
        return [row.feature for row in selected], _null_posteriors(
            observed, np.array([class_sizes[0], class_sizes[1]]), totals.count()
        )


def _null_posteriors(
    observed: np.ndarray, class_sizes: np.ndarray, num_tests: int
) -> np.ndarray:
    """Return each feature's posterior probability of being independent of the label, at prior odds ``num_tests``:1."""
    expected = (
        observed.sum(axis=1, keepdims=True)
        * (class_sizes + 1)
        / (class_sizes.sum() + 2)
    )
    log_likelihood_ratios = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=1
    )
    return np.exp(-np.logaddexp(0, log_likelihood_ratios - np.log1p(num_tests)))


def _count_features(slices: TextSlices) -> Iterator[dict]:
    for toxic, texts in slices:
        words = split_words(texts)
        features = words.refine(_extract_word_features(words.distinct))
        doc_indices, codes, _ = features.frequencies()
        total_counts = np.bincount(codes, minlength=len(features.distinct))
        toxic_counts = np.bincount(
            codes[toxic[doc_indices] == 1], minlength=len(total_counts)
        )
        yield {
            "feature": features.distinct,
            "in_toxic": toxic_counts,
            "in_all": total_counts,
        }


def _featurize_documents(slices: TextSlices, vocabulary: list[str]) -> Iterator[dict]:
    """Encode each document as the distinct feature sets of its sentences, with their counts."""
    for toxic, texts in slices:
        sentences = Segments.cut(texts, _sentence_starts)
        sentence_indices, feature_indices = _known_features(
            sentences.distinct, pa.array(vocabulary, pa.string())
        )
        feature_sets = list_array(
            feature_indices,
            np.searchsorted(sentence_indices, np.arange(len(sentences.distinct) + 1)),
        )
        feature_sets = list(map(tuple, feature_sets.take(sentences.codes).to_pylist()))
        bags = [
            Counter(sorted(feature_sets[start:stop]))
            for start, stop in pairwise(sentences.bounds)
        ]
        yield {
            "toxic": toxic,
            "sentences": pa.array(
                [list(bag) for bag in bags], pa.list_(pa.list_(pa.int32()))
            ),
            "counts": pa.array(
                [list(bag.values()) for bag in bags], pa.list_(pa.int64())
            ),
        }


def _build_bags(featurized: pa.Table, class_weights: np.ndarray) -> noisy_or.Bags:
    labels = featurized["toxic"].to_numpy()
    sentences = featurized["sentences"].combine_chunks()
    return noisy_or.Bags(
        labels=labels,
        bag_weights=featurized["count"].to_numpy() * class_weights[labels],
        instance_bags=segment_ids(sentences.value_lengths().to_numpy()),
        instance_counts=featurized["counts"].combine_chunks().flatten().to_numpy(),
        entry_instances=segment_ids(sentences.flatten().value_lengths().to_numpy()),
        entry_features=sentences.flatten().flatten().to_numpy(),
    )
