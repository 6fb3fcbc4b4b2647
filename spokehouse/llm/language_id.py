"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its character n-grams, its prefixes and suffixes, and its entry in a learned lexicon.
Labels exist only at document level, so the CRF is trained on synthetic sequences spliced from passages in
different languages, from which it also learns the transition weights. Forward-backward then gives each word a
probability per language, and a text is assigned the language with the largest expected share of its words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    char_length,
    col,
    create_map,
    explode_outer,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from spokehouse.llm.chain_crf import forward_backward
from spokehouse.llm.corpus import apply_arrow_kernel, sanitize_text
from spokehouse.llm.segments import (
    MemoizedArrayFunction,
    Segments,
    segment_offsets,
    list_array,
    segment_ids,
    positions_in_segment,
    slices_by_weight,
    split_words,
    struct_array,
)

UNDETERMINED = "und"

_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15
_FEATURE_BATCH_BYTES = 256 * 1024
_CHAINS_PER_STEP, _CHAIN_WORDS = 96, 32


def _extract_words_with_letters(texts: pa.Array) -> tuple[Segments, Segments]:
    """Return the words that contain a letter, both as written and normalised to lower-case letters only."""
    raw_words = split_words(texts)
    normalised = pc.utf8_lower(
        pc.replace_substring_regex(raw_words.distinct, r"\PL+", "")
    )
    raw_words = raw_words.where(pc.not_equal(normalised, ""))
    encoded = normalised.dictionary_encode()
    return raw_words, Segments(
        encoded.dictionary, raw_words.spread(encoded.indices), raw_words.bounds
    )


def _feature_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and 64-bit key of each feature. Affixes are n-grams that include a word boundary."""
    word_list = words.to_pylist()
    chars = np.frombuffer(
        "".join(f" {word} " for word in word_list).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    word_ids = segment_ids(pc.utf8_length(words).to_numpy() + 2)
    is_boundary = chars == ord(" ")
    hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(word.encode()) for word in word_list),
        np.uint64,
        len(words),
    )
    features = [
        (np.arange(len(words)), hashes.view(np.int64)),
        (word_ids[~is_boundary], chars[~is_boundary]),
    ]
    keys = chars
    for offset in range(1, _LONGEST_AFFIX + 1):
        keys = keys[:-1] * _HASH_MULTIPLIER + chars[offset:]
        mask = word_ids[:-offset] == word_ids[offset:]
        if offset >= _LONGEST_NGRAM:
            mask &= is_boundary[:-offset] | is_boundary[offset:]
        features.append((word_ids[offset:][mask], keys[mask]))
    return tuple(map(np.concatenate, zip(*features, strict=True)))


def _scatter_add_rows(
    target_rows: np.ndarray, table: np.ndarray, source_rows: np.ndarray, size: int
) -> np.ndarray:
    """Add row ``source_rows[i]`` of the table to row ``target_rows[i]`` of the result."""
    return np.stack(
        [np.bincount(target_rows, column[source_rows], size) for column in table.T],
        axis=1,
        dtype=float,
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF with feature-by-language ``weights`` and language-to-language ``transitions``."""

    languages: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the text's dominant language (``lang``) and its share of the words (``score``).

        Words without a letter are skipped, and words in an unknown script count towards no language. A null
        text, or one without a letter, gives ``und`` with score 0, as does every text if the model is empty.
        Ties are broken by language name, and long texts are scored as a single sequence.
        """
        tagger = _Tagger(self.languages, self.features, self.weights, self.transitions)
        return apply_arrow_kernel(
            sanitize_text(text), lambda: tagger.identify, "lang STRING, score DOUBLE"
        )

    def label_words(self, text: Column | str = "text") -> Column:
        """Tag each ``word`` that contains a letter with its ``lang`` and ``probability``, for code-switched text."""
        schema = "ARRAY<STRUCT<word STRING, lang STRING, probability DOUBLE>>"
        tagger = _Tagger(self.languages, self.features, self.weights, self.transitions)
        return apply_arrow_kernel(
            sanitize_text(text), lambda: tagger.label_words, schema
        )


class _Tagger:
    """Runs model inference on the executors."""

    def __init__(
        self,
        languages: tuple[str, ...],
        features: np.ndarray,
        weights: np.ndarray,
        transitions: np.ndarray,
    ):
        self._names = pa.array([*languages, UNDETERMINED])
        self._features = pd.Index(features)
        self._weights = weights
        self._transitions = transitions
        self._emissions = MemoizedArrayFunction(self._score_words)

    def _score_words(self, words: pa.Array) -> pa.FixedSizeListArray:
        emissions = np.zeros((len(words), len(self._transitions)), np.float32)
        for batch in slices_by_weight(
            pc.binary_length(words).to_numpy(), _FEATURE_BATCH_BYTES
        ):
            word_ids, keys = _feature_keys(words[batch])
            rows = self._features.get_indexer(keys)
            emissions[batch] = _scatter_add_rows(
                word_ids[rows >= 0], self._weights, rows[rows >= 0], len(words[batch])
            )
        return pa.FixedSizeListArray.from_arrays(
            emissions.ravel(), len(self._transitions)
        )

    def _posteriors(self, words: Segments) -> np.ndarray:
        emissions = (
            self._emissions(words.distinct)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self._transitions))
        )
        posteriors, _ = forward_backward(
            words.spread(emissions), words.lengths, self._transitions
        )
        return posteriors * words.spread(emissions.any(axis=1, keepdims=True))

    def identify(self, texts: pa.Array) -> pa.StructArray:
        _, words = _extract_words_with_letters(texts)
        soft_counts = _scatter_add_rows(
            words.owners,
            self._posteriors(words),
            np.arange(len(words.codes)),
            len(texts),
        )
        labels = np.where(
            words.lengths > 0, soft_counts.argmax(axis=1), len(self._names) - 1
        )
        scores = soft_counts.max(axis=1) / np.maximum(words.lengths, 1)
        return struct_array(lang=self._names.take(labels), score=np.minimum(scores, 1))

    def label_words(self, texts: pa.Array) -> pa.ListArray:
        raw_words, words = _extract_words_with_letters(texts)
        posteriors = self._posteriors(words)
        labels = np.where(
            posteriors.any(axis=1), posteriors.argmax(axis=1), len(self._names) - 1
        )
        word_texts = raw_words.distinct.take(raw_words.codes)
        labelled = struct_array(
            word=word_texts,
            lang=self._names.take(labels),
            probability=posteriors.max(axis=1),
        )
        return list_array(labelled, words.bounds)


@dataclass(frozen=True)
class LanguageTrainer:
    """Fits a model on at most ``max_passages`` passages of ``passage_chars`` characters.

    Passages are sampled from anywhere in a document by hashing its text, with an equal quota for each
    language that has enough data. Training sequences use single-language spans of ``mean_span`` words on average.
    """

    max_passages: int = 6000
    passage_chars: int = 300
    max_languages: int = 256
    mean_span: int = 16
    steps: int = 150

    def fit(self, documents: DataFrame) -> LanguageModel:
        """Train on ``text`` and ``lang``. Rows with a null in either are dropped, and duplicates count once.

        Other columns are ignored. Raises ValueError if there are more than ``max_languages`` labels.
        """
        passages = self._sample(
            documents.select("lang", sanitize_text().alias("text"))
            .dropna()
            .where("text != ''")
        )
        _, words = _extract_words_with_letters(
            pa.array([text for _, text in passages], pa.string())
        )
        if len(words.codes) == 0:
            return LanguageModel(
                (UNDETERMINED,),
                np.empty(0, np.int64),
                np.empty((0, 1)),
                np.zeros((1, 1)),
            )
        lang_names, labels = np.unique(
            [lang for lang, _ in passages], return_inverse=True
        )
        lang_sizes = np.bincount(labels, words.lengths).astype(np.int64)
        word_ids, keys = _feature_keys(words.distinct)
        feature_ids, features = pd.factorize(keys[np.argsort(word_ids, kind="stable")])
        word_features = list_array(
            feature_ids.astype(np.int32), segment_offsets(np.bincount(word_ids))
        )
        weights, transitions = self._descend(
            words.codes, lang_sizes[lang_sizes > 0], word_features, len(features)
        )
        is_nonzero = weights.any(axis=1)
        languages = tuple(lang_names[lang_sizes > 0].tolist())
        return LanguageModel(
            languages,
            features[is_nonzero],
            weights[is_nonzero].astype(np.float32),
            transitions,
        )

    def _sample(self, texts: DataFrame) -> list[tuple[str, str]]:
        n_passages = ceil(char_length("text") / self.passage_chars)
        totals = (
            texts.groupBy("lang")
            .agg(F.sum(n_passages))
            .limit(self.max_languages + 1)
            .collect()
        )
        if len(totals) > self.max_languages:
            raise ValueError(
                f"the documents have more than {self.max_languages} languages"
            )
        if not totals:
            return []
        quota = self.max_passages / len(totals)
        sampling_rates = create_map(
            *(lit(value) for lang, total in totals for value in (lang, quota / total))
        )
        sampled_indices = F.filter(
            sequence(lit(0), n_passages - 1),
            lambda index: pmod(xxhash64("seed", index), lit(2**53))
            < col("rate") * 2**53,
        )
        size = self.passage_chars
        passages = transform(
            sampled_indices, lambda index: substring("text", index * size + 1, size)
        )
        seeded = texts.withColumns(
            {"seed": xxhash64("text"), "rate": sampling_rates[col("lang")]}
        )
        sample = (
            seeded.select("lang", explode_outer(passages).alias("passage"))
            .dropna()
            .distinct()
        )
        return sorted(
            map(
                tuple,
                sample.orderBy(xxhash64("passage"), "lang")
                .limit(self.max_passages)
                .collect(),
            )
        )

    def _spliced_chains(
        self, lang_sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (positions, labels) training batches. Positions index the sampled words, sorted by language."""
        rng = np.random.default_rng(0)
        batch_size = _CHAINS_PER_STEP * _CHAIN_WORDS
        for _ in range(self.steps):
            spans = np.bincount(np.cumsum(rng.random(batch_size) < 1 / self.mean_span))
            languages = rng.integers(len(lang_sizes), size=len(spans))
            labels = np.repeat(languages, spans)
            starts = np.repeat(rng.integers(lang_sizes[languages]), spans)
            yield segment_offsets(lang_sizes)[labels] + (
                starts + positions_in_segment(spans)
            ) % lang_sizes[labels], labels

    def _descend(
        self,
        word_codes: np.ndarray,
        lang_sizes: np.ndarray,
        word_features: pa.ListArray,
        n_features: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Maximise the conditional likelihood of the labels with AdaGrad."""
        weights = np.zeros((n_features, len(lang_sizes)))
        transitions = np.zeros((len(lang_sizes), len(lang_sizes)))
        weight_accumulator = np.ones_like(weights)
        transition_accumulator = np.ones_like(transitions)
        for positions, labels in self._spliced_chains(lang_sizes):
            batch = word_features.take(word_codes[positions])
            word_ids = segment_ids(batch.value_lengths().to_numpy())
            feature_codes, feature_ids = pd.factorize(batch.flatten().to_numpy())
            emissions = _scatter_add_rows(
                word_ids, weights[feature_ids], feature_codes, len(labels)
            )
            posteriors, transition_grad = forward_backward(
                emissions, np.full(_CHAINS_PER_STEP, _CHAIN_WORDS), transitions
            )
            posteriors[np.arange(len(labels)), labels] -= 1
            chain_labels = labels.reshape(_CHAINS_PER_STEP, _CHAIN_WORDS)
            np.subtract.at(
                transition_grad, (chain_labels[:, :-1], chain_labels[:, 1:]), 1
            )
            weight_grad = _scatter_add_rows(
                feature_codes, posteriors, word_ids, len(feature_ids)
            )
            weight_accumulator[feature_ids] += weight_grad**2
            weights[feature_ids] -= (
                0.2 * weight_grad / np.sqrt(weight_accumulator[feature_ids])
            )
            transition_accumulator += transition_grad**2
            transitions -= 0.5 * transition_grad / np.sqrt(transition_accumulator)
        return weights, transitions
