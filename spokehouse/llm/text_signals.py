"""Document-level text statistics used as inputs to the quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from spokehouse.llm.corpus import apply_arrow_kernel, sanitize_text
from spokehouse.llm.segments import Segments, split_words, struct_array

SIGNALS = {
    "n_words": "stretches between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur more than once",
    "n_distinct_words": "different words",
    "n_short_words": "words of up to three letters, as most function words are",
    "n_plain_words": "words of letters alone, capitalised at most at the start",
    "n_shouted_words": "words that begin with two capitals",
    "n_marked_words": "words that have no letter or digit, or end in two marks",
}


def text_signals(text: Column | str = "text") -> Column:
    """Return a struct column of the counts in ``SIGNALS``. All counts are 0 for null or empty text."""
    return apply_arrow_kernel(
        sanitize_text(text),
        lambda: _compute_signals,
        ", ".join(f"{name} BIGINT" for name in SIGNALS),
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based id in order of first appearance."""
    return pd.factorize(first * (int(second.max(initial=0)) + 1) + second)[0]


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _in_repeated_window(words: Segments, text_word_ids: np.ndarray) -> np.ndarray:
    text_indices = words.owners
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_ids = _factorize_pairs(
        _factorize_pairs(text_word_ids[starts], words.codes[starts + 1]),
        words.codes[starts + 2],
    )
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_repeated


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    text_word_ids = _factorize_pairs(words.owners, words.codes)
    lines = Segments.of_lists(pc.split_pattern(texts, "\n"))
    lines = lines.where(pc.match_substring_regex(lines.distinct, r"[^ \t-\r]"))

    def sum_per_text(per_distinct: pa.Array) -> np.ndarray:
        return words.totals(words.spread(per_distinct))

    def count_matching_words(pattern: str) -> np.ndarray:
        return sum_per_text(pc.match_substring_regex(words.distinct, pattern))

    return struct_array(
        n_words=words.lengths,
        word_chars=sum_per_text(pc.utf8_length(words.distinct)),
        n_symbols=sum_per_text(pc.count_substring_regex(words.distinct, r"[#*$%&|<>]")),
        n_dup_lines=lines.totals(
            ~_is_first_occurrence(_factorize_pairs(lines.owners, lines.codes))
        ),
        n_repeat_words=words.totals(_in_repeated_window(words, text_word_ids)),
        n_distinct_words=words.totals(_is_first_occurrence(text_word_ids)),
        n_short_words=count_matching_words(r"^\pL{1,3}$"),
        n_plain_words=count_matching_words(r"^\pL[\p{Ll}\p{Lo}\pM]*$"),
        n_shouted_words=count_matching_words(r"^\p{Lu}{2}"),
        n_marked_words=count_matching_words(r"^[^\pL\pN]+$|[\pP\pS]{2}$"),
    )
