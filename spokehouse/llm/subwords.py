"""Subword tokenization from a ``tokenizers`` file, run once per distinct run of text instead of per occurrence."""

import re
from collections.abc import Callable
from functools import partial
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spokehouse.llm.corpus import cache_per_worker
from spokehouse.llm.segments import (
    MemoizedArrayFunction,
    Segments,
    binary_array,
    list_array,
    split_runs,
)

ID_TYPE = "<u4"

# Latin letters used in European languages, plus basic Cyrillic.
_COMMON_LETTERS = [
    letter
    for letter in map(chr, (*range(0x180), *range(0x400, 0x460)))
    if letter.isalpha()
]
_PROBE_TEXT = "It's  one,\ttwo.\n\n\n 3.5 naïve!? a.b   (end) \n"


class SubwordTokenizer:
    """Tokenizer built inside a task from its JSON definition. Does not add special tokens, truncate or pad."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or token.single_word or token.normalized
            for token in added_tokens
        ):
            raise ValueError("only added tokens that match literally are supported")
        self._special = {
            token.content: tokenizer.token_to_id(token.content)
            for token in added_tokens
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._runs_are_independent = self._encodes_by_run(
            _PROBE_TEXT + " ".join(longest_first)
        )
        self._spellings = self._letter_spellings()
        self._ids = MemoizedArrayFunction(self._encode_runs)
        self._pre_tokens = MemoizedArrayFunction(self._pre_tokenize_runs)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        runs = self._split(texts)
        return runs.concatenate(self._ids(runs.distinct), ID_TYPE)

    def pre_tokens(self, texts: pa.Array) -> Segments:
        """Split texts into pre-tokens, which the model tokenizes independently. A special token is one pre-token."""
        runs = self._split(texts)
        return runs.refine(Segments.of_lists(self._pre_tokens(runs.distinct)))

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        return pa.array(np.diff(self._pieces(pre_tokens)[1]))

    def _pieces(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self._model.tokenize
        special_ids = self._special
        get_id = attrgetter("id")
        ids, offsets = [], [0]
        for pre_token in pre_tokens.to_numpy(zero_copy_only=False):
            ids += (
                [special_ids[pre_token]]
                if pre_token in special_ids
                else map(get_id, tokenize(pre_token))
            )
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(offsets)

    def _split(self, texts: pa.Array) -> Segments:
        return (
            split_runs(texts)
            if self._runs_are_independent
            else Segments.of(texts, np.arange(len(texts) + 1))
        )

    def _encodes_by_run(self, text: str) -> bool:
        """Check that runs pre-tokenize the same in isolation as in context. A prefix space, for example, breaks this."""
        runs = split_runs(pa.array([text]))
        pre_tokens = [
            token
            for run in runs.distinct.take(runs.codes).to_pylist()
            for token in self._pre_tokenize(run)
        ]
        return tuple(pre_tokens) == self._pre_tokenize(text)

    def _letter_spellings(self) -> dict[int, str]:
        """Build a translation table from a leading space and common letters to their pre-token forms.

        The table is empty if words cannot be pre-tokenized by translating each character.
        """
        by_letter = {letter: self._pre_tokenize(letter) for letter in _COMMON_LETTERS}
        word = "".join(
            letter for letter, pre_tokens in by_letter.items() if len(pre_tokens) == 1
        )
        char_map = {ord(letter): by_letter[letter][0] for letter in word}
        char_map[ord(" ")] = "".join(self._pre_tokenize(" a")).removesuffix(
            "".join(by_letter["a"])
        )
        probes = (word, f" {word}", word[::-1])
        is_valid = all(
            self._pre_tokenize(probe) == (probe.translate(char_map),)
            for probe in probes
        )
        return (
            char_map
            if is_valid and not any(token.strip().isalpha() for token in self._special)
            else {}
        )

    def _encode_runs(self, runs: pa.Array) -> pa.BinaryArray:
        pre_tokens = Segments.of_lists(self._pre_tokenize_runs(runs))
        return binary_array(
            *pre_tokens.concatenate(
                binary_array(*self._pieces(pre_tokens.distinct)), ID_TYPE
            )
        )

    def _pre_tokenize_runs(self, runs: pa.Array) -> pa.ListArray:
        """Pre-tokenize plain words (most runs) in bulk with the translation table, and the rest with ``tokenizers``."""
        letters = "".join(map(chr, self._spellings)).strip()
        is_word = np.asarray(
            pc.match_substring_regex(runs, f"^ ?[{letters}]+$" if letters else "^$")
        )
        joined_words = pc.binary_join(
            list_array(runs.filter(is_word), np.array([0, is_word.sum()])), "\n"
        )[0].as_py()
        words = pc.split_pattern(
            pa.array([joined_words.translate(self._spellings)]), "\n"
        ).flatten()
        non_words = pa.array(
            list(map(self._pre_tokenize, runs.filter(~is_word).to_pylist())),
            pa.list_(pa.string()),
        )
        pre_tokens = pa.concat_arrays(
            [list_array(words, np.arange(is_word.sum() + 1)), non_words]
        )
        return pre_tokens.take(
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )

    def _pre_tokenize(self, run: str) -> tuple[str, ...]:
        normalizer = self._normalizer
        pre_tokenizer = self._splitter
        pre_tokens = []
        for part in self._special_pattern.split(run):
            if part in self._special:
                pre_tokens.append(part)
            elif part:
                normalized = (
                    normalizer.normalize_str(part) if normalizer is not None else part
                )
                pre_tokens += (
                    [token for token, _ in pre_tokenizer.pre_tokenize_str(normalized)]
                    if pre_tokenizer is not None
                    else [normalized]
                )
        return tuple(pre_tokens)


def make_tokenizer_loader(path: str) -> Callable[[], SubwordTokenizer]:
    """Return a tokenizer loader cached per worker. The file is read on the driver, so executors do not need it."""
    return cache_per_worker(
        partial(SubwordTokenizer, Path(path).read_text(encoding="utf-8"))
    )
