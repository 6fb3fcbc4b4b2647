import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm import golomb
from spokehouse.llm.corpus import deduplicate_by_doc_id
from spokehouse.llm.segments import Segments, slices_by_weight, split_runs, split_words
from tests.llm.texts import documents
from tests.support import assert_rows

TEXT_LISTS = st.lists(st.text("ab. \t\n\x0bé\u00a0\u2003中"))
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


def segments_to_lists(segments: Segments) -> list[list[str]]:
    values = segments.distinct.take(segments.codes).to_pylist()
    return [
        values[start:stop]
        for start, stop in zip(segments.bounds, segments.bounds[1:], strict=False)
    ]


@HYPOTHESIS_SETTINGS
@given(TEXT_LISTS)
def test_split_words_splits_on_ascii_whitespace(texts):
    actual = segments_to_lists(split_words(pa.array(["skipped", *texts])[1:]))
    assert actual == [re.findall(r"[^ \t-\r]+", text) for text in texts]


@HYPOTHESIS_SETTINGS
@given(TEXT_LISTS)
def test_split_runs_is_lossless_and_keeps_whitespace_intact(texts):
    actual = segments_to_lists(split_runs(pa.array(["skipped", *texts])[1:]))
    assert ["".join(runs) for runs in actual] == texts
    assert not any(run[-1].isspace() for runs in actual for run in runs[:-1])


def test_slices_respect_weight_limit_and_isolate_oversized_items():
    slices = slices_by_weight(np.array([2, 2, 9, 0, 4, 1]), 4)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)))
def test_golomb_coding_round_trips(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_coding_overhead_is_under_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(10_000 << 10, size=10_000))
    assert 8 * len(golomb.encode(values)) < 12 * len(values)


def test_deduplication_drops_null_ids_and_keeps_max_text_per_id(spark):
    df = documents(
        spark,
        [
            (None, "a"),
            (1, "b"),
            (1, "b"),
            (2, None),
            (2, "c"),
            (3, None),
            (3, None),
            (4, "d"),
        ],
    )
    assert deduplicate_by_doc_id(df).columns == df.columns
    assert_rows(
        deduplicate_by_doc_id(df).select("doc_id", "text"),
        [(1, "b"), (2, "c"), (3, None), (4, "d")],
    )
