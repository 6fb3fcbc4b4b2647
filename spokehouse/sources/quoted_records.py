"""Reassemble CSV records with multiline quoted fields from lines read in parallel input splits.

A line starts a record if an even number of quotes precedes it in its file. Each split is scanned once, tracking
both possible initial quote states: outside and inside quotes. The per-split totals then determine the actual
state, so no task has to read more than a split, whereas Spark's ``multiLine`` option reads a whole file in one
task. Consecutive lines are grouped into bundles and concatenated locally; only lines at bundle boundaries are
shuffled.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_sort,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    inline,
    lit,
    nullifzero,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from spokehouse.functions.csv_fields import has_open_quote
from spokehouse.operators.in_tasks import register_package_for_pickling
from spokehouse.operators.lookups import Lookup
from spokehouse.sources.scratch import stage

_SPLIT_KEYS = ["uri", "split_start"]
_LINES_PER_BUNDLE = 128
# An unterminated quote consumes the rest of the file, which is emitted in rows of at most this many lines.
_MAX_RECORD_LINES = 100_000
# Running counters within a split: line count, count of lines with an unbalanced quote and, for each initial quote
# state, the count of matching records started and the position of the last record start (0 if none).
_COUNTER_FIELDS = (
    "lines",
    "toggles",
    "records_0",
    "records_1",
    "last_start_0",
    "last_start_1",
)
_COUNTER_TYPE = f"STRUCT<{', '.join(f'{name} BIGINT' for name in _COUNTER_FIELDS)}>"
_BUNDLE_SCHEMA = (
    "uri STRING, split_start BIGINT, texts ARRAY<STRING>, parities ARRAY<BIGINT>, kept ARRAY<BOOLEAN>, "
    f"before {_COUNTER_TYPE}, through {_COUNTER_TYPE}"
)


def join_quoted_lines(lines_df: DataFrame, predicate: Column) -> DataFrame:
    """Merge lines into one row per record. Only records whose first line matches ``predicate`` get a ``line_key``.

    ``uri``, ``split_start`` and ``line`` must come directly from a scan, which preserves line order within a split.
    ``line_key`` starts at 1 in each file. Reusing the result does not repeat the scan or any shuffle.
    """
    register_package_for_pickling()
    is_match = predicate.eqNullSafe(True).alias("is_kept")
    toggles_quote = has_open_quote(col("line")).alias("toggles")
    flagged_df = lines_df.select(*_SPLIT_KEYS, "line", is_match, toggles_quote)
    bundles_df = stage(
        flagged_df.mapInArrow(_bundle_split_lines, _BUNDLE_SCHEMA), compression="zstd"
    )
    indices = sequence(lit(0), size("texts") - 1)
    record_starts = F.filter(
        indices, lambda index: get("parities", index) == col("case")
    )
    resolved_df = (
        Lookup(stage(_compute_split_states(bundles_df)), _SPLIT_KEYS)
        .attach(bundles_df)
        .withColumn("starts", record_starts)
    )
    return _extract_inner_records(resolved_df).unionByName(
        stage(_assemble_boundary_records(resolved_df))
    )


def _counter_for_quote_state(counters_col: str, name: str) -> Column:
    return when(col("case") == 0, col(f"{counters_col}.{name}_0")).otherwise(
        col(f"{counters_col}.{name}_1")
    )


def _last_record_start(counters_col: str) -> Column:
    return col("lines_before") + nullifzero(
        _counter_for_quote_state(counters_col, "last_start")
    )


def _line_no(index: Column) -> Column:
    return col("lines_before") + col("before.lines") + index + 1


def _extract_inner_records(bundles_df: DataFrame) -> DataFrame:
    """Extract the records that are followed by another record start in the same bundle."""

    def is_match(span: Column) -> Column:
        return get("kept", span.first)

    def build_record(span: Column, rank: Column) -> Column:
        record_lines = transform(
            sequence(span.first, span.stop - 1), lambda index: get("texts", index)
        )
        return struct(
            (
                col("records_before")
                + _counter_for_quote_state("before", "records")
                + rank
                + 1
            ).alias("line_key"),
            array_join(record_lines, "\n").alias("line"),
            _line_no(span.first).alias("first_line"),
        )

    stops = F.slice("starts", 2, _LINES_PER_BUNDLE)
    spans = zip_with(
        "starts",
        stops,
        lambda start, stop: struct(start.alias("first"), stop.alias("stop")),
    )
    bundles_df = bundles_df.withColumn(
        "spans", F.filter(spans, lambda span: span.stop.isNotNull())
    )
    matched_records = transform(F.filter("spans", is_match), build_record)
    unmatched_records = transform(
        F.filter("spans", lambda span: ~is_match(span)),
        lambda span: build_record(span, lit(None)),
    )
    return bundles_df.select(
        *_SPLIT_KEYS, inline(concat(matched_records, unmatched_records))
    )


def _assemble_boundary_records(bundles_df: DataFrame) -> DataFrame:
    """Assemble the last record of each bundle, including its continuation lines from subsequent bundles."""

    def build_fragment(
        start: Column, stop: Column, counters_col: str, is_match: Column
    ) -> Column:
        return struct(
            (
                col("records_before")
                + _counter_for_quote_state(counters_col, "records")
            ).alias("line_key"),
            coalesce(_last_record_start(counters_col), "last_start_before").alias(
                "began"
            ),
            _line_no(start).alias("edge_line"),
            is_match.alias("is_kept"),
            F.slice("texts", start + 1, stop - start).alias("edge"),
        )

    bundle_size = size("texts")
    first_start, last_start = (
        coalesce(agg_func("starts"), bundle_size) for agg_func in (array_min, array_max)
    )
    head = build_fragment(lit(0), first_start, "before", lit(True))
    tail = build_fragment(last_start, bundle_size, "through", get("kept", last_start))
    record_text = array_join(
        array_sort(collect_list(struct("line_no", "line"))).line, "\n"
    )
    return (
        bundles_df.select(*_SPLIT_KEYS, inline(array(head, tail)))
        .select("*", posexplode("edge").alias("step", "line"))
        .withColumn("line_no", col("edge_line") + col("step"))
        .groupBy(
            "uri",
            "line_key",
            "began",
            expr(f"(line_no - began) div {_MAX_RECORD_LINES}"),
        )
        .agg(
            F.min("split_start").alias("split_start"),
            record_text.alias("line"),
            F.min("line_no").alias("first_line"),
            bool_and("is_kept").alias("is_kept"),
        )
        .select(
            *_SPLIT_KEYS,
            when(col("is_kept"), col("line_key")).alias("line_key"),
            "line",
            "first_line",
        )
    )


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Slice batches at split boundaries, yielding ``(split key, slice)`` pairs."""
    for batch in filter(len, batches):
        is_boundary = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _SPLIT_KEYS)
        )
        for start, stop in pairwise(
            [
                0,
                *np.flatnonzero(is_boundary.to_numpy(zero_copy_only=False)) + 1,
                len(batch),
            ]
        ):
            yield [batch[name][start].as_py() for name in _SPLIT_KEYS], batch[
                start:stop
            ]


def _bundle_split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group lines into bundles with per-split running counters, avoiding the shuffle a window function would need."""
    for _, split_batches in groupby(_slice_batches_by_split(batches), itemgetter(0)):
        running_totals = np.zeros(len(_COUNTER_FIELDS), np.int64)
        for _, batch in split_batches:
            toggles_quote, is_match = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("toggles", "is_kept")
            )
            positions = running_totals[0] + np.arange(1, len(batch) + 1)
            parities = (
                running_totals[1] + np.cumsum(toggles_quote) - toggles_quote
            ) % 2
            is_start = np.stack([parities == 0, parities == 1])
            updates = np.vstack(
                [
                    np.ones_like(positions),
                    toggles_quote,
                    is_start & is_match,
                    is_start * positions,
                ]
            )
            updates = np.column_stack([running_totals, updates])
            counters = np.vstack(
                [
                    np.cumsum(updates[:-2], axis=1),
                    np.maximum.accumulate(updates[-2:], axis=1),
                ]
            )
            running_totals = counters[:, -1]
            offsets = np.append(
                np.arange(0, len(batch), _LINES_PER_BUNDLE), len(batch)
            ).astype(np.int32)
            list_columns = {
                "texts": batch["line"],
                "parities": pa.array(parities),
                "kept": batch["is_kept"],
            }
            boundary_counters = {
                "before": counters[:, offsets[:-1]],
                "through": counters[:, offsets[1:]],
            }
            yield pa.record_batch(
                {name: batch[name].take(offsets[:-1]) for name in _SPLIT_KEYS}
                | {
                    name: pa.ListArray.from_arrays(offsets, values)
                    for name, values in list_columns.items()
                }
                | {
                    name: pa.StructArray.from_arrays(list(values), _COUNTER_FIELDS)
                    for name, values in boundary_counters.items()
                }
            )


def _compute_split_states(bundles_df: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``case``), line and record offsets, and last preceding record start."""
    preceding_window = (
        Window.partitionBy("uri")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_preceding(column: Column | str) -> Column:
        return zeroifnull(F.sum(column).over(preceding_window))

    return (
        bundles_df.groupBy(*_SPLIT_KEYS)
        .agg(
            struct(
                *(F.max(f"through.{name}").alias(name) for name in _COUNTER_FIELDS)
            ).alias("total")
        )
        .withColumns(
            {
                "case": sum_preceding("total.toggles") % 2,
                "lines_before": sum_preceding("total.lines"),
            }
        )
        .select(
            *_SPLIT_KEYS,
            "case",
            "lines_before",
            sum_preceding(_counter_for_quote_state("total", "records")).alias(
                "records_before"
            ),
            F.max(_last_record_start("total"))
            .over(preceding_window)
            .alias("last_start_before"),
        )
    )
