"""Dictionary-encoded text segments stored as flat arrays, so expensive work runs once per distinct segment."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_segment(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the lengths of consecutive segments."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight up to ``max_weight``. An oversized element gets its own slice."""
    offsets = segment_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array holding the raw bytes of each segment of a flat array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


@dataclass(frozen=True)
class Segments:
    """Dictionary-encoded segments, where text ``i`` consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(values: pa.Array, offsets: np.ndarray) -> "Segments":
        encoded = values.dictionary_encode()
        return Segments(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @staticmethod
    def of_lists(lists: pa.ListArray) -> "Segments":
        return Segments.of(
            lists.flatten(), segment_offsets(lists.value_lengths().to_numpy())
        )

    @staticmethod
    def cut(
        texts: pa.Array, find_starts: Callable[[np.ndarray], np.ndarray]
    ) -> "Segments":
        """Split texts losslessly. ``find_starts`` returns a mask of the bytes that start a segment."""
        data, text_offsets = flat_bytes(texts)
        is_boundary = np.append(find_starts(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Segments.of(
            binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)
        )
        return Segments(
            segments.distinct.cast(texts.type), segments.codes, segments.bounds
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return segment_ids(self.lengths)

    def spread(self, per_distinct: pa.Array | np.ndarray) -> np.ndarray:
        """Expand one value per distinct segment into one value per occurrence."""
        return np.asarray(per_distinct).take(self.codes, axis=0)

    def totals(self, per_segment: np.ndarray) -> np.ndarray:
        """Sum per-segment integers or booleans for each text."""
        return np.diff(segment_offsets(per_segment)[self.bounds])

    def where(self, distinct_mask: pa.Array | np.ndarray) -> "Segments":
        keep_mask = self.spread(distinct_mask)
        return Segments(
            self.distinct,
            self.codes[keep_mask],
            segment_offsets(keep_mask)[self.bounds],
        )

    def non_empty(self) -> "Segments":
        return self.where(pc.greater(pc.binary_length(self.distinct), 0))

    def refine(self, parts: "Segments") -> "Segments":
        """Replace each segment with its subsegments. ``parts`` has one entry per distinct segment."""
        return Segments(
            parts.distinct,
            *self.concatenate(
                binary_array(parts.codes.astype("i4"), parts.bounds), "i4"
            )
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, dictionary code and count for each distinct segment of each text."""
        pairs, counts = np.unique(self.owners << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def concatenate(
        self, per_distinct: pa.BinaryArray, dtype: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the packed values of all segments, returning the flat array and per-text offsets."""
        data, offsets = flat_bytes(
            per_distinct.cast(pa.large_binary()).take(self.codes)
        )
        return data.view(dtype), offsets[self.bounds] // np.dtype(dtype).itemsize


def split_words(texts: pa.Array) -> Segments:
    """Split texts into words on ASCII whitespace."""
    return Segments.of_lists(pc.ascii_split_whitespace(texts)).non_empty()


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each byte and its predecessor as an index into a flattened 256 x 256 lookup table."""
    pairs = data.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << 8
    return pairs


def _run_starts(data: np.ndarray) -> np.ndarray:
    boundary_table = np.zeros((256, 256), bool)
    boundary_table[0x21:, list(string.whitespace.encode())] = True
    boundary_table[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    is_start = boundary_table.ravel()[byte_pairs(data)]
    # Avoid splitting after non-ASCII whitespace, whose second-to-last UTF-8 byte is always one of the values below.
    after_multibyte = np.flatnonzero(is_start[2:] & (data[1:-1] >= 0x80))
    is_start[after_multibyte + 2] = ~np.isin(
        data[after_multibyte], [0x80, 0x81, 0x9A, 0xA0, 0xC2]
    )
    return is_start


def split_runs(texts: pa.Array) -> Segments:
    """Split texts losslessly where whitespace starts, and between an ASCII letter and sentence punctuation."""
    return Segments.cut(texts, _run_starts)


class MemoizedArrayFunction:
    """Memoize an element-wise Arrow array function, resetting the cache when it exceeds its memory budget."""

    _BUDGET_BYTES = 48 * 1024 * 1024

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._known: pa.RecordBatch | None = None

    def __call__(self, distinct_keys: pa.Array) -> pa.Array:
        if self._known is None or self._known.nbytes > self._BUDGET_BYTES:
            self._known = pa.record_batch(
                {"key": distinct_keys, "value": self._compute(distinct_keys)}
            )
            return self._known["value"]
        input_indices = pc.index_in(self._known["key"], distinct_keys)
        cache_indices = np.full(len(distinct_keys), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = distinct_keys.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_batches(
            [
                self._known,
                pa.record_batch({"key": misses, "value": self._compute(misses)}),
            ]
        )
        return self._known["value"].take(cache_indices)
