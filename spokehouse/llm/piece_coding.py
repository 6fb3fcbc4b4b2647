"""SentencePiece encoding using a max-plus parallel scan, and the corresponding decoding.

A long document is split into chunks at arbitrary character offsets. Each chunk yields a transfer matrix of
best path scores between the states at its two boundaries. Max-plus products are associative, so a tree
reduction finds the state at every boundary, after which each chunk is backtraced independently. Both
boundary states of a single-chunk document are already known, so it is backtraced without a shuffle.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    octet_length,
    sort_array,
    struct,
    substring,
)
from sentencepiece import SentencePieceProcessor

from spokehouse.llm.corpus import (
    TextSlices,
    map_batches,
    map_texts,
    deduplicate_by_doc_id,
    apply_arrow_kernel,
    cache_per_worker,
    sanitize_text,
)
from spokehouse.llm.lattice import Lattice, read_model
from spokehouse.llm.segments import (
    binary_array,
    segment_offsets,
    flat_bytes,
    list_array,
    positions_in_segment,
    struct_array,
)
from spokehouse.sources.scratch import stage

_SPACE_SYMBOL = "▁"


def encode_documents(
    documents: DataFrame,
    model_path: str,
    chunk_chars: int = 32_768,
    round_trip: bool = False,
) -> DataFrame:
    """Encode documents with a SentencePiece unigram or BPE model, returning ``doc_id`` and ``ids`` (no BOS/EOS).

    The token ids match SentencePiece's output for any ``chunk_chars``, except that ties between equally scored
    unigram paths may be broken differently. ``round_trip`` adds the ``decoded`` text in the same pass.

    Null or empty text yields no tokens. Null and duplicate document ids are handled by ``deduplicate_by_doc_id``.
    Other columns are ignored, and empty input yields an empty result.
    """
    content = Path(model_path).read_bytes()
    model = read_model(content)
    margin = max(
        len(piece.piece) for piece in model.pieces if piece.type == piece.NORMAL
    )
    if chunk_chars < 2 * margin:
        raise ValueError(
            f"chunks must have at least {2 * margin} characters, twice the longest piece"
        )
    texts = deduplicate_by_doc_id(documents.select("doc_id", "text")).select(
        "doc_id", sanitize_text().alias("text")
    )
    is_long = char_length("text") > chunk_chars
    schema = (
        "ids ARRAY<INT>, decoded STRING" if round_trip else "STRUCT<ids ARRAY<INT>>"
    )
    encoded = apply_arrow_kernel(
        col("text"), partial(_build_text_encoder, content, round_trip), schema
    )
    postprocessed = apply_arrow_kernel(
        col("ids"), partial(_build_postprocessor, content, round_trip), schema
    )
    long_docs = _encode_in_chunks(
        texts.where(is_long), content, chunk_chars, margin
    ).select("doc_id", postprocessed)
    return (
        texts.where(~is_long)
        .select("doc_id", encoded.alias("encoded"))
        .union(long_docs)
        .select("doc_id", "encoded.*")
    )


def decode_ids(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text, matching SentencePiece's output.

    A null array decodes to an empty string, control ids are skipped, and each invalid UTF-8 byte becomes
    U+FFFD. Null and out-of-range ids are treated as the unknown piece.
    """
    content = Path(model_path).read_bytes()
    return apply_arrow_kernel(
        coalesce(ids, array()).cast("array<int>"), lambda: _Decoder(content), "STRING"
    )


def _encode_in_chunks(
    texts: DataFrame, content: bytes, chunk_chars: int, margin: int
) -> DataFrame:
    key_cols = ["doc_id", "chunk"]
    chunk_schema = (
        "doc_id BIGINT, chunk BIGINT, before BINARY, body BINARY, after BINARY"
    )
    chunks = map_texts(
        texts,
        partial(_split_into_chunks, content=content, size=chunk_chars, margin=margin),
        chunk_schema,
    )
    schema = f"{chunk_schema}, matrix ARRAY<ARRAY<DOUBLE>>, overhangs ARRAY<BIGINT>"
    add_matrices = partial(
        _add_transfer_matrices, lattice=cache_per_worker(partial(Lattice, content))
    )
    chunks = stage(map_batches(chunks.repartition(*key_cols), add_matrices, schema))
    matrices_by_doc = chunks.select(*key_cols, "matrix", "overhangs").groupBy("doc_id")
    boundaries = matrices_by_doc.applyInArrow(
        _resolve_chunk_boundaries,
        "doc_id BIGINT, chunk BIGINT, skipped BIGINT, overhang BIGINT",
    )
    span_length = octet_length("body") + col("overhang") - col("skipped")
    span = substring(concat("body", "after"), col("skipped") + 1, span_length)
    ids = apply_arrow_kernel(span, partial(_build_span_encoder, content), "ARRAY<INT>")
    encoded_chunks = chunks.join(boundaries, key_cols).select(
        "doc_id", struct("chunk", ids.alias("ids")).alias("part")
    )
    return encoded_chunks.groupBy("doc_id").agg(
        flatten(sort_array(collect_list("part")).ids).alias("ids")
    )


def _split_into_chunks(
    slices: TextSlices, content: bytes, size: int, margin: int
) -> Iterator[dict]:
    normalize = SentencePieceProcessor(model_proto=content).normalize
    for doc_ids, texts in slices:
        for doc_id, text in zip(
            doc_ids, map(normalize, texts.to_pylist()), strict=True
        ):
            starts = range(0, max(len(text), 1), size)
            yield {
                "doc_id": np.full(len(starts), doc_id),
                "chunk": np.arange(len(starts)),
                "before": [
                    text[max(start - margin, 0) : start].encode() for start in starts
                ],
                "body": [text[start : start + size].encode() for start in starts],
                "after": [
                    text[start + size : start + size + margin].encode()
                    for start in starts
                ],
            }


def _add_transfer_matrices(
    batches: Iterator[pa.RecordBatch], lattice: Callable[[], Lattice]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (batch[name].to_pylist() for name in ("before", "body", "after"))
        matrices, overhangs = zip(*map(lattice().transfer, *texts), strict=True)
        with_matrices = batch.append_column(
            "matrix", pa.array([matrix.tolist() for matrix in matrices])
        )
        yield with_matrices.append_column("overhangs", pa.array(overhangs))


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the state at each matrix boundary along an optimal path that starts and ends in state 0.

    The up-sweep multiplies adjacent matrices level by level; the down-sweep recovers the state between each pair.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2], strict=False))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    outer_states = boundary_states(products + matrices[2 * len(pairs) :])
    states = []
    for i, (left, right) in enumerate(pairs):
        states += [
            outer_states[i],
            int(np.argmax(left[outer_states[i]] + right[:, outer_states[i + 1]])),
        ]
    return states + outer_states[len(pairs) :]


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Compute how many bytes each chunk of a document skips at its start and consumes from the next chunk."""
    chunks = chunks.sort_by("chunk")
    states = boundary_states([np.array(matrix.as_py()) for matrix in chunks["matrix"]])
    overhangs = [
        candidates[state]
        for candidates, state in zip(
            chunks["overhangs"].to_pylist(), states[1:], strict=True
        )
    ]
    boundaries = {"skipped": [0, *overhangs[:-1]], "overhang": overhangs}
    return pa.table({"doc_id": chunks["doc_id"], "chunk": chunks["chunk"]} | boundaries)


def _build_span_encoder(content: bytes):
    lattice = Lattice(content)
    return lambda spans: list_array(*lattice.encode(spans))


def _build_postprocessor(content: bytes, round_trip: bool):
    """Build a kernel that collapses consecutive unknown ids in a complete document and optionally decodes it."""
    unk_id = read_model(content).trainer_spec.unk_id
    decode = _Decoder(content)

    def postprocess(id_lists: pa.ListArray) -> pa.StructArray:
        ids = id_lists.flatten().to_numpy()
        lengths = id_lists.value_lengths().to_numpy()
        if unk_id in ids:
            keep_mask = (
                (ids != unk_id)
                | (np.roll(ids, 1) != unk_id)
                | (positions_in_segment(lengths) == 0)
            )
            id_lists = list_array(
                ids[keep_mask], segment_offsets(keep_mask)[segment_offsets(lengths)]
            )
        return (
            struct_array(ids=id_lists, decoded=decode(id_lists))
            if round_trip
            else struct_array(ids=id_lists)
        )

    return postprocess


def _build_text_encoder(content: bytes, round_trip: bool):
    normalize = SentencePieceProcessor(model_proto=content).normalize
    encode = _build_span_encoder(content)
    postprocess = _build_postprocessor(content, round_trip)
    return lambda texts: postprocess(
        encode(
            pa.array([normalize(text) for text in texts.to_pylist()], pa.large_binary())
        )
    )


class _Decoder:
    def __init__(self, content: bytes):
        model = read_model(content)
        self._unknown = model.trainer_spec.unk_id
        inner_surfaces = [
            self._surface(piece, model, leading=False) for piece in model.pieces
        ]
        leading_surfaces = [
            self._surface(piece, model, leading=True) for piece in model.pieces
        ]
        self._surfaces = pa.array(inner_surfaces + leading_surfaces, pa.large_binary())
        # Pieces use their leading form up to and including the first one with a non-empty surface in this list.
        start_surfaces = (
            leading_surfaces
            if model.normalizer_spec.remove_extra_whitespaces
            else inner_surfaces
        )
        self._opens_text = np.array(list(map(bool, start_surfaces)))

    @staticmethod
    def _surface(piece, model, leading: bool) -> bytes:
        if piece.type == piece.BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        if piece.type != piece.NORMAL:
            return (
                model.trainer_spec.unk_surface.encode()
                if piece.type == piece.UNKNOWN
                else b""
            )
        strip_prefix = leading and (
            model.normalizer_spec.add_dummy_prefix
            or model.normalizer_spec.remove_extra_whitespaces
        )
        return (
            piece.piece.removeprefix(_SPACE_SYMBOL if strip_prefix else "")
            .replace(_SPACE_SYMBOL, " ")
            .encode()
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self._opens_text)
        lengths = id_lists.value_lengths().to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = segment_offsets(lengths)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        non_empty_counts = segment_offsets(self._opens_text[ids])
        is_leading = non_empty_counts[:-1] == np.repeat(
            non_empty_counts[offsets[:-1]], lengths
        )
        data, byte_offsets = flat_bytes(
            self._surfaces.take(ids + vocab_size * is_leading)
        )
        return pa.array(
            map(_decode_utf8, binary_array(data, byte_offsets[offsets]).to_pylist()),
            pa.string(),
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
