"""A SentencePiece model represented as a max-plus lattice over the bytes of normalised text.

An encoding is the best path through the pieces that match the text. In a unigram model, a piece's weight is
its score. BPE scores are merge priorities and cannot be meaningfully summed. Instead, the BPE encoding is the
unique path on which every adjacent pair of pieces, encoded in isolation, gives the same pair (Berglund and van
der Merwe, "Formalizing BPE Tokenization", 2023). These transitions have weight 0 and all others minus infinity.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from spokehouse.llm.segments import (
    MemoizedArrayFunction,
    Segments,
    binary_array,
    byte_pairs,
    flat_bytes,
    positions_in_segment,
    slices_by_weight,
)

# Neither byte occurs in UTF-8, so no piece can span one.
_SEPARATOR, _ELLIPSIS = b"\xfe", b"\xff"
_SOLVE_BATCH_BYTES = 256 * 1024
_PAIR_CACHE_SLOTS = 2_097_143
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10


def read_model(content: bytes):
    """Parse a ``.model`` file, raising ValueError for models that the lattice cannot reproduce."""
    model = sentencepiece_model_pb2.ModelProto.FromString(content)
    if model.trainer_spec.model_type not in (
        model.trainer_spec.UNIGRAM,
        model.trainer_spec.BPE,
    ):
        raise ValueError("only unigram and BPE models are supported")
    if any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces):
        raise ValueError("models with user-defined or unused pieces are not supported")
    return model


class _Trie:
    """A vectorised byte trie that matches all pieces at all positions, one level at a time."""

    def __init__(self, ids: dict[bytes, int]):
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node_id for node_id, prefix in enumerate(prefixes)} | {b"": -1}
        self._steps = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._pieces = np.array([ids.get(prefix, -1) for prefix in prefixes])

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and piece id of every match. ``data`` must end with a separator."""
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        depth = 0
        matches = []
        while len(starts):
            nodes = self._steps.get_indexer(nodes * 256 + data[starts + depth])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            depth = depth + 1
            pieces = self._pieces[nodes]
            matches.append(np.stack([starts, pieces])[:, pieces >= 0])
        return tuple(np.concatenate(matches, axis=1))


class _MergeRule:
    """Scores BPE transitions by encoding each pair with the model, keeping results in a fixed-size cache."""

    def __init__(self, model):
        model_copy = type(model)()
        model_copy.CopyFrom(model)
        model_copy.normalizer_spec.add_dummy_prefix = (
            model_copy.normalizer_spec.remove_extra_whitespaces
        ) = False
        model_copy.normalizer_spec.precompiled_charsmap = b""
        self._processor = SentencePieceProcessor(
            model_proto=model_copy.SerializeToString()
        )
        self._spellings = [
            piece.piece if piece.type == piece.NORMAL else "" for piece in model.pieces
        ]
        self._pairs = np.full(_PAIR_CACHE_SLOTS, -1)
        self._allowed = np.zeros(_PAIR_CACHE_SLOTS, bool)

    def __call__(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        keys = previous * len(self._spellings) + current
        slots = keys % _PAIR_CACHE_SLOTS
        allowed = self._allowed[slots]
        is_cache_miss = self._pairs[slots] != keys
        if is_cache_miss.any():
            new_keys, inverse = np.unique(keys[is_cache_miss], return_inverse=True)
            is_valid = self._judge(
                [divmod(key, len(self._spellings)) for key in new_keys.tolist()]
            )
            (
                self._pairs[new_keys % _PAIR_CACHE_SLOTS],
                self._allowed[new_keys % _PAIR_CACHE_SLOTS],
            ) = (new_keys, is_valid)
            allowed[is_cache_miss] = is_valid[inverse]
        return np.where(allowed, 0.0, -np.inf)

    def _judge(self, pairs: list[tuple[int, int]]) -> np.ndarray:
        vocab = self._spellings
        encoded = self._processor.encode(
            [vocab[left] + vocab[right] for left, right in pairs], num_threads=1
        )
        expected = ([piece for piece in pair if vocab[piece]] for pair in pairs)
        return np.array(
            [ids == pieces for ids, pieces in zip(encoded, expected, strict=True)]
        )


class Lattice:
    """Computes Viterbi paths and transfer matrices. Each byte of an unknown character is one unknown-piece edge."""

    def __init__(self, content: bytes):
        model = read_model(content)
        vocab = list(enumerate(model.pieces))
        self._ids = {
            piece.piece.encode(): piece_id
            for piece_id, piece in vocab
            if piece.type == piece.NORMAL
        }
        self._unknown = next(
            piece_id for piece_id, piece in vocab if piece.type == piece.UNKNOWN
        )
        byte_ids = {
            int(piece.piece[1:-1], 16): piece_id
            for piece_id, piece in vocab
            if piece.type == piece.BYTE
        }
        self._fallback = np.array(
            [byte_ids.get(byte, self._unknown) for byte in range(256)]
        )
        self._lengths = np.ones(len(vocab), np.int64)
        self._lengths[list(self._ids.values())] = list(map(len, self._ids))
        self._reach = int(self._lengths.max())
        self._trie = _Trie(self._ids)
        # If two characters are never adjacent in any piece, every path splits between them.
        is_split_point = np.ones((256, 256), bool)
        is_split_point[:, 0x80:0xC0] = False
        self._separates = is_split_point.ravel()
        self._separates[
            byte_pairs(np.frombuffer(_SEPARATOR.join(self._ids), np.uint8))
        ] = False
        if model.trainer_spec.model_type == model.trainer_spec.BPE:
            self._weigh = _MergeRule(model)
        else:
            scores = np.array([piece.score for piece in model.pieces])
            scores[self._unknown] = scores.min() - _UNKNOWN_PENALTY
            self._weigh = lambda previous, current: scores[current]
        self._paths = MemoizedArrayFunction(self._best_paths)

    def encode(self, spans: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each span's offsets into them. Duplicate segments are encoded once."""
        segments = Segments.cut(spans, self._certain_cuts)
        return segments.concatenate(self._paths(segments.distinct), "<i4")

    def transfer(
        self, prefix: bytes, chunk: bytes, suffix: bytes
    ) -> tuple[np.ndarray, list[int]]:
        """Return a chunk's best path weight from each entry state to each exit state, and the exit offsets.

        A state is a piece that covers the last byte before a boundary; its offset is the number of bytes it
        extends past the boundary. ``prefix`` and ``suffix`` are the surrounding text. Weights are correct up
        to an additive constant, which does not affect the best path.
        """
        text = prefix + chunk + suffix
        entry_states = (
            self._states(text, len(prefix)) if prefix else [(self._unknown, 0)]
        )
        exit_states = (
            self._states(text, len(prefix) + len(chunk))
            if suffix
            else [(self._unknown, 1)]
        )
        trimmed = self._without_middle(chunk)
        exit_pieces, exit_offsets = np.array(exit_states).T
        rows = []
        for batch in slices_by_weight(
            np.full(len(entry_states), len(trimmed)), _SOLVE_BATCH_BYTES
        ):
            pieces, offsets = np.array(entry_states[batch]).T
            _, ends, scores, last_ids = self._forward(
                pa.array([trimmed[offset:] for offset in offsets]), pieces
            )
            pos = (ends[:, None] + exit_offsets - self._lengths[exit_pieces]).ravel()
            rows.append(
                (
                    scores[pos]
                    + self._weigh(last_ids[pos], np.tile(exit_pieces, len(ends)))
                ).reshape(len(ends), -1)
            )
        return np.concatenate(rows), exit_offsets.tolist() if suffix else [0]

    def _certain_cuts(self, data: np.ndarray) -> np.ndarray:
        return self._separates[byte_pairs(data)]

    def _states(self, text: bytes, boundary: int) -> list[tuple[int, int]]:
        """Return (piece id, bytes past the boundary) for each piece that can cover the byte before ``boundary``."""
        low = max(boundary - self._reach, 0)
        starts, pieces = self._trie.matches(
            np.frombuffer(text[low : boundary + self._reach] + _SEPARATOR, np.uint8)
        )
        offsets = low + starts + self._lengths[pieces] - boundary
        at_boundary = (low + starts < boundary) & (offsets >= 0)
        last_char = (
            text[max(boundary - 4, 0) : boundary].decode(errors="ignore")[-1].encode()
        )
        unknown_states = [] if last_char in self._ids else [(self._unknown, 0)]
        return (
            sorted(
                zip(
                    pieces[at_boundary].tolist(),
                    offsets[at_boundary].tolist(),
                    strict=True,
                )
            )
            + unknown_states
        )

    def _without_middle(self, chunk: bytes) -> bytes:
        """Elide the bytes between the first and last guaranteed splits, which add the same weight to every path."""
        splits = (
            np.flatnonzero(self._certain_cuts(np.frombuffer(chunk, np.uint8))[1:]) + 1
        )
        return (
            chunk[: splits[0]] + _ELLIPSIS + chunk[splits[-1] :]
            if len(splits)
            else chunk
        )

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, pieces = self._trie.matches(data)
        char_indices = np.cumsum(data & 0xC0 != 0x80)
        is_known = np.zeros(char_indices[-1] + 1, bool)
        is_known[
            char_indices[
                starts[
                    char_indices[starts]
                    == char_indices[starts + self._lengths[pieces] - 1]
                ]
            ]
        ] = True
        unknown_starts = np.flatnonzero(
            ~is_known[char_indices] & (data != _SEPARATOR[0])
        )
        return np.append(starts, unknown_starts), np.append(
            pieces, np.full(len(unknown_starts), self._unknown)
        )

    def _forward(
        self, spans: pa.Array, previous: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Run the Viterbi forward pass over all spans at once.

        Returns the spans' bytes and end offsets, and the best score and last piece id at each position.
        """
        data, bounds = flat_bytes(spans)
        data = np.insert(data, bounds[1:], _SEPARATOR[0])
        bounds = bounds + np.arange(len(bounds))
        scores = np.full(len(data), -np.inf)
        last_ids = np.full(len(data), self._unknown)
        scores[bounds[:-1]], last_ids[bounds[:-1]] = 0, previous
        starts, pieces = self._edges(data)
        positions = positions_in_segment(np.diff(bounds))[starts]
        order = np.argsort(
            positions.astype(np.min_scalar_type(positions.max(initial=0))),
            kind="stable",
        )
        for edges in np.split(order, np.flatnonzero(np.diff(positions[order])) + 1):
            sources, current = starts[edges], pieces[edges]
            targets = sources + self._lengths[current]
            candidate_scores = scores[sources] + self._weigh(last_ids[sources], current)
            improved = np.flatnonzero(candidate_scores > scores[targets])
            scores[targets[improved]], last_ids[targets[improved]] = (
                candidate_scores[improved],
                current[improved],
            )
        return data, bounds[1:] - 1, scores, last_ids

    def _best_paths(self, spans: pa.Array) -> pa.BinaryArray:
        batches = slices_by_weight(
            pc.binary_length(spans).to_numpy(), _SOLVE_BATCH_BYTES
        )
        return pa.chunked_array(
            [self._backtrace(spans[batch]) for batch in batches], pa.binary()
        ).combine_chunks()

    def _backtrace(self, spans: pa.Array) -> pa.BinaryArray:
        data, ends, _, last_ids = self._forward(spans, self._unknown)
        on_path = np.zeros(len(data), bool)
        pos = ends
        starts = np.append(0, ends[:-1] + 1)
        while len(pos):
            on_path[pos] = True
            pos = pos - self._lengths[last_ids[pos]]
            pos, starts = pos[pos > starts], starts[pos > starts]
        path = np.flatnonzero(on_path)
        ids = np.where(
            last_ids[path] == self._unknown,
            self._fallback[data[path - 1]],
            last_ids[path],
        )
        return binary_array(
            ids.astype("<i4"), np.append(0, np.searchsorted(path, ends, "right"))
        )
