"""Batched forward-backward algorithm for a linear-chain conditional random field."""

from functools import reduce
from itertools import pairwise

import numpy as np

from spokehouse.llm.segments import segment_offsets, positions_in_segment


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts over all sequences.

    ``emissions`` has one row of log-potentials per position of the concatenated sequences, whose sizes are given
    by ``lengths``. Sequences are packed by time step, longest first, so each step is one matrix product.
    """
    positions = positions_in_segment(lengths)
    step_offsets = segment_offsets(np.bincount(positions, minlength=1))
    packed_indices = step_offsets[positions] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    potentials = np.empty(emissions.shape)
    potentials[packed_indices] = np.exp(
        emissions - reduce(np.maximum, emissions.T)[:, None]
    )
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones((len(transitions), 1))
    spans = list(pairwise(step_offsets.tolist()))
    step_pairs = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for (prev_start, _), (start, stop) in pairwise(spans)
    ]

    forward = potentials / potentials.dot(ones)
    for prev, curr in step_pairs:
        predicted = forward[prev].dot(exp_transitions)
        step_potentials = potentials[curr]
        # Rescale each position's potentials to avoid underflow and overflow in both passes.
        step_potentials /= (predicted * step_potentials).dot(ones)
        forward[curr] = predicted * step_potentials
    backward = np.ones_like(forward)
    weighted_backward = np.zeros_like(forward)
    for prev, curr in reversed(step_pairs):
        np.multiply(backward[curr], potentials[curr], out=weighted_backward[prev]).dot(
            exp_transitions.T, out=backward[prev]
        )
    return (forward * backward).take(packed_indices, axis=0), forward.T.dot(
        weighted_backward
    ) * exp_transitions
