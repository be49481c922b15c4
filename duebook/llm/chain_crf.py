"""Batched forward-backward inference for a linear-chain conditional random field (CRF).

Sequences are sorted by descending length and packed in time-major order. Each time step is then a
contiguous block, and the sequences still active form a prefix of the previous block.

The longest sequence determines the number of steps, so long sequences are split into chunks.
Transfer matrices give the exact boundary messages, after which chunks are processed independently.
"""

from typing import NamedTuple

import numpy as np

from duebook.llm.arrays import lengths_to_offsets, parent_indices, places

PIECE_ITEMS = 512

# Transfer matrix cost is cubic in the number of labels. Above this, it is cheaper not to chunk.
_MAX_TRANSFER_LABELS = 48


class Posterior(NamedTuple):
    """Per-item label marginals and expected transition counts."""

    labels: np.ndarray
    transitions: np.ndarray


def _batched_forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the posterior from positive `emissions[item, label]` and `transitions[from, to]`."""
    rank = np.argsort(np.argsort(-np.diff(offsets), kind="stable"))
    step = places(offsets)
    block_starts = lengths_to_offsets(np.bincount(step))
    packed_idx = block_starts[step] + rank[parent_indices(offsets)]
    later_steps = range(1, len(block_starts) - 1)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        prev_start, start, end = block_starts[step - 1 : step + 2].tolist()
        return slice(prev_start, prev_start + end - start), slice(start, end)

    packed_emissions = np.empty_like(emissions)
    packed_emissions[packed_idx] = emissions
    ones = np.ones((emissions.shape[1], 1), emissions.dtype)

    # Normalise each message to sum to one, to avoid underflow or overflow on long sequences.
    forward = packed_emissions.copy()
    scale = packed_emissions @ ones
    forward /= scale
    for prev, curr in map(get_step_slices, later_steps):
        message = forward[prev] @ transitions * packed_emissions[curr]
        scale[curr] = message @ ones
        forward[curr] = message / scale[curr]

    packed_emissions /= scale
    backward = np.ones_like(emissions)
    pair_counts = np.zeros_like(transitions)
    for prev, curr in map(get_step_slices, reversed(later_steps)):
        message = packed_emissions[curr] * backward[curr]
        backward[prev] = message @ transitions.T
        pair_counts += forward[prev].T @ message
    forward *= backward
    return Posterior(forward[packed_idx], pair_counts * transitions)


def _transfer_matrices(
    emissions: np.ndarray, starts: np.ndarray, ends: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each chunk's total path weight by first and last label, up to a scale factor."""
    transfers = np.eye(len(transitions)) * emissions[starts, None]
    for step in range(1, (ends - starts).max()):
        active = np.flatnonzero(starts + step < ends)
        extended = (
            transfers[active] @ transitions * emissions[starts[active] + step, None]
        )
        transfers[active] = extended / extended.sum(axis=(1, 2), keepdims=True)
    return transfers


def _propagate_boundary_messages(
    emissions: np.ndarray,
    offsets: np.ndarray,
    is_continuation: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Multiply the messages at each chunk boundary into the adjacent `emissions`, in place.

    `is_continuation` marks chunks that continue a sequence. Returns the expected transition counts
    at the boundaries.
    """
    split_chunks = np.flatnonzero(is_continuation | np.roll(is_continuation, -1))
    starts = offsets[split_chunks]
    boundaries = np.flatnonzero(is_continuation[split_chunks])
    transfers = _transfer_matrices(
        emissions, starts, offsets[split_chunks + 1], transitions
    )
    forward_messages, backward_messages = np.ones(
        (2, len(split_chunks), len(transitions))
    )
    alphas = {}
    pair_counts = np.zeros_like(transitions)
    for chunk in boundaries:
        alpha = forward_messages[chunk - 1] @ transfers[chunk - 1]
        alphas[chunk] = alpha / alpha.sum()
        forward_messages[chunk] = alphas[chunk] @ transitions
    for chunk in boundaries[::-1]:
        suffix_weights = transfers[chunk] @ backward_messages[chunk]
        backward_messages[chunk - 1] = (
            transitions @ suffix_weights / suffix_weights.sum()
        )
        joint = np.outer(alphas[chunk], suffix_weights) * transitions
        pair_counts += joint / joint.sum()
    emissions[starts[boundaries]] *= forward_messages[boundaries]
    emissions[starts[boundaries] - 1] *= backward_messages[boundaries - 1]
    return pair_counts


def forward_backward(
    scores: np.ndarray,
    offsets: np.ndarray,
    log_transitions: np.ndarray,
    chunk_size: int = PIECE_ITEMS,
) -> Posterior:
    """Compute the posterior from log `scores[item, label]` and `log_transitions[from, to]`."""
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    transitions = np.exp(log_transitions - log_transitions.max()).astype(scores.dtype)
    if (
        np.diff(offsets).max(initial=0) <= chunk_size
        or len(transitions) > _MAX_TRANSFER_LABELS
    ):
        return _batched_forward_backward(emissions, offsets, transitions)
    step = places(offsets)
    starts = np.flatnonzero(step % chunk_size == 0)
    chunk_offsets = np.append(starts, len(step))
    boundary_counts = _propagate_boundary_messages(
        emissions, chunk_offsets, step[starts] > 0, transitions.astype(np.float64)
    )
    marginals, interior_counts = _batched_forward_backward(
        emissions, chunk_offsets, transitions
    )
    return Posterior(marginals, interior_counts + boundary_counts)
