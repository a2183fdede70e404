"""A linear-chain conditional random field over hashed features, vectorized across sequences."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from quayside.llm import arrays

N_FEATURES = 1 << 17
LEARNING_RATE = 0.1
TRANSITION_RATE = 0.5
# Tokens times labels per forward-backward pass. Bounds the working memory.
CELLS_PER_PASS = 1 << 21
MARGINS_PER_SEGMENT = 4


@dataclass(frozen=True)
class Sequences:
    """A batch of token sequences. Each token is a word id, and word ``holders[i]`` has feature ``features[i]``."""

    tokens: np.ndarray
    offsets: np.ndarray
    holders: np.ndarray
    features: np.ndarray


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transition_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token label marginals and expected transition counts.

    ``emissions`` has a positive factor per token and label, and ``transition_factors`` one per label pair.
    Tokens are packed time-major, longest sequence first, so each time step is one contiguous slice.
    """
    lengths = np.diff(offsets)
    rows = arrays.offsets_to_row_indices(offsets)
    positions = np.arange(len(rows)) - offsets[rows]
    step_offsets = arrays.lengths_to_offsets(np.bincount(positions))
    packed_indices = (
        step_offsets[positions] + np.argsort(np.argsort(-lengths, kind="stable"))[rows]
    )
    forward = np.empty_like(emissions)
    forward[packed_indices] = emissions
    backward = forward.copy()
    ones = np.ones_like(transition_factors)

    step_offsets, time_steps = step_offsets.tolist(), range(1, len(step_offsets) - 1)
    for step in time_steps:
        prev_start, start, end = step_offsets[step - 1 : step + 2]
        prev_forward = forward[prev_start : prev_start + end - start]
        forward[start:end] *= prev_forward.dot(transition_factors) / prev_forward.dot(
            ones
        )
    for step in reversed(time_steps):
        prev_start, start, end = step_offsets[step - 1 : step + 2]
        next_backward = backward[start:end]
        backward[prev_start : prev_start + end - start] *= next_backward.dot(
            transition_factors.T
        ) / next_backward.dot(ones)

    forward = forward.take(packed_indices, axis=0)
    backward = backward.take(packed_indices, axis=0)
    next_indices = np.flatnonzero(positions)
    prev_forward = forward.take(next_indices - 1, axis=0)
    next_backward = backward.take(next_indices, axis=0)
    expected_counts = transition_factors * prev_forward.T.dot(
        next_backward / (prev_forward.dot(transition_factors) * next_backward).dot(ones)
    )
    return _normalise_rows(forward / emissions * backward), expected_counts


def compute_mixing_distance(transitions: np.ndarray) -> int:
    """Return the distance beyond which tokens affect each other's probabilities by less than rounding error.

    By Birkhoff's theorem, each step contracts the projective distance between any two messages by a
    factor of ``tanh(weight_range / 2)``, regardless of the tokens. After one step it is at most ``2 * weight_range``.
    """
    weight_range = max(float(np.ptp(transitions)), 1.0)
    return 1 + math.ceil(
        math.log(2 * weight_range / np.finfo(float).eps)
        / (2 * math.atanh(math.exp(-weight_range)))
    )


class LinearChainCRF:
    """A CRF with per-label feature weights and label-to-label transition weights."""

    def __init__(self, n_labels: int) -> None:
        self.weights = np.zeros((n_labels, N_FEATURES), np.float32)
        self.transitions = np.zeros((n_labels, n_labels))

    def infer(self, batch: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Run ``forward_backward`` on the batch with this model's weights."""
        return forward_backward(
            self._odds(batch).take(batch.tokens, axis=0),
            batch.offsets,
            np.exp(self.transitions),
        )

    def probabilities(
        self, batch: Sequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row index and label probabilities of every token, in order and in bounded chunks.

        Long sequences are split into segments. Each includes ``compute_mixing_distance`` tokens of context
        on either side, so its probabilities match those from ``infer``.
        """
        emissions = self._odds(batch)
        transition_factors = np.exp(self.transitions)
        margin = compute_mixing_distance(self.transitions)
        segment_size = MARGINS_PER_SEGMENT * margin
        segment_offsets = arrays.lengths_to_offsets(
            (np.diff(batch.offsets) + segment_size - 1) // segment_size
        )
        rows = arrays.offsets_to_row_indices(segment_offsets)
        starts = (
            batch.offsets[rows]
            + (np.arange(len(rows)) - segment_offsets[rows]) * segment_size
        )
        left_context = np.minimum(starts - batch.offsets[rows], margin)
        remaining = batch.offsets[rows + 1] - starts
        lengths = np.minimum(remaining, segment_size)
        window_sizes = left_context + np.minimum(remaining, segment_size + margin)
        for chunk in arrays.slices_by_size(
            arrays.lengths_to_offsets(window_sizes),
            CELLS_PER_PASS // len(transition_factors),
        ):
            tokens = batch.tokens[
                arrays.expand_ranges(
                    starts[chunk] - left_context[chunk], window_sizes[chunk]
                )
            ]
            offsets = arrays.lengths_to_offsets(window_sizes[chunk])
            marginals = forward_backward(
                emissions.take(tokens, axis=0), offsets, transition_factors
            )[0]
            output_indices = arrays.expand_ranges(
                offsets[:-1] + left_context[chunk], lengths[chunk]
            )
            yield np.repeat(rows[chunk], lengths[chunk]), marginals.take(
                output_indices, axis=0
            )

    def fit(self, batches: Iterable[tuple[Sequences, np.ndarray]]) -> None:
        """Train on the conditional likelihood of the labels, taking one AdaGrad step per batch."""
        weight_grad_sq = np.ones_like(self.weights)
        transition_grad_sq = np.ones_like(self.transitions)
        for batch, labels in batches:
            probabilities, expected_counts = self.infer(batch)
            errors = np.eye(len(expected_counts))[labels] - probabilities
            word_errors = [np.bincount(batch.tokens, column) for column in errors.T]
            gradient = np.stack(
                [
                    np.bincount(batch.features, row[batch.holders], N_FEATURES)
                    for row in word_errors
                ]
            )
            weight_grad_sq += gradient**2
            self.weights += LEARNING_RATE * gradient / np.sqrt(weight_grad_sq)

            next_indices = np.flatnonzero(
                ~arrays.run_start_mask(arrays.offsets_to_row_indices(batch.offsets))
            )
            gradient = -expected_counts
            np.add.at(gradient, (labels[next_indices - 1], labels[next_indices]), 1)
            transition_grad_sq += gradient**2
            self.transitions += TRANSITION_RATE * gradient / np.sqrt(transition_grad_sq)

    def _odds(self, batch: Sequences) -> np.ndarray:
        scores = np.stack(
            [np.bincount(batch.holders, row[batch.features]) for row in self.weights]
        )
        # Clip scores so that no label underflows to zero probability, even for long, highly predictive words.
        return np.exp(np.maximum(scores - scores.max(axis=0), -100)).T.copy()
