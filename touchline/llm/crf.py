"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001) over hashed features.

Computation is vectorized across the sequences of a batch, so each time step is one array operation. Score arrays
have one row per label and one column per token.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import lengths_to_offsets, mix64, segment_ids, concat_ranges

SLOT_BITS = 18


class Feature(NamedTuple):
    """Weight indices for one feature type: one hash slot per token, or per entry of ``tokens`` if it is set."""

    slots: np.ndarray
    tokens: np.ndarray | None


class TrainingBatch(NamedTuple):
    """A batch of labelled sequences."""

    features: list[Feature]
    bounds: np.ndarray
    labels: np.ndarray


def hash_feature(
    feature_type: int, values: np.ndarray, tokens: np.ndarray | None = None
) -> Feature:
    """Hash integer ``values`` to slots, using a different hash function for each ``feature_type``."""
    multiplier = mix64(np.array([feature_type + 1])) | np.uint64(1)
    hashes = (values.astype(np.uint64, copy=False) + np.uint64(1)) * multiplier
    return Feature((hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64), tokens)


class _PackedSequences:
    """A time-major token layout, longest sequence first, so each time step aligns with a prefix of the previous one."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
        time_step = concat_ranges(0, lengths)
        step_offsets = lengths_to_offsets(np.bincount(time_step))
        self.place = step_offsets[time_step] + length_rank[segment_ids(offsets)]
        step_offsets = step_offsets.tolist()
        self.steps = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(step_offsets, step_offsets[1:], step_offsets[2:])
        ]

    def arranged(self, scores: np.ndarray) -> np.ndarray:
        token_idx = np.empty_like(self.place)
        token_idx[self.place] = np.arange(len(token_idx))
        return scores.take(token_idx, axis=1)


@dataclass(frozen=True)
class Crf:
    """A CRF model. ``weights`` has one row per label, and ``transitions[a, b]`` scores label ``b`` after ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[Feature], num_tokens: int) -> np.ndarray:
        """Compute the emission score of each label for each token."""
        scores = np.zeros((len(self.weights), num_tokens), np.float32)
        for slots, token_idx in features:
            for score, weights in zip(scores, self.weights):
                score += (
                    weights[slots]
                    if token_idx is None
                    else np.bincount(token_idx, weights[slots], num_tokens)
                )
        return scores

    def marginals(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label probabilities and expected transition counts with the forward-backward algorithm."""
        packed = _PackedSequences(offsets)
        exp_transitions = np.exp(self.transitions)
        exp_emissions = np.exp(
            packed.arranged(emissions - emissions.max(axis=0)), dtype=np.float64
        )
        forward = exp_emissions / exp_emissions.sum(axis=0)
        scale = np.ones(exp_emissions.shape[1])
        for prev, curr in packed.steps:
            unnormalized = (exp_transitions.T @ forward[:, prev]) * exp_emissions[
                :, curr
            ]
            scale[curr] = total = np.add.reduce(unnormalized)
            forward[:, curr] = unnormalized / total
        exp_emissions /= scale
        backward = np.ones_like(exp_emissions)
        pairwise_sums = np.zeros_like(exp_transitions)
        for prev, curr in reversed(packed.steps):
            weighted_backward = exp_emissions[:, curr] * backward[:, curr]
            backward[:, prev] = exp_transitions @ weighted_backward
            pairwise_sums += forward[:, prev] @ weighted_backward.T
        return (forward * backward).take(
            packed.place, axis=1
        ), pairwise_sums * exp_transitions

    def best_labels(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Decode the most likely labels for each sequence with the Viterbi algorithm."""
        packed = _PackedSequences(offsets)
        best_scores = packed.arranged(emissions).astype(np.float64)
        transitions = self.transitions[:, :, None]
        for prev, curr in packed.steps:
            best_scores[:, curr] += np.maximum.reduce(
                best_scores[:, None, prev] + transitions
            )
        labels = best_scores.argmax(axis=0)
        for prev, curr in reversed(packed.steps):
            labels[prev] = (
                best_scores[:, prev] + self.transitions.take(labels[curr], axis=1)
            ).argmax(axis=0)
        return labels[packed.place]


def fit(
    batches: Sequence[TrainingBatch],
    num_labels: int,
    epochs: int = 3,
    learning_rate: float = 0.2,
) -> Crf:
    """Train a CRF by maximizing the conditional likelihood with AdaGrad, taking one step per batch in each epoch."""
    model = Crf(
        np.zeros((num_labels, 1 << SLOT_BITS), np.float32),
        np.zeros((num_labels, num_labels)),
    )
    # Initialize the squared-gradient accumulators to 1 so that a feature seen only once does not take a full step.
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for batch in [*batches] * epochs:
        emission_grad, transition_grad = _log_likelihood_gradient(model, batch)
        slots = np.concatenate([slots for slots, _ in batch.features])
        all_tokens = np.arange(len(batch.labels))
        tokens = np.concatenate(
            [all_tokens if tokens is None else tokens for _, tokens in batch.features]
        )
        weight_grad = np.array(
            [np.bincount(slots, row[tokens], 1 << SLOT_BITS) for row in emission_grad],
            np.float32,
        )
        for params, accumulator, grad in (
            (model.weights, weight_accumulator, weight_grad),
            (model.transitions, transition_accumulator, transition_grad),
        ):
            accumulator += grad * grad
            params += learning_rate * grad / np.sqrt(accumulator)
    return model


def _log_likelihood_gradient(
    model: Crf, batch: TrainingBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood gradient: observed minus expected counts of labels and of transitions."""
    features, offsets, labels = batch
    label_residuals, transition_residuals = model.marginals(
        model.emissions(features, len(labels)), offsets
    )
    label_residuals[labels, np.arange(len(labels))] -= 1
    non_initial_idx = np.flatnonzero(concat_ranges(0, np.diff(offsets)))
    np.subtract.at(
        transition_residuals, (labels[non_initial_idx - 1], labels[non_initial_idx]), 1
    )
    return -label_residuals, -transition_residuals
