"""Generative model of a latent label and labelling functions (LFs) that fire or abstain (Ratner et al., NIPS 2016).

To avoid double-counting correlated LFs, each one depends on the label and on one parent LF, following the maximum
spanning tree of conditional mutual information (Friedman, Geiger and Goldszmidt, Machine Learning 1997). The model
is fitted by expectation maximisation on the document count per vote pattern, which is a sufficient statistic for a
corpus of any size.
"""

from dataclasses import dataclass

import numpy as np

MAX_LABELING_FUNCTIONS = 18
MAX_ITERATIONS = 1000
TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``firing[label, lf, parent fired]`` is the probability that an LF fires. The tree's root is its own parent.
    ``accuracies`` holds each LF's probability of being correct when it fires, and ``correlations`` the pairwise mutual
    information of the LFs given the label.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each vote pattern, where bit ``i`` is set if LF ``i`` fired."""
        votes = _bits(patterns, len(self.parents))
        fire_probs = self.firing[
            :, np.arange(len(self.parents)), _get_parent_votes(votes, self.parents)
        ]
        log_likelihood = np.log(np.where(votes, fire_probs, 1 - fire_probs)).sum(axis=2)
        return sigmoid(
            log_likelihood[1]
            - log_likelihood[0]
            + np.log(self.prior / (1 - self.prior))
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_label_model(
    patterns: np.ndarray,
    known_labels: np.ndarray,
    counts: np.ndarray,
    lf_labels: np.ndarray,
) -> LabelModel:
    """Fit the model to document ``counts`` grouped by vote pattern and known label.

    ``known_labels`` is NaN for unlabelled documents, which may be most or all of them. ``lf_labels`` is the label that
    each LF votes for. EM is initialised from the majority vote.
    """
    votes = _bits(patterns, len(lf_labels))
    posterior = sigmoid(2.0 * (votes @ (2 * lf_labels - 1)) - 1)
    for _ in range(MAX_ITERATIONS):
        soft_labels = np.where(np.isnan(known_labels), posterior, known_labels)
        model = _m_step(
            votes,
            np.array([counts * (1 - soft_labels), counts * soft_labels]),
            lf_labels,
        )
        posterior, prev_posterior = model.posterior(patterns), posterior
        if counts @ np.abs(posterior - prev_posterior) <= TOLERANCE * counts.sum():
            break
    return model


def _bits(patterns: np.ndarray, num_lfs: int) -> np.ndarray:
    return patterns.astype(np.int64)[:, None] >> np.arange(num_lfs) & 1


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents != np.arange(len(parents)))


def _m_step(
    votes: np.ndarray, expected_counts: np.ndarray, lf_labels: np.ndarray
) -> LabelModel:
    """Estimate the model from ``expected_counts[label]``, the expected documents per pattern with that label.

    A pseudocount of one smooths each probability towards the LF's overall firing rate, so an LF that never fires in
    the training data carries no evidence.
    """
    correlations = sum(
        _mutual_information(votes, counts) * counts.sum() for counts in expected_counts
    ) / max(expected_counts.sum(), 1)
    parents = _maximum_spanning_tree(correlations)
    parent_state = np.stack(
        [1 - _get_parent_votes(votes, parents), _get_parent_votes(votes, parents)],
        axis=2,
    )
    fire_counts = expected_counts @ votes
    base_rates = (fire_counts.sum(axis=0) + 0.5) / (expected_counts.sum() + 1)
    state_counts, state_fire_counts = (
        np.tensordot(expected_counts, mask, 1)
        for mask in (parent_state, parent_state * votes[:, :, None])
    )
    fire_probs = np.where(
        fire_counts.any(axis=0)[:, None],
        (state_fire_counts + base_rates[:, None]) / (state_counts + 1),
        base_rates[:, None],
    )
    accuracies = (fire_counts[lf_labels, np.arange(len(lf_labels))] + 0.5) / (
        fire_counts.sum(axis=0) + 1
    )
    return LabelModel(
        (expected_counts[1].sum() + 0.1) / (expected_counts.sum() + 1),
        parents,
        fire_probs,
        accuracies,
        correlations,
    )


def _mutual_information(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    probs = counts / max(counts.sum(), 1e-12)
    mutual_info = 0.0
    for x in (votes, 1 - votes):
        for y in (votes, 1 - votes):
            joint = (x.T * probs) @ y
            mutual_info += joint * np.log(
                (joint + 1e-12) / (np.outer(probs @ x, probs @ y) + 1e-12)
            )
    return mutual_info


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), np.int64)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        parent, node = divmod(
            np.where(np.outer(in_tree, ~in_tree), weights, -np.inf).argmax(),
            len(weights),
        )
        parents[node], in_tree[node] = parent, True
    return parents
