"""Test CRF inference against brute-force enumeration of all label sequences."""

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm import crf
from touchline.llm.arrays import lengths_to_offsets

NUM_LABELS = 3


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=5), st.integers(0, 1000))
def test_marginals_and_best_labels_match_brute_force(lengths, seed):
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets(np.array(lengths))
    model = crf.Crf(
        np.zeros((NUM_LABELS, 1)), 2 * rng.normal(size=(NUM_LABELS, NUM_LABELS))
    )
    emissions = 3 * rng.normal(size=(NUM_LABELS, offsets[-1]))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((NUM_LABELS, NUM_LABELS))
    best_labels = []
    for start, end in pairwise(offsets):
        tokens, paths = range(start, end), list(
            product(range(NUM_LABELS), repeat=end - start)
        )
        emission_scores = [
            sum(emissions[pair] for pair in zip(path, tokens)) for path in paths
        ]
        weights = np.exp(
            np.add(
                emission_scores,
                [
                    sum(model.transitions[transition] for transition in pairwise(path))
                    for path in paths
                ],
            )
        )
        best_labels += paths[weights.argmax()]
        for path, probability in zip(paths, weights / weights.sum()):
            for pair in zip(path, tokens):
                marginals[pair] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual_marginals, actual_transition_counts = model.marginals(emissions, offsets)
    assert actual_marginals == pytest.approx(
        marginals
    ) and actual_transition_counts == pytest.approx(transition_counts)
    assert model.best_labels(emissions, offsets).tolist() == best_labels


def test_learns_transitions_when_features_are_uninformative():
    positions = np.tile(np.arange(9), 10)
    batch = crf.TrainingBatch(
        [crf.hash_feature(0, positions == 0)],
        np.arange(0, 91, 9),
        positions % NUM_LABELS,
    )
    model = crf.fit([batch], NUM_LABELS, epochs=60)
    assert (
        model.best_labels(model.emissions(batch.features, 90), batch.bounds)
        == batch.labels
    ).all()
