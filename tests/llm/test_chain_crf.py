"""Tests for the linear-chain CRF against brute-force enumeration of all label sequences."""

from itertools import pairwise, product

import numpy as np
import pytest

from marketlens.llm.chain_crf import UNLABELLED, LinearChainCrf, maximize_likelihood


def score_all_paths(model, features):
    emissions = features @ model.weights
    return {
        path: emissions @ path
        + sum(model.transitions[transition] for transition in pairwise(path))
        for path in product((0, 1), repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force_decoding(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([7, 0, 1, 4])
    model = LinearChainCrf(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    features = rng.normal(size=(lengths.sum(), 3))
    scores = [
        score_all_paths(model, sequence)
        for sequence in np.split(features, np.cumsum(lengths)[:-1])
    ]
    expected = [
        label
        for path_scores in scores
        for label in max(path_scores, key=path_scores.get)
    ]
    assert model.decode(features, lengths).tolist() == expected


def test_fit_maximizes_likelihood_of_partially_labelled_sequences():
    rng = np.random.default_rng(0)
    lengths = np.array([6, 1, 5, 3, 6])
    features = rng.normal(size=(lengths.sum(), 2))
    prior = np.array([0.5, 0.0])
    labels = np.where(rng.random(len(features)) < 0.3, UNLABELLED, features[:, 0] > 0)

    def objective(parameters):
        model = LinearChainCrf(parameters[:2], parameters[2:].reshape(2, 2))
        total = -np.sum((parameters - np.append(prior, np.zeros(4))) ** 2) / 2
        for indices in np.split(np.arange(len(labels)), np.cumsum(lengths)[:-1]):
            scores = score_all_paths(model, features[indices])
            consistent_scores = [
                s for path, s in scores.items() if (labels[indices] + path != 1).all()
            ]
            total += np.logaddexp.reduce(consistent_scores) - np.logaddexp.reduce(
                list(scores.values())
            )
        return total

    fitted = maximize_likelihood((features, labels, lengths), prior, l2=1.0)
    optimum = np.append(fitted.weights, fitted.transitions)
    perturbations = 0.03 * np.vstack([np.eye(6), -np.eye(6)])
    assert all(
        objective(optimum) > objective(optimum + delta) for delta in perturbations
    )
