"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Each step in a sequence has named features, which contribute to the emission score of its label, and a link
type, which selects the transition matrix used between the previous step and this one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_ZERO_TRANSITIONS = [[0.0, 0.0], [0.0, 0.0]]


class SequenceStep(NamedTuple):
    """The features and link type at one position in a sequence."""

    features: Sequence[str]
    link: str


class ChainCrf(NamedTuple):
    """A fitted CRF. ``weights`` score label 1; ``transitions[link][previous][current]`` scores a label pair."""

    weights: dict[str, float]
    transitions: dict[str, list[list[float]]]

    def decode(self, steps: Sequence[SequenceStep]) -> list[int]:
        """Return the most likely labels using Viterbi. The start label is 0; unknown features have weight 0."""
        best_scores, backpointers = (0.0, float("-inf")), []
        for features, link in steps:
            from_0, from_1 = self.transitions.get(link, _ZERO_TRANSITIONS)
            path_scores = [
                (best_scores[0] + from_0[label], best_scores[1] + from_1[label])
                for label in (0, 1)
            ]
            backpointers.append([int(scores[1] > scores[0]) for scores in path_scores])
            best_scores = max(path_scores[0]), max(path_scores[1]) + sum(
                self.weights.get(name, 0.0) for name in features
            )
        labels = [int(best_scores[1] > best_scores[0])]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1]


def fit_crf(
    examples: Sequence[tuple[Sequence[SequenceStep], Sequence[int]]],
    penalty: float = 0.3,
    iterations: int = 150,
) -> ChainCrf:
    """Fit a CRF to labelled sequences with Adam, maximising the log-likelihood minus an L2 ``penalty``."""
    examples = sorted(
        (example for example in examples if example[0]),
        key=lambda example: -len(example[0]),
    )
    if not examples:
        return ChainCrf({}, {})
    # Pack the steps in time-major order, longest sequence first, so each time step covers a prefix of the examples.
    batch_sizes = [
        sum(len(steps) > t for steps, _ in examples) for t in range(len(examples[0][0]))
    ]
    packed_steps = [
        (*example, t)
        for t, batch_size in enumerate(batch_sizes)
        for example in examples[:batch_size]
    ]
    features, links = zip(*(steps[t] for steps, _, t in packed_steps))
    feature_names, feature_ids = np.unique(
        [name for names in features for name in names], return_inverse=True
    )
    step_ids = np.repeat(np.arange(len(packed_steps)), list(map(len, features)))
    link_types, link_ids = np.unique(links, return_inverse=True)
    pair_ids = [
        2 * (labels[t - 1] if t else 0) + labels[t] for _, labels, t in packed_steps
    ]
    observed = np.eye(4)[pair_ids].reshape(-1, 2, 2)
    link_one_hot = np.eye(len(link_types))[link_ids].T

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        scores = parameters[len(feature_names) :].reshape(-1, 2, 2)[link_ids]
        scores[:, :, 1] += np.bincount(
            step_ids, parameters[feature_ids], len(packed_steps)
        )[:, None]
        residuals = _pair_marginals(scores, batch_sizes) - observed
        feature_grad = np.bincount(
            feature_ids, residuals[:, :, 1].sum(axis=1)[step_ids], len(feature_names)
        )
        return (
            np.concatenate(
                [feature_grad, (link_one_hot @ residuals.reshape(-1, 4)).ravel()]
            )
            + penalty * parameters
        )

    weights, transition_weights = np.split(
        _optimize_adam(
            compute_gradient, len(feature_names) + 4 * len(link_types), iterations
        ),
        [len(feature_names)],
    )
    transitions = zip(
        link_types.tolist(), transition_weights.reshape(-1, 2, 2).tolist()
    )
    return ChainCrf(
        dict(zip(feature_names.tolist(), weights.tolist())), dict(transitions)
    )


def _pair_marginals(scores: np.ndarray, batch_sizes: Sequence[int]) -> np.ndarray:
    """Compute the marginal probability of each label pair at every step, using batched forward-backward."""
    steps = np.split(scores, np.cumsum(batch_sizes)[:-1])
    forward = [np.tile([0.0, -np.inf], (batch_sizes[0], 1))]
    for step in steps[:-1]:
        forward.append(
            np.logaddexp.reduce(forward[-1][: len(step), :, None] + step, axis=1)
        )
    backward = np.zeros((batch_sizes[0], 2))
    log_joint = []
    for step, prefix_scores in zip(reversed(steps), reversed(forward)):
        suffix_scores = step + backward[: len(step), None, :]
        log_joint.append(prefix_scores[: len(step), :, None] + suffix_scores)
        backward[: len(step)] = np.logaddexp.reduce(suffix_scores, axis=2)
    log_joint = np.concatenate(log_joint[::-1])
    unnormalized = np.exp(log_joint - log_joint.max(axis=(1, 2), keepdims=True))
    return unnormalized / unnormalized.sum(axis=(1, 2), keepdims=True)


def _optimize_adam(
    gradient_fn, num_parameters: int, iterations: int, learning_rate: float = 0.2
) -> np.ndarray:
    parameters, first_moment, second_moment = np.zeros((3, num_parameters))
    for iteration in range(1, iterations + 1):
        gradient = gradient_fn(parameters)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**iteration)
            / (np.sqrt(second_moment / (1 - 0.95**iteration)) + 1e-8)
        )
        parameters = (
            parameters - learning_rate * (1 - iteration / (iterations + 1)) * update
        )
    return parameters
