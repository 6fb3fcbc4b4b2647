"""Noisy-OR multiple-instance logistic regression: a bag is positive if any of its instances is positive.

An instance with a score of 0 has probability 0, so negative instances do not accumulate in a large bag.
A leak term, one small probability per bag, accounts for positives that no instance explains.
"""

from dataclasses import dataclass

import numpy as np

# The score at which an instance is equally likely to be positive or negative.
_MIDPOINT = 4.0
_LEAST_LEAK, _MOST_LEAK = 1e-4, 0.2
# A small L2 penalty keeps weights finite when they have no L1 penalty.
_RIDGE = 0.02


@dataclass(frozen=True)
class Bags:
    """Labelled bags of instances with binary features. Duplicate instances in a bag are stored once, with a count."""

    labels: np.ndarray
    bag_weights: np.ndarray
    instance_bags: np.ndarray
    instance_counts: np.ndarray
    entry_instances: np.ndarray
    entry_features: np.ndarray


def hazards(scores: np.ndarray) -> np.ndarray:
    """Return each instance's hazard, ``-log P(negative)``. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, scores - _MIDPOINT) - np.logaddexp(0, -_MIDPOINT)


def probabilities(summed_hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-summed_hazards)


def fit(bags: Bags, l1_penalties: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """Fit the feature weights and leak hazard by maximising the bag likelihood with projected Adam.

    Weights are non-negative, so benign features cannot cancel out others. Each has its own L1 penalty:
    with a large penalty, a feature keeps a non-zero weight only if it explains bags that no other feature does.
    """
    n_features = len(l1_penalties)
    params = np.append(np.full(n_features, _MIDPOINT / 3), np.log(0.02))
    first_moment = np.zeros(n_features + 1)
    second_moment = np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        scores = np.bincount(
            bags.entry_instances, params[bags.entry_features], len(bags.instance_bags)
        )
        leak = np.exp(params[-1])
        bag_hazards = (
            np.bincount(
                bags.instance_bags,
                bags.instance_counts * hazards(scores),
                len(bags.labels),
            )
            + leak
        )
        bag_grad = bags.bag_weights * (1 - bags.labels / probabilities(bag_hazards))
        instance_grad = (
            bag_grad[bags.instance_bags]
            * bags.instance_counts
            / (1 + np.exp(_MIDPOINT - scores))
        )
        weight_grad = np.bincount(
            bags.entry_features, instance_grad[bags.entry_instances], n_features
        )
        gradient = np.append(
            weight_grad + l1_penalties + _RIDGE * params[:-1], leak * bag_grad.sum()
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - step / (steps + 1))
        params -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1)
        )
        params[:-1] = np.maximum(params[:-1], 0)
        params[-1] = np.clip(params[-1], np.log(_LEAST_LEAK), np.log(_MOST_LEAK))
    return params[:-1], float(np.exp(params[-1]))
