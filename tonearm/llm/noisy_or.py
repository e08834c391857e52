"""Noisy-OR multiple-instance logistic regression, with labels per bag and scores per instance.

Based on Viola, Platt and Zhang, "Multiple Instance Boosting for Object Detection" (2005). A bag is
positive unless all its instances are negative: P = 1 - (1 - leak) * product of (1 - p). The `leak`
term accounts for positive bags that no feature explains. The product is computed as a sum of
hazards, -log(1 - p).
"""

from typing import NamedTuple

import numpy as np

BIAS = -4.0

# Cap the leak so that a bag with no evidence has a probability of at most 0.5.
_MAX_LEAK_HAZARD = np.log(2)
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_INITIAL_WEIGHT = 1.5


class Bags(NamedTuple):
    """Sparse training data: `instance[i]` has `feature[i]`; instance `j` belongs to `bag[j]`."""

    instance: np.ndarray
    feature: np.ndarray
    bag: np.ndarray
    is_positive: np.ndarray


def hazard(scores: np.ndarray) -> np.ndarray:
    """Convert logistic scores to hazards, shifted so that a zero score has exactly zero hazard.

    Without the shift, enough zero-score instances would make any large bag positive.
    """
    return np.logaddexp(0, BIAS + scores) - np.logaddexp(0, BIAS)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


def fit(
    bags: Bags, n_features: int, l1_penalty: float, positive_weight: float
) -> tuple[np.ndarray, float]:
    """Fit the model and return the non-negative feature weights and the leak hazard.

    Uses projected Adam to maximize the log-likelihood minus `l1_penalty` times the sum of the
    weights. Positive bags are weighted by `positive_weight`. Features compete to explain each bag,
    so redundant features end up with zero weight.
    """
    weights = np.full(n_features, _INITIAL_WEIGHT)
    leak = 0.01
    first_moment = np.zeros(n_features)
    second_moment = np.zeros(n_features)
    n_bags = len(bags.is_positive)
    bag_weights = np.where(bags.is_positive, positive_weight, 1.0)
    for step in range(1, _TRAINING_STEPS + 1):
        scores = np.bincount(bags.instance, weights[bags.feature], len(bags.bag))
        bag_hazards = leak + np.bincount(bags.bag, hazard(scores), n_bags)
        label_prob_ratio = bags.is_positive / hazard_to_probability(bag_hazards)
        leak = min(
            (leak * label_prob_ratio.sum() + 0.5) / (n_bags + 10), _MAX_LEAK_HAZARD
        )
        score_gradients = (bag_weights * (1 - label_prob_ratio))[bags.bag] / (
            1 + np.exp(-BIAS - scores)
        )
        gradient = l1_penalty + np.bincount(
            bags.feature, score_gradients[bags.instance], n_features
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * update, 0
        )
    return weights, float(leak)
