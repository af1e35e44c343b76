"""Multiple-instance logistic regression with a noisy-or: a bag is positive if any of its instances is.

An instance is positive with probability ``sigmoid(bias + sum of feature weights - dilution * log(bag size))``,
and a bag with one minus the probability that all its instances are negative. Only bags have labels. The gradient
of a positive bag flows to its highest-scoring instances, which is how the model learns to localize the signal.

Two terms keep large bags from scoring high on size alone. The learned *dilution* compensates for their more
frequent false positives. During training, a *leak* term lets a bag be positive without a positive instance.
This absorbs label noise, which would otherwise raise the bias.
"""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.25
_MOMENTUM, _MEMORY = 0.9, 0.99
_INITIAL_LEAK_LOGIT = -4.0
_DILUTION_PENALTY = 1.0


@dataclass(frozen=True)
class Bags:
    """Labelled training bags. ``instances`` and ``features`` are parallel arrays of (instance, feature) pairs.

    ``owners`` maps each instance to its bag, and ``repeats`` is the number of identical instances it represents.
    ``weights`` and ``log_sizes`` hold each bag's sample weight and log size.
    """

    instances: np.ndarray
    features: np.ndarray
    owners: np.ndarray
    repeats: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    log_sizes: np.ndarray


def logits_to_hazards(logits: np.ndarray) -> np.ndarray:
    """Convert logits to hazards, ``-log(1 - p)``. A bag's hazard is the sum over its instances."""
    return np.logaddexp(0, logits)


def hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    """Convert the hazard of an instance or bag to its probability of being positive."""
    return -np.expm1(-hazard)


def fit(
    bags: Bags, initial_weights: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Fit the weights, dilution and bias by penalized maximum likelihood, using a fixed schedule of Adam steps.

    Weights are constrained to be non-negative, so that benign words cannot lower an instance's score.
    ``penalties`` holds the L1 penalty of each weight, which leaves most weights at 0.
    """
    mean_log_size = bags.log_sizes.mean()
    centred_bags = replace(bags, log_sizes=bags.log_sizes - mean_log_size)
    # Initialize the bias so that, on its own, it predicts about one positive instance overall.
    parameters = np.append(
        initial_weights, [0, -np.log1p(bags.repeats.sum()), _INITIAL_LEAK_LOGIT]
    )
    l1_penalties = np.append(penalties, [_DILUTION_PENALTY, 0, 0])
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = (
            compute_gradient(centred_bags, parameters[:-3], *parameters[-3:])
            + l1_penalties
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-3)
        )
        parameters -= (
            _LEARNING_RATE * min(1, 2 - 2 * step / _TRAINING_STEPS) * direction
        )
        np.maximum(parameters[:-2], 0, out=parameters[:-2])
    dilution, bias, _ = parameters[-3:].tolist()
    return parameters[:-3], dilution, bias + dilution * float(mean_log_size)


def compute_gradient(
    bags: Bags, weights: np.ndarray, dilution: float, bias: float, leak: float
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood with respect to each parameter; ``leak`` is a logit."""
    log_sizes = bags.log_sizes[bags.owners]
    hazard = logits_to_hazards(
        bias
        - dilution * log_sizes
        + np.bincount(bags.instances, weights[bags.features], len(log_sizes))
    )
    bag_hazard = logits_to_hazards(leak) + np.bincount(
        bags.owners, hazard * bags.repeats, len(bags.labels)
    )
    bag_grad = bags.weights * np.where(
        bags.labels, -1 / np.expm1(np.minimum(bag_hazard, 500)), 1
    )
    instance_grad = bag_grad[bags.owners] * hazard_to_probability(hazard) * bags.repeats
    weight_grad = np.bincount(
        bags.features, instance_grad[bags.instances], len(weights)
    )
    return np.append(
        weight_grad,
        [
            -instance_grad @ log_sizes,
            instance_grad.sum(),
            bag_grad.sum() * hazard_to_probability(logits_to_hazards(leak)),
        ],
    )
