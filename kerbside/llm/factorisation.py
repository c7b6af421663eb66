"""A second-order factorisation machine (Rendle, 2010) over sparse feature vectors."""

from collections.abc import Sequence
from math import exp, log

import numpy as np

from kerbside.llm.sampling import choose_num_epochs

_LEARNING_RATE = 0.1
_DAMPING = 0.1
_INITIAL_SPREAD = 0.01
_LINEAR_DECAY, _FACTOR_DECAY = 1e-3, 2e-2


class FactorisationMachine:
    """Binary classifier with a linear weight and ``rank`` latent factors per feature.

    ``table`` has one row per feature. Two features interact through the dot product of their factors.
    """

    def __init__(self, num_features: int, rank: int) -> None:
        self.bias = 0.0
        self.table = np.zeros((num_features, 1 + rank), np.float32)

    def logit(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Sum the bias, the linear terms and all pairwise interactions in linear time.

        The pairwise term is half the difference between the squared sum and the sum of squares.
        """
        terms = self.table.take(indices, 0) * values[:, None]
        sums, factors = terms.sum(axis=0), terms[:, 1:]
        return self.bias + float(
            sums[0] + 0.5 * (sums[1:] @ sums[1:] - (factors * factors).sum())
        )

    def chance(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Return the predicted probability of label 1."""
        return 1 / (1 + exp(-max(self.logit(indices, values), -50.0)))

    def fit(
        self, examples: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence[int]
    ) -> None:
        """Minimise the logistic loss with AdaGrad. Unseen features keep zero weights."""
        if not examples:
            return
        rng = np.random.default_rng(0)
        is_seen = np.zeros(len(self.table), bool)
        for indices, _ in examples:
            is_seen[indices] = True
        rank = self.table.shape[1] - 1
        self.table[is_seen, 1:] = rng.normal(0, _INITIAL_SPREAD, (is_seen.sum(), rank))
        self.bias = log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))

        decay = np.array([_LINEAR_DECAY] + [_FACTOR_DECAY] * rank, np.float32)
        grad_sq_sums = np.full_like(self.table, _DAMPING)
        bias_grad_sq_sum = _DAMPING
        for _ in range(choose_num_epochs(len(examples))):
            for i in rng.permutation(len(examples)):
                indices, values = examples[i]
                error = self.chance(indices, values) - labels[i]
                weights = self.table.take(indices, 0)
                terms = weights * values[:, None]
                partials = terms.sum(axis=0) - terms
                partials[:, 0] = 1
                grad = (error * partials + decay * terms) * values[:, None]
                grad_sq_sums[indices] = updated_sums = (
                    grad_sq_sums.take(indices, 0) + grad * grad
                )
                self.table[indices] = weights - _LEARNING_RATE * grad / np.sqrt(
                    updated_sums
                )
                bias_grad_sq_sum += error * error
                self.bias -= _LEARNING_RATE * error / bias_grad_sq_sum**0.5
