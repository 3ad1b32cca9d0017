"""A factorization machine for binary classification. See Rendle, "Factorization Machines" (2010).

Each feature has a weight and a short latent factor vector, and a pairwise interaction is the inner product of
two such vectors. Summing over all pairs takes time linear in the number of nonzero features, because

    sum over i < j of <v_i, v_j> x_i x_j = (|sum of v_i x_i|^2 - sum of |v_i|^2 x_i^2) / 2.
"""

from dataclasses import dataclass, replace

import numpy as np

from shelfledger.llm.arrays import ragged_range, segment_sums


@dataclass(frozen=True)
class SparseRows:
    """A sparse feature matrix stored as row lengths, with feature indices and values in row-major order."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        entries = ragged_range(
            (np.cumsum(self.lengths) - self.lengths)[rows], self.lengths[rows]
        )
        return SparseRows(
            self.lengths[rows], self.features[entries], self.values[entries]
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for minimizing logistic loss with AdaGrad over a fixed number of random mini-batches."""

    rank: int = 8
    steps: int = 600
    batch_rows: int = 64
    learning_rate: float = 0.1
    penalty: float = 1e-4
    seed: int = 0


# Keeps AdaGrad from taking full steps for rare words, which would overfit to individual documents.
_INITIAL_SQUARED_GRADIENT = 0.01
_INITIAL_FACTOR_SCALE = 0.01


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with ``weights`` of shape (n_features,) and ``factors`` of shape (rank, n_features).

    The bias is the weight of a feature present in every row.
    """

    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        sums = np.array(
            [
                segment_sums(factor[rows.features] * rows.values, rows.lengths)
                for factor in self.factors
            ]
        )
        squared_norms = np.einsum("rf,rf->f", self.factors, self.factors)[rows.features]
        unary_terms = (
            self.weights[rows.features] - squared_norms * rows.values / 2
        ) * rows.values
        logits = (
            segment_sums(unary_terms, rows.lengths, np.float64)
            + np.square(sums, dtype=np.float64).sum(axis=0) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, sums

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean logistic loss: one row for the weights, then one per row of factors."""
        probabilities, sums = self._forward(rows)
        errors = (
            np.repeat((probabilities - labels) / len(labels), rows.lengths)
            * rows.values
        )

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, terms, len(self.weights))

        interactions = np.array(
            [
                sum_by_feature(errors * np.repeat(row_sums, rows.lengths))
                for row_sums in sums
            ]
        )
        return np.vstack(
            [
                sum_by_feature(errors),
                interactions - self.factors * sum_by_feature(errors * rows.values),
            ]
        )

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig,
    ) -> "FactorizationMachine":
        """Train on rows labeled 0 or 1. With no training rows, the model always predicts 0.5."""
        parameters = np.zeros((n_features, 1 + config.rank), np.float32)
        if len(labels):
            rng = np.random.default_rng(config.seed)
            seen_features = np.flatnonzero(np.bincount(rows.features))
            parameters[seen_features, 1:] = rng.normal(
                0, _INITIAL_FACTOR_SCALE, (len(seen_features), config.rank)
            )
            squared_grads = np.full_like(parameters, _INITIAL_SQUARED_GRADIENT)
            for batch_indices in rng.integers(
                len(labels), size=(config.steps, config.batch_rows)
            ):
                batch = rows.take(batch_indices)
                active_ids, local_ids = np.unique(batch.features, return_inverse=True)
                current = parameters[active_ids]
                gradient = cls._of(current).gradients(
                    replace(batch, features=local_ids), labels[batch_indices]
                )
                gradient = gradient.T + config.penalty * current
                squared_grads[active_ids] += gradient**2
                parameters[active_ids] = (
                    current
                    - config.learning_rate
                    * gradient
                    / np.sqrt(squared_grads[active_ids])
                )
        return cls._of(parameters)

    @classmethod
    def _of(cls, parameters: np.ndarray) -> "FactorizationMachine":
        transposed = np.ascontiguousarray(parameters.T)
        return cls(transposed[0], transposed[1:])
