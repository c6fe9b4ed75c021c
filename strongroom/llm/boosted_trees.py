"""Gradient-boosted trees over a few small integer features, compiled to a single SQL expression for inference.

Spark aggregates the examples into counts per feature pattern. That table stays small regardless of the number of
examples, and the trees are fitted to it with Newton steps on the logistic loss (Friedman, Hastie and Tibshirani, 2000).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_L2_REGULARISATION = 1.0


@dataclass(frozen=True)
class FeaturePatterns:
    """Distinct feature vectors with their positive and negative example counts."""

    features: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> FeaturePatterns:
        return FeaturePatterns(
            self.features[chosen], self.positives[chosen], self.negatives[chosen]
        )

    def slopes(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and negated Hessian of each pattern's log-likelihood at the given margins."""
        probs = sigmoid(margins)
        counts = self.positives + self.negatives
        return self.positives - counts * probs, counts * probs * (1 - probs)


@dataclass(frozen=True)
class Split:
    """An internal tree node. Rows whose ``feature`` is at most ``bound`` go to ``low``. Leaves are plain floats."""

    feature: int
    bound: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to a margin, which ``slope`` and ``intercept`` map to log-odds."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        examples: FeaturePatterns,
        trees: int,
        depth: int,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Train the ensemble, fitting each tree to the residuals of the previous ones."""
        ensemble = []
        margins = np.zeros(len(examples.features))
        for _ in range(trees):
            ensemble.append(
                _grow_tree(
                    examples.features, *examples.slopes(margins), depth, learning_rate
                )
            )
            margins += _predict_tree(ensemble[-1], examples.features)
        return cls(tuple(ensemble))

    def calibrated(self, held_out: FeaturePatterns) -> BoostedTrees:
        """Return a copy of the model calibrated on held-out examples with Platt scaling (Platt, 1999)."""
        inputs = np.stack(
            [self._margins(held_out.features), np.ones(len(held_out.features))], axis=1
        )
        initial_coefs = coefs = np.array([1.0, 0.0])
        # Use an upper bound on the Hessian so that the steps can't overshoot.
        hess_bound = inputs.T * (
            held_out.positives + held_out.negatives
        ) / 4 @ inputs + _L2_REGULARISATION * np.eye(2)
        for _ in range(500):
            grad = inputs.T @ held_out.slopes(inputs @ coefs)[
                0
            ] - _L2_REGULARISATION * (coefs - initial_coefs)
            coefs = coefs + np.linalg.solve(hess_bound, grad)
        return BoostedTrees(self.trees, *coefs.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return sigmoid(self.slope * self._margins(features) + self.intercept)

    def sql(self, features: str) -> str:
        """Compile :meth:`probabilities` to a SQL expression over the array named by ``features``."""

        def tree_to_sql(tree: Split | float) -> str:
            if isinstance(tree, Split):
                return f"IF({features}[{tree.feature}] <= {tree.bound}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"
            return f"{tree!r}D"

        margin = f"aggregate(array({', '.join(map(tree_to_sql, self.trees))}), 0D, (margin, leaf) -> margin + leaf)"
        return f"1 / (1 + exp(-({self.slope!r}D * {margin} + {self.intercept!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _grow_tree(
    features: np.ndarray,
    grad: np.ndarray,
    hess: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    total_grad, total_hess = grad.sum(), hess.sum()
    # Only split if the log-likelihood improves by a minimum gain.
    best_gain = total_grad**2 / (total_hess + _L2_REGULARISATION) + 0.5
    best_split = None
    for feature, values in enumerate(features.T if depth and len(features) else ()):
        low_grad, low_hess = (
            np.cumsum(np.bincount(values, weights)) for weights in (grad, hess)
        )
        gains = low_grad**2 / (low_hess + _L2_REGULARISATION)
        gains += (total_grad - low_grad) ** 2 / (
            total_hess - low_hess + _L2_REGULARISATION
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(learning_rate * total_grad / (total_hess + _L2_REGULARISATION))
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], grad[mask], hess[mask], depth - 1, learning_rate)
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *children)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, Split):
        is_low = features[:, tree.feature] <= tree.bound
        return np.where(
            is_low,
            _predict_tree(tree.low, features),
            _predict_tree(tree.high, features),
        )
    return np.full(len(features), tree)
