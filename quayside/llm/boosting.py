"""Gradient-boosted trees for binary classification, with probability calibration."""

import numpy as np

N_BINS = 32
RIDGE = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _find_best_splits(
    hist_indices: np.ndarray, shape: tuple, residuals: np.ndarray, hessians: np.ndarray
) -> tuple:
    """Find the highest-gain split for each node and return its feature and the last bin of its left child."""
    left_residual, left_hessian = (
        np.bincount(hist_indices.ravel(), np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gain = left_residual**2 / (left_hessian + RIDGE) + (
        left_residual[..., -1:] - left_residual
    ) ** 2 / (left_hessian[..., -1:] - left_hessian + RIDGE)
    return np.divmod(gain.reshape(shape[0], -1).argmax(axis=1), N_BINS)


class BoostedTrees:
    """An ensemble of complete binary trees, grown level-wise on binned features with Newton steps on logistic loss."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 50,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> None:
        n_rows, n_features = features.shape
        bin_edges = np.full((n_features, N_BINS), np.inf)
        for edges, values in zip(bin_edges, map(np.unique, features.T)):
            edges[:-1] = np.quantile(
                values, np.linspace(0, 1, N_BINS - 1), method="nearest"
            )
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        )
        feature_bins = np.arange(n_features) * N_BINS + bins

        self._depth = depth
        self._tests = np.zeros((n_trees, 2**depth), np.int64)
        self._limits = np.zeros((n_trees, 2**depth))
        self._leaves = np.zeros((n_trees, 2**depth))
        margins = np.zeros(n_rows)
        for split_features, thresholds, leaves in zip(
            self._tests, self._limits, self._leaves
        ):
            probs = sigmoid(margins)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            nodes = np.zeros(n_rows, np.int64)
            for width in 2 ** np.arange(depth):
                hist_indices = nodes[:, None] * n_features * N_BINS + feature_bins
                feature, split_bin = _find_best_splits(
                    hist_indices, (width, n_features, N_BINS), residuals, hessians
                )
                split_features[width : 2 * width], thresholds[width : 2 * width] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                nodes = 2 * nodes + (
                    bins[np.arange(n_rows), feature[nodes]] > split_bin[nodes]
                )
            leaves += (
                learning_rate
                * np.bincount(nodes, residuals, 2**depth)
                / (np.bincount(nodes, hessians, 2**depth) + RIDGE)
            )
            margins += leaves[nodes]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the raw margin of each row by summing its leaf values across all trees."""
        rows = np.arange(len(features))[:, None]
        trees = np.arange(len(self._leaves))
        nodes = np.ones((len(features), len(trees)), np.int64)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                features[rows, self._tests[trees, nodes]] > self._limits[trees, nodes]
            )
        return self._leaves[trees, nodes - 2**self._depth].sum(axis=1)


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression on held-out rows and return the calibration curve's margins and probabilities."""
    unique_margins, group_ids, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for pool in np.column_stack(
        [counts, np.bincount(group_ids, labels), unique_margins * counts]
    ):
        while pools and pools[-1][1] / pools[-1][0] >= pool[1] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, positives, margin_sums = np.transpose(pools)
    return margin_sums / sizes, positives / sizes


def find_precision_threshold(
    target_precision: float, probabilities: np.ndarray, labels: np.ndarray
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``target_precision``, or infinity if none does."""
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        predicted_positive = probabilities >= threshold
        if (
            labels[predicted_positive].sum()
            >= target_precision * predicted_positive.sum()
        ):
            return float(threshold)
    return np.inf
