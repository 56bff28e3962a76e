"""Isolation forest (Liu, Ting and Zhou 2008): outliers take fewer random splits to isolate.

Split features are sampled in proportion to their range, as in random cut forests (Guha et al.
2016). Features must therefore be on the same scale, but near-constant ones have almost no effect.
"""

import math
from dataclasses import dataclass

import numpy as np


def _average_path_length(n_points: int) -> float:
    """Return the mean leaf depth of a random binary tree over ``n_points`` points."""
    return 2 * sum(1 / k for k in range(2, n_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per row, where node ``n`` has children ``2n`` and ``2n+1``.

    Branches that end early are padded with infinite thresholds, which route every point left.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_path: float

    @classmethod
    def fit(cls, points: np.ndarray, n_trees: int, points_per_tree: int, seed: int = 0):
        sample_size = min(points_per_tree, len(points))
        max_depth = math.ceil(math.log2(max(sample_size, 1)))
        shape = (n_trees, 2**max_depth)
        features = np.zeros(shape, int)
        thresholds = np.full(shape, np.inf)
        path_lengths = np.zeros(shape)
        rng = np.random.default_rng(seed)
        for tree in range(n_trees if sample_size else 0):
            stack = [(1, 0, rng.choice(points, sample_size, replace=False))]
            while stack:
                node, depth, samples = stack.pop()
                min_values = samples.min(axis=0)
                ranges = np.ptp(samples, axis=0)
                if depth == max_depth or not ranges.any():
                    leaf = (node << (max_depth - depth)) - 2**max_depth
                    path_lengths[tree, leaf] = depth + _average_path_length(
                        len(samples)
                    )
                    continue
                feature = features[tree, node] = rng.choice(
                    len(ranges), p=ranges / ranges.sum()
                )
                threshold = min_values[feature] + rng.random() * ranges[feature]
                threshold = thresholds[tree, node] = min(
                    threshold, np.nextafter(samples[:, feature].max(), -np.inf)
                )
                is_right = samples[:, feature] > threshold
                stack.append((2 * node, depth + 1, samples[~is_right]))
                stack.append((2 * node + 1, depth + 1, samples[is_right]))
        return cls(
            features, thresholds, path_lengths, _average_path_length(sample_size)
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, where shorter paths score higher.

        All scores are 0.5 if the trees were fitted on fewer than two points.
        """
        if not self.usual_path:
            return np.full(len(points), 0.5)
        n_trees, n_leaves = self.cuts.shape
        rows = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), int)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total_path_length += path_lengths[nodes - n_leaves]
        return 2 ** (-total_path_length / n_trees / self.usual_path)
