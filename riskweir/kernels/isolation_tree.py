"""Build a single isolation tree (Liu, Ting and Zhou, ICDM 2008) from its own small subsample."""

import math

import numpy as np

_EULER_GAMMA = 0.5772156649


def expected_path_length(n_samples):
    """Return the average path length needed to isolate one of `n_samples` rows."""
    n = np.asarray(n_samples, float)
    safe_n = np.maximum(n, 3)
    return np.where(
        n <= 2,
        n - 1,
        2 * (np.log(safe_n - 1) + _EULER_GAMMA) - 2 * (safe_n - 1) / safe_n,
    )


def grow(sample, rng):
    """Grow a tree on `sample` and return its nodes as dictionaries in breadth-first order."""
    max_depth = math.ceil(math.log2(len(sample)))
    queue = [(sample, 0)]
    nodes = []
    while len(nodes) < len(queue):
        rows, depth = queue[len(nodes)]
        node = {"node_no": len(nodes), "depth": depth, "n_samples": len(rows)}
        nodes.append(node)
        mins, maxs = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == max_depth or not len(splittable_features):
            continue
        feature = int(splittable_features[rng.integers(len(splittable_features))])
        low = mins[feature]
        high = maxs[feature]
        fraction = rng.random()
        # Clamp, because floating-point interpolation can reach `high` and leave one side empty.
        threshold = min(
            max(low * (1 - fraction) + high * fraction, low), math.nextafter(high, low)
        )
        left_mask = rows[:, feature] <= threshold
        node.update(
            feature=feature,
            threshold=threshold,
            left_child=len(queue),
            right_child=len(queue) + 1,
        )
        queue += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
    return nodes
