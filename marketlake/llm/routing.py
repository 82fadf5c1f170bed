"""Learn a partitioning of a vector space from a sample.

Following Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (2020), the sample's
k-NN graph is split into balanced partitions with a small edge cut, and a classifier extends the partitioning
to all other vectors. One sample supports a limited number of partitions, so large tables are subpartitioned
in the same way.
"""

from collections.abc import Sequence

import numpy as np

from marketlake.llm.arrays import lengths_to_offsets
from marketlake.llm.learning import Adam, softmax

_SMOOTHING_STEPS = 60
_TRAINING_STEPS = 300
_TRAINING_BATCH_SIZE = 512


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each point's `k` nearest neighbours, excluding the point itself."""
    half_sq_norms = 0.5 * np.einsum("ij,ij->i", points, points)
    graph = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), 128):
        distance_scores = half_sq_norms - points[start : start + 128] @ points.T
        np.fill_diagonal(distance_scores[:, start:], np.inf)
        graph[start : start + 128] = np.argpartition(distance_scores, k - 1, axis=1)[
            :, :k
        ]
    return graph


def partition_graph(
    graph: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Split a graph into `2 ** levels` partitions whose sizes differ by at most one, using recursive spectral bisection.

    Repeatedly averaging random values over the edges within a partition approximates its Fiedler
    vector, and the partition is bisected at that vector's median.
    """
    num_nodes, k = graph.shape
    node_ids = np.repeat(np.arange(num_nodes), k)
    src = np.concatenate([node_ids, graph.ravel()])
    dst = np.concatenate([graph.ravel(), node_ids])
    parts = np.zeros(num_nodes, np.int64)
    for _ in range(levels):
        is_internal = parts[src] == parts[dst]
        src = src[is_internal]
        dst = dst[is_internal]
        sizes = np.bincount(parts)
        degrees = np.bincount(src, minlength=num_nodes) + 1
        values = rng.normal(size=num_nodes)
        for _ in range(_SMOOTHING_STEPS):
            values = (values + np.bincount(src, values[dst], num_nodes)) / degrees
            values -= (np.bincount(parts, values) / sizes)[parts]
            # Clip to prevent a few weakly connected nodes from dominating the eigenvector.
            values = np.clip(
                values
                / (np.sqrt(np.bincount(parts, values**2) / sizes)[parts] + 1e-12),
                -1.5,
                1.5,
            )
        ranks = (
            np.argsort(np.lexsort([values, parts])) - lengths_to_offsets(sizes)[parts]
        )
        parts = 2 * parts + (2 * ranks >= sizes[parts])
    return parts


class Router:
    """Softmax classifier that ranks the `partitions` for a vector. `probes` is the number a query should search."""

    def __init__(
        self,
        sample: np.ndarray,
        levels: int,
        neighbours: int,
        recall: float,
        seed: int = 0,
    ) -> None:
        """Fit the router on a sample, which must be in random order.

        Each point's training target is the distribution of that point and its neighbours over the partitions.
        One eighth of the sample is held out from classifier training and used to calibrate `probes` to the
        target `recall`.
        """
        self.partitions, self.probes = 1 << levels, 1
        self._centre = np.median(sample, axis=0)
        deviations = np.abs(sample - self._centre).mean(axis=1)
        self._scale = np.median(deviations[deviations > 0]) if deviations.any() else 1.0
        self._weights = np.zeros((sample.shape[1], self.partitions), np.float32)
        self._bias = np.zeros(self.partitions, np.float32)
        if levels:
            rng = np.random.default_rng(seed)
            points = self._standardize(sample)
            holdout_size = len(sample) // 8
            graph = build_knn_graph(points, min(neighbours, len(sample) - 1))
            parts = partition_graph(graph, levels, rng)
            self._train(
                points[holdout_size:],
                np.column_stack([parts, parts[graph]])[holdout_size:],
                rng,
            )
            probe_ranks = np.argsort(self.rank(sample[:holdout_size]), axis=1)
            neighbour_probe_ranks = np.take_along_axis(
                probe_ranks, self.assign(sample)[graph[:holdout_size]], axis=1
            )
            self.probes = (
                int(np.quantile(neighbour_probe_ranks, recall, method="higher")) + 1
            )

    def _standardize(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self._centre) / self._scale, -1e3, 1e3).astype(
            np.float32
        )

    def _train(
        self, points: np.ndarray, target_parts: np.ndarray, rng: np.random.Generator
    ) -> None:
        optimiser = Adam([self._weights, self._bias], rate=0.03, steps=_TRAINING_STEPS)
        for _ in range(_TRAINING_STEPS):
            batch_indices = rng.integers(len(points), size=_TRAINING_BATCH_SIZE)
            logit_grads = softmax(points[batch_indices] @ self._weights + self._bias)
            np.subtract.at(
                logit_grads,
                (np.arange(len(batch_indices))[:, None], target_parts[batch_indices]),
                1 / target_parts.shape[1],
            )
            optimiser.step(
                [points[batch_indices].T @ logit_grads, logit_grads.sum(axis=0)]
            )

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return (
            self._standardize(vectors).astype(np.float64) @ self._weights + self._bias
        )

    def log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log probability of each partition for each vector."""
        logits = self._logits(vectors)
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._logits(vectors).argmax(axis=1)

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partitions for each vector, in descending order of probability."""
        return np.argsort(-self._logits(vectors), axis=1, kind="stable")


class TwoLevelRouter:
    """Hierarchical router that subdivides each root partition with its own `Router`. Probes all partitions by default."""

    def __init__(self, root: Router, branches: Sequence[Router]) -> None:
        self._root, self._branches = root, branches
        self._firsts = lengths_to_offsets([branch.partitions for branch in branches])
        self.partitions = self.probes = int(self._firsts[-1])

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's most probable partition within its most probable branch."""
        branch_ids = self._root.assign(vectors)
        parts = self._firsts[branch_ids]
        for branch_id in np.unique(branch_ids):
            parts[branch_ids == branch_id] += self._branches[branch_id].assign(
                vectors[branch_ids == branch_id]
            )
        return parts

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partitions for each vector, in descending order of joint root and branch probability."""
        root_log_probs = self._root.log_probabilities(vectors)
        joint_log_probs = [
            root_log_probs[:, [branch_id]] + branch.log_probabilities(vectors)
            for branch_id, branch in enumerate(self._branches)
        ]
        return np.argsort(-np.hstack(joint_log_probs), axis=1, kind="stable")
