"""A random forest (Breiman, 2001) that is trained in parallel tasks and is small enough to broadcast.

Inference can run inside the task that scans the text, which avoids joining the results back to the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from patchscout.llm.cluster import collect_as_arrow, broadcast_model
from patchscout.llm.tasks import Columns, map_chunks


class Forest(NamedTuple):
    """A forest stored as one complete binary tree per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A node that does not split has an infinite threshold and propagates its prediction to its left child.
    """

    features: np.ndarray
    thresholds: np.ndarray
    votes: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each sample, averaged over the trees."""
        trees = np.arange(len(self.votes))[:, None]
        rows = np.arange(len(samples))
        nodes = np.zeros((len(trees), len(rows)), np.int64)
        for _ in range(self.votes.shape[1].bit_length() - 1):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return self.votes[trees, nodes].mean(axis=0)


def grow_forest(
    spark: SparkSession,
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 48,
    max_depth: int = 10,
) -> Forest:
    """Train each tree on a bootstrap sample of a bounded training set, with a random feature subset per node."""
    training_broadcast = broadcast_model(spark, (samples, labels))

    def train_trees(chunk: pa.RecordBatch) -> Iterator[Columns]:
        for tree_id in chunk["id"].to_pylist():
            tree = _grow_tree(
                *training_broadcast.value, max_depth, np.random.default_rng(tree_id)
            )
            yield {"tree": [tree_id]} | {
                name: [values] for name, values in zip(Forest._fields, tree)
            }

    schema = (
        "tree long, features array<long>, thresholds array<double>, votes array<double>"
    )
    tree_table = collect_as_arrow(
        map_chunks(spark.range(n_trees), train_trees, schema)
    ).sort_by("tree")
    return Forest(*(np.array(tree_table[name].to_pylist()) for name in Forest._fields))


def _grow_tree(
    samples: np.ndarray, labels: np.ndarray, max_depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_nodes = 2 ** (max_depth + 1) - 1
    max_features = math.isqrt(samples.shape[1]) + 1
    features = np.zeros(n_nodes, np.int64)
    thresholds = np.full(n_nodes, np.inf)
    votes = np.zeros(n_nodes)
    stack = [(0, rng.integers(len(labels), size=len(labels)))]
    while stack:
        node, rows = stack.pop()
        votes[node] = labels[rows].mean()
        if 2 * node + 1 >= n_nodes:
            continue
        if 0 < votes[node] < 1:
            non_constant = np.flatnonzero(np.ptp(samples[rows], axis=0))
            splits = [
                (*_best_split(samples[rows, col], labels[rows]), col)
                for col in rng.permutation(non_constant)[:max_features]
            ]
            _, thresholds[node], features[node] = min(splits, default=(0, np.inf, 0))
        right_mask = samples[rows, features[node]] > thresholds[node]
        stack.append((2 * node + 1, rows[~right_mask]))
        if right_mask.any():
            stack.append((2 * node + 2, rows[right_mask]))
    return features, thresholds, votes


def _best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the Gini impurity and threshold of the best split. ``values`` must not be constant."""
    distinct, codes = np.unique(values, return_inverse=True)
    n_left = np.cumsum(np.bincount(codes))[:-1]
    pos_left = np.cumsum(np.bincount(codes, labels))[:-1]
    n_right = len(labels) - n_left
    pos_right = labels.sum() - pos_left
    impurity = pos_left * (1 - pos_left / n_left) + pos_right * (
        1 - pos_right / n_right
    )
    best = impurity.argmin()
    return impurity[best], distinct[best] + 0.499 * (
        distinct[best + 1] - distinct[best]
    )
