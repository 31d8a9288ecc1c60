"""Gradient-boosted trees: fitted by Spark, applied to numpy rows inside tasks."""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession


@dataclass
class Trees:
    """Nodes of each tree as columns feature, threshold, left, right and value; leaves lead to themselves."""

    trees: list[np.ndarray]
    weights: list[float]
    depth: int
    constant: float | None = None

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        if self.constant is not None:
            return np.full(len(rows), self.constant)
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for tree, weight in zip(self.trees, self.weights, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                here = tree[node]
                right = rows[each, here[:, 0].astype(np.int64)] > here[:, 1]
                node = np.where(right, here[:, 3], here[:, 2]).astype(np.int64)
            total += weight * tree[node, 4]
        return 1 / (1 + np.exp(-2 * total))


def _nodes(node, found: list) -> int:
    at = len(found)
    found.append([0.0, 0.0, at, at, node.prediction()])
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        found[at][:2] = split.featureIndex(), split.threshold()
        found[at][2] = _nodes(node.leftChild(), found)
        found[at][3] = _nodes(node.rightChild(), found)
    return at


def fit_trees(spark: SparkSession, rows: np.ndarray, labels: np.ndarray, trees: int = 12, depth: int = 4,
              weights: np.ndarray | None = None) -> Trees:
    """Fit boosted trees; with one label only, that label's share is the answer to everything.

    weights: how often each row counts, once by default.
    """
    if len(labels) == 0 or labels.min() == labels.max():
        return Trees([], [], depth, float(labels[0]) if len(labels) else 0.0)
    weights = np.ones(len(labels)) if weights is None else weights
    table = list(zip(rows.astype(float).tolist(), labels.astype(float).tolist(), weights.astype(float).tolist(), strict=True))
    frame = spark.createDataFrame(table, "features array<double>, label double, weight double").coalesce(1)
    frame = frame.select(array_to_vector("features").alias("features"), "label", "weight").cache()
    # Spark looks for splits in only maxBins ** 2 rows, if there are more of them than that and than 10,000
    bins = max(32, isqrt(len(labels)) + 1)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7, weightCol="weight", maxBins=bins).fit(frame)
    frame.unpersist()
    found = []
    for tree in model.trees:
        nodes: list = []
        _nodes(tree._call_java("rootNode"), nodes)
        found.append(np.array(nodes, float))
    return Trees(found, list(model.treeWeights), depth)
