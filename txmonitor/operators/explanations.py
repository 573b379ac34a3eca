"""Reasons for fraud probabilities: what each feature adds to the forest's answer for one payment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAVES_AT_ONCE = 4096


@dataclass(frozen=True)
class Leaves:
    """All leaves of a forest, with the features that decide whether a payment reaches them.

    Each leaf has one slot for each feature on its path: the range that the feature must lie in and the share of the
    training weight that stays on the path if the feature is unknown. Unused slots ask for nothing.
    """

    values: np.ndarray  # fraud probability, divided by the number of trees
    features: np.ndarray  # leaf x slot; -1 if unused
    above: np.ndarray
    up_to: np.ndarray
    shares: np.ndarray

    @property
    def base(self) -> float:
        """Probability without any feature."""
        return float(self.values @ self.shares.prod(axis=1))

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Shapley value of each feature for each row of scaled features.

        For one leaf, the value of a set of features is the product over its slots of 1 or 0 for known features and
        of the share for unknown ones. The weighted sum over all sets that a Shapley value asks for is the integral
        over ``u`` from 0 to 1 of that product with ``u`` times the known and ``1 - u`` times the unknown factors.
        Gauss's rule gives this integral exactly, as it is a polynomial of a degree below the number of slots.
        """
        result = np.zeros((len(rows), rows.shape[1] + 1))
        points, weights = np.polynomial.legendre.leggauss(self.features.shape[1] // 2 + 1)
        for start in range(0, len(self.values), LEAVES_AT_ONCE):
            part = slice(start, start + LEAVES_AT_ONCE)
            features, shares = self.features[part], self.shares[part]
            order = np.argsort(features, axis=None, kind="stable")
            firsts = np.flatnonzero(np.diff(features.ravel()[order], prepend=-2))
            for number, row in enumerate(rows):
                seen = np.append(row, 0.0)[features]
                known = ((seen > self.above[part]) & (seen <= self.up_to[part])).astype("float64")
                total = np.zeros(features.shape)
                for point, weight in zip((points + 1) / 2, weights / 2):
                    factors = shares + point * (known - shares)
                    total += weight * factors.prod(axis=1, keepdims=True) / factors
                added = ((known - shares) * total * self.values[part, None]).ravel()[order]
                result[number, features.ravel()[order][firsts]] += np.add.reduceat(added, firsts)
        return result[:, :-1]


def forest_leaves(nodes: DataFrame) -> Leaves:
    """The leaves of a saved random forest of two classes, from its table of nodes.

    The driver reads the whole table; its size is bounded by the number of trees and their depth, not by the data.
    """
    trees: dict[int, dict[int, tuple]] = {}
    columns = "id", "impurityStats", "leftChild", "rightChild", "split.featureIndex", "split.leftCategoriesOrThreshold"
    for tree, *node in nodes.select("treeID", *(f"nodeData.{column}" for column in columns)).collect():
        trees.setdefault(tree, {})[node[0]] = tuple(node[1:])
    values, paths = [], []
    for tree in trees.values():
        waiting = [(0, {})]
        while waiting:
            number, path = waiting.pop()
            stats, left, right, feature, threshold = tree[number]
            if left < 0:
                values.append((stats[1] if len(stats) > 1 else 0.0) / sum(stats) / len(trees))
                paths.append(path)
                continue
            above, up_to, share = path.get(feature, (-np.inf, np.inf, 1.0))
            for child, limits in ((left, (above, min(up_to, threshold[0]))), (right, (max(above, threshold[0]), up_to))):
                waiting.append((child, path | {feature: (*limits, share * sum(tree[child][0]) / sum(stats))}))
    slots = max(1, *map(len, paths)) if paths else 1
    features = np.full((len(paths), slots), -1)
    above, up_to, shares = np.full(features.shape, -np.inf), np.full(features.shape, np.inf), np.ones(features.shape)
    for leaf, path in enumerate(paths):
        for slot, (feature, limits) in enumerate(path.items()):
            features[leaf, slot] = feature
            above[leaf, slot], up_to[leaf, slot], shares[leaf, slot] = limits
    return Leaves(np.array(values), features, above, up_to, shares)


def explain(alerts: DataFrame, leaves: Leaves, names: list[str]) -> DataFrame:
    """One row per alert and feature: txn_id, feature, value, contribution, base_probability, fraud_probability.

    ``alerts`` has txn_id, fraud_probability, ``features`` and the ``scaled`` features that the forest was trained on.
    A contribution is the feature's Shapley value, where splits on unknown features follow both branches in the
    shares of their training weight. Contributions and base probability add up to the fraud probability.
    """
    sent = alerts.sparkSession.sparkContext.broadcast(leaves)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(3).flatten().to_numpy().reshape(batch.num_rows, -1)
                found = pa.array(sent.value.contributions(rows).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], found], ["txn_id", "fraud_probability", "features", "contributions"])

    schema = "txn_id long, fraud_probability double, features array<double>, contributions array<double>"
    rows = alerts.select("txn_id", "fraud_probability", "features", "scaled").mapInArrow(run, schema)
    reasons = F.arrays_zip(F.array(*map(F.lit, names)).alias("feature"), F.col("features").alias("value"), F.col("contributions").alias("contribution"))
    return rows.select("txn_id", "fraud_probability", F.inline(reasons).alias("feature", "value", "contribution")).select(
        "txn_id", "feature", "value", "contribution", F.lit(leaves.base).alias("base_probability"), "fraud_probability"
    )
