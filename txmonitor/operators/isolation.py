"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

MLlib has no isolation forest, so the forest is built from DataFrame steps:

1. Sample. Every tree takes the ``sample`` training rows with the smallest
   seeded hashes of its number and ``txn_id``, however many rows there are, so
   the sample is a function of the data and the seed only.
2. Fit. ``groupBy("tree_id").applyInPandas`` builds each tree on an
   executor with NumPy: split on a random non-constant feature at a uniform
   point between its minimum and maximum, down to depth ceil(log2(sample)).
   A tree has at most 2 * sample - 1 nodes, so the whole forest is a node
   table of at most ``trees * (2 * sample - 1)`` rows.
3. Score. The node table is broadcast and a Pandas UDF walks every Arrow
   batch through all trees one level at a time. The score is
   2 ** (-mean path length / c(sample)); higher is more anomalous.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmonitor.config import MODEL

NODE_SCHEMA = (
    "tree_id int, node_id int, depth int, feature int, threshold double, left int, right int, size int, sample int"
)
EULER_GAMMA = 0.5772156649
ROWS_AT_ONCE = 2048  # their features fit the processor's cache


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): average path length of an unsuccessful search in a binary search tree of n nodes."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def sample_rows(train: DataFrame, trees: int, sample: int, seed: int) -> DataFrame:
    """(tree_id, txn_id, scaled) rows: each tree's training sample.

    Tree ``t`` takes the ``sample`` rows with the smallest hashes of (seed, t, txn_id). Rows only go to trees
    for which their hash is low enough to matter; if a tree gets too few that way, the limit is raised.
    """
    n = train.count()
    size = min(sample, n)

    def hashed(tree: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), tree, F.col("txn_id")), F.lit(1 << 53))

    rate = 1.5 * size / max(n, 1)
    while True:
        limit = F.lit(int(min(rate, 1.0) * (1 << 53)))
        near = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: hashed(tree) < limit)
        pool = train.select("txn_id", "scaled", F.explode(near).alias("tree_id"))
        if rate >= 1.0 or pool.groupBy("tree_id").count().filter(F.col("count") >= size).count() == trees:
            break
        rate *= 2
    lowest = Window.partitionBy("tree_id").orderBy(hashed(F.col("tree_id")), "txn_id")
    return pool.withColumn("_r", F.row_number().over(lowest)).filter(F.col("_r") <= size).select("tree_id", "txn_id", "scaled")


def _build_tree(tree_id: int, X: np.ndarray, seed: int, max_depth: int) -> list[tuple]:
    rng = np.random.default_rng([seed, tree_id])
    m = len(X)
    nodes: list[list] = []
    stack = [(np.arange(m), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        node_id = len(nodes)
        nodes.append([tree_id, node_id, depth, -1, 0.0, -1, -1, len(idx), m])
        if parent >= 0:
            nodes[parent][6 if is_right else 5] = node_id
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            continue
        feature = int(candidates[rng.integers(candidates.size)])
        split = float(rng.uniform(lo[feature], hi[feature]))
        if split <= lo[feature]:
            split = float(np.nextafter(lo[feature], hi[feature]))
        go_left = sub[:, feature] < split
        nodes[node_id][3] = feature
        nodes[node_id][4] = split
        stack.append((idx[~go_left], depth + 1, node_id, True))
        stack.append((idx[go_left], depth + 1, node_id, False))
    return [tuple(n) for n in nodes]


def fit_isolation_forest(
    train: DataFrame, trees: int = MODEL.iso_trees, sample: int = MODEL.iso_sample, seed: int = MODEL.seed
) -> DataFrame:
    """Fit the forest on ``train`` (txn_id, scaled array); return its node table."""
    rows = sample_rows(train, trees, sample, seed)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("txn_id")
        X = np.stack(pdf["scaled"].to_numpy()).astype(float)
        tree_id = int(pdf["tree_id"].iloc[0])
        max_depth = int(math.ceil(math.log2(max(len(X), 2))))
        nodes = _build_tree(tree_id, X, seed, max_depth)
        return pd.DataFrame(nodes, columns=["tree_id", "node_id", "depth", "feature", "threshold", "left", "right", "size", "sample"])

    return rows.groupBy("tree_id").applyInPandas(fit_group, NODE_SCHEMA)


@dataclass
class ForestArrays:
    """A fitted forest as complete binary trees: the children of place ``p`` are at ``2p + 1`` and ``2p + 2``.

    All rows then go down the same number of levels, without a check for leaves: every place below a leaf leads to
    the path length of that leaf. A tree has about as many places as twice its sample.
    """

    feature: np.ndarray
    threshold: np.ndarray
    path: np.ndarray
    levels: int
    sample: int

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame) -> "ForestArrays":
        nodes = nodes.sort_values(["tree_id", "node_id"])
        levels = int(nodes["depth"].max())
        trees = nodes["tree_id"].nunique()
        feature = np.zeros((trees, 2**levels), dtype=np.int64)
        threshold = np.zeros((trees, 2**levels))
        path = np.zeros((trees, 2**levels))
        lengths = nodes["depth"].to_numpy(dtype=float) + average_path_length(nodes["size"].to_numpy())
        tree, places = -1, {}
        columns = (nodes[c].tolist() for c in ("node_id", "depth", "feature", "threshold", "left", "right"))
        for node, depth, split_on, split_at, left, right, length in zip(*columns, lengths.tolist()):
            if node == 0:  # the root, which is a tree's first node
                tree, places = tree + 1, {0: 0}
            place = places[node]
            if split_on >= 0:
                feature[tree, place], threshold[tree, place] = split_on, split_at
                places[left], places[right] = 2 * place + 1, 2 * place + 2
            else:
                below = levels - depth
                first = (place + 1 - 2**depth) << below
                path[tree, first : first + 2**below] = length
        return cls(feature, threshold, path, levels, int(nodes["sample"].max()))

    def scores(self, X: np.ndarray) -> np.ndarray:
        """Anomaly scores of the rows of ``X``."""
        blocks = [self._mean_path(X[i : i + ROWS_AT_ONCE]) for i in range(0, len(X), ROWS_AT_ONCE)]
        return np.power(2.0, -np.concatenate(blocks) / float(average_path_length(self.sample)))

    def _mean_path(self, X: np.ndarray) -> np.ndarray:
        values, starts = np.ascontiguousarray(X).ravel(), np.arange(len(X)) * X.shape[1]
        total = np.zeros(len(X))
        for feature, threshold, path in zip(self.feature, self.threshold, self.path):
            place = np.zeros(len(X), dtype=np.int64)
            for _ in range(self.levels):
                go_left = values.take(starts + feature.take(place)) < threshold.take(place)
                place += place
                place += 2
                place -= go_left
            total += path.take(place - (2**self.levels - 1))
        return total / len(self.path)


def score_isolation_forest(nodes: DataFrame, df: DataFrame, features: str = "scaled") -> DataFrame:
    """``df``'s other columns with the ``anomaly_score`` of every row.

    The node table is bounded by trees * (2 * sample - 1) rows; it is collected
    once and shipped to executors as a broadcast variable.
    """
    shared = df.sparkSession.sparkContext.broadcast(ForestArrays.from_nodes(nodes.toPandas()))

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        if rows.empty:
            return pd.Series([], dtype=float)
        return pd.Series(shared.value.scores(np.stack(rows.to_numpy()).astype(float)))

    kept = [c for c in df.columns if c != features]
    return df.select(*kept, score(features).alias("anomaly_score"))
