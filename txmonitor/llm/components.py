"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmonitor.llm.common import saved


def star_roots(left: np.ndarray, right: np.ndarray, nodes: int) -> np.ndarray:
    """Smallest node that each of the nodes ``0..nodes-1`` reaches over the links ``left[i]-right[i]``."""
    roots = np.arange(nodes)
    while True:
        least = np.minimum(roots[left], roots[right])
        new = roots.copy()
        for side in (left, right):
            np.minimum.at(new, side, least)
            np.minimum.at(new, roots[side], least)
        new = new[new]
        if np.array_equal(new, roots):
            return roots
        roots = new


def components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has two columns of whole numbers, the ends of each link; repeated links and loops are
    harmless. Returns ``node, root``, where ``root`` is the smallest node that ``node`` reaches.

    Each round hangs the larger neighbours of every node, then the smaller ones, below the smallest
    of them, until all links point to a root. The number of rounds grows with the logarithm of the
    longest path. Every round is written to the checkpoint folder; only its sums reach the driver.
    """
    first, second = links.columns
    edges = _downwards(links.select(F.col(first).alias("node"), F.col(second).alias("root")))
    edges, state = _settled(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        edges = _hang(both, F.col("root") > F.col("node"))
        edges, new = _settled(_hang(edges, F.lit(True)))
        if new == state:
            break
        state = new
    roots = edges.select("root").distinct().select(F.col("root").alias("node"), "root")
    return edges.unionByName(roots)


def _downwards(edges: DataFrame) -> DataFrame:
    ends = F.least("node", "root"), F.greatest("node", "root")
    return edges.where("node != root").select(ends[1].alias("node"), ends[0].alias("root")).distinct()


def _hang(edges: DataFrame, moved) -> DataFrame:
    """Link the chosen neighbours of each node, and the node itself, to the smallest among them and it."""
    least = edges.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
    neighbours = edges.where(moved).join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return _downwards(neighbours.unionByName(least.select("node", F.col("least").alias("root"))))


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as stored, with their number and a sum over them that changes with any edge."""
    edges = saved(edges)
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return edges, tuple(row)
