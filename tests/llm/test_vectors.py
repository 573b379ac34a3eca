"""Groups of near embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from txmonitor.llm.vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, root long, links int"


def chains(count: int, length: int, size: int = 32) -> np.ndarray:
    """Made-up chains of unit vectors in which only neighbours are near: 10 degrees apart, where 11.5 are allowed."""
    random = np.random.default_rng(7)
    vectors = []
    for _ in range(count):
        plane = np.linalg.qr(random.standard_normal((size, 2)))[0].T
        angles = np.radians(10 * np.arange(length))
        vectors.append(np.column_stack([np.cos(angles), np.sin(angles)]) @ plane)
    return np.concatenate(vectors)


def test_groups_equal_a_search_over_all_pairs(spark):
    vectors = chains(60, 4).astype("float32")
    ids = np.random.default_rng(8).permutation(len(vectors)).tolist()
    rows = [(i, vector.tolist(), 1, 0, 0) for i, vector in zip(ids, vectors)]
    rows += [(1000, rows[0][1], 1, 0, 0), (1001, rows[0][1], 2, 0, 0), (1002, None, 1, 0, 0), (1003, [0.0] * 32, 1, 0, 0), (1004, rows[0][1], None, 0, 0)]
    found = {row.vec_id: row for row in near_vectors(spark.createDataFrame(rows, SCHEMA), recall=0.9999).collect()}

    compared = [(i, np.array(vector, "float64")) for i, vector, label, *_ in rows if label == 1 and vector and any(vector)]
    units = np.array([vector / np.linalg.norm(vector) for _, vector in compared])
    near = units @ units.T >= 0.98
    np.fill_diagonal(near, False)
    names = np.array([i for i, _ in compared])
    roots = names.copy()
    for _ in names:
        roots = np.minimum(roots, np.where(near, roots[None, :], roots.max()).min(axis=1))
    expected = {i: (links, root) for i, links, root in zip(names.tolist(), near.sum(axis=1).tolist(), roots.tolist())}
    expected |= {i: (0, i) for i in (1001, 1002, 1003, 1004)}
    assert {i: (row.n_links, row.component_id) for i, row in found.items()} == expected
    assert all(row.kept == (i == row.component_id) for i, row in found.items())


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
