"""Reasons for alerts, calibrated probabilities, relations and peers against plain versions and their laws."""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from txmonitor.operators import calibration, explanations, relations
from txmonitor.plans import jobs
from txmonitor.plans.workspace import Workspace


def known_value(tree: dict, row: np.ndarray, known: set[int], number: int = 0) -> float:
    """Fraud probability of a tree where only some features are known."""
    node = tree[number]
    stats = node.impurityStats
    if node.leftChild < 0:
        return stats[1] / sum(stats)
    left, right = node.leftChild, node.rightChild
    if node.split.featureIndex in known:
        goes_left = row[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
        return known_value(tree, row, known, left if goes_left else right)
    share = sum(tree[left].impurityStats) / sum(stats)
    return share * known_value(tree, row, known, left) + (1 - share) * known_value(tree, row, known, right)


def test_contributions_equal_shapley_values_over_all_sets(spark, tmp_path):
    random = np.random.default_rng(5)
    rows = random.integers(0, 6, (400, 5)).astype("float64")
    labels = ((rows[:, 0] > 2) & (rows[:, 1] < 4) | (random.random(400) < 0.1)).astype("float64")
    data = spark.createDataFrame([(i, float(label), row.tolist()) for i, (label, row) in enumerate(zip(labels, rows))], "txn_id long, label double, scaled array<double>")
    forest = RandomForestClassifier(numTrees=3, maxDepth=5, seed=1).fit(data.withColumn("features", array_to_vector("scaled")))
    forest.write().save(str(tmp_path / "forest"))
    nodes = spark.read.parquet(str(tmp_path / "forest" / "data"))
    trees: dict = {}
    for node in nodes.collect():
        trees.setdefault(node.treeID, {})[node.nodeData.id] = node.nodeData

    leaves = explanations.forest_leaves(nodes)
    found = leaves.contributions(rows[:6])
    value = lambda row, known: np.mean([known_value(tree, row, known) for tree in trees.values()])
    for row, contributions in zip(rows, found):
        for feature, contribution in enumerate(contributions):
            others = [i for i in range(5) if i != feature]
            expected = sum(
                factorial(size) * factorial(4 - size) / factorial(5) * (value(row, {*chosen, feature}) - value(row, {*chosen}))
                for size in range(5)
                for chosen in combinations(others, size)
            )
            assert contribution == pytest.approx(expected, abs=1e-12)
        assert leaves.base == pytest.approx(value(row, set()))


def test_reasons_add_up_to_the_probability(spark, sf0001):
    names = Workspace.of(spark, sf0001).feature_names()
    rows = jobs.explain_alerts(spark, sf0001).collect()
    alerts: dict = {}
    for row in rows:
        alerts.setdefault(row.txn_id, []).append(row)
    scored = jobs.score_transactions(spark, sf0001).filter("risk_level IN ('High', 'Critical')").collect()
    assert alerts.keys() == {row.txn_id for row in scored} and alerts
    assert len({row.base_probability for row in rows}) == 1
    used = {name for name, value in [tuple(r) for r in jobs.feature_importance(spark, sf0001).collect()] if value > 0}
    for reasons in alerts.values():
        assert sorted(row.feature for row in reasons) == sorted(names)
        assert sum(row.contribution for row in reasons) + reasons[0].base_probability == pytest.approx(reasons[0].fraud_probability, abs=1e-6)
        assert all(row.contribution == 0 for row in reasons if row.feature not in used)


def pooled(values: list[tuple[float, float, float]]) -> list[tuple[float, float]]:
    """The best rising function for ``(place, mean, weight)``, by pooling neighbours that fall."""
    blocks: list[list] = []
    for place, mean, weight in sorted(values):
        blocks.append([[place], mean, weight])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            places, mean, weight = blocks.pop()
            last = blocks[-1]
            last[1] = (last[1] * last[2] + mean * weight) / (last[2] + weight)
            last[0], last[2] = last[0] + places, last[2] + weight
    return [(place, mean) for places, mean, _ in blocks for place in places]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_calibration_is_the_best_rising_function(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ws = Workspace.of(spark, data_dir)
    known = [(r.fraud_probability, r.step, r.isFraud) for r in calibration.outcomes(ws.sc()).collect()]
    steps = sorted(step for _, step, _ in known)
    until = steps[int(np.ceil(0.75 * len(steps))) - 1]
    counts: dict = {}
    for p, step, fraud in known:
        if step <= until:
            counts.setdefault(p, []).append(fraud)
    places, values = zip(*pooled([(p, float(np.mean(frauds)), len(frauds)) for p, frauds in counts.items()]))
    rows = jobs.calibrate_fraud_probabilities(spark, data_dir).collect()
    assert len(rows) == ws.sc().filter("fraud_probability IS NOT NULL").count()
    expected = np.interp([row.fraud_probability for row in rows], places, values)
    assert np.allclose([row.calibrated_probability for row in rows], expected, atol=1e-9)


def test_no_outcomes(spark, sf0001):
    sc = Workspace.of(spark, sf0001).sc().withColumn("isFraud", F.lit(None).cast("int"))
    assert calibration.fit_calibration(calibration.outcomes(sc)) is None
    assert calibration.calibrate(sc, None).filter("calibrated_probability IS NOT NULL").isEmpty()


def exact_relations(payments) -> dict[int, tuple[int, int, int]]:
    seen, result = set(), {}
    rows = payments.filter("step IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL").select("step", "nameOrig", "nameDest").collect()
    weeks: dict = {}
    for step, *pair in rows:
        weeks.setdefault(step // 168 + 1, set()).add(tuple(pair))
    for week, pairs in sorted(weeks.items()):
        fresh = len(pairs - seen)
        seen |= pairs
        result[week] = (len(pairs), fresh, len(seen))
    return result


def test_new_relations_with_payments_that_arrive_later(spark, sf001, tmp_path):
    payments = spark.read.parquet(f"{sf001}/payments.parquet")
    middle = payments.agg(F.median(F.unix_micros("received_at"))).first()[0]
    early = F.unix_micros("received_at") < middle
    for part in (payments.filter(early), payments.filter(~early)):
        part.write.mode("append").parquet(f"{tmp_path}/payments.parquet")
        found = {row.week: (row.relations, row.new_relations) for row in jobs.new_counterparties(spark, str(tmp_path)).collect()}
    expected = exact_relations(payments)
    assert found.keys() == expected.keys()
    for week, (relation_count, fresh) in found.items():
        exact, exact_fresh, total = expected[week]
        assert abs(relation_count - exact) <= 0.03 * total and abs(fresh - exact_fresh) <= 0.03 * total and fresh <= relation_count
    assert len(set(found[min(found)])) == 1
    at_once = relations.new_counterparties(relations.week_summaries(payments)).collect()
    assert {row.week: (row.relations, row.new_relations) for row in at_once} == found


def test_peers_are_near_and_outliers_far(spark, sf001):
    rows = jobs.peer_outliers(spark, sf001).collect()
    profiles = np.array([[np.log1p(r.payments), np.log1p(r.avg_amount), r.risky_share, np.log1p(r.receivers)] for r in rows])
    points = (profiles - profiles.mean(axis=0)) / profiles.std(axis=0)
    groups = np.array([row.peer_group for row in rows])
    centres = np.array([points[groups == group].mean(axis=0) for group in np.unique(groups)])
    distances = np.linalg.norm(points[:, None] - centres[None], axis=2)
    own = distances[np.arange(len(rows)), np.searchsorted(np.unique(groups), groups)]
    assert len(centres) == 8
    assert np.allclose(own, [row.distance for row in rows]) and [row.distance for row in rows] == sorted((row.distance for row in rows), reverse=True)
    assert (own <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (own**2).sum() < 0.5 * (points**2).sum()


def test_equal_profiles_and_few_senders(spark):
    rows = [(f"s{i}", i % 3 + 1, float(i % 3), 0.5, 1) for i in range(30)]
    profiles = spark.createDataFrame(rows, "nameOrig string, payments long, avg_amount double, risky_share double, receivers long")
    found = relations.peer_outliers(profiles).collect()
    assert len({(row.payments, row.peer_group) for row in found}) == 3 and max(row.distance for row in found) < 1e-9
