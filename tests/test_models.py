"""Model properties: split quotas, weights, scaling, isolation forest and random forest laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txmonitor.operators import isolation, modeling


def labelled(spark, n_pos=8, n_neg=392):
    rows = [(i, 1) for i in range(n_pos)] + [(1000 + i, 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "txn_id bigint, isFraud int")


def test_split_keeps_exact_class_quotas(spark):
    split = modeling.stratified_split(labelled(spark))
    counts = {(r["isFraud"], r["split"]): r["count"] for r in split.groupBy("isFraud", "split").count().collect()}
    assert counts[(1, "test")] == 2 and counts[(0, "test")] == 98
    assert counts[(1, "train")] == 6 and counts[(0, "train")] == 294


def test_split_ignores_partitioning(spark):
    df = labelled(spark, 30, 970)
    a = {r["txn_id"]: r["split"] for r in modeling.stratified_split(df.repartition(1)).collect()}
    b = {r["txn_id"]: r["split"] for r in modeling.stratified_split(df.repartition(7)).collect()}
    assert a == b


def test_quotas_stay_within_one():
    for n1 in range(0, 30):
        for n0 in (1, 5, 17, 100, 1001):
            q = modeling.test_quotas({0: n0, 1: n1}, 0.25)
            assert abs(q[0] - 0.25 * n0) <= 1 and abs(q[1] - 0.25 * n1) <= 1
            assert sum(q.values()) == int(np.ceil(0.25 * (n0 + n1)))


def test_balanced_weights_law(spark):
    weights = modeling.balanced_weights(modeling.stratified_split(labelled(spark)))
    sums = {r["isFraud"]: r["w"] for r in weights.groupBy("isFraud").agg(F.sum("weight").alias("w")).collect()}
    n = weights.count()
    assert sums[0] == pytest.approx(n / 2) and sums[1] == pytest.approx(n / 2)
    positive = weights.filter("isFraud = 1").first()["weight"]
    assert positive == pytest.approx(300 / (2 * 6))


def test_standardize_with_training_statistics(spark):
    feats = spark.createDataFrame([(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [3.0, 5.0])], "txn_id bigint, features array<double>")
    means, sds = modeling.scaler_statistics(feats)
    assert means == pytest.approx([2.0, 5.0]) and sds[1] == 0.0
    scaled = {r["txn_id"]: r["scaled"] for r in modeling.standardize(feats, means, sds).collect()}
    assert scaled[1][0] == pytest.approx(-1.2247449) and scaled[3][0] == pytest.approx(1.2247449)
    assert scaled[2] == pytest.approx([0.0, 0.0])


def _blobs(spark, n=600, outliers=6, dims=3):
    rng = np.random.default_rng(7)
    x = rng.normal(0, 1, size=(n, dims))
    x[:outliers] += 12.0
    rows = [(i, x[i].tolist()) for i in range(n)]
    return spark.createDataFrame(rows, "txn_id bigint, scaled array<double>")


def test_isolation_forest_ranks_planted_outliers_first(spark):
    df = _blobs(spark)
    nodes = isolation.fit_isolation_forest(df, trees=50, sample=64, seed=42)
    scores = isolation.score_isolation_forest(nodes, df).toPandas().sort_values("anomaly_score", ascending=False)
    assert set(scores["txn_id"].head(6)) == set(range(6))
    assert ((scores["anomaly_score"] > 0) & (scores["anomaly_score"] < 1)).all()


def test_isolation_forest_ignores_partitioning(spark):
    df = _blobs(spark)
    a = isolation.score_isolation_forest(isolation.fit_isolation_forest(df.repartition(1), 20, 64, 42), df).toPandas()
    b = isolation.score_isolation_forest(isolation.fit_isolation_forest(df.repartition(5), 20, 64, 42), df).toPandas()
    merged = a.merge(b, on="txn_id")
    assert np.allclose(merged["anomaly_score_x"], merged["anomaly_score_y"])


def test_isolation_forest_with_fewer_rows_than_samples(spark):
    df = _blobs(spark, n=40, outliers=2)
    nodes = isolation.fit_isolation_forest(df, trees=30, sample=256, seed=1)
    assert nodes.agg(F.max("sample")).first()[0] == 40
    assert nodes.select("tree_id").distinct().count() == 30


def test_isolation_scores_follow_every_tree_to_its_leaf():
    rng = np.random.default_rng(5)
    X = rng.normal(size=(isolation.ROWS_AT_ONCE + 10, 4)).round(1)
    columns = [c.split()[0] for c in isolation.NODE_SCHEMA.split(", ")]
    trees = [pd.DataFrame(isolation._build_tree(t, X[t : t + 30], 42, 5), columns=columns) for t in range(6)]
    found = isolation.ForestArrays.from_nodes(pd.concat(trees)).scores(X)

    def path(tree, x):
        node = tree.loc[0]
        while node["feature"] >= 0:
            node = tree.loc[node["left"] if x[int(node["feature"])] < node["threshold"] else node["right"]]
        return node["depth"] + isolation.average_path_length(np.array([node["size"]]))[0]

    for i in (0, 1, 17, len(X) - 1):
        mean = np.mean([path(tree, X[i]) for tree in trees])
        assert found[i] == pytest.approx(2 ** (-mean / isolation.average_path_length(np.array([30]))[0]))


def test_average_path_length():
    c = isolation.average_path_length(np.array([0, 1, 2, 256]))
    assert c[0] == 0 and c[1] == 0 and c[2] == 1
    assert c[3] == pytest.approx(2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_random_forest_probabilities_and_importances(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        y = int(i % 10 == 0)
        rows.append((i, y, [float(y * 3 + rng.normal()), float(rng.normal())]))
    df = spark.createDataFrame(rows, "txn_id bigint, isFraud int, scaled array<double>")
    split = modeling.stratified_split(df.select("txn_id", "isFraud"))
    train = df.join(split.filter("split = 'train'").select("txn_id"), "txn_id")
    settings = modeling.MODEL.__class__(forest_trees=20, forest_depth=4)
    model = modeling.fit_random_forest(train, 2, settings)
    probs = modeling.fraud_probability(model, df).toPandas()
    assert probs["fraud_probability"].between(0, 1).all()
    imp = modeling.feature_importance(model, ["signal", "noise"], spark).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-6)
    assert imp[0]["feature"] == "signal"
    assert not model.getCacheNodeIds()  # they would take more room than the training rows


def test_forest_for_many_rows_grows_in_parts_and_works_as_one(spark, tmp_path, monkeypatch):
    rows = [(i, int(i % 10 == 0), [float(3 * (i % 10 == 0) + i % 7 / 7), float(i % 13)]) for i in range(400)]
    df = spark.createDataFrame(rows, "txn_id bigint, isFraud int, scaled array<double>")
    monkeypatch.setattr(modeling, "SAMPLED_AT_ONCE", 1000)
    monkeypatch.setattr(modeling, "TREES_AT_ONCE", 4)
    forest = modeling.fit_forest_in_parts(df, 2, modeling.MODEL.__class__(forest_trees=10, forest_depth=3))
    assert [part.getNumTrees for part in forest] == [4, 4, 2]
    modeling.save_forest(forest, str(tmp_path / "forest"))
    loaded = modeling.load_forest(str(tmp_path / "forest"), 3)
    assert modeling.forest_nodes(loaded, str(tmp_path / "forest"), spark).select("treeID").distinct().count() == 10
    whole = {row.txn_id: row for row in modeling.fraud_probability(loaded, df).collect()}
    parts = [{row.txn_id: row.fraud_probability for row in modeling.fraud_probability(part, df).collect()} for part in forest]
    for i, fraud, _ in rows:
        assert whole[i].fraud_probability == pytest.approx(0.4 * parts[0][i] + 0.4 * parts[1][i] + 0.2 * parts[2][i])
        assert whole[i].rf_label == fraud
    importances = modeling.feature_importance(loaded, ["signal", "noise"], spark).collect()
    assert importances[0].feature == "signal" and sum(row.importance for row in importances) == pytest.approx(1.0)


def test_bundle_save_and_load_give_identical_scores(spark, tmp_path):
    from txmonitor.operators.model_store import ModelBundle, load_models, save_models

    rng = np.random.default_rng(11)
    rows = [(i, int(i % 9 == 0), [float(rng.normal() + 2 * (i % 9 == 0)), float(rng.normal())]) for i in range(300)]
    df = spark.createDataFrame(rows, "txn_id bigint, isFraud int, scaled array<double>")
    split = modeling.stratified_split(df.select("txn_id", "isFraud"))
    train = df.join(split.filter("split = 'train'").select("txn_id"), "txn_id")
    settings = modeling.MODEL.__class__(forest_trees=10, forest_depth=3)
    forest = modeling.fit_random_forest(train, 2, settings)
    nodes = isolation.fit_isolation_forest(train.select("txn_id", "scaled"), trees=10, sample=32, seed=42)
    save_models(ModelBundle(forest, nodes, [0.0, 0.0], [1.0, 1.0], ["a", "b"], 12.5), str(tmp_path / "bundle"))
    loaded = load_models(spark, str(tmp_path / "bundle"))
    before = modeling.fraud_probability(forest, df).toPandas().sort_values("txn_id")
    after = modeling.fraud_probability(loaded.forest, df).toPandas().sort_values("txn_id")
    assert np.allclose(before["fraud_probability"], after["fraud_probability"])
    s1 = isolation.score_isolation_forest(nodes, df).toPandas().sort_values("txn_id")
    s2 = isolation.score_isolation_forest(loaded.isolation_nodes, df).toPandas().sort_values("txn_id")
    assert np.allclose(s1["anomaly_score"], s2["anomaly_score"])
    assert loaded.feature_names == ["a", "b"] and loaded.amount_cutoff == 12.5
