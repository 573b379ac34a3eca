"""Hand-worked evaluation cases with ties, single classes and grid edges."""

from __future__ import annotations

import pytest

from txmonitor.operators import evaluation, tuning
from txmonitor.plans import jobs


def frame(spark, rows, score="fraud_probability"):
    return spark.createDataFrame(rows, f"isFraud int, {score} double, predicted_fraud int")


def test_auc_and_average_precision_by_hand(spark):
    df = frame(spark, [(0, 0.1, 0), (0, 0.4, 0), (1, 0.35, 0), (1, 0.8, 1)])
    auc = evaluation.roc_auc(df).first()
    assert (auc["positives"], auc["negatives"]) == (2, 2)
    assert auc["roc_auc"] == pytest.approx(0.75)
    ap = evaluation.average_precision(df).first()["average_precision"]
    assert ap == pytest.approx(0.8333333333)


def test_auc_counts_ties_half(spark):
    df = frame(spark, [(0, 0.5, 1), (1, 0.5, 1), (0, 0.2, 0), (1, 0.9, 1)])
    # pairs: (0.5 vs 0.5) tie -> 0.5, (0.5 vs 0.2) win, (0.9 vs 0.5) win, (0.9 vs 0.2) win
    assert evaluation.roc_auc(df).first()["roc_auc"] == pytest.approx(3.5 / 4)


def test_auc_is_null_for_one_class(spark):
    df = frame(spark, [(0, 0.1, 0), (0, 0.4, 0)])
    assert evaluation.roc_auc(df).first()["roc_auc"] is None
    assert evaluation.average_precision(df).first()["average_precision"] is None


def test_approx_auc_close_to_exact(spark):
    rows = [(i % 7 == 0 and 1 or 0, (i * 37 % 101) / 101.0, 0) for i in range(400)]
    df = frame(spark, rows)
    exact = evaluation.roc_auc(df).first()["roc_auc"]
    approx = evaluation.approx_roc_auc(df).first()["roc_auc"]
    assert abs(exact - approx) <= 0.005


def test_approx_auc_of_crowded_scores(spark):
    # Nearly all scores lie within a millionth of the range, a third of the negatives share one of them.
    rows = [(0, 1e-7 * (i % 997) if i % 3 else 2e-5, 0) for i in range(30_000)]
    rows += [(1, 1e-7 * (400 + i % 700), 0) for i in range(300)] + [(1, 1.0, 1)]
    df = frame(spark, rows).repartition(16)
    exact = evaluation.roc_auc(df).first()
    approx = evaluation.approx_roc_auc(df).first()
    assert (approx["positives"], approx["negatives"]) == (301, 30_000)
    assert abs(exact["roc_auc"] - approx["roc_auc"]) <= 0.005


def test_approx_auc_on_scored_payments(spark, sf001):
    exact = jobs.roc_auc(spark, sf001).first()
    approx = jobs.approx_roc_auc(spark, sf001).first()
    assert (approx["positives"], approx["negatives"]) == (exact["positives"], exact["negatives"])
    assert abs(exact["roc_auc"] - approx["roc_auc"]) <= 0.005


def test_roc_curve_starts_at_origin_and_ends_at_one(spark):
    df = frame(spark, [(0, 0.1, 0), (0, 0.4, 0), (1, 0.35, 0), (1, 0.8, 1)])
    pts = sorted(evaluation.roc_curve(df).collect(), key=lambda r: -r["threshold"])
    assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0)
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)
    assert len(pts) == 5


def test_binary_metrics_and_report(spark):
    df = frame(spark, [(0, 0.1, 0), (0, 0.6, 1), (1, 0.35, 0), (1, 0.8, 1), (None, 0.9, 1)])
    m = evaluation.binary_metrics(df).first()
    assert (m["tn"], m["fp"], m["fn"], m["tp"]) == (1, 1, 1, 1)
    assert (m["precision"], m["recall"], m["f1"]) == (0.5, 0.5, 0.5)
    report = {r["label"]: r for r in evaluation.classification_report(df).collect()}
    assert report["accuracy"]["f1"] == pytest.approx(0.5) and report["accuracy"]["precision"] is None
    assert report["weighted avg"]["support"] == 4


def test_sweep_grid_point_just_above_six_hundredths(spark):
    # A legitimate row scored exactly 0.06 and a fraud at 0.9: the grid point
    # printed as 0.06 is 0.060000000000000005, so it raises no false alarm.
    df = frame(spark, [(0, 0.06, 0), (1, 0.9, 1)])
    sweep = {r["threshold"]: r for r in tuning.threshold_sweep(df).collect()}
    assert len(sweep) == 99
    assert sweep[0.06]["fp"] == 0 and sweep[0.06]["expected_cost"] == 0.0
    assert sweep[0.05]["fp"] == 1
    tuned = tuning.tune_alert_threshold(df).first()
    assert tuned["recommended_threshold"] == 0.06 and tuned["expected_cost"] == 0.0


def test_sweep_laws(spark):
    rows = [((i % 5 == 0) * 1, (i * 13 % 97) / 97.0, 0) for i in range(300)]
    sweep = sorted(tuning.threshold_sweep(frame(spark, rows)).collect(), key=lambda r: r["threshold"])
    totals = {r["tp"] + r["fp"] + r["fn"] + r["tn"] for r in sweep}
    assert totals == {300}
    alerts = [r["alerts"] for r in sweep]
    assert all(a >= b for a, b in zip(alerts, alerts[1:]))


def test_ranking_metrics_agree_with_single_metrics(spark):
    rows = [((i % 6 == 0) * 1, (i * 31 % 89) / 89.0, 0) for i in range(500)]
    df = frame(spark, rows)
    both = evaluation.ranking_metrics(df).first()
    assert both["roc_auc"] == pytest.approx(evaluation.roc_auc(df).first()["roc_auc"])
    assert both["average_precision"] == pytest.approx(evaluation.average_precision(df).first()["average_precision"])
