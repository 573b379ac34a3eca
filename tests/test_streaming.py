"""Streaming jobs over a few made-up payments: restarts, expiry of closed days, copies and withdrawn alerts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from txmonitor import schema
from txmonitor.streaming import continuous

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def payment(txn_id, day, arrives=None, amount=10, sender="C1", fraud=0, kind="TRANSFER"):
    """A payment at noon of ``day`` that arrives at hour ``arrives`` of the log, or else at once."""
    hour = day * 24 + 12
    received = START + dt.timedelta(hours=hour if arrives is None else arrives)
    money = Decimal(amount)
    return (txn_id, hour, kind, money, sender, money, Decimal(0), "C2", Decimal(0), money, fraud, 0, received, "made-up.csv")


def score(txn_id, hour, probability, version="v1"):
    return (txn_id, version, START + dt.timedelta(hours=hour), probability, 0.5)


def land(spark, folder, rows, columns=schema.PAYMENTS):
    spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(str(folder))


def test_copies_across_restarts_count_once(spark, tmp_path):
    arrivals = [
        [payment(1, 0, fraud=1), payment(2, 0, amount=20)],
        [payment(3, 0, arrives=60, fraud=0), payment(4, 1, amount=30)],  # 3 is a copy of 1
        [payment(5, 0, arrives=72, amount=40), payment(6, 9)],  # 5 is an hour too late
    ]
    for rows in arrivals:
        land(spark, tmp_path / "in", rows)
        counts = continuous.daily_fraud_counts(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    assert sorted(tuple(r) for r in counts.collect()) == [(0, 2, 1), (1, 1, 0), (9, 1, 0)]


def test_closed_days_leave_the_state(spark, tmp_path):
    for day in range(0, 12, 2):
        land(spark, tmp_path / "in", [payment(100 * day + i, day, amount=i + 1) for i in range(20)])
        continuous.daily_fraud_counts(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    keys = spark.read.format("statestore").load(str(tmp_path / "state" / "_checkpoint"))
    assert 20 <= keys.count() <= 40  # of 120 keys, those of the last two days at most
    counts = continuous.current_daily_counts(spark, str(tmp_path / "state")).collect()
    assert sorted(tuple(r) for r in counts) == [(day, 20, 0) for day in range(0, 12, 2)]


def test_a_payment_dated_ahead_closes_no_day(spark, tmp_path):
    ahead = payment(1, 25, arrives=13)
    for rows in ([payment(2, 0), ahead], [payment(3, 0, arrives=14, amount=20)], [payment(4, 0, arrives=15)]):
        land(spark, tmp_path / "in", rows)
        counts = continuous.daily_fraud_counts(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    assert sorted(tuple(r) for r in counts.collect()) == [(0, 2, 0), (25, 1, 0)]


def test_structuring_alert_opens_and_grows_across_restarts(spark, tmp_path):
    seen = []
    for part in range(3):
        land(spark, tmp_path / "in", [payment(10 * part + i, 1, amount=49_000 + 10 * part + i) for i in range(3)])
        alerts = continuous.structuring_alerts(spark, str(tmp_path / "in"), str(tmp_path / "state"))
        seen.append([(r["nameOrig"], r["day"], r["txn_count"]) for r in alerts.collect()])
    assert seen == [[], [("C1", 1, 6)], [("C1", 1, 9)]]


def test_fraud_alerts_follow_scores_and_copies(spark, tmp_path):
    steps = [
        ([payment(5, 0), payment(6, 1)], [score(5, 13, 0.9), score(7, 13, 0.8)], {5}),
        ([payment(7, 2)], [score(6, 40, 0.6)], {5, 6, 7}),  # a score may come before its payment
        ([payment(4, 0)], [score(6, 50, 0.2, "v2")], {7}),  # 4 is the first copy of 5 and has no score; 6 is withdrawn
        ([payment(8, 3)], [score(4, 60, 0.7), score(6, 45, 0.99), score(8, 60, float("nan"))], {4, 7}),  # an older score changes nothing
    ]
    for payments, scores, expected in steps:
        land(spark, tmp_path / "payments", payments)
        land(spark, tmp_path / "scores", scores, schema.MODEL_SCORES)
        alerts = continuous.fraud_alerts(spark, str(tmp_path / "payments"), str(tmp_path / "scores"), str(tmp_path / "state"))
        assert {r["txn_id"] for r in alerts.collect()} == expected


def test_loading_goes_on_after_a_restart(spark, tmp_path):
    for rows in ([payment(1, 0), payment(2, 1)], [payment(3, 0, arrives=200), payment(4, 2)]):
        land(spark, tmp_path / "in", rows)
        loaded = continuous.load_incrementally(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(r["txn_id"] for r in loaded.collect()) == [1, 2, 4]
