"""Saved models and published tables, as later applications find them."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from txmonitor import schema
from txmonitor.operators import model_store
from txmonitor.plans import jobs
from txmonitor.plans.published import PublishedTables
from txmonitor.plans.workspace import Workspace


@pytest.fixture
def own_copy(sf0001, tmp_path) -> str:
    for name in ("payments", "model_scores", "payment_csv_lines"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    return str(tmp_path)


def test_published_tables_are_replaced_together_and_kept_otherwise(spark, tmp_path):
    place = PublishedTables(spark, str(tmp_path / "published"))
    with pytest.raises(LookupError):
        place.read("a")
    place.replace("v1", {"a": spark.range(3), "b": spark.range(5)})
    place.replace("v1", {"a": spark.range(9)})  # the same version changes nothing
    assert place.read("a").count() == 3
    before = place.read("a")
    place.replace("v2", {"a": spark.range(4)})
    later = PublishedTables(spark, str(tmp_path / "published"))
    assert later.read("a").count() == 4 and later.read("b").count() == 5
    assert before.count() == 3  # a reader of the previous version is not disturbed
    place.replace("v1", {"a": spark.range(9)})
    assert later.read("a").count() == 3


def test_saved_models_score_known_payments_alike(spark, sf0001):
    ws = Workspace.of(spark, sf0001)
    scored = model_store.score_payments(ws.models(), ws.px()).select(*schema.SCORED_COLUMNS)
    expected = jobs.score_transactions(spark, sf0001)
    assert scored.count() == expected.count()
    assert scored.exceptAll(expected).count() == 0


def test_new_payments_are_scored_once_each_without_training(spark, own_copy):
    ws = Workspace.of(spark, own_copy)
    ws.models()
    # Made up for the test: a file that repeats one payment and brings a type that no model knows.
    names = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
    payment = "9,{},10.00,C1,20.00,10.00,C2,0.00,10.00,0,0"
    lines = [names, payment.format("TRANSFER"), payment.format("TRANSFER"), payment.format("BARTER")]
    landed = dt.datetime(2026, 5, 1)
    rows = [(9_000_000_000 + i, "new.csv", i + 1, landed, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, schema.CSV_LINES).write.parquet(f"{own_copy}/landed")
    both = spark.read.parquet(f"{own_copy}/payment_csv_lines.parquet", f"{own_copy}/landed")
    both.write.parquet(f"{own_copy}/lines")
    shutil.move(f"{own_copy}/payment_csv_lines.parquet", f"{own_copy}/old")
    shutil.move(f"{own_copy}/lines", f"{own_copy}/payment_csv_lines.parquet")
    scored = jobs.score_new_payments(spark, own_copy).filter(F.col("line_id") >= 9_000_000_000).collect()
    assert sorted((r["line_id"], r["type"]) for r in scored) == [(9_000_000_001, "TRANSFER"), (9_000_000_003, "BARTER")]
    assert all(0 <= r["anomaly_score_norm"] <= 100 and r["risk_level"] for r in scored)
    assert not Workspace.of(spark, own_copy).store.has("random_forest")


def test_current_scores_follow_an_appended_log(spark, own_copy):
    before = jobs.merge_latest_scores(spark, own_copy)
    assert sorted(jobs.merge_latest_scores(spark, own_copy).collect()) == sorted(before.collect())
    path = f"{own_copy}/model_scores.parquet"
    txn_id = before.first()["txn_id"]
    newer = [(txn_id, "later", dt.datetime(2030, 1, 1), 0.75, 0.5)]
    spark.read.parquet(path).unionByName(spark.createDataFrame(newer, schema.MODEL_SCORES)).write.parquet(f"{own_copy}/log")
    shutil.move(path, f"{own_copy}/old")
    shutil.move(f"{own_copy}/log", path)
    after = jobs.merge_latest_scores(spark, own_copy)
    assert after.count() == before.count()
    assert [tuple(r) for r in after.exceptAll(before).collect()] == newer
