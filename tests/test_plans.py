"""Physical-plan checks: SQL-side jobs stay in the JVM and never window without a partition."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from txmonitor.plans import jobs
from txmonitor.plans.workspace import Workspace

# Jobs whose plans must be pure Spark SQL (no Python evaluation at all).
SQL_SIDE = [
    "clean_transactions", "duplicate_counts", "type_domain_audit", "load_profile", "structuring",
    "repeated_pairs", "top_flows", "circular_transactions", "running_total", "amount_rank",
    "previous_amount", "amount_spikes", "suspicious_sender_summary", "transfer_cashout_chains",
    "mule_accounts", "merge_latest_scores", "blend_risk_scores", "roc_curve", "roc_auc",
    "precision_recall_curve", "classification_report", "dim_customer_origin", "star_view",
    "fact_measures", "publish_star_schema", "amount_histogram", "feature_matrix", "stratified_split",
]
PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")
WINDOW_ARGS = re.compile(r"\(\d+\) Window\s*\nInput \[[^\n]*\]\s*\nArguments: ([^\n]*)")


def _bracket_groups(arguments: str) -> list[str]:
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(arguments):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(arguments[start:i])
    return groups


def unpartitioned_windows(text: str) -> int:
    """Window nodes printed without partition keys: [functions], [order] or an empty key list."""
    count = 0
    for args in WINDOW_ARGS.findall(text):
        groups = _bracket_groups(args)
        if len(groups) == 2 or (len(groups) == 3 and not groups[1].strip()):
            count += 1
    return count


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


# Curves run their running sums in one window when all distinct scores fit one
# range bucket (at most rows_per_bucket rows); larger inputs get bucketed windows,
# checked separately below.
BOUNDED_SINGLE_BUCKET = {"roc_curve", "roc_auc", "precision_recall_curve"}


@pytest.mark.parametrize("name", SQL_SIDE)
def test_plan_has_no_python_and_no_global_window(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not PYTHON_NODES.search(text), f"{name} evaluates Python"
    if name not in BOUNDED_SINGLE_BUCKET:
        assert unpartitioned_windows(text) == 0, f"{name} has a window without partition keys"


def test_running_totals_split_large_inputs_into_bucket_windows(spark):
    from txmonitor.functions.stats import running_totals

    df = spark.range(5000).selectExpr("id * 7 % 5003 AS s", "id % 3 AS v")
    out = running_totals(df, "s", ["v"], descending=True, rows_per_bucket=700)
    assert unpartitioned_windows(plan_text(out)) == 0
    got = {r["s"]: r["v_cum"] for r in out.collect()}
    rows = sorted(((r["s"], r["v"]) for r in df.collect()), reverse=True)
    total, expected = 0, {}
    for s_value, v in rows:
        total += v
        expected[s_value] = total
    assert got == expected


def test_detector_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(plan_text(df)) == 1
    keyed = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert unpartitioned_windows(plan_text(keyed)) == 0


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    text = plan_text(jobs.large_transactions(spark, sf0001).select("txn_id", "amount"))
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount," in text
    assert re.search(r"ReadSchema: struct<txn_id:bigint,amount:decimal\(15,2\)>", text)


def test_models_score_payments_where_they_lie(spark, sf0001, monkeypatch):
    ws = Workspace.of(spark, sf0001)
    stored = ws.store.table
    monkeypatch.setattr(ws.store, "table", lambda name, build: build() if name == "model_scored" else stored(name, build))
    assert "Join" not in plan_text(ws.model_scored())


def test_reasons_come_from_the_alerts_alone(spark, sf0001, monkeypatch):
    monkeypatch.setattr(jobs, "_published", lambda ws, name, table: table)
    assert "Join" not in plan_text(jobs.explain_alerts(spark, sf0001))


def test_standardised_features_take_no_room(spark, sf0001):
    ws = Workspace.of(spark, sf0001)
    assert ws.scaled_all().count() == ws.px().count()
    assert not ws.store.has("scaled_features")
